"""Mixing document sources to target shares of a word budget.

Each document gets a random but repeatable key from a hash of its id. Inside a
source the documents are put in key order by range: the key's top bits name a
range, ranges are summed first, and only the order inside a range needs a sort,
so no task ever holds a source. Prefix sums over the ranges find the one in
which the source's budget ends; prefix sums inside it find the document. The
order starts over (a new epoch) when a source is used up. Every other document
then learns what the mix takes of it from its key alone, so texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.llm.text import fresh, words
from storefold.session import checkpoint_dir

# Documents a range holds on average.
RANGE_DOCS = 2_000


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, cap: float) -> list[float]:
    """Split ``total`` by weight, no part above ``cap`` times its size; what is over goes to the others by weight.

    Parts can sum to less than ``total`` only when every part is at its cap.
    """
    target = [0.0] * len(sizes)
    free = [i for i, s in enumerate(sizes) if s > 0 and weights[i] > 0]
    left = float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > cap * sizes[i]]
        if not full:
            for i in free:
                target[i] = weights[i] * unit
            break
        for i in full:
            target[i] = float(cap * sizes[i])
            left -= target[i]
        free = [i for i in free if i not in full]
    return target


def _cuts(slim: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source ``_s`` the hash ``cut`` at which the last epoch ends, and the words taken there (``part``)
    of each of the documents that share this hash."""
    placed = slim.join(F.broadcast(plan), F.col("_s").eqNullSafe(F.col("_t"))).withColumn(
        "place", F.call_function("shiftright", F.col("h") * F.col("ranges"), F.lit(40)))
    order = Window.partitionBy("_s").orderBy("place")
    ends = (
        placed.groupBy("_s", "place").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
        .withColumn("start", F.sum("n").over(order) - F.col("n"))
        .filter("start <= rest and rest < start + n")
        .select(F.col("_s").alias("_e"), F.col("place").alias("_p"), "start")
    )
    inside = Window.partitionBy("_s").orderBy("h")
    return (
        placed.join(F.broadcast(ends), F.col("_s").eqNullSafe(F.col("_e")) & (F.col("place") == F.col("_p")))
        .groupBy("_s", "h").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"), F.first("rest").alias("rest"),
            F.first("start").alias("start"))
        .withColumn("before", F.col("start") + F.sum("n").over(inside) - F.col("n"))
        .filter("before <= rest and rest < before + n")
        .select(F.col("_s").alias("_c"), F.col("h").alias("cut"),
                F.floor((F.col("rest") - F.col("before")) / F.col("docs")).alias("part"))
    )


def mix(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every document.

    ``weights`` go to the sources in code point order, null last, and repeat;
    together the sources get ``share`` of all words, none more than
    ``max_epochs`` times its own. ``taken`` counts the words the mix takes from
    the document, repeats included: whole epochs, plus what the last, partial
    epoch takes up to the budget's last word. Rows with the same key stand at
    one place and share what is taken there evenly. Null sources are one
    source; an empty table gives an empty result. Sources are a configured,
    short list: the driver holds one row for each. Columns of the four names
    are replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    names = ("size", "source_size", "target", "taken")
    h, n = fresh(docs.columns, "_hash", "_n")
    place = F.call_function("shiftrightunsigned", F.xxhash64(F.col(key), F.lit("mix")), F.lit(24))
    sized = docs.withColumns({h: place, n: F.coalesce(size.cast("long"), F.lit(0))})
    slim = sized.select(F.col(source).alias("_s"), F.col(h).alias("h"), F.col(n).alias("n")).checkpoint()
    totals = (
        slim.groupBy("_s").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs"))
        .orderBy(F.col("_s").asc_nulls_last()).collect()
    )
    sizes = [r.n for r in totals]
    target = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), max_epochs)
    plan = spark.createDataFrame(
        [(r._s, r.n, t, round(t) // max(1, r.n), round(t) % max(1, r.n), max(1, r.docs // RANGE_DOCS))
         for r, t in zip(totals, target)],
        "_t string, source_size long, target double, epochs long, rest long, ranges long",
    )
    cuts = _cuts(slim, plan.select("_t", "rest", "ranges"))
    budget = plan.join(cuts, F.col("_t").eqNullSafe(F.col("_c")), "left").drop("_c", "rest", "ranges")
    last = F.when(F.col(h) < F.col("cut"), F.col(n)).when(F.col(h) == F.col("cut"), F.least(n, "part")).otherwise(0)
    old = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    return (
        sized.select(*old, h, n).join(F.broadcast(budget), F.col(source).eqNullSafe(F.col("_t")))
        .select(*old, F.col(n).alias("size"), "source_size", "target",
                (F.col("epochs") * F.col(n) + last).cast("long").alias("taken"))
    )


def repeat_taken(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mixed corpus itself: each document as often as it was taken, untaken ones not at all.

    The one document at which a source's budget ends comes with only the words
    that still fit, joined by blanks; all others keep their exact text.
    """
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rest = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    (part,) = fresh(mixed.columns, "_part")
    parts = F.concat(F.array_repeat(F.lit(0), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    cut = F.array_join(F.slice(words(F.col(text)), F.lit(1), F.col(part)), " ")
    return (
        mixed.select("*", F.explode(parts).alias(part))
        .withColumn(text, F.when(F.col(part) == 0, F.col(text)).otherwise(cut))
        .drop(part)
    )
