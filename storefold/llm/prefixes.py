"""The tree of shared beginnings of conversations, with totals over its subtrees.

Conversations that start with the same turns share a path from the root, and a
cache that keeps every node's turn once saves what the others would repeat. A node
is named by its depth and a 128-bit digest of all turns up to it, so equal
beginnings meet by grouping, without comparing conversations.

Totals over subtrees go up in bands of ``BAND`` levels. Within its band each node
adds its values to its ancestors, at most ``BAND`` of them. The topmost nodes of the bands
then hold the totals of their band and form a smaller tree with a ``BAND``-th of
the levels, which is summed in the same way; their final totals are handed once
more to the ancestors in the band above. A tree of any depth thus takes a few
rounds, and no row multiplies by more than ``BAND`` + 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefold.session import checkpoint_dir

BAND = 16


def number_turns(turns: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """``turns`` with ``position``: 1, 2, ... within each conversation, by ``order``.

    ``task`` and ``id`` are added as well: rows with one ``task`` are neighbours in a sort over
    all conversations, and ``id`` counts on within it. A conversation of any
    length is spread over tasks. Rows equal in ``order`` are numbered in any order.
    """
    checkpoint_dir(turns.sparkSession)
    placed = (
        turns.repartitionByRange(conversation, *order).sortWithinPartitions(conversation, *order)
        .withColumn("id", F.monotonically_increasing_id()).withColumn("task", F.shiftright("id", 33)).checkpoint()
    )
    before = Window.partitionBy("c_").orderBy("task_").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(F.col(conversation).alias("c_"), F.col("task").alias("task_")).agg(
        F.count(F.lit(1)).alias("rows_"), F.min("id").alias("least_"))
    shifts = starts.select("c_", "task_", (F.coalesce(F.sum("rows_").over(before), F.lit(0)) - F.col("least_") + 1).alias("shift_"))
    return placed.join(shifts, (F.col("task") == F.col("task_")) & F.col(conversation).eqNullSafe(F.col("c_"))).withColumn(
        "position", F.col("id") + F.col("shift_")).drop("c_", "task_", "shift_")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(c, at, node, n_bytes, last)``: the node of every conversation at every depth; ``last`` marks where it ends."""
    numbered = number_turns(turns, "c", ["n", "h1", "h2"])
    marked = numbered.select(
        "c", "task", F.col("position").alias("at"), "n_bytes",
        F.xxhash64("position", "h1", "h2").alias("x1"), F.xxhash64("h2", "position", "h1").alias("x2")).checkpoint()
    # Digests of beginnings are running exclusive-ors, first within a task, then over earlier tasks.
    parts = marked.groupBy("c", "task").agg(F.bit_xor("x1").alias("p1"), F.bit_xor("x2").alias("p2"), F.max("at").alias("end"))
    w = Window.partitionBy("c").orderBy("task")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    parts = parts.select(
        F.col("c").alias("c2"), F.col("task").alias("task2"), F.max("end").over(Window.partitionBy("c")).alias("end"),
        *(F.coalesce(F.bit_xor(p).over(earlier), zero).alias(p) for p in ("p1", "p2")))
    inside = Window.partitionBy("c", "task").orderBy("at")
    turn_nodes = marked.select("c", "task", "at", "n_bytes", *(F.bit_xor(x).over(inside).alias(x) for x in ("x1", "x2"))).join(
        parts, (F.col("c") == F.col("c2")) & (F.col("task") == F.col("task2"))
    ).select("c", "at", F.struct("at", F.col("x1").bitwiseXOR(F.col("p1")).alias("x1"), F.col("x2").bitwiseXOR(F.col("p2")).alias("x2"))
             .alias("node"), "n_bytes", (F.col("at") == F.col("end")).alias("last"))
    ended = turns.select(F.col("c").alias("c2")).distinct()
    roots = conversations.join(ended, F.col("c") == F.col("c2"), "left").select(
        "c", zero.alias("at"), F.struct(zero.alias("at"), zero.alias("x1"), zero.alias("x2")).alias("node"),
        zero.alias("n_bytes"), F.col("c2").isNull().alias("last"))
    return turn_nodes.union(roots)


def subtree_totals(paths: DataFrame, values: DataFrame, names: list[str], band: int = BAND) -> DataFrame:
    """``(node, *names)``: the values of each node summed over the subtree below it, itself included.

    ``paths`` has ``(c, at, node)``: node by node the way from the root (``at`` 0) to the end of
    every path ``c``; ``values`` one row a node.
    """
    deepest = paths.agg(F.max("at")).first()[0] or 0
    level = F.floor(F.col("at") / band)
    # The top of a band stands in its own band and, as its last member, in the band above.
    top = (F.col("at") % band == 0) & (F.col("at") > 0)
    pieces = paths.withColumn("band", F.explode(F.when(top, F.array(level, level - 1)).otherwise(F.array(level)))).groupBy(
        "c", "band").agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("way"))
    steps = pieces.select("band", F.col("way.node").alias("way"), F.posexplode("way").alias("i", "step"))
    passes = F.col("step.at") == (F.col("band") + 1) * band
    ancestors = steps.select(
        F.col("step.node").alias("own"), passes.alias("above"),
        F.when(passes, F.slice("way", 1, band)).otherwise(F.slice("way", F.lit(1), F.col("i") + 1)).alias("up"),
    ).groupBy("own", "above").agg(F.first("up").alias("up")).checkpoint()

    def handed_up(to_add: DataFrame, above: bool) -> DataFrame:
        ways = ancestors.filter(F.col("above") == above)
        return to_add.join(ways, F.col("node") == F.col("own")).select(F.explode("up").alias("node"), *names)

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*(F.sum(n).alias(n) for n in names))

    inside = summed(handed_up(values, False)).checkpoint()
    if deepest < band:
        return inside
    tops = paths.filter(F.col("at") % band == 0).withColumn("at", F.floor(F.col("at") / band)).checkpoint()
    complete = subtree_totals(tops, inside.join(tops.select("node").distinct(), "node", "left_semi"), names, band)
    return summed(inside.union(handed_up(complete, True)))


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text", band: int = BAND,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and where each conversation ends in it.

    The first frame has one row for each distinct beginning of ``depth`` turns:
    ``(node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes)``.
    ``conv_id`` is the smallest conversation that starts so and ``parent_conv_id`` that of the node above
    (null for the root, which has depth 0); ``n_leaves`` counts childless nodes and
    ``saved_bytes`` the UTF-8 bytes that repeat, both over the subtree. The second
    frame is ``(node, conv_id)`` with the last node of each conversation.

    Turns are ordered by number, null first, equal numbers by content; repeated
    rows are turns of their own. Null roles and texts count as empty. Rows with a null conversation
    are left out. ``conversations`` may name further ones without turns, which end at
    the root. Without any conversation there is no node.
    """
    c = F.col(conversation)
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    given = turns.filter(c.isNotNull()).select(
        c.alias("c"), F.col(turn).alias("n"), F.xxhash64(who, said).alias("h1"), F.xxhash64(said, F.lit(1), who).alias("h2"),
        F.octet_length(said).cast("long").alias("n_bytes"))
    everyone = given.select("c")
    if conversations is not None:
        everyone = everyone.union(conversations.filter(c.isNotNull()).select(c))
    paths = _paths(given, everyone.distinct()).checkpoint()
    nodes = paths.groupBy("node").agg(
        F.min("c").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("n_bytes").alias("n_bytes"))
    # Each node's parent is one step up the path of any of its conversations.
    owners = nodes.select(F.col("conv_id").alias("c2"), (F.col("node.at") - 1).alias("at2"), F.col("node").alias("child"))
    parents = owners.join(paths, (F.col("c") == F.col("c2")) & (F.col("at") == F.col("at2"))).select("child", F.col("node").alias("parent"))
    counted = parents.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(parents.withColumnRenamed("child", "node"), "node", "left").join(counted, "node", "left").select(
        "node", "conv_id", "n_convs", "parent", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes")).checkpoint()
    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_bytes")
    totals = subtree_totals(paths.select("c", "at", "node"), values, ["n_leaves", "saved_bytes"], band)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.drop("saved_bytes").join(totals, "node").join(above, "parent", "left").select(
        "node", "conv_id", F.col("node.at").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    return tree, paths.filter("last").select("node", F.col("c").alias("conv_id"))


def list_digests(ends: DataFrame) -> DataFrame:
    """``(node, digest)``: SHA-256 of the comma-joined conversations that end at each node, in ascending order.

    Conversations stream through the digest in sorted order, so no list is ever held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for batch in batches:
            done = {"at": [], "x1": [], "x2": [], "digest": []}
            for *key, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if key == held:
                    digest.update(b",%d" % conv)
                    continue
                if held is not None:
                    for name, value in zip(done, [*held, digest.hexdigest()]):
                        done[name].append(value)
                held, digest = key, sha256(b"%d" % conv)
            yield pa.RecordBatch.from_pydict(done, schema=_DIGESTS)
        if held is not None:
            yield pa.RecordBatch.from_pydict({n: [v] for n, v in zip(_DIGESTS.names, [*held, digest.hexdigest()])}, schema=_DIGESTS)

    flat = ends.select("node.at", "node.x1", "node.x2", F.col("conv_id").cast("long"))
    return flat.repartition("at", "x1", "x2").sortWithinPartitions("at", "x1", "x2", "conv_id").mapInArrow(
        run, "at long, x1 long, x2 long, digest string").select(F.struct("at", "x1", "x2").alias("node"), "digest")


_DIGESTS = pa.schema([("at", pa.int64()), ("x1", pa.int64()), ("x2", pa.int64()), ("digest", pa.string())])
