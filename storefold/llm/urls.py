"""URL filtering against large allow and block lists with Bloom filter cascades.

A rule is a host and a path prefix written together (``example.org/es/``). It
fits its host and every subdomain when the path starts with the rule's path;
the longest fitting rule decides.

Membership is exact although only Bloom filters are consulted. The first
filter holds the listed keys. Every key of the corpus that passes it without
being listed is put in a second filter; listed keys that pass the second go in
a third, and so on until a level has no false positive left. As the levels
were checked against all keys the corpus can ask for, the answer for any of
its URLs is never wrong, and judging a page needs no join. The first filter is
sized so that about as many false positives remain as there are listed keys,
which bounds the whole cascade by the length of the list and not by the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.llm.text import fresh
from storefold.session import checkpoint_dir

# Largest filter that is sent to the executors inside the plan (32 MB).
MAX_FILTER_BITS = 1 << 28
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class BloomLevel:
    """One filter: its bits as an array of longs, their number, hash count and seed."""

    words: Column
    bits: int
    hashes: int
    seed: int

    def might_hold(self, key: Column) -> Column:
        tests = [
            F.call_function(
                "shiftright",
                F.get(self.words, F.call_function("shiftright", p, F.lit(6)).cast("int")),
                p.bitwiseAND(F.lit(63)).cast("int"),
            ).bitwiseAND(F.lit(1)) == 1
            for p in _positions(key, self.bits, self.hashes, self.seed)
        ]
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class Cascade:
    """Alternating filters; exact for every key of the universe it was built against."""

    levels: tuple[BloomLevel, ...]

    def holds(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[depth].might_hold(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    h = F.xxhash64(key, F.lit(seed))
    first = F.call_function("shiftrightunsigned", h, F.lit(33))
    step = h.bitwiseAND(F.lit(0x7FFFFFFF)).bitwiseOR(F.lit(1))
    return [(first + F.lit(i) * step) % F.lit(bits) for i in range(hashes)]


def _bloom(keys: DataFrame, n: int, rate: float, seed: int) -> BloomLevel:
    """A filter over column ``key`` with about the given false positive rate."""
    bits = max(64, math.ceil(max(n, 1) * -math.log(rate) / math.log(2) ** 2))
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"a filter over {n} keys needs {bits} bits; the limit is {MAX_FILTER_BITS}. Split the list.")
    hashes = max(1, min(24, round(-math.log2(rate))))
    p = F.explode(F.array(*_positions(F.col("key"), bits, hashes, seed)))
    word = F.call_function("shiftright", F.col("p"), F.lit(6))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("p").bitwiseAND(F.lit(63)).cast("int"))
    rows = keys.select(p.alias("p")).groupBy(word.alias("w")).agg(F.bit_or(bit).alias("b")).collect()
    packed = [0] * (bits // 64 + 1)
    for r in rows:
        packed[r.w] = r.b
    return BloomLevel(F.split(F.lit(",".join(map(str, packed))), ",").cast("array<bigint>"), bits, hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade that tells listed keys from all other keys of ``universe``.

    Both frames have one string column ``key``; null keys are left out and
    repeated ones count once. An empty list gives a cascade that holds nothing.
    """
    checkpoint_dir(listed.sparkSession)
    listed = listed.select("key").dropna().distinct().checkpoint()
    universe = universe.select("key").dropna()
    n = listed.count()
    total = universe.agg(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, max(n, 1) / (math.sqrt(2) * max(total, 1)))
    first = _bloom(listed, n, rate, 1)
    levels = [first]
    # Only keys that pass the first filter are shuffled.
    wrong = (
        universe.filter(first.might_hold(F.col("key"))).distinct().join(listed, "key", "left_anti").checkpoint()
    )
    inside, outside = listed, wrong
    while (n := outside.count()) > 0:
        level = _bloom(outside, n, 0.5, len(levels) + 1)
        levels.append(level)
        inside, outside = outside, inside.filter(level.might_hold(F.col("key"))).checkpoint()
    return Cascade(tuple(levels))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _candidates(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every rule that could fit, longest first: host endings times path beginnings."""
    parts = F.split(host, r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda k: F.array_join(F.slice(parts, -k, k), "."),
    )
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    keys = F.flatten(F.transform(endings, lambda e: F.transform(F.array_compact(starts), lambda s: F.concat(e, s))))
    return F.transform(
        F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k")))), lambda s: s["k"]
    )


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every page: adds ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has ``rule`` (host and path prefix, host in lower case) and
    ``verdict`` (``allow`` or ``block``). A page that no rule fits gets
    ``default``. A rule listed with both verdicts blocks. Null URLs have an
    empty host and path. Columns of those four names in ``pages`` are replaced;
    all others, and all rows, stay.
    """
    rules = rules.filter("rule is not null").groupBy(F.col("rule").alias("key")).agg(
        F.max(F.col("verdict") == "block").alias("blocks")
    )
    at = F.instr("key", "/")
    cut = F.when(at > 0, at - 1).otherwise(F.length("key"))
    shape = rules.agg(
        F.max(F.size(F.split(F.substring(F.col("key"), F.lit(1), cut), r"\."))).alias("labels"),
        F.collect_set(F.length("key") - cut).alias("lengths"),
    ).first()
    names = ("host", "path", "rule", "verdict")
    rest = pages.select([F.col(f"`{c}`") for c in pages.columns if c.lower() not in names or c == url])
    host, path, source = host_of(F.col(url)), path_of(F.col(url)), rest
    if not shape.lengths:
        return source.select(
            "*", host.alias("host"), path.alias("path"), F.lit(None).cast("string").alias("rule"),
            F.lit(default).alias("verdict"),
        )
    may_fit = _candidates(host, path, shape.labels, sorted(shape.lengths))
    listed = build_cascade(rules.select("key"), pages.select(F.explode(may_fit).alias("key")))
    blocked = build_cascade(rules.filter("blocks").select("key"), rules.select("key"))
    (keys,) = fresh(source.columns, "_keys")
    return (
        source.select("*", host.alias("host"), path.alias("path"), may_fit.alias(keys))
        .withColumn("rule", F.get(F.filter(F.col(keys), listed.holds), F.lit(0)))
        .withColumn("verdict", F.when(F.col("rule").isNull(), F.lit(default))
                    .when(blocked.holds(F.col("rule")), F.lit("block")).otherwise(F.lit("allow")))
        .drop(keys)
    )
