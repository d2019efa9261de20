"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``MAX_BITS`` differing bits are found with an inverted
index over byte positions. Three differing bits touch at most three of the
eight bytes, so a pair shares at least five bytes in place. Five shared bytes
always leave three in the same half of the fingerprint; postings are therefore
keyed by three byte positions of one half (eight keys each) instead of by single
bytes, whose lists would hold 1/256 of the corpus. Each candidate pair's shared
positional bytes are tallied, pairs below the guaranteed five are dropped, and
the rest are verified on their bits.

Texts with one fingerprint are a single entry of the index, so copies never
meet each other there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.functions.components import connected_components
from storefold.llm.text import fresh
from storefold.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_BYTES = 8
_KEYS = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is set when more than half of the shingle hashes have it.

    A-Z count as a-z; words are split at ASCII white space. A text shorter than
    a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8", count=n)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str, text: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp, mark)`` of every row: fingerprint (0 for null texts) and a hash that tells texts apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            fps = [fingerprint(t.as_py() or b"", size) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fps, pa.int64()), batch.column(2)], ["id", "fp", "mark"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text), F.xxhash64(text).alias("mark")).mapInArrow(
        run, f"id {kind}, fp long, mark long")


def _byte(fp: Column, at: int) -> Column:
    return F.call_function("shiftrightunsigned", fp, F.lit(8 * (_BYTES - 1 - at))).bitwiseAND(F.lit(255))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` for all pairs of entries ``(id, fp)`` whose fingerprints differ in 1 to ``max_bits`` (at most 3) bits."""
    if not 0 < max_bits <= MAX_BITS:
        raise ValueError(f"the index guarantees matches up to {MAX_BITS} bits, not {max_bits}")
    keys = F.array(*[
        sum((_byte(F.col("fp"), at) * F.lit(1 << (8 * i)) for i, at in enumerate(c)), F.lit(k << 24).cast("long"))
        for k, c in enumerate(_KEYS)
    ])
    index = prints.select("id", "fp", F.explode(keys).alias("key"))
    other = index.select(F.col("id").alias("id2"), F.col("fp").alias("fp2"), F.col("key").alias("key2"))
    differ = F.col("fp").bitwiseXOR(F.col("fp2"))
    same = [_byte(differ, i) == 0 for i in range(_BYTES)]
    shared = reduce(lambda a, b: a + b, [s.cast("int") for s in same])
    # A pair can meet under several keys; it counts under the first they share.
    first = F.lit(len(_KEYS))
    for k in range(len(_KEYS) - 1, -1, -1):
        first = F.when(reduce(lambda a, b: a & b, [same[i] for i in _KEYS[k]]), F.lit(k)).otherwise(first)
    return (
        index.join(other, (F.col("key") == F.col("key2")) & (F.col("fp") < F.col("fp2"))
                   & (F.bit_count(differ) <= max_bits) & (shared >= _BYTES - max_bits)
                   & (first == F.call_function("shiftright", F.col("key"), F.lit(24))))
        .select(F.col("id").alias("a"), F.col("id2").alias("b"))
    )


def _grouped(docs: DataFrame, key: str, text: str, size: int, max_bits: int) -> DataFrame:
    """``(id, fp, mark, component_id)`` of every row."""
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, key, text, size).checkpoint()
    entries = prints.groupBy("fp").agg(F.min("id").alias("id")).checkpoint()
    parts = connected_components(close_pairs(entries.filter("id is not null"), max_bits))
    named = entries.join(parts, F.col("id") == F.col("node"), "left").select(
        F.col("fp").alias("fp2"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, F.col("fp") == F.col("fp2")).drop("fp2")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hexadecimal digits; ``component_id`` is
    the smallest key that can be reached over links of at most ``max_bits``
    differing bits, the row's own included. Texts without words share
    fingerprint zero and link like any other. Repeated rows get equal results;
    a null key gets the group's smallest key, if it has one.
    """
    return _grouped(docs, key, text, size, max_bits).select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest key, all columns unchanged.

    Null keys come after all others. Where the smallest key has several texts,
    one of them stays; of rows equal in key and text, one stays.
    """
    rows = _grouped(docs, key, text, SHINGLE_WORDS, MAX_BITS).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "mark"))
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("fp"), F.hex("fp")))
    best = rows.groupBy(group.alias("g")).agg(first.alias("best")).select("best.id", "best.mark")
    mark, other, other_mark = fresh(docs.columns, "_mark", "_other", "_other_mark")
    stay = best.select(F.col("id").alias(other), F.col("mark").alias(other_mark))
    same = F.col(key).eqNullSafe(F.col(other)) & (F.col(mark) == F.col(other_mark))
    kept = docs.withColumn(mark, F.xxhash64(text)).join(stay, same, "left_semi")
    repeated = rows.groupBy("id", "mark").count().filter("count > 1")
    if not repeated.isEmpty():
        twins = repeated.select(F.col("id").alias(other), F.col("mark").alias(other_mark))
        kept = kept.join(twins, same, "left_anti").union(kept.join(twins, same, "left_semi").dropDuplicates([key, mark]))
    return kept.drop(mark)
