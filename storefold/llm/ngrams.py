"""How likely a text is under a word trigram model of the corpus.

The model of a large corpus fits no machine, so it is never brought together.
Texts are packed into blocks. Each block asks for the counts of the n-grams it
contains: digests of distinct n-grams go to as many counting groups as the corpus
needs, each group adds up what the training texts of all blocks have, and the
totals return. An n-gram, however frequent, is one entry a block. From the counts
a block builds the part of the model that its texts can meet:

- a trie of the words, word pairs and triples seen in training. Children are
  stored as rising numbers (Elias-Fano, see ``eliasfano``); the third word of a triple is
  not named by its id, but by its place among the words that follow the second;
- beside each node a quantised log probability and the weight of the shorter context.

The levels lie in a memory-mapped file while the texts are scored.

Counts are smoothed towards the shorter context, which weighs as much as ``mu`` observations.
Each ``mu`` is set so that the model leaves as much room for new n-grams as the
training texts show: the share of n-grams that occur only once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.llm.eliasfano import Level, encode_level
from storefold.llm.hashing import chunks, pack, scramble, split_words, unpack
from storefold.llm.text import stored

BLOCK_BYTES = 2 << 20
GROUP_NGRAMS = 1 << 20
_PIECE_BYTES = 1 << 20
_END, _START = np.uint64(0x5DEECE66D1B54A33), np.uint64(0xA0761D6478BD642F)
_MIX = np.random.default_rng(20_240_303).integers(1, 1 << 63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Log probabilities are stored in steps of 1/3000, down to about 1e-21.
_STEPS = 3_000


def _blocks(docs: DataFrame, kind: str) -> DataFrame:
    """Neighbouring texts as one row: the distinct words' digests and each text's words as numbers into them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for lo, hi in chunks([len(t) + 1 for t in texts], BLOCK_BYTES):
                words, sizes = [], []
                for a, b in chunks([len(t) + 1 for t in texts[lo:hi]], _PIECE_BYTES):
                    piece = texts[lo + a : lo + b]
                    starts, _, found = split_words(b"\n".join(piece))
                    cuts = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in piece]))
                    words.append(np.insert(found, cuts, _END))
                    sizes.append(np.diff(cuts, prepend=0) + 1)
                words, tokens = _coded_words(np.concatenate(words))
                yield pa.RecordBatch.from_arrays([
                    pa.array([uuid.uuid4().hex]), pa.array([batch.column(0).slice(lo, hi - lo).to_pylist()], pa.list_(batch.column(0).type)),
                    pa.array([pack(np.concatenate(sizes))]), pa.array([pack(np.array(batch.column(2).slice(lo, hi - lo).to_pylist(), dtype=np.int64))]),
                    pa.array([words]), pa.array([tokens]), pa.array([int(np.concatenate(sizes).sum())]),
                ], ["block", "ids", "sizes", "train", "words", "tokens", "n_tokens"])

    return docs.mapInArrow(run, f"block string, ids array<{kind}>, sizes binary, train binary, words binary, tokens binary, n_tokens long")


def _squeezed(values: np.ndarray) -> bytes:
    raw = pack(values)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unsqueezed(held: bytes) -> np.ndarray:
    return unpack(pa.decompress(held[8:], int.from_bytes(held[:8], "little"), "zstd", asbytes=True))


def _coded_words(found: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct digests of a block, and every token as a number into them, both in little room.

    Frequent words get the small numbers. Words about as frequent stand in rising order, as gaps; where the next
    such group starts, the gap wraps around.
    """
    own, tokens, count = np.unique(found, return_inverse=True, return_counts=True)
    order = np.argsort(-np.frexp(count.astype(np.float64))[1], kind="stable")
    number = np.empty(len(own), dtype=np.int64)
    number[order] = np.arange(len(own))
    return _squeezed(np.diff(own[order], prepend=np.uint64(0))), _squeezed(number[tokens])


def _decoded_words(words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct digests in rising order, and every token as a number into them."""
    own, number = np.unique(np.cumsum(_unsqueezed(words), dtype=np.uint64), return_inverse=True)
    return own, number[_unsqueezed(tokens).astype(np.int64)]


class _Text:
    """The n-grams of a block: ``keys[k]`` the sorted digests of the distinct (k+1)-grams, ``at[k]`` which one ends at each token.

    The first word of a text ends a pair with the start of texts and no triple (``at`` is -1).
    """

    def __init__(self, sizes: bytes, words: bytes, tokens: bytes, bits: int):
        self.sizes = unpack(sizes).astype(np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        own, self.tokens = _decoded_words(words, tokens)
        here = own[self.tokens]
        pairs = np.roll(here, 1)
        pairs[self.first] = _START
        pairs = scramble(pairs * _MIX[0] + here)
        triples = scramble(np.roll(pairs, 1) * _MIX[1] + here)
        inner = np.ones(len(here), dtype=bool)
        inner[self.first] = False
        cut = np.uint64(64 - bits)
        two, at_two = np.unique(pairs >> cut, return_inverse=True)
        three, found = np.unique(triples[inner] >> cut, return_inverse=True)
        at_three = np.full(len(here), -1, dtype=np.int64)
        at_three[inner] = found
        self.keys, self.at, self.widths = [own, two, three], [self.tokens, at_two, at_three], [64, bits, bits]


def _questions(blocks: DataFrame, groups_log: int, bits: int) -> DataFrame:
    """``(group, block, k1, c1, k2, c2, k3, c3)``: digests of a block's n-grams, as gaps, and their counts in its training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = _Text(row["sizes"], row["words"], row["tokens"], bits)
                learn = np.repeat(unpack(row["train"]) > 0, text.sizes)
                columns, used = [], np.zeros(1 << groups_log, dtype=bool)
                for keys, at, wide in zip(text.keys, text.at, text.widths):
                    counts = np.bincount(at[learn & (at >= 0)], minlength=len(keys))
                    cuts = np.searchsorted(keys, np.arange(1 << groups_log, dtype=np.uint64) << np.uint64(wide - groups_log))
                    columns.append((keys, counts, np.append(cuts, len(keys))))
                    used |= np.diff(columns[-1][2]) > 0
                out: dict[str, list] = {"group": [], "block": []} | {f"{x}{k}": [] for k in (1, 2, 3) for x in "kc"}
                for g in np.flatnonzero(used).tolist():
                    out["group"].append(g)
                    out["block"].append(row["block"])
                    for k, (keys, counts, cuts) in enumerate(columns, 1):
                        part = slice(cuts[g], cuts[g + 1])
                        out[f"k{k}"].append(pack(np.diff(keys[part], prepend=np.uint64(0))))
                        out[f"c{k}"].append(pack(counts[part]))
                yield pa.RecordBatch.from_pydict(out)

    return blocks.select("block", "sizes", "train", "words", "tokens").mapInArrow(
        run, "group long, block string, k1 binary, c1 binary, k2 binary, c2 binary, k3 binary, c3 binary")


def _answer(table: pa.Table) -> pa.Table:
    """Total training counts of the n-grams each block asked for, and how many n-grams have which count (by powers of two)."""
    out = {"group": table["group"].to_pylist(), "block": table["block"].to_pylist()}
    spread = []
    for k in (1, 2, 3):
        keys = [np.cumsum(unpack(x), dtype=np.uint64) for x in table[f"k{k}"].to_pylist()]
        counts = np.concatenate([unpack(x) for x in table[f"c{k}"].to_pylist()])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)
        cuts = np.cumsum([len(x) for x in keys])[:-1]
        out[f"c{k}"] = [pack(x) for x in np.split(totals[at], cuts)]
        seen = totals[totals > 0]
        size = np.frexp(seen.astype(np.float64))[1]
        spread.append([np.bincount(size, minlength=64).tolist(), np.bincount(size, weights=seen, minlength=64).astype(np.int64).tolist()])
    # The figures of a group stand in its first row only.
    out["spread"] = [spread] + [None] * (len(out["block"]) - 1)
    return pa.table(out, schema=pa.schema([
        ("group", pa.int64()), ("block", pa.string()), *((f"c{k}", pa.binary()) for k in (1, 2, 3)),
        ("spread", pa.list_(pa.list_(pa.list_(pa.int64()))))]))


def _weight(contexts: np.ndarray, singles: float, total: float) -> float:
    """``mu`` at which contexts leave as much room for new n-grams as the ones seen once take up."""
    n, held = contexts
    mean = np.divide(held, n, out=np.ones(len(n)), where=n > 0)
    lo, hi = 1e-3, 1e9
    for _ in range(80):
        mu = (lo * hi) ** 0.5
        room = (held * mu / (mean - 1 + mu)).sum() / max(1.0, held.sum())
        lo, hi = (mu, hi) if room < singles / max(1.0, total) else (lo, mu)
    return mu


def _coded(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-np.log10(p) * _STEPS), 65_535).astype(np.uint16)


def _log_probabilities(text: _Text, counts: list[np.ndarray], n: int, v: int, n_texts: int, mu: tuple[float, float]) -> np.ndarray:
    """log10 probability of every token of a block, through the trie of its n-grams that occur in training."""
    one, two, three = counts
    start = len(one)
    seen_before = np.append(one, n_texts)
    word, pair, triple = text.at
    before = np.roll(word, 1)
    before[text.first] = start
    # One token for each distinct pair and triple.
    a2 = np.zeros(len(two), dtype=np.int64)
    b2 = a2.copy()
    a2[pair], b2[pair] = before, word
    inner = np.flatnonzero(triple >= 0)
    context, suffix = np.zeros(len(three), dtype=np.int64), np.zeros(len(three), dtype=np.int64)
    context[triple[inner]], suffix[triple[inner]] = pair[inner - 1], pair[inner]
    p1 = (one + 1) / (n + v + 1)
    p2 = (two + mu[0] * p1[b2]) / (seen_before[a2] + mu[0])
    p3 = (three + mu[1] * p2[suffix]) / (two[context] + mu[1])

    known = np.flatnonzero(two)
    known = known[np.lexsort((b2[known], a2[known]))]
    node = np.full(len(two), -1, dtype=np.int64)
    node[known] = np.arange(len(known))
    first_child = np.searchsorted(a2[known], np.arange(start + 2))
    # A digest shared by two n-grams may leave a triple without its pairs; it then counts as unseen.
    fits = b2[context] == a2[suffix]
    triples = np.flatnonzero((three > 0) & fits & (node[context] >= 0) & (node[suffix] >= 0))
    parent, place = node[context[triples]], node[suffix[triples]] - first_child[b2[context[triples]]]
    order = np.lexsort((place, parent))
    parts = [
        *encode_level(a2[known], b2[known], start + 1), *encode_level(parent[order], place[order], len(known)),
        _coded(p1).tobytes(), _coded(mu[0] / (seen_before + mu[0])).tobytes(),
        _coded(p2[known]).tobytes(), _coded(mu[1] / (two[known] + mu[1])).tobytes(), _coded(p3[triples[order]]).tobytes(),
    ]
    with tempfile.TemporaryFile() as file:
        at = []
        for part in parts:
            file.write(bytes(-file.tell() % 8))
            at.append((file.tell(), len(part)))
            file.write(part)
        file.flush()
        stored = np.memmap(file, dtype=np.uint8, mode="r")
        levels = [stored[i : i + size] for i, size in at]
        pairs, triples = Level(*levels[:2]), Level(*levels[2:4])
        q1, back1, q2, back2, q3 = (x.view(np.uint16) for x in levels[4:])
        # Look up each distinct pair, then each distinct triple, by its words.
        found = pairs.find(a2, b2)
        cost2 = np.where(found >= 0, q2[found] if len(q2) else 0, back1[a2].astype(np.int64) + q1[b2])
        own, after = found[context], found[suffix]
        cost3 = cost2[suffix].astype(np.int64)
        likely = np.flatnonzero(own >= 0)
        if len(likely):
            cost3[likely] += back2[own[likely]]
            likely = likely[(after[likely] >= 0) & fits[likely]]
            hit = triples.find(own[likely], after[likely] - pairs.pointers[b2[context[likely]]])
            cost3[likely[hit >= 0]] = q3[hit[hit >= 0]]
    cost = cost2[pair].astype(np.int64)
    cost[inner] = cost3[triple[inner]]
    return cost / -_STEPS


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``score`` is the log10 probability of the whole text under the trigram model
    of the rows for which ``learn`` is true (null: false), ``base_score`` that under their single words with
    one added to each count. A text's tokens are its words, A-Z as a-z, and an end; ``n_known`` of
    them occur in the ``train_tokens`` learned from. Null and blank texts have only the end. Repeated rows
    count, and are scored, as often as they stand there. Without rows to learn from, every token is unknown.
    """
    kind = docs.schema[key].dataType.simpleString()
    given = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).cast("long").alias("train"))
    blocks = stored(_blocks(given, kind))
    total = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    groups_log = max(0, (3 * total // GROUP_NGRAMS).bit_length())
    # Digests are long enough that one n-gram in 60,000 may meet another's, at any size of the corpus.
    bits = min(64, max(32, total.bit_length() + 17))
    answers = stored(_questions(blocks, groups_log, bits).groupBy("group").applyInArrow(
        _answer, "group long, block string, c1 binary, c2 binary, c3 binary, spread array<array<array<long>>>"))
    cells = [F.sum(F.col("spread")[k][i][j]).alias(f"s{k}_{i}_{j}") for k in range(3) for i in range(2) for j in range(64)]
    spread = np.array([x or 0 for x in answers.filter("spread is not null").agg(*cells).first()], dtype=np.float64).reshape(3, 2, 64)
    n, v = int(spread[0, 1].sum()), int(spread[0, 0].sum())
    mu = tuple(_weight(spread[k], spread[k + 1, 1, 1], spread[k + 1, 1].sum()) for k in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("sizes", "words", "tokens", "answers")}
                text = _Text(row["sizes"], row["words"], row["tokens"], bits)
                replies = sorted(row["answers"], key=lambda x: x["group"])
                counts = [np.concatenate([unpack(x[c]) for x in replies]).astype(np.int64) for c in ("c1", "c2", "c3")]
                own = counts[0][text.tokens]
                base = np.log10((own + 1) / (n + v + 1))
                score = _log_probabilities(text, counts, n, v, n_texts, mu)
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[i].values, pa.array(text.sizes), pa.array(np.add.reduceat((own > 0).astype(np.int64), text.first)),
                    pa.array(np.full(len(text.sizes), n)), pa.array(np.add.reduceat(base, text.first)), pa.array(np.add.reduceat(score, text.first)),
                ], names)

    n_texts = given.agg(F.sum("train")).first()[0] or 0
    names = [key, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    replies = answers.groupBy(F.col("block").alias("asked")).agg(F.collect_list(F.struct("group", "c1", "c2", "c3")).alias("answers"))
    return blocks.join(replies, F.col("block") == F.col("asked")).select("ids", "sizes", "words", "tokens", "answers").mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
