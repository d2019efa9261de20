"""Byte-pair encoding and decoding with a segment tree over merge ranks.

A piece of text starts as single-byte tokens. The leaves of a segment tree hold
the merge rank of each adjacent pair, and every inner node the smaller of its
children, so the root names the leftmost pair of lowest rank. Merging it
changes two leaves beside it and removes one; each change climbs the tree once.
A piece of n bytes therefore takes O(n log n) steps, also where a text is one
unbroken run of a million letters. The trees of many short pieces lie side by side
in one array and take their steps together.

The tokenizer file is read once by each Python worker; its path must be
readable there.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text before merging.
_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Encoded pieces a worker remembers.
_REMEMBERED = 150_000
# Pieces of up to 2 ** _LONGEST bytes are encoded together.
_LONGEST = 6
# Letters after which a group of texts is encoded.
_GROUP_LETTERS = 1_000_000
_NONE = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file, as letter -> byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Tokenizer(dict):
    """A byte-level BPE vocabulary; as a mapping it holds the packed 32-bit ids of pieces met before."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = [b""] * (1 + max(chain(vocab.values(), self.special.values())))
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.single = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        order = sorted((a << 32 | b, rank, i) for (a, b), (rank, i) in self.merges.items())
        self._pairs = np.array([-1] + [o[0] for o in order])
        self._ranks = np.array([_NONE] + [o[1] for o in order])
        self._merged = np.zeros(len(order), dtype=np.int64)
        for _, rank, i in order:
            self._merged[rank] = i
        self.pieces = regex.compile(_SPLIT).findall
        marks = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.parts = regex.compile(f"({marks})").split if marks else lambda text: [text]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that are not held yet."""
        if len(self) > _REMEMBERED:
            self.clear()
        rows: dict[int, list[tuple[str, bytes]]] = {}
        for piece in [p for p in pieces if p not in self]:
            raw = piece.encode()
            rows.setdefault(max(2, (len(raw) - 1).bit_length()), []).append((piece, raw))
        for depth, group in rows.items():
            if depth > _LONGEST or len(group) < 16:
                for piece, raw in group:
                    self[piece] = array("i", self.merge([self.single[b] for b in raw])).tobytes()
                continue
            ids = self.merge_together([raw for _, raw in group], 1 << depth)
            kept = ids >= 0
            packed, at = ids[kept].astype(np.int32).tobytes(), 0
            for (piece, _), n in zip(group, (4 * kept.sum(axis=1)).tolist()):
                self[piece] = packed[at : at + n]
                at += n

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Leaf values of pairs: rank * width + place, or ``_NONE``; negative ids make no pair."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair, side="right") - 1
        known = (self._pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self._ranks[at] * width + place, _NONE)

    def merge_together(self, pieces: list[bytes], width: int) -> np.ndarray:
        """:meth:`merge` for many pieces of at most ``width`` bytes, one row each; -1 fills the gaps."""
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(n, width)
        size = np.array([len(p) for p in pieces])
        # Column `width` stands for what lies before and after a piece.
        ids = np.full((n, width + 1), -1)
        ids[:, :width] = np.where(np.arange(width) < size[:, None], np.array(self.single)[raw], -1)
        place = np.arange(width)
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:] = self._rank(ids[:, :-1], ids[:, 1:], place, width)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        after = np.tile(np.append(place + 1, width), (n, 1))
        before = np.tile(np.append(np.append(width, place[:-1]), width), (n, 1))
        flat_ids, flat_tree, flat_after, flat_before = ids.ravel(), tree.ravel(), after.ravel(), before.ravel()
        rows = np.arange(n)
        while True:
            root = flat_tree[rows * (2 * width) + 1]
            open_ = root < _NONE
            rows, root = rows[open_], root[open_]
            if not len(rows):
                return ids[:, :width]
            row, leaf = rows * (width + 1), rows * (2 * width)
            at = root % width
            gone, last = flat_after[row + at], flat_before[row + at]
            token = self._merged[root // width]
            follow = flat_after[row + gone]
            flat_ids[row + at], flat_ids[row + gone] = token, -1
            flat_after[row + at] = follow
            flat_before[row + follow] = at
            changed = (
                (gone, np.full(len(rows), _NONE)),
                (at, self._rank(token, flat_ids[row + follow], at, width)),
                (np.where(last < width, last, at), None),
            )
            for node, value in changed:
                if value is None:
                    value = np.where(last < width, self._rank(flat_ids[row + last], token, last, width), changed[1][1])
                node = node + width
                flat_tree[leaf + node] = value
                while node[0] > 1:
                    value = np.minimum(value, flat_tree[leaf + (node ^ 1)])
                    node = node >> 1
                    flat_tree[leaf + node] = value

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the leftmost pair of lowest rank until no pair can be merged."""
        n = len(ids)
        merges, width = self.merges, 1 << max(0, n - 2).bit_length()
        # A leaf is rank * n + place, so that the smallest is also the leftmost of its rank.
        tree = [_NONE] * (2 * width)
        for i in range(n - 1):
            if pair := merges.get((ids[i], ids[i + 1])):
                tree[width + i] = pair[0] * n + i
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while n > 1 and tree[1] != _NONE:
            at = tree[1] % n
            gone, last = after[at], before[at]
            token = ids[at] = merges[ids[at], ids[gone]][1]
            ids[gone] = -1
            follow = after[at] = after[gone]
            changed = [(gone, _NONE), (at, _NONE)] if gone < n - 1 else [(at, _NONE)]
            if follow < n:
                before[follow] = at
                if pair := merges.get((token, ids[follow])):
                    changed[-1] = (at, pair[0] * n + at)
            if last >= 0:
                pair = merges.get((ids[last], token))
                changed.append((last, pair[0] * n + last if pair else _NONE))
            for place, value in changed:
                node = width + place
                if tree[node] == value:
                    continue
                tree[node] = value
                while node > 1:
                    beside = tree[node ^ 1]
                    if beside < value:
                        value = beside
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text; strings of special tokens become those tokens."""
        split = [[part if part in self.special else self.pieces(part) for part in self.parts(t)] for t in texts]
        self.learn({p for parts in split for part in parts if not isinstance(part, str) for p in part})
        return [
            b"".join(
                array("i", [self.special[part]]).tobytes() if isinstance(part, str) else b"".join(map(self.__getitem__, part))
                for part in parts)
            for parts in split
        ]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(text: Column, path: str) -> Column:
    """The text's token ids as an array of ints; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(path)
        for texts in batches:
            packed: list[bytes] = []
            group, letters = [], 0
            for t in texts:
                group.append(t.as_py() or "")
                letters += len(group[-1])
                if letters > _GROUP_LETTERS:
                    packed += tokenizer.encode(group)
                    group, letters = [], 0
            packed += tokenizer.encode(group)
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
        tokenizer.clear()  # workers live on after their task

    return run(text)


def decode(ids: Column, path: str) -> Column:
    """The text that an array of token ids stands for; null for a null array."""

    @F.arrow_udf("string")
    def run(arrays: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(path)
        return pa.array([None if a is None else tokenizer.decode(a) for a in _lists(arrays)], pa.string())

    return run(ids)


def _lists(arrays: pa.Array) -> Iterator[list[int] | None]:
    for a in arrays:
        yield a.as_py() if not a.is_valid else a.values.to_numpy(zero_copy_only=False).tolist()


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``ids`` and ``n_tokens``; columns of those names are replaced."""
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "n_tokens")])
    return kept.withColumn("ids", encode(F.col(text), path)).withColumn("n_tokens", F.size("ids").cast("long"))
