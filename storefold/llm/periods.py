"""Stretches of a text that repeat themselves word for word.

A run is a stretch of words with period q: words q apart are equal, at least three
times over, and neither neighbour goes on with the pattern. For each period a grid
of places is laid so densely that every run covers one. From a grid place, the
words here and q further on are compared forwards and backwards as far as they
agree; the two lengths give the whole run.

How far two places agree comes from an index over a difference cover: of 13
neighbouring places only 4 are sorted, chosen so that any two places reach sorted
ones together after fewer than 13 steps. Those few words are compared one by one,
the rest is the least common prefix between the two in the sorted order, read from
a table of range minima. Only texts in which that many words agree get an index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.llm.hashing import chunks, split_words
from storefold.llm.text import fresh

MIN_WORDS, MIN_PERIODS = 24, 3
# Every difference modulo 13 is one between two members of the cover.
_COVER_PERIOD, _COVER = 13, (0, 1, 3, 9)
_CHUNK_BYTES = 1 << 20
_IN_COVER = np.isin(np.arange(_COVER_PERIOD), _COVER)
# Steps from two places, by their remainders, to the first pair of places in the cover.
_STEPS = np.array([
    [next(s for s in range(_COVER_PERIOD) if _IN_COVER[(a + s) % _COVER_PERIOD] and _IN_COVER[(b + s) % _COVER_PERIOD])
     for b in range(_COVER_PERIOD)] for a in range(_COVER_PERIOD)])


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


class CommonPrefixes:
    """How many words two suffixes of ``words`` have in common.

    ``words`` are whole numbers from 0 up; the last must occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        v, n = _COVER_PERIOD, len(words)
        self.words = np.concatenate((words + 1, np.zeros(v, dtype=np.int64)))
        self.places = np.flatnonzero(_IN_COVER[np.arange(n) % v])
        m, radix = len(self.places), int(self.words.max()) + 1
        sample = np.full(n + v, -1, dtype=np.int64)
        sample[self.places] = np.arange(m)
        # Order by the first 13 words, a few at a time, then by twice as many as before.
        rank, t = self.words[self.places], 1
        while t < v:
            top = int(rank.max()) + 1
            while t < v and top * radix < 1 << 62:
                rank, top, t = rank * radix + self.words[self.places + t], top * radix, t + 1
            rank = _ranks(rank)
        levels, step = [rank], v
        while int(rank.max(initial=0)) < m - 1:
            beyond = self.places + step
            later = np.where(beyond < n, rank[sample[np.minimum(beyond, n - 1)]] + 1, 0)
            rank, step = _ranks(rank * (m + 1) + later), step * 2
            levels.append(rank)
        self.rank, self.sample = rank, sample
        order = np.empty(m, dtype=np.int64)
        order[rank] = np.arange(m)
        a, b = self.places[order[:-1]].copy(), self.places[order[1:]].copy()
        common = np.zeros(len(a), dtype=np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < n)
            x, y = levels[k][sample[a[inside]]], levels[k][sample[b[inside]]]
            equal = inside[x == y]
            for part in (a, b, common):
                part[equal] += v << k
        common += agreeing(self.words, a, b, np.full(len(a), v))
        self.minima = [common]
        while 2 << (len(self.minima) - 1) <= len(common):
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each place ``a`` and its other place ``b`` on."""
        steps = _STEPS[a % _COVER_PERIOD, b % _COVER_PERIOD]
        common = agreeing(self.words, a, b, steps)
        on = np.flatnonzero(common == steps)
        x, y = self.rank[self.sample[a[on] + steps[on]]], self.rank[self.sample[b[on] + steps[on]]]
        lo, hi = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((hi - lo).astype(np.float64))[1] - 1
        for k in np.unique(level):
            own = level == k
            table = self.minima[k]
            common[on[own]] += np.minimum(table[lo[own]], table[hi[own] - (1 << k)])
        return common


def agreeing(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Equal words from places ``a`` and ``b`` on, counted one by one up to ``most``."""
    common, on = np.zeros(len(a), dtype=np.int64), np.flatnonzero(most > 0)
    while len(on):
        on = on[words[a[on] + common[on]] == words[b[on] + common[on]]]
        common[on] += 1
        on = on[common[on] < most[on]]
    return common


def find_runs(texts: list[np.ndarray]) -> pd.DataFrame:
    """``(text, start, length, period)`` of every run in texts given as arrays of word hashes."""
    order = sorted((i for i, t in enumerate(texts) if len(t) >= MIN_WORDS), key=lambda i: -len(texts[i]))
    none = pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("text", "start", "length", "period")})
    if not order:
        return none
    sizes = np.array([len(texts[i]) for i in order])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    ids = _ranks(np.concatenate([texts[i] for i in order]))
    # A word of its own ends every text, so that nothing agrees across texts.
    words = np.zeros(begins[-1], dtype=np.int64)
    ends = begins[1:] - 1
    is_end = np.zeros(len(words), dtype=bool)
    is_end[ends] = True
    words[~is_end], words[ends] = ids, int(ids.max()) + 1 + np.arange(len(ends))
    places, periods = [], []
    for q in range(1, int(sizes[0]) // MIN_PERIODS + 1):
        least = max(MIN_WORDS, MIN_PERIODS * q)
        stop = begins[np.searchsorted(-sizes, -least, side="right")] - q
        step = least - q
        hits = np.flatnonzero(words[:stop:step] == words[q : stop + q : step])
        if len(hits):
            places.append(hits * step)
            periods.append(np.full(len(hits), q))
    if not places:
        return none
    at, q = np.concatenate(places), np.concatenate(periods)
    own = np.searchsorted(begins, at, side="right") - 1
    # The word a period further on may lie in the next text.
    inside = at + q < ends[own]
    at, q, own = at[inside], q[inside], own[inside]
    # A run agrees over 16 words or more around its grid place, so over 8 on one side.
    near = np.full(len(at), 8)
    back = words[::-1]
    last = len(words) - 1
    room = np.minimum(near, at - begins[own])
    long = (agreeing(words, at, at + q, near) == near) | (agreeing(back, last - at + 1, last - at - q + 1, room) == near)
    at, q, own = at[long], q[long], own[long]
    if not len(at):
        return none
    # Only the texts concerned are indexed.
    used = np.unique(own)
    kept = np.concatenate([np.arange(begins[i], begins[i + 1]) for i in used])
    shift = np.zeros(len(sizes), dtype=np.int64)
    shift[used] = begins[used] - np.concatenate(([0], np.cumsum(sizes[used] + 1)))[:-1]
    words, at, begin = _ranks(words[kept]), at - shift[own], begins[own] - shift[own]
    after = CommonPrefixes(words)(at, at + q)
    # Backwards, the word before the first text ends the comparison.
    turned = np.concatenate((words[::-1], [words.max() + 1]))
    last = len(words) - 1
    before = CommonPrefixes(turned)(last - at - q + 1, last - at + 1)
    found = pd.DataFrame({"text": np.array(order)[own], "start": at - before - begin, "length": before + after + q, "period": q})
    found = found[found["length"] >= np.maximum(MIN_WORDS, MIN_PERIODS * found["period"])]
    # A stretch found with several periods has the smallest.
    return found.sort_values(["text", "start", "length", "period"]).drop_duplicates(["text", "start", "length"]).sort_values(
        ["text", "start", "period"])


def _collapsed(text: bytes, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> str:
    """The words of ``text``, one blank between them, each run cut to its first period."""
    edge = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    keep = np.flatnonzero(np.cumsum(edge)[:-1] == 0)
    return b" ".join([text[s:e] for s, e in zip(starts[keep].tolist(), ends[keep].tolist())]).decode()


def repeats(text: Column) -> Column:
    """``{runs: [{start, length, period}], collapsed}`` of a text.

    Words are what stands between white space and are numbered from 0. ``runs``
    holds every run of at least 24 words and three periods by start, then period;
    ``collapsed`` the words without what repeats the first period of a run, one
    blank apart. Null and blank texts have no runs and collapse to the empty text.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def of(given: pd.Series) -> pd.DataFrame:
        texts = [(t or "").encode() for t in given]
        runs, collapsed = [], []
        for lo, hi in chunks([len(t) + 1 for t in texts], _CHUNK_BYTES):
            split = [split_words(t, fold=False) for t in texts[lo:hi]] if hi - lo == 1 else _split_all(texts[lo:hi])
            found = find_runs([s[2] for s in split])
            by_text = {i: f[["start", "length", "period"]].to_numpy() for i, f in found.groupby("text")}
            for i, (starts, ends, _) in enumerate(split):
                own = by_text.get(i, np.zeros((0, 3), dtype=np.int64))
                runs.append([{"start": s, "length": n, "period": q} for s, n, q in own.tolist()])
                collapsed.append(_collapsed(texts[lo + i], starts, ends, own))
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    # Spark would else copy the call into the expressions that use its result, and run it for each.
    return of.asNondeterministic()(text)


def _split_all(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of several texts, found in one go."""
    starts, ends, words = split_words(b"\n".join(texts), fold=False)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    cuts = np.searchsorted(starts, begins)
    return [(starts[a:b] - s, ends[a:b] - s, words[a:b]) for a, b, s in zip(cuts, cuts[1:], begins)]


def find_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed`` of :func:`repeats`, in place of any it has."""
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    (own,) = fresh(docs.columns, "_repeats")
    found = docs.withColumn(own, repeats(F.col(text)))
    return found.select(*kept, F.col(own)["runs"].alias("runs"), F.col(own)["collapsed"].alias("collapsed"))


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first, then the shorter period, among equals. Null without runs."""

    def better(best: Column, r: Column) -> Column:
        mine, held = r["length"] * best["period"], best["length"] * r["period"]
        return F.when(best.isNull() | (mine > held), r).otherwise(best)  # runs come in order, so equals keep the earlier one

    kind = "struct<start:long,length:long,period:long>"
    return F.aggregate(runs, F.lit(None).cast(kind), better)
