"""Toxic documents by a learned lexicon, misspellings included, read in context.

The lexicon is learned from labelled documents: words, and word beginnings,
that mark toxic documents and hardly occur in clean ones. It is stored as a
trie. A Levenshtein automaton of distance one is run along the trie, so one walk
over a word's letters finds every entry that the word spells or misspells. The
states met on the way are remembered, which makes later words a chain of table
look-ups.

A hit alone does not make abuse: reports quote it. Each hit is therefore weighed
by its surroundings. Inside quotation marks or next to a word of reporting it
counts for less; other hits within a window of words add up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.session import checkpoint_dir

# Labelled documents the lexicon is learned from at most, the first in hash order.
MAX_LABELLED = 20_000
# Share of clean documents that may seem to misspell an entry.
_MAX_LOOKALIKES = 0.0005
_STEMS = (4, 5, 6)
_MIN_DOCUMENTS = 3
# How many times likelier an entry must be in toxic than in clean documents.
_MIN_LIFT = 20.0
_MAX_ENTRIES = 5_000
# An entry this common among toxic documents is kept whatever else they hold.
_COMMON_DOCUMENTS, _COMMON_SHARE = 8, 0.05
# Words a worker remembers as harmless.
_REMEMBERED = 150_000
WINDOW = 12
QUOTED, MISSPELLED = 0.25, 0.6
THRESHOLD = 0.3

_TOKEN = re.compile(r"\w+|[\"“”„«»]|(?<!\w)['‘]|['’](?!\w)")
_OPENERS, _CLOSERS = set("“„«‘"), set("”»’")
# Words of reporting in English, German, French and Spanish.
_REPORTING = {
    "said", "says", "called", "calls", "wrote", "quote", "quoted", "word", "term", "slur", "insult",
    "sagte", "nannte", "schrieb", "zitat", "wort", "dit", "appelé", "écrit", "mot", "terme",
    "dijo", "llamó", "escribió", "palabra", "término",
}


@dataclass(frozen=True)
class Entry:
    """A lexicon entry: ``stem`` fits every word that begins with it; ``weight`` is the log of its lift.

    ``fuzzy`` entries may be misspelled by one letter, stems before their last letter.
    """

    term: str
    stem: bool
    weight: float
    fuzzy: bool


class LexiconAutomaton:
    """All entries at Levenshtein distance 0 or 1 from a word, in one walk over its letters."""

    def __init__(self, entries: list[Entry]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[Entry | None] = [None]
        self._reach = [False]
        for e in entries:
            path = [0]
            for c in e.term:
                node = self._next[path[-1]].get(c)
                if node is None:
                    node = self._next[path[-1]][c] = len(self._next)
                    self._next.append({})
                    self._ends.append(None)
                    self._reach.append(False)
                path.append(node)
            held = self._ends[path[-1]]
            if held is None or e.weight > held.weight:
                self._ends[path[-1]] = e
            if e.fuzzy:
                for node in path:
                    self._reach[node] = True
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._scores: list[float] = []
        self._start = self._state({(0, 0)}, 0.0)

    def _state(self, positions: set[tuple[int, int]], stem: float) -> int:
        """The number of a set of (node, edits) positions; ``stem`` is the best stem passed so far."""
        grown = set(positions)
        for node, edits in positions:
            if edits == 0 and self._reach[node]:  # a letter of the entry is missing in the word
                grown |= {(child, 1) for child in self._next[node].values() if self._reach[child]}
            end = self._ends[node]
            if end is not None and end.stem and edits == 0:
                stem = max(stem, end.weight)
        key = frozenset(grown | {(-1, stem)})
        found = self._states.get(key)
        if found is None:
            found = self._states[key] = len(self._sets)
            self._sets.append(frozenset(grown))
            self._moves.append({})
            best = stem
            for node, edits in grown:
                end = self._ends[node]
                if end is not None and (edits == 0 or (end.fuzzy and not end.stem)):
                    best = max(best, end.weight * (MISSPELLED if edits else 1.0))
            self._scores.append(best)
            self._stem = getattr(self, "_stem", [])
            self._stem.append(stem)
        return found

    def _move(self, state: int, letter: str) -> int:
        after, stem = set(), self._stem[state]
        for node, edits in self._sets[state]:
            child = self._next[node].get(letter)
            if child is not None and (edits == 0 or self._reach[child]):
                after.add((child, edits))
                end = self._ends[child]
                if edits and end is not None and end.stem and end.fuzzy:
                    stem = max(stem, end.weight * MISSPELLED)
            if edits == 0 and self._reach[node]:
                after.add((node, 1))  # an extra letter
                after |= {(c, 1) for c in self._next[node].values() if self._reach[c]}  # another letter
        target = self._state(after, stem) if after or stem else -1
        self._moves[state][letter] = target
        return target

    def weight(self, word: str) -> float:
        """Weight of the best entry that the word spells, misspells by one letter or begins with, misspelled or not; else 0."""
        state, moves = self._start, self._moves
        for letter in word:
            target = moves[state].get(letter)
            if target is None:
                target = self._move(state, letter)
            if target < 0:
                return 0.0
            state = target
        return self._scores[state]


def abuse(text: str, lexicon: LexiconAutomaton, harmless: set[str]) -> float:
    """The strongest window of the text: weights of its hits, less for quoted ones.

    ``harmless`` remembers between calls what holds no hit.
    """
    text = text.lower()
    hits = False
    for chunk in set(text.split()) - harmless:
        if any(map(lexicon.weight, re.findall(r"\w+", chunk))):
            hits = True
        else:
            if len(harmless) >= _REMEMBERED:
                harmless.clear()
            harmless.add(chunk)
    if not hits:
        return 0.0
    best, at, quoted, reported, window = 0.0, 0, False, -WINDOW, []
    for token in _TOKEN.findall(text):
        if len(token) == 1 and not token.isalnum() and token != "_":
            quoted = token in _OPENERS or (token not in _CLOSERS and not quoted)
            continue
        at += 1
        if token in _REPORTING:
            reported = at
        if weight := lexicon.weight(token):
            weight *= QUOTED if quoted or at - reported <= 3 else 1.0
            window = [(i, w) for i, w in window if at - i < WINDOW] + [(at, weight)]
            best = max(best, sum(w for _, w in window))
    return best


def _features(text: str) -> set[str]:
    """The text's words of four letters or more, and their beginnings marked with a star."""
    found = set(re.findall(r"\w{4,}", text.lower()))
    return found | {w[:n] + "*" for w in found for n in _STEMS if len(w) >= n}


def _most_telling(counts: dict[str, int]) -> list[str]:
    """Of entries that contain each other, the longest that loses no documents to speak of."""
    extended: dict[str, int] = {}
    for term, n in counts.items():
        word = term.rstrip("*")
        for size in _STEMS:
            stem = word[:size] + "*"
            if len(word) >= size and stem != term:
                extended[stem] = max(extended.get(stem, 0), n)
    chosen: list[str] = []
    for term in sorted(counts, key=lambda t: (len(t.rstrip("*")), t)):
        word = term.rstrip("*")
        if extended.get(term, 0) < 0.9 * counts[term] and not any(word[:n] + "*" in chosen for n in _STEMS):
            chosen.append(term)
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  max_labelled: int = MAX_LABELLED) -> list[Entry]:
    """Entries that mark toxic documents; ``labels`` has the documents' key and ``toxic``, 0 or 1.

    Learns from about ``max_labelled`` labelled rows at most, chosen by a hash
    of the key. An entry is kept when a good share of toxic documents has it, or
    when it explains toxic documents that no commoner entry does. Other label
    values and null keys or texts are left out. Without toxic or without clean
    documents the lexicon is empty.
    """
    checkpoint_dir(docs.sparkSession)
    labels = labels.filter(f"`{key}` is not null and toxic in (0, 1)").select(
        F.col(key).alias("k"), F.col("toxic").cast("int").alias("toxic")).distinct()
    share = int(1_000_000 * min(1.0, max_labelled / max(1, labels.count())))
    sample = labels.filter(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < share)
    total = dict(sample.groupBy("toxic").count().collect())
    if not total.get(0) or not total.get(1):
        return []
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(
        F.broadcast(sample), "k").checkpoint()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = {0: Counter(), 1: Counter()}
            for body, label in zip(frame["text"], frame["toxic"]):
                seen[label].update(_features(body or ""))
            yield pd.DataFrame({"term": [*seen[0], *seen[1]],
                                "clean": [*seen[0].values(), *([0] * len(seen[1]))],
                                "toxic": [*([0] * len(seen[0])), *seen[1].values()]})

    counts = rows.select("text", "toxic").mapInPandas(count, "term string, clean long, toxic long")
    strong = {
        r.term: r for r in counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") >= _MIN_DOCUMENTS) & (F.col("clean") * 20 <= F.col("toxic")))
        .withColumn("lift", F.col("toxic") / total[1] / ((F.col("clean") + 0.5) / total[0]))
        .filter(F.col("lift") >= _MIN_LIFT).orderBy(F.desc("toxic"), "term").limit(_MAX_ENTRIES).collect()
    }
    common = max(_COMMON_DOCUMENTS, _COMMON_SHARE * total[1])
    chosen = {t for t, r in strong.items() if r.toxic >= common}
    candidates = set(strong)

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"terms": [sorted(candidates & _features(body or "")) for body in frame["text"]]})

    open_docs = [set(r.terms) for r in rows.filter("toxic = 1").select("text").mapInPandas(
        mark, "terms array<string>").collect()]
    while open_docs := [d for d in open_docs if not d & chosen]:
        gains = Counter(t for d in open_docs for t in d)
        if not gains:
            break
        term, gain = min(gains.items(), key=lambda g: (-g[1], -strong[g[0]].lift, g[0]))
        if gain < max(_MIN_DOCUMENTS, 0.01 * total[1]):
            break
        chosen.add(term)
    telling = _most_telling({t: strong[t].toxic for t in chosen})
    entries = [Entry(t.rstrip("*"), t.endswith("*"), math.log(strong[t].lift), True) for t in telling]
    # The words seen with a stem are entries too, so that a slip at the stem's end or behind it is found.
    stems = {e.term: e.weight for e in entries if e.stem}
    entries += [
        Entry(t, False, max(held), True) for t in sorted(strong) if not t.endswith("*")
        and (held := [stems[t[:n]] for n in _STEMS if t[:n] in stems and len(t) > n])
    ]
    return _without_lookalikes(rows.filter("toxic = 0").select("text"), entries, _MAX_LOOKALIKES * total[0])


def _without_lookalikes(clean: DataFrame, entries: list[Entry], most: float) -> list[Entry]:
    """Entries that more than ``most`` clean documents seem to misspell must be spelled exactly from now on."""

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton([e for e in entries if e.fuzzy])
        for frame in frames:
            words = Counter(w for body in frame["text"] for w in set(re.findall(r"\w+", (body or "").lower())))
            yield pd.DataFrame([(w, n) for w, n in words.items() if automaton.weight(w)], columns=["word", "n"])

    found = clean.mapInPandas(near, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    kept = []
    for e in entries:
        own = LexiconAutomaton([e])
        alike = sum(r.n for r in found if e.fuzzy and not (r.word.startswith(e.term) if e.stem else r.word == e.term)
                    and own.weight(r.word))
        kept.append(replace(e, fuzzy=e.fuzzy and alike <= most))
    return kept


def score_documents(docs: DataFrame, lexicon: list[Entry], text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``toxicity`` from 0 to 1; null, empty and hitless texts get 0.

    One unquoted entry of ordinary weight passes ``THRESHOLD``; a single quoted
    one does not. A column of that name is replaced.
    """
    scale = min((e.weight for e in lexicon), default=1.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, harmless = LexiconAutomaton(lexicon), set()
        for texts in batches:
            yield pd.Series([1 - math.exp(-abuse(t, automaton, harmless) / scale) if t else 0.0 for t in texts],
                            dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text)))
