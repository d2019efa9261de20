"""Runs inside texts, shared beginnings of conversations, and text likelihood, against plain versions of each."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefold.llm import eliasfano, ngrams, periods, prefixes
from storefold.llm.text import WORD


def runs_one_by_one(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_those_found_one_by_one():
    rng = random.Random(5)
    for _ in range(120):
        texts = []
        for _ in range(rng.randint(1, 4)):
            kinds, n = rng.choice([1, 2, 3, 40]), rng.randint(0, 160)
            text = [rng.randrange(kinds) for _ in range(n)]
            for _ in range(rng.randint(0, 3)):
                if n > 3:
                    a, end = rng.randrange(n), rng.randint(0, n)
                    p = 1 + rng.randrange(max(1, (n - a) // 3))
                    for i in range(a, end):
                        text[i] = text[a + (i - a) % p]
            texts.append(text)
        found = periods.find_runs([np.array(t, dtype=np.uint64) for t in texts])
        for i, text in enumerate(texts):
            own = found[found["text"] == i][["start", "length", "period"]].to_numpy().tolist()
            assert sorted(map(tuple, own)) == runs_one_by_one(text)


def test_text_that_begins_as_another_ends_has_no_runs():
    for n in (74, 200, 390):
        for shared in range(10, n // 3):
            text = np.arange(n, dtype=np.uint64)
            other = np.concatenate((text[-shared:], n + np.arange(n - shared, dtype=np.uint64)))
            assert periods.find_runs([text, other]).empty


def test_repeats_of_odd_texts(spark):
    loop = " ".join(["so", "it", "goes"] * 10)
    rows = [(1, f"first {loop} last", "x"), (2, None, "x"), (3, "", "x"), (4, " \n\t ", "x"), (5, "one", "x"), (5, "one", "x"),
            (6, "So it goes " * 8, "x"), (7, "é " * 30_000, "x"), (8, " ".join(map(str, range(200_000))), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periods.find_repeats(docs).withColumn("best", periods.strongest(F.col("runs")))
    got = defaultdict(list)
    for r in found.collect():
        got[r.doc_id].append(([tuple(x) for x in r.runs], r.collapsed, r.best and tuple(r.best)))
    assert got[1] == [([(1, 30, 3)], "first so it goes last", (1, 30, 3))]
    assert got[2] == got[3] == got[4] == [([], "", None)]
    assert got[5] == [([], "one", None)] * 2
    assert got[6] == [([(0, 24, 3)], "So it goes", (0, 24, 3))]
    assert got[7] == [([(0, 30_000, 1)], "é", (0, 30_000, 1))]
    assert got[8][0][0] == [] and len(got[8][0][1]) == len(rows[-1][1])
    assert periods.find_repeats(docs.limit(0)).count() == 0


def test_strongest_run_is_compared_exactly(spark):
    runs = [[(0, 30, 10), (50, 24, 8), (90, 90, 30)], [(0, 31, 10), (40, 28, 9)], []]
    df = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start:long,length:long,period:long>>")
    assert [r.b and tuple(r.b) for r in df.select(periods.strongest(F.col("runs")).alias("b")).collect()] == [(0, 30, 10), (40, 28, 9), None]


def tree_one_by_one(turns: list[tuple], further=()) -> list[tuple]:
    convs = defaultdict(list, {c: [] for c in further})
    for c, n, role, text in turns:
        if c is not None:
            convs[c].append((n is not None, n or 0, role or "", text or ""))
    said = {c: [x[2:] for x in sorted(v)] for c, v in convs.items()}
    members, below = defaultdict(list), defaultdict(list)
    for c, v in said.items():
        for d in range(len(v) + 1):
            members[tuple(v[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[x] for x in below[node])
        ends = sorted(c for c in members[node] if len(said[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                    leaves[node], saved[node], ends))
    return sorted(out, key=str)


def tree_found(turns, further=None, band=3) -> list[tuple]:
    tree, ends = prefixes.prefix_tree(turns, further, band=band)
    listed = ends.groupBy("node").agg(F.sort_array(F.collect_list("conv_id")).alias("ends"))
    rows = tree.join(listed, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends", F.array()).alias("ends"))
    return sorted((tuple(r) for r in rows.collect()), key=str)


CONVERSATION = "conv_id long, turn int, role string, text string"


@pytest.mark.parametrize("seed", [1, 2])
def test_prefix_tree_equals_one_built_step_by_step(spark, seed):
    # Made-up chat turns. Conversation 100 is far deeper than a band, and others follow it for a while.
    rng = random.Random(seed)
    rows = [(100, i, "user", f"é{i}") for i in range(40)]
    rows += [(100 + c, i, "user", f"é{i}") for c in (3, 4) for i in range(rng.randint(5, 39))]
    rows += [(c, i, rng.choice(["user", "assistant"]), rng.choice("ab")) for c in range(15) for i in range(rng.randint(1, 9))]
    rng.shuffle(rows)
    assert tree_found(spark.createDataFrame(rows, CONVERSATION)) == tree_one_by_one(rows)


def test_prefix_tree_of_odd_rows(spark):
    # Made-up chat turns with nulls, repeated rows and a conversation without turns.
    rows = [(1, None, None, "a"), (1, 1, "user", None), (2, 1, "", "a"), (2, 2, "user", ""), (3, 5, "user", "x"), (3, 5, "user", "x"),
            (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, CONVERSATION)
    further = spark.createDataFrame([(9,), (1,), (None,)], "conv_id long")
    assert tree_found(turns, further) == tree_one_by_one(rows, [9])
    assert tree_found(turns.limit(0)) == []


def test_digest_of_endings_joins_ids_in_order(spark):
    from hashlib import sha256

    ends = spark.createDataFrame([((1, 2, 3), 10), ((1, 2, 3), 9), ((1, 2, 4), 5)], "node struct<at:long,x1:long,x2:long>, conv_id long")
    got = {tuple(r.node): r.digest for r in prefixes.list_digests(ends).collect()}
    assert got == {(1, 2, 3): sha256(b"9,10").hexdigest(), (1, 2, 4): sha256(b"5").hexdigest()}


def test_coded_levels_find_every_child():
    rng = np.random.default_rng(3)
    for most in (1, 7, 100_000):
        pairs = np.unique(np.stack([rng.integers(0, 50, 400), rng.integers(0, most, 400)], 1), axis=0)
        level = eliasfano.Level(*(np.frombuffer(x, dtype=np.uint8) for x in eliasfano.encode_level(pairs[:, 0], pairs[:, 1], 60)))
        assert level.find(pairs[:, 0], pairs[:, 1]).tolist() == list(range(len(pairs)))
        other = np.stack([rng.integers(0, 60, 500), rng.integers(0, most + 5, 500)], 1)
        known = {tuple(p): i for i, p in enumerate(pairs.tolist())}
        assert level.find(other[:, 0], other[:, 1]).tolist() == [known.get(tuple(p), -1) for p in other.tolist()]


def test_likelihood_equals_counts_of_whole_texts(spark, monkeypatch):
    # Small blocks and groups, so that counts come together from many of them.
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 400)
    monkeypatch.setattr(ngrams, "GROUP_NGRAMS", 200)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["a", "B", "b", "c", f"w{rng.randint(0, 30)}"]) for _ in range(rng.randint(0, 60))), i % 3 != 0)
            for i in range(80)]
    rows += [(90, None, True), (91, "", False), (92, "a\tb a", None), (92, "a\tb a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = sorted(ngrams.score_texts(docs, F.col("learn")).collect())
    texts = [(i, [*(t or "").lower().split(), "<end>"], bool(learn)) for i, t, learn in sorted(rows, key=lambda r: r[0])]
    one, two, three, starts = Counter(), Counter(), Counter(), 0
    for _, words, learn in texts:
        if learn:
            starts += 1
            chain = ["<start>", *words]
            one.update(words)
            two.update(zip(chain, chain[1:]))
            three.update(zip(chain, chain[1:], chain[2:]))
    n, v = sum(one.values()), len(one)
    p1 = {w: (one[w] + 1) / (n + v + 1) for _, words, _ in texts for w in words}

    def total(words: list[str], mu2: float, mu3: float) -> float:
        chain, out = ["<start>", *words], 0.0
        for i in range(1, len(chain)):
            a, b = chain[i - 1 : i + 1]
            p = (two[a, b] + mu2 * p1[b]) / ((one[a] if i > 1 else starts) + mu2)
            if i > 1:
                p = (three[chain[i - 2], a, b] + mu3 * p) / (two[chain[i - 2], a] + mu3)
            out += math.log10(p)
        return out

    def spread(counts: Counter) -> np.ndarray:
        sizes = np.frexp(np.array(list(counts.values()), dtype=float))[1]
        return np.array([np.bincount(sizes, minlength=64), np.bincount(sizes, weights=list(counts.values()), minlength=64)])

    inner = Counter({k: c for k, c in three.items()})
    weights = [ngrams._weight(spread(a), sum(c == 1 for c in b.values()), sum(b.values())) for a, b in ((one, two), (two, inner))]
    assert len(got) == len(texts)
    for row, (i, words, _) in zip(got, texts):
        assert (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) == (i, len(words), sum(one[w] > 0 for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10(p1[w]) for w in words))
        assert row.score == pytest.approx(total(words, *weights), abs=0.001 * len(words))


def test_likelihood_without_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = ngrams.score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0.0, 0.0)
    assert ngrams.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_words_are_split_at_white_space_only():
    import re

    from storefold.llm.hashing import split_words

    text = "a b  c\x0b\x1fd e\n"
    starts, ends, _ = split_words(text.encode())
    assert [text.encode()[s:e].decode() for s, e in zip(starts, ends)] == re.findall(WORD, text)


def test_blocks_of_texts_take_little_room(spark):
    rng = np.random.default_rng(14)
    # Made-up words, a few of them frequent and most of them rare.
    rows = [(i, " ".join(f"w{w}" for w in rng.zipf(1.3, 2000)), 1) for i in range(40)]
    (block,) = ngrams._blocks(spark.createDataFrame(rows, "id long, text string, train long").coalesce(1), "bigint").collect()
    words = {w for _, t, _ in rows for w in t.split()}
    plain = 8 * (len(words) + 1) + 3 * block.n_tokens
    assert block.n_tokens == 40 * 2001 and len(block.words) + len(block.tokens) < 0.8 * plain
    own, tokens = ngrams._decoded_words(block.words, block.tokens)
    assert len(own) == len(words) + 1 and (np.diff(own.astype(object)) > 0).all()
    assert len({(a, b) for a, b in zip(tokens.tolist(), [w for _, t, _ in rows for w in [*t.split(), None]])}) == len(own)
