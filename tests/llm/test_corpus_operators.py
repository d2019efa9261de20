"""Corpus operators against brute force, exact round trips and made-up rows with odd values."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefold.llm import bpe, dialogues, mixing, quality, simhash, templates, topk, toxicity, urls
from storefold.llm.text import n_words

# All texts, chats and pages in this module are made up for the tests.
RULES = [("org/", "allow"), ("a.org/es/", "block"), ("a.org/e", "allow"), ("com/x", "block")]


def texts(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def longest_rule(host, path):
    fits = [
        (len(r), r, v) for r, v in RULES
        for h, p in [(r.partition("/")[0], "/" + r.partition("/")[2])]
        if (host == h or host.endswith(f".{h}")) and path.startswith(p)
    ]
    return max(fits)[1:] if fits else (None, "allow")


def test_url_rules_match_brute_force(spark):
    rnd = random.Random(1)
    made = [
        f"http://{rnd.choice(['', 'www.', 'b.'])}{rnd.choice(['a.org', 'A.org', 'b.com', 'xa.org', 'org'])}"
        f"{rnd.choice(['', '/', '/es/1', '/e', '/x/y', '?q=/es/', '#x'])}" for _ in range(300)
    ]
    odd = [None, "", "no scheme", "http://", "x://y://z/", "http://a.org\n/es/"]
    pages = texts(spark, [(i, u, "kept") for i, u in enumerate(made + odd)], "id long, url string, RULE string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    rows = urls.filter_urls(pages, rules).collect()
    assert len(rows) == len(made + odd)
    for r in rows:
        assert (r.rule, r.verdict) == longest_rule(r.host, r.path), r
    assert {(r.host, r.path) for r in rows if r.url in (None, "", "no scheme")} == {("", "")}
    assert urls.filter_urls(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(made + odd)
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.filter("hash(key) % 50 = 0")
    cascade = urls.build_cascade(listed, universe)
    assert len(cascade.levels) > 1
    held = universe.filter(cascade.holds(F.col("key")))
    assert held.exceptAll(listed).count() == 0 and held.count() == listed.count()


def repeated(words):
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)})


def test_quality_measures_match_brute_force(spark):
    rnd = random.Random(2)
    made = [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(0, 60))) for _ in range(80)]
    made += ["a b\n\na b\n \na  b", "#$ x|y", "\t\x0b", "é\u00a0è x", " ".join(f"w{i}" for i in range(3000)) * 2]
    got = {r.doc_id: r for r in quality.judge_quality(texts(spark, [*enumerate(made), (999, None)])).collect()}
    for i, t in enumerate(made):
        w = t.replace("\x0b", " ").replace("\t", " ").replace("\n", " ").split(" ")
        w = [x for x in w if x]
        lines = [x for x in t.split("\n") if x.strip(" \t\x0b")]
        assert (got[i].n_words, got[i].word_chars) == (len(w), sum(map(len, w)))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].n_repeat_words == repeated(w)
        assert got[i].n_symbols == sum(c in "#*$%&|<>" for c in t)
        assert got[i].base_failed == (len(w) < 10 or 100 * repeated(w) > 20 * len(w))
    assert got[999].n_words == 0 and got[999].kept is False


def test_bad_lines_go_and_documents_losing_too_much_are_rejected(spark):
    good = "This line tells a story about a river and the people who live beside it."
    other = "Another sentence follows here and speaks of boats, bridges and long winter evenings."
    menu = "Home | News | Sport | Weather | Travel | Food | Culture | Science | Jobs | Shop"
    rows = [(1, f"{good}\n{menu}\n{other}"), (2, f"{menu}\n{good}\n{menu.lower()}\n{menu.upper()}"), (3, f"{good}\n{other}")]
    got = {r.doc_id: r for r in quality.judge_quality(texts(spark, rows)).collect()}
    assert got[1].kept and got[1].clean_text == f"{good}\n{other}"
    assert not got[2].kept and got[2].lost_words > 0
    assert got[3].kept and got[3].clean_text == rows[2][1]


def test_mix_reaches_each_target_to_the_word(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "a", "a", "a", "b", "c", None]), "w " * rnd.randrange(0, 40)) for i in range(500)]
    docs = texts(spark, rows, "doc_id long, source string, text string")
    mixed = mixing.mix(docs, n_words(F.col("text")))
    got = mixed.collect()
    assert set(got) == set(mixing.mix(docs.repartition(7), n_words(F.col("text"))).collect()) and len(got) == 500
    for s in ("a", "b", "c", None):
        own = [r for r in got if r.source == s]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert own[0].source_size == sum(r.size for r in own)
        assert all(r.taken <= 2 * r.size for r in own)
    out = mixing.repeat_taken(mixed)
    assert out.agg(F.sum(n_words(F.col("text")))).first()[0] == sum(r.taken for r in got)
    assert mixing.mix(docs.limit(0), n_words(F.col("text"))).count() == 0


def test_budget_over_the_cap_is_shared_again():
    target = mixing.share_out([100, 10, 50], [3, 1, 2], 240, 2)
    assert target == pytest.approx([132, 20, 88]) and sum(target) == pytest.approx(240)
    assert mixing.share_out([5, 0], [1, 1], 100, 2) == [10, 0]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_one_edit_and_no_more():
    terms = ["blork", "gramble", "snitwick"]
    auto = toxicity.LexiconAutomaton([toxicity.Entry(t, False, 1.0, True) for t in terms])
    rnd = random.Random(4)
    for _ in range(4000):
        w = list(rnd.choice(terms))
        for _ in range(rnd.randrange(4)):
            at = rnd.randrange(len(w) + 1)
            w[at : at + rnd.randrange(2)] = rnd.choice(["", "x", "b", "k"])
        w = "".join(w)
        assert (auto.weight(w) > 0) == (min(edits(w, t) for t in terms) <= 1), w


def test_toxicity_is_learned_and_quotation_counts_less(spark):
    rnd = random.Random(5)
    calm = [f"tree{i}" for i in range(200)]
    rows = []
    for i in range(600):
        body = [rnd.choice(calm) for _ in range(30)]
        if i % 5 == 0:
            body[rnd.randrange(30)] = rnd.choice(["blorkish", "snitwick"])
        rows.append((i, " ".join(body), int(i % 5 == 0)))
    docs = texts(spark, rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.filter("doc_id < 400").select("doc_id", "toxic"))
    assert {e.term for e in lexicon} == {"blorkish", "snitwick"}
    held = toxicity.score_documents(docs.filter("doc_id >= 400"), lexicon)
    assert held.filter((F.col("toxicity") >= toxicity.THRESHOLD) != (F.col("toxic") == 1)).count() == 0
    odd = texts(spark, [(1, "you snitwik"), (2, 'they said "snitwick" once'), (3, None), (4, "")])
    score = {r.doc_id: r.toxicity for r in toxicity.score_documents(odd, lexicon).collect()}
    assert score[1] >= toxicity.THRESHOLD > score[2] > 0 == score[3] == score[4]
    assert toxicity.learn_lexicon(docs, docs.limit(0).select("doc_id", "toxic")) == []


def test_misspelled_stems_and_short_terms_are_found(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        body = [f"tree{rnd.randrange(200)}" for _ in range(30)] + ["disguise"] * (i % 5 == 1)
        if i % 5 == 0:
            body[rnd.randrange(30)] = rnd.choice(["blorguster", "blorgusted", "blorgusting", "zcum"])
        rows.append((i, " ".join(body), int(i % 5 == 0)))
    docs = texts(spark, rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert any(e.stem for e in lexicon)
    auto = toxicity.LexiconAutomaton(lexicon)
    for word in ["blorgusting", "blorguszing", "blozgusting", "blorgustling", "blrgusts", "zcum", "zcom", "zcumm"]:
        assert auto.weight(word) > 0, word
    assert auto.weight("disguise") == auto.weight("tree7") == auto.weight("blo") == 0


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
<div class="cookie-notice">We store data</div><{tag}><h1>Head &amp; {i}</h1><p>First  <b>part</b> {i}<p>Second {i}
<script>var x = "</p>";</script><form>Mail<input></form></{tag}><aside>More</aside><section id="comments"><p>Me too {i}</p>
</section><div class="end">Same on all pages</div><footer>&copy; x</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", 'div class="story"'])
def test_page_text_is_the_article(spark, tag):
    end = tag.split()[0]
    rows = [(i, "http://h.org/1", PAGE.replace("</{tag}>", f"</{end}>").format(tag=tag, i=f"n{i}" * 9)) for i in range(12)]
    odd = [(90, None, None), (91, "x", ""), (92, "http://one.org", "<p>a<p>b &lt;c")]
    got = {r.page_id: r for r in templates.extract_main_text(
        texts(spark, rows + odd, "page_id long, url string, html string")).collect()}
    for i in range(12):
        n = f"n{i}" * 9
        assert got[i].text == f"Head & {n}\nFirst part {n}\nSecond {n}"
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (90, 91, 92)] == ["", "", "a\nb <c"]


def test_notice_on_some_pages_is_template(spark):
    notice = '<div class="x"><h4>Moving soon</h4><p>Our office closes in May.</p></div>'
    twice = "<div><h5>Note</h5><h6>All prices in euros</h6></div>" * 2
    rows = [
        (i, "http://h.org/", f"<body><h1>Site</h1><h2>Daily</h2><div><p>Story {i}</p></div>{notice if i % 5 < 3 else ''}{twice}</body>")
        for i in range(30)
    ]
    copied = "<body><h1>Site</h1><h2>Daily</h2><div><h3>Reprint</h3><p>The same story</p></div></body>"
    rows += [(i, "http://h.org/", copied) for i in range(30, 45)]
    got = {r.page_id: r.text for r in templates.extract_main_text(texts(spark, rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}" if i < 30 else "Reprint\nThe same story" for i in range(45)}


@pytest.mark.parametrize("page", [
    '<body><p>Skip</p><div class="content-sidebar-wrap"><article><p>The story</p></article><aside>More</aside></div></body>',
    '<body><form><nav>Menu</nav><div class="content-sidebar-wrap"><main><p>The story</p></main></div></form></body>',
    "<body><form><nav>Menu</nav><div><p>The story</p></div></form></body>",
    "<html><head><title>t</title><body><p>The story</p></body></html>",
    "<title>t</title><p>The story</p><div class='comments'><article>A much longer reply of a reader</article></div>",
    "<main><p>The story</p><form>Subscribe to our long, long newsletter</form></main>",
    "<p>The story</p><div class='promo'><article>Teaser</article></div>",
])
def test_wrapped_article_is_kept(page):
    assert templates.main_text(page, [], None) == "The story"


def test_simhash_groups_match_brute_force(spark):
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    made = [[rnd.choice(words) for _ in range(rnd.choice([40, 200]))] for _ in range(60)]
    for i in range(60):
        copy = list(made[i])
        copy[rnd.randrange(len(copy))] = "edit"
        made.append(copy)
    rows = [(i, " ".join(w)) for i, w in enumerate(made)] + [(500, None), (501, " \n"), (502, "a"), (503, "A"), (503, "A")]
    got = simhash.near_duplicates(texts(spark, rows)).collect()
    prints = {i: simhash.fingerprint((t or "").encode()) & (2**64 - 1) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", root[i]) for i in prints}
    kept = [r.doc_id for r in simhash.keep_first(texts(spark, rows)).collect()]
    assert sorted(kept) == sorted(set(root.values()))
    assert simhash.near_duplicates(texts(spark, [])).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(8)
    v = np.round(rng.normal(size=(500, 6)), 1)
    v[200:320] = v[7]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    rows += [(600, None), (700, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (800, [math.nan] * 6), (900, [math.inf] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows, "id long, e array<double>").select("id", topk.quantized(F.col("e")).alias("v"))
    got = topk.top_k(frame, frame.filter("id % 100 = 0"), pivots=16).collect()
    whole = np.floor(1024 * v).astype(int)
    want = []
    for q in range(0, 500, 100):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(500) if i != q)[:10]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk.top_k(frame.limit(0), frame).count() == 0


def test_bpe_equals_the_tokenizers_library_and_decodes_back(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.default_tokenizer()
    library, rnd = tokenizers.Tokenizer.from_file(path), random.Random(9)
    made = ["", " ", "it's  <|endoftext|> x\n\n", "a" * 3000, "été 北京 12³ \U0001f600", "\x1c\x85\u3000x"]
    made += ["".join(rnd.choice("ab eéß'\n1!") for _ in range(rnd.randrange(80))) for _ in range(300)]
    docs = bpe.encode_documents(texts(spark, [*enumerate(made), (999, None)]), path)
    got = {r.doc_id: r for r in docs.withColumn("back", bpe.decode(F.col("ids"), path)).collect()}
    for i, t in enumerate(made):
        assert got[i].ids == library.encode(t, add_special_tokens=False).ids, repr(t)
        assert got[i].back == t and got[i].n_tokens == len(got[i].ids)
    assert got[999].ids == [] and got[999].back == ""


def test_every_speaker_gets_a_rendering(spark):
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo"), (1, 3, "ann", None), (1, 3, "ann", None),
        (1, 4, None, "?"), (2, 0, "system", "Alone."), (3, None, "cy", "Late"), (None, 5, "di", "No id"),
    ]
    turns = texts(spark, rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in dialogues.rotate_perspectives(turns).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (3, "cy"), (None, "di")}
    ann = got[1, "ann"]
    assert ann.train == [False, True, False, True, False]
    assert "".join(ann.segments) == (
        "<|im_start|>system\nRules.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\nYo<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n<|im_start|>user name=unknown\n?<|im_end|>\n")
    parts = dialogues.rotate_perspectives(turns, part_turns=2).filter("conv_id = 1 and speaker = 'bob'")
    assert sorted((r.part, r.n_turns) for r in parts.collect()) == [(0, 2), (1, 2), (2, 1)]


def test_turns_without_numbers_are_cut_into_parts(spark):
    rows = [(None, None, "ann", f"Hi {i}") for i in range(2500)] + [(1, 7, "bob", f"Yo {i}") for i in range(1200)]
    rows += [(2, 5000 + i, "cy", f"Hm {i}") for i in range(3)]
    turns = texts(spark, rows * 2, "conv_id long, turn long, role string, text string")
    got = dialogues.rotate_perspectives(turns).collect()
    assert {(r.conv_id, r.part, r.n_turns) for r in got} == {
        (None, 0, 1000), (None, 1, 1000), (None, 2, 500), (1, 0, 1000), (1, 1, 200), (2, 0, 3)}
    assert len({s for r in got for s in r.segments}) == len(rows)


def test_top_k_with_strongly_negative_scores(spark):
    far = [(i, [-1000 - i % 7, 3]) for i in range(1, 301)]
    vectors = spark.createDataFrame([*far, (400, [1000 * 1024, 0])], "id long, v array<long>")
    got = topk.top_k(vectors, vectors.filter("id = 400"), pivots=8).orderBy("rank").collect()
    want = sorted(far, key=lambda r: (-r[1][0], r[0]))[:10]
    assert [(r.vec_id, r.score) for r in got] == [(i, v[0] * 1000 * 1024) for i, v in want]


def test_corpus_loses_passages_that_many_earlier_documents_quote_in_part(spark):
    import corpus_pipeline

    rnd = random.Random(13)

    def fresh(n):
        return [f"w{rnd.randrange(100_000)}" for _ in range(n)]

    passage, own = fresh(60), fresh(40)
    rows = [(i, " ".join(fresh(40) + passage[:45] + fresh(40)), 0) for i in range(8)]
    rows += [(8, " ".join(passage), 0), (9, " ".join([*own, *passage[:30], "other", *passage[31:]]), 0)]
    docs = texts(spark, rows, "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left == {i: t for i, t, _ in rows[:9]} | {9: " ".join(own) + " "}
