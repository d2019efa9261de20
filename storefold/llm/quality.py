"""Line-first quality rules.

Most junk in web text sits in lines, not in whole documents. So every line is
judged first: lines of symbols, navigation bars, boilerplate notices and
shouting are taken out. Only then is the document judged, by how much of its
text was lost. Beside this stand the usual whole-text measures (length, words
in repeated passages).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefold.llm.text import bound, fresh, words

# Words in a row that count as a repeated passage when seen twice in a text.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document that loses more than this share of its words with its bad lines is rejected.
MAX_LOST = 0.5

# Phrases of page furniture and notices; a short line that holds one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "we use cookies", "accept cookies", "privacy policy", "terms of use",
    "terms of service", "enable javascript", "sign up for our newsletter", "subscribe to our newsletter",
    "click here to", "skip to content", "share on facebook", "powered by", "lorem ipsum",
)
BOILERPLATE_WORDS = 30
# Words joined by one of these marks read as a menu or a link trail.
_TRAIL = r"(?:^|\s)[|»›>•·/](?=\s|$)"
_SYMBOL = r"[#*$%&|<>{}\[\]\\^~=_+]"
_MARK_RUN = r"[!?]{2,}"


def n_symbols(text: Column) -> Column:
    """Characters of ``#*$%&|<>`` in the text."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(tokens: Column) -> Column:
    """Words covered by windows of five words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(
            order,
            lambda o: F.filter(
                o,
                lambda x, j: (x["h"] == F.get(o, j - 1)["h"]).eqNullSafe(True)
                | (x["h"] == F.get(o, j + 1)["h"]).eqNullSafe(True),
            ),
        )
        at = F.sort_array(F.transform(twice, lambda x: x["i"]))
        gaps = bound(at, lambda a: F.transform(
            a, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(a, j + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    windows = F.transform(
        F.when(F.size(tokens) >= WINDOW, F.sequence(F.lit(0), F.size(tokens) - WINDOW)).otherwise(
            F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]),
    )
    # Most texts repeat nothing; only the others need the sort.
    return bound(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))
    ).cast("long")


def _notice(line: Column) -> Column:
    low = F.lower(line)
    return reduce(lambda a, b: a | b, [low.contains(phrase) for phrase in BOILERPLATE])


def bad_line(line: Column, n: Column) -> Column:
    """Whether a line of ``n`` words fails a punctuation, navigation or boilerplate rule."""
    return (
        (F.regexp_count(line, F.lit(_SYMBOL)) > 0.5 * n)
        | (F.regexp_count(line, F.lit(_MARK_RUN)) > 0.3 * n)
        | (F.regexp_count(line, F.lit(_TRAIL)) > 0.3 * n)
        | ((n <= BOILERPLATE_WORDS) & _notice(line))
    )


def judged_lines(text: Column) -> Column:
    """The text's lines as (text, n words, bad); null for a text in which no rule can apply to any line.

    Lines without a word have n = 0 and are never bad.
    """
    lines = F.transform(
        F.split(text, "\n"), lambda x: F.struct(x.alias("text"), F.size(words(x)).alias("n")))
    judged = F.transform(
        lines, lambda x: F.struct(x["text"].alias("text"), x["n"].alias("n"),
                                  ((x["n"] > 0) & bad_line(x["text"], x["n"])).alias("bad")))
    return F.when(text.rlike(f"{_SYMBOL}|{_MARK_RUN}|{_TRAIL}") | _notice(text), judged)


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, the cleaned text and the verdict to every document.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``lost_words`` (words in lines that were taken out), ``clean_text`` (the
    lines that stay) and ``kept``. Null and blank texts have no words, fail and
    are not kept. Rows stay as they are, repeated ones too; columns of the
    added names are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_words",
             "clean_text", "kept")
    w, lines = fresh(docs.columns, "_words", "_lines")
    body = F.col(text)
    rest = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    return (
        rest.withColumns({w: words(body), lines: judged_lines(body)})
        .withColumns({
            "n_words": F.size(w).cast("long"),
            "word_chars": F.length(F.array_join(w, "")).cast("long"),
            "n_symbols": n_symbols(body),
            "n_dup_lines": n_dup_lines(body),
            "n_repeat_words": n_repeat_words(F.col(w)),
            "lost_words": F.coalesce(F.aggregate(
                lines, F.lit(0).cast("long"), lambda a, x: a + F.when(x["bad"], x["n"]).otherwise(F.lit(0))), F.lit(0)),
            "clean_text": F.when(F.col(lines).isNull(), body).otherwise(
                F.array_join(F.transform(F.filter(lines, lambda x: ~x["bad"]), lambda x: x["text"]), "\n")),
        })
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= MAX_LOST * F.col("n_words")))
        .drop(w, lines)
    )
