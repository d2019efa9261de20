"""Corpus jobs: each reads tables below a lake root and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm import bpe, dialogues, mixing, ngrams, passages, quality, simhash, templates, topk, toxicity, urls
from storefold.llm.text import n_words

# Host and path prefixes of the crawl's allow and block lists.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The longest URL rule that fits each page, and whether the page may be used."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = _table(spark, root, "pages").select("page_id", "url")
    return urls.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether it is good enough to keep."""
    return quality.judge_quality(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_words")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training mix of one and a half times the corpus takes from each document."""
    docs = _table(spark, root, "documents")
    return mixing.mix(docs.select("doc_id", "source", "text"), n_words(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the ids is held out from learning to measure it."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    lexicon = toxicity.learn_lexicon(docs, _table(spark, root, "labels").filter(~held_out))
    return toxicity.score_documents(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, by inner product, of every hundredth embedding."""
    vectors = _table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantized(F.col("embedding")).alias("v"))
    return topk.top_k(vectors, vectors.filter("id % 100 = 0"))


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of each document with digests of its token ids and of the text they decode to."""
    path = tokenizer or bpe.default_tokenizer()
    docs = bpe.encode_documents(_table(spark, root, "documents").select("doc_id", "text"), path)
    return docs.select(
        "doc_id", "n_tokens", F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def speaker_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers, with training masks."""
    return dialogues.rotate_perspectives(_table(spark, root, "conversations")).select(
        "conv_id", "part", "speaker", "n_turns", F.array_join("segments", "").alias("text"), "train")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return templates.extract_main_text(_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def passage_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has as well, exactly or nearly."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a trigram model; a seventh of the ids is held out from learning to measure it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return ngrams.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
