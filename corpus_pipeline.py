"""From raw documents to a tokenized training mix.

Toxic documents go first, then near-duplicate documents and repeated passages;
what is left is mixed to the sources' target shares and encoded. ``run`` does
all stages over the ``documents`` table of a lake root and keeps every stage's
result as Parquet in the shared checkpoint folder until the next has read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm import bpe, mixing, passages, simhash, toxicity
from storefold.llm.text import n_words
from storefold.session import checkpoint_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """The stored text length, brought up to date where there is a text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.score_documents(docs, lexicon).filter(F.col("toxicity") < toxicity.THRESHOLD).drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    return _with_length(passages.remove_repeated(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the training budget asks for."""
    mixed = mixing.repeat_taken(mixing.mix(docs, n_words(F.col("text"))))
    return _with_length(mixed.select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.default_tokenizer()).select("doc_id", "source", "ids", "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenized training mix of the lake's documents."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, root)
