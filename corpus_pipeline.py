"""From raw documents to token ids: five stages, each written and read again before the next.

Toxic documents go, one document of each group of near-copies stays, live
secrets are taken out of the texts, sources are mixed to their weights, and
what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganache.llm import bpe, mixing, ngram_join, secret_scan, toxicity
from ganache.llm.queries import table, vocabulary
from ganache.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model does not reject."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles are mostly the same."""
    return ngram_join.one_of_each_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced in their texts."""
    return secret_scan.without_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks for."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document of the mix."""
    return bpe.encoding_digests(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("secrets", remove_secrets),
    ("mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a dataset folder."""
    docs, target = table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{place}")
        docs = spark.read.parquet(f"{target}/{place}")
    return docs
