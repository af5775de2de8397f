"""The corpus operators applied to the tables of a dataset folder.

Each function takes the session and the folder and returns one row per
document (nearest neighbours: per query and rank).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ganache.llm import (
    bpe,
    byte_bpe,
    filter_audit,
    mixing,
    nearest,
    ngram_join,
    pii,
    quality_model,
    rules,
    secret_scan,
    token_files,
    toxicity,
)
from ganache.session import run_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the dataset."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = WORD_VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document, with spans."""
    return pii.personal_data_report(table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rule bits and verdict per document."""
    return rules.quality_report(table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix with weighted sources takes."""
    return mixing.mixture_report(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(table(spark, folder, "documents"), vocabulary())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies each document belongs to."""
    return ngram_join.similar_groups(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of each document."""
    return toxicity.severity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document, live ones apart from copied examples."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest rows for every vector whose id is divisible by 20."""
    return nearest.nearest(table(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of each document."""
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents as flat token files and returns where each one lies in them."""
    target = run_dir(spark, "token_files")
    manifest = token_files.write_token_files(table(spark, folder, "documents"), vocabulary(), target, END_ID)
    return token_files.read_token_files(manifest, target)


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes decoded from them."""
    return byte_bpe.encoding_digests(table(spark, folder, "documents"), vocabulary(BYTE_RANKS))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in every order, per language."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))
