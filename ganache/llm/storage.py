"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ganache.session import run_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table of this run and read back.

    Later steps start from the files, also after losing executors, and plan
    with the table's real size.
    """
    path = run_dir(df.sparkSession, "corpus_tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
