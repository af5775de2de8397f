"""All stages of the corpus pipeline over tables with odd rows, and over empty ones."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from ganache.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(autouse=True)
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_every_stage_keeps_the_columns_and_does_its_part(spark, odd):
    docs, kept, target = spark.read.parquet(f"{odd}/documents.parquet"), {}, run_dir(spark, "stages")
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        stage(spark, docs, odd).write.parquet(f"{target}/{len(kept)}")
        docs = spark.read.parquet(f"{target}/{len(kept)}")
        kept[name] = (before, docs.count())
        assert docs.columns == COLUMNS or name == "encoding"
    assert kept["toxicity"][1] < kept["toxicity"][0] < 2 * kept["toxicity"][1]
    assert kept["similar documents"][1] < kept["similar documents"][0] < 2 * kept["similar documents"][1]
    assert kept["secrets"][0] == kept["secrets"][1] and kept["encoding"][0] == kept["encoding"][1] == docs.count() > 0


def test_empty_tables(spark, odd, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"file://{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, f"file://{tmp_path}").count() == 0
