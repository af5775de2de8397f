"""Fitted models, saved below the shared work folder for the data they were fitted on."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import functions as F

from ganache.session import stored_earlier, work_dir
from ganache.sources.tables import Tables


def artefact_dir(t: Tables) -> str:
    """Folder of everything fitted on the present files of a data set.

    The name changes when any of the files is added, removed or rewritten, so
    models of earlier data are never used for new data.
    """
    files = (t.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([t.path(name) for name in ("purchases", "products", "shoppers", "stores")]))
    seen = files.agg(F.count(F.lit(1)).alias("files"), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")).alias("sum")).first()
    return f"{work_dir(t.spark)}/ganache/models/{seen['files']}_{seen['sum']}"


def saved_path(t: Tables, path: str) -> str | None:
    """The folder of the last complete fit of the model registered at ``path``, if there is one."""
    known = stored_earlier(t.spark, path)
    row = None if known is None else known.first()
    return row and row["model"]


def saved_or_fitted(t: Tables, path: str, load: Callable, fit: Callable, refit: bool = False):
    """The model saved under ``path``, else (or if ``refit``) the result of ``fit``, saved for later jobs.

    Each fit is saved to a folder of its own; the table at ``path`` names the
    last complete one.
    """
    if not refit and (saved := saved_path(t, path)):
        return load(saved)
    model, target = fit(), f"{path}_{uuid.uuid4().hex}"
    model.write().save(target)
    t.spark.createDataFrame([(target,)], "model string").write.mode("overwrite").parquet(path)
    return model
