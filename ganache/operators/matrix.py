"""Item-to-item sums over customers' purchase histories, as matrix products inside the tasks.

A history is a row of zeros and ones over the catalogue.  For a batch of
customers these rows form a matrix: multiplied with itself it counts how many
of them bought each pair of products, and multiplied with a table of
similarities it gives every customer's score for every product.  Joining
histories with pairs of products instead makes one row per history item and
neighbour.

The pair matrix must fit in a task, so this is for catalogues of up to
``MAX_ITEMS`` products; ``known_items`` says so before anything is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITEMS = 2_000
USERS_AT_ONCE = 1_000


def known_items(*tables: DataFrame) -> list[str] | None:
    """The sorted distinct values of the tables' only columns, or None if there are more than ``MAX_ITEMS``."""
    ids = tables[0].toDF("id")
    for table in tables[1:]:
        ids = ids.unionAll(table)
    found = [row.id for row in ids.where("id IS NOT NULL").distinct().limit(MAX_ITEMS + 1).collect()]
    return sorted(found) if len(found) <= MAX_ITEMS else None


def histories(ui: DataFrame) -> DataFrame:
    """Each customer's distinct products in an array."""
    return ui.groupBy("customer_id").agg(F.collect_set("product_id").alias("items"))


def incidence(lists: pa.Array, items: pa.Array) -> np.ndarray:
    """One row per list with a 1 for each of ``items`` in it."""
    rows = np.zeros((len(lists), len(items)))
    rows[pc.list_parent_indices(lists), pc.index_in(lists.flatten(), items)] = 1.0
    return rows


def batches_of_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, USERS_AT_ONCE):
            yield batch.slice(start, USERS_AT_ONCE)


def pair_counts(ui: DataFrame, items: list[str]) -> DataFrame:
    """(item_i < item_j, cooc): customers with both products; each task adds up its own customers first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = pa.array(items, pa.string()), np.zeros((len(items), len(items)))
        for part in batches_of_users(batches):
            rows = incidence(part.column(0), names)
            counts += rows.T @ rows
        i, j = np.nonzero(np.triu(counts, 1))
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(i)), names.take(pa.array(j)), pa.array(counts[i, j].astype(np.int64))],
            ["item_i", "item_j", "cooc"])

    return histories(ui).select("items").mapInArrow(run, "item_i string, item_j string, cooc long") \
        .groupBy("item_i", "item_j").agg(F.sum("cooc").alias("cooc"))


def best_scores(ui: DataFrame, edges: DataFrame, weight: str, items: list[str], k: int, decimals: int) -> DataFrame:
    """(customer_id, rank, product_id, score): the ``k`` products with the greatest sums of weights.

    ``edges`` (item_i, item_j, weight) lead from products of the history to
    others; products of the history itself are left out.  Scores are compared
    after rounding to ``decimals``, ties go to the smaller id.
    """
    table = edges.select("item_i", "item_j", F.col(weight).cast("double").alias("weight")).toArrow()
    names = pa.array(items, pa.string())
    weights = np.zeros((len(items), len(items)))
    weights[pc.index_in(table["item_i"], names), pc.index_in(table["item_j"], names)] = table["weight"]
    shared = ui.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(items, pa.string())
        for part in batches_of_users(batches):
            rows = incidence(part.column(1), names)
            scores = np.where(rows > 0, 0.0, rows @ shared.value)
            order = np.argsort(-np.round(scores, decimals), axis=1, kind="stable")[:, :k]
            best = np.take_along_axis(scores, order, axis=1)
            user, place = np.nonzero(best > 0)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(user)), pa.array((place + 1).astype(np.int32)),
                 names.take(pa.array(order[user, place])), pa.array(best[user, place])],
                ["customer_id", "rank", "product_id", "score"])

    return histories(ui).mapInArrow(run, "customer_id string, rank int, product_id string, score double")
