"""Customers with every product of the catalogue: their features, and the products that boosted trees rank best.

Most of a tree's tests look at the customer alone or at the product alone.  So
each test is made once per customer or per product instead of once per pair.
Its result is a number with one bit for each leaf that can still be reached;
joined with ``and``, the lowest bit left is the leaf where the pair ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ganache.operators.features import FEATURES, ITEM_FEATURES, USER_FEATURES

USERS_AT_ONCE = 250
ALL_LEAVES = 2 ** 64 - 1
BOUGHT, BRAND, CATEGORY = "user_item_purchase_count", "user_brand_purchase_count", "user_category_purchase_count"

RANKED = "customer_id string, rank int, product_id string, probability double"

# A test: the feature, its threshold or the categories that go left, and the leaves left if it fails.
Test = tuple[str, float | np.ndarray, np.uint64]


def read_trees(model: PipelineModel) -> list[tuple[list[Test], np.ndarray]]:
    """Each tree's tests and the weighted values of its leaves, from the text form of the fitted trees."""
    assembler, fitted = model.stages[-2:]
    columns = assembler.getInputCols()
    labels = {}
    if len(model.stages) > 2:
        labels = dict(zip(model.stages[0].getOutputCols(), model.stages[0].labelsArray))

    def read(lines: Iterator[str], tests: list[Test], leaves: list[float]) -> None:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            leaves.append(float(line.removeprefix("Predict:")))
            return
        feature, kind, value = re.fullmatch(r"If \(feature (\d+) (<=|in|not in) (.+)\)", line).groups()
        column, first = columns[int(feature)], len(leaves)
        read(lines, tests, leaves)
        left = ((1 << len(leaves)) - 1) ^ ((1 << first) - 1)
        next(lines)
        read(lines, tests, leaves)
        if kind == "<=":
            limit = float(value)
        else:
            listed = {int(float(v)) for v in value.strip("{}").split(",")}
            # By the codes themselves; codes that were not seen in training share the last index.
            index = {int(label): i for i, label in enumerate(labels[column])}
            limit = np.array([(index.get(code, len(index)) in listed) == (kind == "in") for code in range(32)])
        tests.append((column.removesuffix("_idx"), limit, np.uint64(ALL_LEAVES ^ left)))

    trees = []
    for text, weight in zip(re.split(r"\n\s*Tree \d+ \(weight [^)]+\):\n", fitted.toDebugString)[1:], fitted.treeWeights):
        tests, leaves = [], []
        read(iter(text.splitlines()), tests, leaves)
        trees.append((tests, np.array(leaves) * weight))
    return trees


def reachable(tests: list[Test], values: dict[str, np.ndarray], n: int | tuple[int, ...]) -> np.ndarray:
    """The leaves that the tests on the features in ``values`` leave open."""
    leaves = np.full(n, ALL_LEAVES, np.uint64)
    for feature, limit, others in tests:
        if feature in values:
            found = values[feature]
            passed = limit[found.astype(np.intp)] if isinstance(limit, np.ndarray) else found <= limit
            leaves &= np.where(passed, np.uint64(ALL_LEAVES), others)
    return leaves


def lowest_bit(leaves: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~leaves & (leaves - np.uint64(1)))


def first_by_probability(customers: pa.Array, products: pa.Array, probability: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` most probable of ``products``, sorted by id, for each customer (row of ``probability``)."""
    order = np.argsort(-probability, axis=1, kind="stable")[:, :k]
    rows, places = np.indices(order.shape).reshape(2, -1)
    return pa.RecordBatch.from_arrays(
        [customers.take(pa.array(rows)), pa.array((places + 1).astype(np.int32)),
         products.take(pa.array(order.ravel())), pa.array(probability[rows, order.ravel()])],
        ["customer_id", "rank", "product_id", "probability"])


def groups(items: pa.Table, column: str) -> np.ndarray:
    """One column per value with a 1 for each item that has it."""
    values = items[column].to_pylist()
    known = sorted({value for value in values if value is not None})
    return np.array([[value == one for one in known] for value in values], float).reshape(len(values), len(known))


def purchases(users: pa.RecordBatch, ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the users bought which of ``ids`` (by their places), and how many times."""
    found = pc.index_in(users["bought"].flatten(), ids)
    known = found.is_valid()
    return (pc.list_parent_indices(users["bought"]).filter(known).to_numpy(), found.filter(known).to_numpy(),
            users["times"].flatten().filter(known).to_numpy())


def pair_features(users: DataFrame, items: pa.Table) -> DataFrame:
    """The eighteen features of every user with each of ``items``.

    ``users`` and ``items`` are those of ``features.catalogue_parts``.  A
    customer's purchases of brands and categories are sums over their products.
    So the three counts of all items are made per customer, as arrays in the
    order of the items, and a pair finds its own by the item's place.
    """
    counts = [BOUGHT, BRAND, CATEGORY]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pc.unique(items["product_id"])
        place = pc.index_in(items["product_id"], ids).to_numpy()
        brands, categories = groups(items, "brand"), groups(items, "category")
        for batch in batches:
            for start in range(0, batch.num_rows, USERS_AT_ONCE):
                part = batch.slice(start, USERS_AT_ONCE)
                user, item, times = purchases(part, ids)
                bought = np.zeros((part.num_rows, len(ids)))
                bought[user, item] = times
                bought = bought[:, place]
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * len(place))
                lists = [pa.ListArray.from_arrays(ends, pa.array(count.ravel().astype(np.int64)))
                         for count in (bought, bought @ brands @ brands.T, bought @ categories @ categories.T)]
                own = ["customer_id", *USER_FEATURES]
                yield pa.RecordBatch.from_arrays([*(part[name] for name in own), *lists], [*own, *counts])

    of_users = users.select("customer_id", *USER_FEATURES).schema
    for name in counts:
        of_users = of_users.add(name, ArrayType(LongType()))
    places = items.append_column("place", pa.array(np.arange(items.num_rows, dtype=np.int32)))
    pairs = users.mapInArrow(run, of_users).join(F.broadcast(users.sparkSession.createDataFrame(places)), how="cross")
    return pairs.withColumns({name: F.get(name, F.col("place")) for name in counts}).select(
        "customer_id", "product_id", *FEATURES)


def best_products(model: PipelineModel, users: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """(customer_id, rank, product_id, probability): each user's ``k`` most probable ``items``, ties by id.

    ``users`` and ``items`` are those of ``features.catalogue_parts``.
    """
    trees, items = read_trees(model), items.sort_by("product_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n = items["product_id"].combine_chunks(), items.num_rows
        of_items = {name: items[name].to_numpy() for name in ITEM_FEATURES}
        brands, categories = groups(items, "brand"), groups(items, "category")
        kinds, first, kind = np.unique(np.hstack([brands, categories]), axis=0, return_index=True, return_inverse=True)
        kind = kind.ravel()
        # In a tree, products of the same kind that leave the same leaves open are alike until they are bought.
        item_leaves = []
        for tests, _ in trees:
            fixed = reachable(tests, of_items, n)
            _, one, alike = np.unique(np.rec.fromarrays([kind, fixed]), return_index=True, return_inverse=True)
            item_leaves.append((fixed, one, alike.ravel(), reachable(tests, {BOUGHT: np.zeros(1)}, 1)))
        for batch in batches:
            for start in range(0, batch.num_rows, USERS_AT_ONCE):
                part = batch.slice(start, USERS_AT_ONCE)
                of_users = {name: part[name].to_numpy(zero_copy_only=False) for name in USER_FEATURES}
                user, item, times = purchases(part, ids)
                bought = np.zeros((part.num_rows, n))
                bought[user, item] = times
                of_kinds = {BRAND: (bought @ brands @ brands.T)[:, first], CATEGORY: (bought @ categories @ categories.T)[:, first]}
                margin = np.zeros((part.num_rows, n))
                for (tests, values), (fixed, one, alike, unbought) in zip(trees, item_leaves):
                    shared = reachable(tests, of_kinds, (part.num_rows, len(first)))
                    shared &= reachable(tests, of_users, part.num_rows)[:, None]
                    of_leaves = values[lowest_bit(shared[:, kind[one]] & fixed[one] & unbought)].take(alike, axis=1)
                    own = shared[user, kind[item]] & fixed[item] & reachable(tests, {BOUGHT: times}, len(times))
                    of_leaves[user, item] = values[lowest_bit(own)]
                    margin += of_leaves
                yield first_by_probability(part["customer_id"], ids, 1.0 / (1.0 + np.exp(-2.0 * margin)), k)

    return users.mapInArrow(run, RANKED)
