"""Training samples: seeded positives, item negatives and random pair negatives.

Item negatives need no rejection loop and no pairing with the catalogue.
The catalogue is numbered 0..n-1 and a positive's product sits at ``p``.
The offsets 1..n-1 are cut into four near-equal strata and one offset is
drawn per stratum from a seeded hash of the row key; the negatives are
``(p + offset) mod n``.  They are distinct and never ``p`` by construction,
each catalogue product is about equally likely, and every positive costs
four generated rows and one lookup.  (The draw is stratified, not
simple random; a product outside the catalogue starts from a hashed ``p``.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ganache.functions.hashing import seeded_int
from ganache.operators.common import dense_index

POSITIVE_COLUMNS = ["order_id", "line_no", "customer_id", "product_id", "order_date", "store_id",
                    "quantity", "discount"]


def catalogue_index(products: DataFrame) -> tuple[DataFrame, int]:
    """(product_id, pidx) over the distinct catalogue ids, and their number."""
    idx = dense_index(products, "product_id", "pidx")
    return idx, idx.count()


def item_negatives(positives: DataFrame, products: DataFrame, per_positive: int = 4,
                   seed: int = 42) -> DataFrame:
    """Each positive (label 1) followed by ``per_positive`` distinct catalogue negatives (label 0)."""
    catalogue, n = catalogue_index(products)
    if n < per_positive + 1:
        raise ValueError(f"catalogue of {n} products cannot give {per_positive} distinct negatives")
    key = [F.col("order_id"), F.col("line_no")]
    base = positives.join(catalogue, "product_id", "left").withColumn(
        "_p", F.coalesce(F.col("pidx"), seeded_int(seed, n, *key, F.lit("base"))))
    draws = []
    for s in range(per_positive):
        lo = 1 + (s * (n - 1)) // per_positive
        hi = ((s + 1) * (n - 1)) // per_positive
        offset = F.lit(lo) + seeded_int(seed + 1 + s, hi - lo + 1, *key)
        draws.append(F.pmod(F.col("_p") + offset, F.lit(n)))
    negs = (base.select(*[c for c in POSITIVE_COLUMNS if c != "product_id" and c != "discount"],
                        F.explode(F.array(*draws)).alias("pidx"))
            .join(catalogue.select("pidx", "product_id"), "pidx")
            .select(*POSITIVE_COLUMNS[:3], "product_id", "order_date", "store_id", "quantity",
                    F.lit(0.0).alias("discount"), F.lit(0).alias("label")))
    pos = positives.select(*POSITIVE_COLUMNS, F.lit(1).alias("label"))
    return pos.unionByName(negs)


def pair_negatives(positives: DataFrame, customers: DataFrame, products: DataFrame,
                   seed: int = 42) -> DataFrame:
    """Every positive pair (label 1) plus as many uniform random (customer, product) pairs (label 0)."""
    users = dense_index(customers, "customer_id", "uidx")
    items = dense_index(products, "product_id", "iidx")
    n_users, n_items = users.count(), items.count()
    key = [F.col("order_id"), F.col("line_no")]
    draws = positives.select(seeded_int(seed, n_users, *key, F.lit("user")).alias("uidx"),
                             seeded_int(seed, n_items, *key, F.lit("item")).alias("iidx"))
    negs = (draws.join(users, "uidx").join(items, "iidx")
            .select("customer_id", "product_id", F.lit(0).alias("label")))
    pos = positives.select("customer_id", "product_id", F.lit(1).alias("label"))
    return pos.unionByName(negs)


def label_mix(samples: DataFrame) -> DataFrame:
    """Rows and share per label value."""
    from pyspark.sql import Window

    g = samples.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
