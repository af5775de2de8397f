"""Item co-occurrence, item similarity and pairwise association rules.

For catalogues whose pairs of products fit in a task, each task counts the
pairs of its own customers as a matrix.  For larger ones, co-occurrence is a
self-join of the distinct (customer, product) pairs on the customer with
``item_i < item_j``: every unordered pair is produced once
per customer, counted with a partial aggregation (the pair space is bounded
by the catalogue squared, so the map-side combine shrinks the shuffle to at
most that many rows per task) and mirrored only after counting.

A customer's distinct products are bounded by the catalogue, so even a
customer holding a third of all sales rows adds at most catalogue-squared
pairs; the distinct step before the self-join is what makes that so, and it
is itself pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ganache.operators import matrix
from ganache.operators.profiles import item_counts, user_items


def unordered_cooccurrence(ui: DataFrame) -> DataFrame:
    """(item_i < item_j, cooc) from distinct (customer_id, product_id) pairs."""
    items = matrix.known_items(ui.select("product_id"))
    if items is not None:
        return matrix.pair_counts(ui, items)
    a = ui.select("customer_id", F.col("product_id").alias("item_i"))
    b = ui.select("customer_id", F.col("product_id").alias("item_j"))
    return (a.join(b, "customer_id").where(F.col("item_i") < F.col("item_j"))
            .groupBy("item_i", "item_j").agg(F.count(F.lit(1)).alias("cooc")))


def mirror(pairs: DataFrame, *value_cols: str) -> DataFrame:
    """Both orientations of each unordered pair."""
    vals = [F.col(c) for c in value_cols]
    fwd = F.struct(F.col("item_i").alias("i"), F.col("item_j").alias("j"), *vals)
    rev = F.struct(F.col("item_j").alias("i"), F.col("item_i").alias("j"), *vals)
    return (pairs.select(F.explode(F.array(fwd, rev)).alias("p"))
            .select(F.col("p.i").alias("item_i"), F.col("p.j").alias("item_j"),
                    *[F.col(f"p.{c}").alias(c) for c in value_cols]))


def cooccurrence(train: DataFrame) -> DataFrame:
    """Distinct co-buying customers for every ordered pair of different products."""
    return mirror(unordered_cooccurrence(user_items(train)), "cooc")


def similarity(inter: DataFrame) -> DataFrame:
    """cooc / sqrt(n_i * n_j) with n = train rows of the product.

    ``inter`` is the (customer_id, product_id, n) interactions table.  The
    similarity is computed on the unordered pairs and mirrored last, so the
    two count lookups run on half the rows.  The count tables hold one row
    per sold product id; AQE broadcasts them after measuring their size.
    """
    pairs = unordered_cooccurrence(user_items(inter))
    n = item_counts(inter)
    ni = n.select(F.col("product_id").alias("item_i"), F.col("n").alias("n_i"))
    nj = n.select(F.col("product_id").alias("item_j"), F.col("n").alias("n_j"))
    sim = (pairs.join(ni, "item_i").join(nj, "item_j")
           .withColumn("sim", F.col("cooc") / F.sqrt(F.col("n_i").cast("double") * F.col("n_j").cast("double"))))
    return mirror(sim.select("item_i", "item_j", "cooc", "sim"), "cooc", "sim")


def pair_rules(inter: DataFrame) -> DataFrame:
    """Rules i -> j: confidence cooc/n_i, support n_j/U, lift confidence/support > 1.

    ``inter`` is the interactions table; ``U`` (distinct train customers) is
    a single number computed first.
    """
    ui = user_items(inter)
    n_users = ui.select("customer_id").distinct().count()
    pairs = mirror(unordered_cooccurrence(ui), "cooc")
    n = item_counts(inter)
    ni = n.select(F.col("product_id").alias("item_i"), F.col("n").alias("n_i"))
    nj = n.select(F.col("product_id").alias("item_j"), F.col("n").alias("n_j"))
    r = (pairs.join(ni, "item_i").join(nj, "item_j")
         .withColumn("confidence", F.col("cooc") / F.col("n_i").cast("double"))
         .withColumn("support", F.col("n_j") / F.lit(float(n_users)))
         .withColumn("lift", F.col("confidence") / F.col("support"))
         .where(F.col("lift") > F.lit(1.0)))
    w = Window.partitionBy("item_i").orderBy(F.col("lift").desc(), F.col("item_j").asc())
    return r.select("item_i", "item_j", "cooc", "confidence", "support", "lift",
                    F.row_number().over(w).cast("int").alias("rank"))
