"""ganache: retail sales analytics and recommendation jobs on Apache Spark.

The package turns the raw tables of a chocolate retailer (purchases, products,
shoppers, stores and a stream of recommendation requests) into descriptive
reports, basket rules, item-to-item and rule-based recommenders, boosted-tree
and neural rankers, offline evaluation and a streaming request service.

Layout:
  sources/    typed readers, the clean sales table and the dimensions
  functions/  column expressions: vocab codes, bands, hashing, dense indexes
  operators/  reusable DataFrame operators (profiles, pairs, baskets, ...)
  plans/      the published jobs, one function of (spark, folder) per query
  streaming/  Structured Streaming jobs over the request and purchase feeds
"""

from ganache.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
