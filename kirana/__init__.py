"""kirana: retail sales analytics on Spark.

Operators over a consumer-goods star schema (products, stores, order lines
and transactions): sales reports, constraint-checked loading, data-quality
audits, incremental transaction derivation and reproducible generation of
large synthetic datasets, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
