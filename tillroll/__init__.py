"""tillroll: a retail analytics engine on Spark.

It lands timestamped JSON snapshots of a store's products, users and carts,
stages them into typed, deduplicated tables, builds order, customer and
category marts, checks their quality, watches load volumes and freshness,
serves dashboard reports and trains a favourite-category classifier, all as
DataFrame jobs that Spark plans, partitions and runs at scale.
"""

__version__ = "0.1.0"
