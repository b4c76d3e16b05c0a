"""basketry: shop sales analytics as Spark DataFrame jobs.

The library loads the customers, orders and order-line exports of an online
shop, cleans rows with missing keys, and builds sales reports (best-selling
items, most frequent customers, revenue per SKU) plus the wider set of
customer, order-quality, basket and streaming jobs a data team runs on the
same tables.

Layout:

* ``sources``   - reading exports, CSV and landing files; publishing tables
                  and views in the catalog.
* ``functions`` - column expressions shared by every job (revenue, UTC
                  calendar buckets, e-mail normalisation, CSV field parsing).
* ``operators`` - reusable DataFrame -> DataFrame steps (cleaning, joins,
                  aggregation, ranking, versioning, sketches, graphs).
* ``plans``     - the jobs themselves, one function per published dataset.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
* ``jobs``      - the same jobs bound to a folder of Parquet exports, taking
                  ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
