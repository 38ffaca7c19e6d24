"""dimforge: a Spark-native dimensional warehouse builder.

The library turns raw supply-chain extracts (customers, providers, raw materials,
ingredients, flavours, recipes and sales lines) into a star schema through four
layers -- raw, staging, intermediate and marts -- and runs a data-quality gate over
the result. Every step is a DataFrame transformation built from Spark's own
functions, so Catalyst plans, prunes and distributes the work.

Sub-packages:

* ``functions``  column expressions: trimming, date parsing, rounding, hash keys
* ``operators``  reusable table operators: standardise, latest-per-key, SCD2,
                 calendar, lookups, point-in-time join, merges, quality checks
* ``sources``    source manifest, CSV and Parquet readers, layer storage
* ``plans``      the warehouse models and the analyst, audit and quality reports
* ``streaming``  the sales fact and quarterly totals maintained from a stream
* ``jobs``       one entry point per table or report, taking (spark, source_dir)
"""

__version__ = "0.1.0"
