"""staylens: short-term rental review analytics on Apache Spark.

The package turns raw listing, host, review and full-moon calendar tables into
typed silver tables, gold metrics and a review-level fact table, and answers
dashboard reports, data-quality checks and statistical questions over them.
Every operator is a plain ``DataFrame -> DataFrame`` function, so Catalyst
plans, prunes and distributes the work; only the readers and the table store
touch storage.

Layout:

- ``staylens.functions``: column expressions (parsing, keys, labels, rounding).
- ``staylens.sources``: raw readers with declared schemas and the table store.
- ``staylens.operators``: cleaning, joins, metrics, filters, reports, quality
  checks, approximate and statistical summaries, the sentiment model.
- ``staylens.streaming``: incremental versions of the fact table and metrics.
- ``staylens.plans``: whole jobs that read inputs by location and store tables.
"""

__version__ = "0.1.0"
