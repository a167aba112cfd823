"""ledgerguard: trade-ledger compliance screening on Apache Spark.

The package scores metal-trade ledgers for sanctions exposure, mispricing,
structuring, leading-digit anomalies, country risk and multivariate outliers,
builds the alert reports compliance teams review, reconciles the ledger with
market prices and official trade statistics, and trains fraud classifiers.

Layout:

* ``sources``   -- fixed schemas, readers for landed files, the current-ledger cut, sinks.
* ``functions`` -- shared column rules, distributed exact quantiles, size-checked joins.
* ``operators`` -- DataFrame-to-DataFrame building blocks (scores, alerts, enrichment,
  analytics, fraud models).
* ``plans``     -- end-to-end queries and batch jobs taking ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the ledger and quote jobs.
"""

__all__ = ["config"]
