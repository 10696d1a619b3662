"""fraudlens: card-fraud analytics on Spark DataFrames.

Layers:

* ``fraudlens.sources``   - table schemas, loading, CSV landing, writing and the catalog.
* ``fraudlens.functions`` - reusable column expressions and sequence helpers.
* ``fraudlens.operators`` - DataFrame-to-DataFrame reports, KPIs, detectors and jobs.
* ``fraudlens.plans``     - runnable queries of the form ``query(spark, path)``.
* ``fraudlens.streaming`` - Structured Streaming jobs for live alerting.
"""

__all__ = ["session"]
