"""bookpulse: limit-order-book analytics on Spark.

The package turns captured exchange depth frames into per-book liquidity
metrics, aggregates metrics into event-time windows and bars, raises
rate-limited alerts, and answers the dashboard questions asked of the stored
metrics, windows and alerts.  Every job is a DataFrame plan; batch and
streaming share the same column expressions.

Layout:
    config      parameters that change results, and the enumerations
    schemas     declared StructTypes of every stored table
    session     session helper and the shared work folder
    functions/  column expressions (levels, book metrics, checks, times)
    operators/  DataFrame -> DataFrame building blocks (windows, as-of,
                cooldown, top-k, detectors, bars, validation)
    sources/    readers and writers (tables, frames, topics, stores)
    plans/      named queries and jobs: (spark, root, **params) -> DataFrame
    streaming/  Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
