"""tidemark: panel time-series analytics on Spark.

Curates raw vendor bar deliveries into daily bars, derives forecasting and
regime-classification feature tables over many instruments at once, scores
stored forecasts and crash-detector outputs, and runs imputation, rebalancing
and classifier selection as Spark jobs.

Subpackages:
    sources    -- table readers with declared schemas, bar curation, sinks
    functions  -- reusable column expressions (labels, safe statistics, ...)
    operators  -- DataFrame-in / DataFrame-out building blocks
    plans      -- end-to-end jobs, one function per published query
    streaming  -- incremental upserts with Structured Streaming
"""

__version__ = "0.1.0"
