"""strata: composable Spark DataFrame operators and the batch / streaming ETL jobs built on them.

The library turns raw, drifting daily files and tables into clean layers and business
metrics: ingestion with declared schemas, additive schema evolution, deduplication,
imputation, dimension enrichment, rule-based alerts, aggregation, profiling, JSON
parameter extraction from free text, and incremental loading with stored marks or
Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
