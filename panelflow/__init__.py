"""Migration statistics on Spark: file ingestion, warehousing, analysis and forecasting."""
