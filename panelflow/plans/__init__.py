"""End-to-end batch jobs: ETL, analysis, forecasting, and pipelines that run them in sequence."""
