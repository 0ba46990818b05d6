"""Data sources and sinks: raw JSON, Parquet datasets and warehouse tables."""
