"""Data sources and sinks: input tables, message topics, Parquet tables and document stores."""
