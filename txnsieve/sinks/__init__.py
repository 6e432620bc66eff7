"""Data sinks: Parquet tables that tolerate replays and restarts, and the two output topics."""
