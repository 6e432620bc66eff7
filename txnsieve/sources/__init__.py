"""Data sources: stored tables, Kafka topics and archives replayed as streams."""
