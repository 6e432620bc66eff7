"""Health reports for Kafka topics and their consumer groups."""
