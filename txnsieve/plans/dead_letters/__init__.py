"""Analyze, repair and republish rejected messages."""
