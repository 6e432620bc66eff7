"""Anomaly detection for amounts that pass validation."""
