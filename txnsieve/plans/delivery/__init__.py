"""Delivery audits for the valid and dead-letter topics."""
