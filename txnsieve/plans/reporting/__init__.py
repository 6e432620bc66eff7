"""Batch, window, lateness and incident reports for the input topic."""
