"""Vectorised steps that tasks run on one batch of rows at a time."""
