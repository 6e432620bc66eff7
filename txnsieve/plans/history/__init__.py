"""Maintenance jobs and summary reports for the history table of accepted payments."""
