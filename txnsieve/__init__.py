"""Validate, route and summarise a stream of payment messages with Spark."""

from txnsieve.config import DEFAULT_POLICY, STRICT_POLICY, Policy
from txnsieve.operators.classification import accepted_events, classify, screen
from txnsieve.operators.windows import tumbling_totals

__all__ = [
    "DEFAULT_POLICY",
    "STRICT_POLICY",
    "Policy",
    "accepted_events",
    "classify",
    "screen",
    "tumbling_totals",
]
