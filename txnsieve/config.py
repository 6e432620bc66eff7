"""Validation and routing configuration for payment messages."""

from dataclasses import dataclass

# Default Kafka topics.
INPUT_TOPIC = "transactions"
VALID_TOPIC = "transactions_valid"
DLQ_TOPIC = "transactions_dlq"

# Default trigger interval and maximum micro-batch size for streaming jobs.
TRIGGER_SECONDS = 10
MESSAGES_PER_TRIGGER = 200

# Validator output routes.
VALID_ROUTE = "valid"
DLQ_ROUTE = "dlq"

# Rejection codes, in order of priority.
MISSING_USER_ID = "MISSING_USER_ID"
MISSING_AMOUNT = "MISSING_AMOUNT"
MISSING_TIMESTAMP = "MISSING_TIMESTAMP"
INVALID_TIMESTAMP_FORMAT = "INVALID_TIMESTAMP_FORMAT"
INVALID_AMOUNT_RANGE = "INVALID_AMOUNT_RANGE"
INVALID_SOURCE = "INVALID_SOURCE"
LATE_EVENT = "LATE_EVENT"
DUPLICATE_EVENT = "DUPLICATE_EVENT"
REJECTION_CODES = (
    MISSING_USER_ID,
    MISSING_AMOUNT,
    MISSING_TIMESTAMP,
    INVALID_TIMESTAMP_FORMAT,
    INVALID_AMOUNT_RANGE,
    INVALID_SOURCE,
    LATE_EVENT,
    DUPLICATE_EVENT,
)


@dataclass(frozen=True)
class Policy:
    """Payment validation, windowing and deduplication settings.

    Attributes:
        min_amount, max_amount: inclusive bounds on the payment amount.
        sources: allowed payment channels.
        require_source: reject payments with a null source.
        lateness_seconds: maximum allowed event lateness, inclusive.
        window_seconds: duration of the tumbling event-time windows.
        batch_seconds: batch interval when archived messages are batched by arrival time.
        duplicates_across_batches: deduplicate across the whole input instead of within each batch.
        rejected_copies_block: treat a later valid copy of a rejected message as a duplicate.
    """

    min_amount: float = 1
    max_amount: float = 10_000_000
    sources: tuple[str, ...] = ("mobile", "web", "pos")
    require_source: bool = False
    lateness_seconds: int = 180
    window_seconds: int = 60
    batch_seconds: int = TRIGGER_SECONDS
    duplicates_across_batches: bool = False
    rejected_copies_block: bool = True

    def __post_init__(self) -> None:
        if not self.min_amount <= self.max_amount:
            raise ValueError("min_amount must not exceed max_amount")
        if self.lateness_seconds < 0:
            raise ValueError("lateness_seconds must not be negative")
        if self.window_seconds <= 0 or self.batch_seconds <= 0:
            raise ValueError("window_seconds and batch_seconds must be positive")


DEFAULT_POLICY = Policy()
STRICT_POLICY = Policy(
    require_source=True, duplicates_across_batches=True, rejected_copies_block=False
)
