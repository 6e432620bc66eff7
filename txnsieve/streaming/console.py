"""Log report lines while a job is running."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from txnsieve.config import MESSAGES_PER_TRIGGER

log = logging.getLogger(__name__)

# Large enough to log a full batch at the default number of messages per trigger.
MAX_LINES = MESSAGES_PER_TRIGGER


def is_log_level_enabled(level: int = logging.INFO) -> bool:
    """Return whether logging is enabled at `level`. If not, callers can skip computing the lines."""
    return log.isEnabledFor(level)


def log_tail(
    title: str, df: DataFrame, order_by: Sequence[str], level: int = logging.INFO
) -> None:
    """Log the last `MAX_LINES` rows, sorted by `order_by`, as an aligned table, with a count of any omitted rows."""
    tail_df = df.orderBy(*map(desc, order_by)).limit(MAX_LINES + 1)
    rows = tail_df.select(
        *[coalesce(col(name).cast("string"), lit("")) for name in df.columns]
    ).collect()
    if len(rows) > MAX_LINES:
        title = f"{title} ({df.count() - MAX_LINES:,} earlier lines left out)"
    table = [df.columns, *reversed(rows[:MAX_LINES])]
    widths = [max(map(len, column)) for column in zip(*table)]
    lines = (
        "  ".join(cell.rjust(width) for cell, width in zip(row, widths))
        for row in table
    )
    log.log(level, "%s\n%s", title, "\n".join(lines))
