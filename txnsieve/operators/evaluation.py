"""Prevent expensive expressions from being evaluated more than once per row.

Catalyst inlines a regular column's expression into every filter that references it, which would parse
a payload once per rule. It cannot inline through a generator, so these helpers use a single-row
generator as an optimization barrier. Filters on other columns are still pushed down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline_outer


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once per row and add its fields as columns."""
    return df.select("*", inline_outer(array(struct)))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but each new column is evaluated exactly once per row."""
    return with_struct_fields(
        df, F.struct(*[column.alias(name) for name, column in columns.items()])
    )
