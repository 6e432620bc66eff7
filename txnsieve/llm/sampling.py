"""Deterministic, size-limited stratified sampling of labelled texts for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

MAX_LABELS = 256

_HASH_RANGE = 1 << 53
_OVERSAMPLING_FACTOR = 1.5


def sample_per_label(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most `sample_size` distinct (`label`, `text`) rows per label, excluding rows where either is null.

    Sampling is based on the text's hash, so the result is independent of row order and partitioning.
    Only about 1.5 * `sample_size` rows per label pass the scan filter, regardless of input size.
    """
    df = labelled_df.select("label", "text").filter(isnotnull("label"))
    label_counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    if not label_counts:
        return df

    fractions = create_map(
        *[
            lit(value)
            for label, count in label_counts
            for value in (label, _OVERSAMPLING_FACTOR * sample_size / count)
        ]
    )
    normalized_hash = pmod(xxhash64("text"), lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = df.filter(
        isnotnull("text") & (normalized_hash < fractions[col("label")])
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("label").orderBy(normalized_hash, "text")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(col("rank") <= sample_size)
        .drop("rank")
    )
