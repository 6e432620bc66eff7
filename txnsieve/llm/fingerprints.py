"""Scaled MinHash sketches: all word-shingle hashes of a text that fall below a fixed fraction of the hash range.

Unlike a fixed-size sketch, a scaled sketch grows with its text and samples every text at the same rate.
The sketch of a union is therefore the union of the sketches, and the containment of a short text in a
much longer one can be estimated without bias.

Edge cases:
    - A text with fewer words than the shingle width produces a single shingle.
    - A null or empty text has an empty sketch, and so may any short text. Two empty sketches have a
      Jaccard similarity of 1, and an empty sketch is fully contained in any other.
    - These are column functions: every row gets its own value, including duplicates. An empty DataFrame
      stays empty, and other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    conv,
    explode,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sort_array,
    transform,
    when,
)

from txnsieve.llm.kernels.ragged import RaggedArray
from txnsieve.llm.kernels.words import word_shingles
from txnsieve.llm.workers import make_text_udf

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class SketchConfig:
    """Sample `width`-word shingles at a rate of 1 / `one_in`. Only sketches with the same config are comparable."""

    one_in: int = 8
    width: int = 5

    def __post_init__(self) -> None:
        if min(self.one_in, self.width) < 1:
            raise ValueError("the settings of a scale must be positive")

    @property
    def highest_hash(self) -> int:
        return _MAX_HASH // self.one_in


def compute_sketch(text: Column | str, config: SketchConfig = SketchConfig()) -> Column:
    """Compute the sketch of a text as a sorted array of distinct, non-negative hashes."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles = word_shingles(texts, config.width)
        hashes = RaggedArray((shingles.values >> 1).view(np.int64), shingles.offsets)
        return hashes.keep(hashes.values <= config.highest_hash).distinct().to_lists()

    return make_text_udf(sketch_batch, "array<long>")(text)


def downsample_sketch(sketch: Column | str, config: SketchConfig) -> Column:
    """Downsample a sketch to the lower sampling rate in `config` without rereading the text."""
    return F.filter(sketch, lambda value: value <= config.highest_hash)


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def merge_sketches_by_group(
    df: DataFrame, sketch_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Merge sketches per group into (`group_cols`..., `hash`) rows, since a merged sketch may not fit in one task."""
    return df.select(*group_cols, explode(sketch_col).alias("hash")).distinct()


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts from their sketches."""
    return _size_ratio(array_intersect(left, right), array_union(left, right))


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction (0 to 1) of shingles in `query` that also occur in `reference`."""
    return _size_ratio(array_intersect(query, reference), query)


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(fingerprint: Column | str) -> Column:
    """Deserialize a sketch produced by `to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def _size_ratio(subset: Column, superset: Column | str) -> Column:
    return when(array_size(superset) == 0, 1.0).otherwise(
        array_size(subset) / array_size(superset)
    )
