"""Corpus-wide removal of exact and near-duplicate lines.

Lines are compared by the Jaccard similarity of their character shingles, after trimming spaces, tabs and
carriage returns. MinHash LSH banding generates candidate pairs, which are then verified exactly. Only the
first line of each connected component is kept, ordered by `doc_id` and then position.

Edge cases:
    - Blank lines are treated as formatting and always kept. Null or empty text is returned unchanged.
    - A line shorter than the shingle width forms a single shingle, so it only matches exact duplicates.
    - Rows with the same `doc_id` and text are deduplicated to one row. Other rows that share a `doc_id`
      are ordered by a hash of their text, and a null `doc_id` sorts first.
    - Empty input gives empty output. Other columns pass through regardless of name, except that the two
      count columns overwrite existing columns with the same names.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    get,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from txnsieve.llm.kernels.hashing import odd_multipliers, shingle_hashes
from txnsieve.llm.kernels.ragged import RaggedArray
from txnsieve.llm.similarity.grouping import find_first_occurrences
from txnsieve.llm.similarity.measure import SimilarityMeasure
from txnsieve.llm.tables import materialize
from txnsieve.operators.evaluation import with_columns_evaluated_once
from txnsieve.workspace import scratch

_WHITESPACE_CHARS = " \t\r"


@dataclass(frozen=True)
class CharShingleJaccard(SimilarityMeasure):
    """Jaccard similarity over character shingle sets. The defaults give 99.93% recall for pairs at the threshold."""

    width: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_size: int = 6

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return shingle_hashes(RaggedArray.of_code_points(texts), self.width)

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Compute each row's MinHash signature. Each permutation multiplies the previous one by an odd number."""
        permuted = shingles.values.astype(np.uint32)
        min_hashes = np.empty((self.bands * self.band_size, len(shingles)), np.uint32)
        for multiplier, output_row in zip(
            odd_multipliers(len(min_hashes)).astype(np.uint32), min_hashes
        ):
            permuted *= multiplier
            np.minimum.reduceat(permuted, shingles.offsets[:-1], out=output_row)
        return min_hashes.T

    def elements(self, shingles: RaggedArray) -> RaggedArray:
        return shingles.distinct()


def drop_repeated_lines(
    docs: DataFrame, measure: CharShingleJaccard = CharShingleJaccard()
) -> DataFrame:
    """Remove duplicate lines from `text`, and add the `n_lines_kept` and `n_lines_removed` columns.

    Both counts exclude blank lines.
    """
    # Exploding a named column would make Spark infer a filter on it, splitting every text two extra times.
    exploded = docs.select(_document_key(), "text").select(
        "document", posexplode(_lines("text"))
    )
    lines = exploded.select(
        _trim_line(col("col")).alias("text"), struct("document.*", "pos").alias("place")
    )
    with scratch(docs.sparkSession, "line-dedup") as scratch_dir:
        first_occurrences = find_first_occurrences(
            lines.filter("text <> ''"), measure, scratch_dir
        ).select("place.*")
        positions = first_occurrences.groupBy("doc_id", "version").agg(
            collect_list("pos").alias("kept")
        )
        positions_by_doc = materialize(
            positions.select(struct("doc_id", "version").alias("document"), "kept")
        )

    # Cast to the stored key's exact type so the join reuses the groupBy shuffle instead of reshuffling the texts.
    join_key = (
        _document_key()
        .cast(positions_by_doc.schema["document"].dataType)
        .alias("document")
    )
    distinct_docs = (
        docs.select(join_key, struct("*").alias("row"))
        .groupBy("document")
        .agg(first("row").alias("row"))
    )
    return _rebuild_text(distinct_docs.join(positions_by_doc, "document", "left"))


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("version")).alias("document")


def _lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. `btrim` scans the whole string, so it is only applied to lines that need it."""
    is_padded = reduce(
        or_, [line.startswith(char) | line.endswith(char) for char in _WHITESPACE_CHARS]
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE_CHARS))).otherwise(line)


def _rebuild_text(df: DataFrame) -> DataFrame:
    """Rebuild the text of each `row` from its blank lines and the lines at the positions in `kept`."""
    df = with_columns_evaluated_once(df, lines=_lines("row.text"))
    blank_positions = array_compact(
        transform("lines", lambda line, pos: when(_trim_line(line) == "", pos))
    )
    df = with_columns_evaluated_once(df, blanks=blank_positions)
    kept_positions = coalesce("kept", array().cast("array<int>"))
    text = array_join(
        transform(
            sort_array(concat(kept_positions, "blanks")), lambda pos: get("lines", pos)
        ),
        "\n",
    )
    num_removed = zeroifnull(
        array_size("lines") - array_size("blanks") - array_size(kept_positions)
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("n_lines_kept", array_size(kept_positions).cast("long"))
        .withField("n_lines_removed", num_removed.cast("long"))
    )
    return df.select(row.alias("row")).select("row.*")
