"""Near-duplicate document detection using the weighted Jaccard similarity of word shingles.

Shingles are weighted by frequency, so a text is not a duplicate of itself repeated ten times.
LSH banding of BagMinHash signatures generates candidate pairs, whose multiset overlap is then computed
exactly. A duplicate class is a connected component of the pairs that meet the threshold.

Edge cases:
    - A text with fewer words than the shingle width forms a single shingle.
    - A text with no words only matches exact duplicates; null is treated as an empty string.
    - Identical rows are duplicates of each other. A null `doc_id` sorts first.
    - Empty input gives empty output. Other columns do not affect matching, regardless of name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, isnull, lit, struct, when

from txnsieve.llm.kernels.bag_minhash import bag_minhash_signatures
from txnsieve.llm.kernels.hashing import GOLDEN_GAMMA
from txnsieve.llm.kernels.ragged import RaggedArray, concat_ranges
from txnsieve.llm.kernels.words import word_shingles
from txnsieve.llm.similarity.grouping import (
    select_group_representatives,
    cluster_similar_texts,
)
from txnsieve.llm.similarity.measure import TEXT_KEY, SimilarityMeasure, text_key
from txnsieve.llm.tables import graph_lookup, null_to_empty, materialize
from txnsieve.workspace import Folder, scratch


@dataclass(frozen=True)
class WeightedWordJaccard(SimilarityMeasure):
    """Jaccard similarity over word shingle multisets. The defaults miss about 5 per million pairs at the threshold."""

    width: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return word_shingles(texts, self.width)

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        return bag_minhash_signatures(*shingles.tally(), self.bands * self.band_size)

    def elements(self, shingles: RaggedArray) -> RaggedArray:
        """Convert each multiset to a set by encoding every occurrence of a shingle as a distinct element."""
        distinct, counts = shingles.tally()
        occurrences = concat_ranges(0, counts).astype(np.uint64)
        return RaggedArray(
            np.repeat(distinct.values, counts) + occurrences * GOLDEN_GAMMA,
            shingles.offsets,
        )


def near_duplicate_classes(
    docs: DataFrame, measure: WeightedWordJaccard = WeightedWordJaccard()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest `doc_id` in the class) and `class_size` for each input row."""
    doc_keys = materialize(docs.select("doc_id", *text_key(null_to_empty("text"))))
    with scratch(docs.sparkSession, "near-duplicates") as scratch_dir:
        distinct_texts, components = _find_distinct_texts_and_components(
            docs, doc_keys, measure, scratch_dir
        )
        members = materialize(distinct_texts.join(components, TEXT_KEY), scratch_dir)
        classes = members.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("rows").alias("rows")
        )
        class_lookup = graph_lookup(materialize(classes, scratch_dir), ["component"])
        near_duplicates = class_lookup.join(
            members.drop("first", "rows"), spread_by=TEXT_KEY
        )
        exact_duplicates = distinct_texts.filter("rows > 1").join(
            members, TEXT_KEY, "left_anti"
        )
        duplicates = materialize(
            near_duplicates.drop("component").unionByName(exact_duplicates)
        )
    docs_with_classes = graph_lookup(duplicates, TEXT_KEY).join(
        doc_keys, "left", spread_by=["doc_id"]
    )
    return docs_with_classes.select(
        "doc_id",
        when(isnull("rows"), col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("class_id"),
        coalesce("rows", lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, measure: WeightedWordJaccard = WeightedWordJaccard()
) -> DataFrame:
    """Keep exactly one row per duplicate class, the one with the smallest `doc_id`, preserving all columns."""
    with scratch(docs.sparkSession, "near-duplicates") as scratch_dir:
        doc_keys = docs.select("doc_id", *text_key(null_to_empty("text")))
        representatives = materialize(
            select_group_representatives(
                *_find_distinct_texts_and_components(
                    docs, doc_keys, measure, scratch_dir
                )
            )
        )
    keyed_docs = docs.select(
        struct("doc_id", *text_key(null_to_empty("text"))).alias("first"),
        struct("*").alias("row"),
    )
    return (
        keyed_docs.groupBy("first")
        .agg(first("row").alias("row"))
        .join(representatives, "first")
        .select("row.*")
    )


def _find_distinct_texts_and_components(
    docs: DataFrame,
    doc_keys: DataFrame,
    measure: WeightedWordJaccard,
    scratch_dir: Folder,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, each with its `first` document and `rows` count, and their connected components."""
    first_doc = F.min(struct("doc_id", *TEXT_KEY)).alias("first")
    distinct_texts = materialize(
        doc_keys.groupBy(*TEXT_KEY).agg(first_doc, count("*").alias("rows")),
        scratch_dir,
    )
    return distinct_texts, cluster_similar_texts(
        docs.select(null_to_empty("text").alias("text")),
        distinct_texts.count(),
        measure,
        scratch_dir,
    )
