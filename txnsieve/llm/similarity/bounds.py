"""Exact upper bounds on text similarity within a group, derived from each element's document frequency.

Both filters take (`hub`, `node`, `text`) rows, where `hub` is the group key, and their cost is linear in the input.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from txnsieve.llm.kernels.ragged import RaggedArray, text_chunk_slices
from txnsieve.llm.similarity.measure import SimilarityMeasure
from txnsieve.llm.tables import graph_lookup, materialize
from txnsieve.llm.workers import CHUNK_BYTES, Batches, map_batches
from txnsieve.workspace import Folder


def find_prunable_texts(groups: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return (`hub`, `node`) for texts that cannot be similar to any other text in their group.

    If `own` of a text's `size` elements are unique to it, its similarity to any other is at most 1 - own / size.
    """
    elements = _explode_elements(_build_element_sets(groups, measure))
    frequencies = elements.groupBy("hub", "element").agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        frequencies.filter("holders = 1")
        .groupBy("hub", "node", "size")
        .agg(count("*").alias("own"))
    )
    return unique_counts.filter(
        (col("size") - col("own")) / col("size") < measure.threshold
    ).select("hub", "node")


def select_prefix_elements(
    groups: DataFrame, measure: SimilarityMeasure, work_dir: Folder
) -> DataFrame:
    """Return each text's prefix elements as (`hub`, `node`, `element`, `leads`).

    Any two similar texts share a returned element for which `leads` is true in at least one of them.

    This is the prefix filter of Xiao, Wang, Lin and Yu (2008). With a text's elements ordered from rare
    to common, its overlap with another is at most `rest`, the element count from the first shared one
    onwards. The union has at least `size` elements, and at least 2 * size - rest if the other text is no
    smaller. An element is returned if the first bound meets the threshold, and `leads` if the second does too.
    """
    elements = _explode_elements(
        materialize(_build_element_sets(groups, measure), work_dir)
    )
    frequencies = materialize(
        elements.groupBy("hub", "element")
        .agg(count("*").alias("holders"))
        .filter("holders > 1"),
        work_dir,
    )
    shared = graph_lookup(frequencies, ["hub", "element"]).join(
        elements, spread_by=["node"]
    )
    frequency_window = Window.partitionBy("hub", "node").orderBy(
        desc("holders"), "element"
    )
    max_overlap = col("rest")
    size = col("size").cast("long")
    prefixes = shared.withColumn("rest", row_number().over(frequency_window)).filter(
        max_overlap / size >= measure.threshold
    )
    return prefixes.select(
        "hub",
        "node",
        "element",
        (max_overlap / (2 * size - max_overlap) >= measure.threshold).alias("leads"),
    )


def _build_element_sets(groups: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    schema = "hub long, node long, elements array<long>"
    return map_batches(
        groups.select("hub", "node", "text"), partial(_list_elements, measure), schema
    )


def _explode_elements(element_sets: DataFrame) -> DataFrame:
    with_size = element_sets.withColumn("size", F.size("elements"))
    return with_size.select("hub", "node", "size", explode("elements").alias("element"))


def _list_elements(
    measure: SimilarityMeasure, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
            element_sets = measure.elements(measure.shingles(batch["text"][chunk]))
            elements = RaggedArray(
                element_sets.values.view(np.int64), element_sets.offsets
            ).to_lists()
            yield batch[chunk].drop_columns("text").append_column("elements", elements)
