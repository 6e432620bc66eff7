"""Extract the main text of web pages by removing the boilerplate shared across a host's pages.

The first pass hashes the element subtrees of every page and counts them per host. Subtrees that recur on
many pages form the host's template, and the second pass removes them regardless of tag or class.
Frequency counts miss boilerplate that varies between pages, such as comments and rotating ads, and find
nothing on single-page hosts. Any remaining blocks that the markup identifies as boilerplate are therefore
dropped too, and if the page marks up an article, only the article is kept. Otherwise, a trailing section
that starts with a recurring heading, such as "Comments", is treated as part of the template.

Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are
joined with newlines in document order. A `<br>` ends a block.

Edge cases:
    - Null or empty HTML produces an empty string. Unclosed and unmatched tags are tolerated at any depth.
    - A page whose `url` is null or has no host is not assigned to a site and has no template.
    - Pages are deduplicated by host and content before counting, so copies of an article are not
      mistaken for a template.
    - Every row gets its own text, including duplicates, and an empty DataFrame produces an empty result.
      Columns other than `page_id`, `url` and `html` are ignored.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_intdigest

from txnsieve.llm.kernels.markup import SUBHEADING_TAGS, Page, Zone
from txnsieve.llm.kernels.ragged import RaggedArray, decode_strings
from txnsieve.llm.tables import materialize
from txnsieve.llm.workers import Batches, map_batches
from txnsieve.operators.lookup import LookupTable
from txnsieve.workspace import scratch


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's distinct pages a template subtree must appear on."""

    pages: int
    share: float

    def __post_init__(self) -> None:
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError(
                "recurring takes at least two pages, and a share above 0 and at most 1"
            )


LAYOUT_THRESHOLD = RecurrenceThreshold(pages=3, share=0.01)
# Paragraphs, headlines and article fragments may be quoted on many pages, so require them to appear on nearly all.
CONTENT_THRESHOLD = RecurrenceThreshold(pages=5, share=0.8)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    host = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)",
        1,
    )
    return coalesce(lower(host), lit(""))


def detect_site_templates(
    pages_df: DataFrame,
    layout_threshold: RecurrenceThreshold = LAYOUT_THRESHOLD,
    content_threshold: RecurrenceThreshold = CONTENT_THRESHOLD,
) -> DataFrame:
    """Return one row per `host` that has a `template`, an array of the hashes of its recurring subtrees.

    Each array has at most (average subtrees per page) / share entries, regardless of the host's page count.
    """
    host_pages_df = pages_df.select(extract_host("url").alias("host"), "html").filter(
        "host <> ''"
    )
    schema = "host string, content long, subtrees array<struct<hash: long, is_content: boolean>>"
    hashed_df = map_batches(host_pages_df, _hash_subtrees, schema)

    def get_threshold(field_name: str) -> Column:
        return when(
            col("is_content"), getattr(content_threshold, field_name)
        ).otherwise(getattr(layout_threshold, field_name))

    with scratch(pages_df.sparkSession, "site-templates") as scratch_dir:
        deduped_df = materialize(
            hashed_df.groupBy("host", "content").agg(
                F.min("subtrees").alias("subtrees")
            ),
            scratch_dir,
        )
        page_count_lookup = LookupTable(
            materialize(
                deduped_df.groupBy("host").agg(count("*").alias("host_pages")),
                scratch_dir,
            ),
            ["host"],
        )
        subtree_counts_df = (
            deduped_df.select("host", inline("subtrees"))
            .groupBy("host", "hash", "is_content")
            .count()
        )
        candidates_df = materialize(
            subtree_counts_df.filter(col("count") >= get_threshold("pages")),
            scratch_dir,
        )
        page_share = col("count") / col("host_pages")
        recurring_df = page_count_lookup.join(candidates_df, spread_by=["hash"]).filter(
            page_share >= get_threshold("share")
        )
        return materialize(
            recurring_df.groupBy("host").agg(collect_list("hash").alias("template"))
        )


def extract_main_text(
    pages_df: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return one row per page with `page_id`, `url`, `text` and `n_template_blocks` (template blocks removed).

    `templates` is the output of `detect_site_templates`. By default, templates are detected from `pages_df`.
    """
    templates = LookupTable(
        detect_site_templates(pages_df) if templates is None else templates, ["host"]
    )
    host_pages_df = pages_df.select(
        col("page_id").cast("long"), "url", "html", extract_host("url").alias("host")
    )
    joined_df = templates.join(
        host_pages_df, "left", spread_by=["page_id", "url"]
    ).drop("host")
    return map_batches(
        joined_df,
        _extract_text_batches,
        "page_id long, url string, text string, n_template_blocks long",
    )


def _hash_subtrees(batches: Batches) -> Iterator[pa.RecordBatch]:
    subtree_type = pa.struct([("hash", pa.int64()), ("is_content", pa.bool_())])
    for batch in batches:
        content_hashes, subtrees = [], []
        for page in map(Page, decode_strings(batch["html"])):
            content = "\n".join(block.text for block in page.blocks if block.zone)
            content_hashes.append(xxh3_64_intdigest(content.encode()) >> 1)
            subtrees.append(
                sorted(
                    {
                        (subtree.hash, subtree.may_be_content)
                        for subtree in page.subtrees
                    }
                )
            )
        columns = [
            batch["host"],
            pa.array(content_hashes, pa.int64()),
            pa.array(subtrees, pa.list_(subtree_type)),
        ]
        yield pa.record_batch(columns, ["host", "content", "subtrees"])


def _extract_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pages = zip(
            decode_strings(batch["html"]), RaggedArray.of_lists(batch["template"])
        )
        texts, removed_counts = zip(
            *[
                _extract_page_text(Page(html), set(template.tolist()))
                for html, template in pages
            ]
        )
        columns = [
            batch["page_id"],
            batch["url"],
            pa.array(texts, pa.string()),
            pa.array(removed_counts, pa.int64()),
        ]
        yield pa.record_batch(columns, ["page_id", "url", "text", "n_template_blocks"])


def _extract_page_text(page: Page, template_hashes: set[int]) -> tuple[str, int]:
    depth_changes = [0] * (len(page.blocks) + 1)
    for subtree in page.subtrees:
        if subtree.hash in template_hashes:
            depth_changes[subtree.first] += 1
            depth_changes[subtree.end] -= 1
    non_template_indices = [
        i for i, depth in enumerate(accumulate(depth_changes[:-1])) if not depth
    ]

    main_zone = max([Zone.BODY, *(page.blocks[i].zone for i in non_template_indices)])
    main_indices = [i for i in non_template_indices if page.blocks[i].zone == main_zone]
    if main_zone != Zone.ARTICLE:
        main_indices = [i for i in main_indices if not page.blocks[i].is_mostly_links]
        main_indices = _drop_trailing_template_section(
            page, main_indices, set(non_template_indices)
        )
    return "\n".join(page.blocks[i].text for i in main_indices), len(page.blocks) - len(
        non_template_indices
    )


def _drop_trailing_template_section(
    page: Page, main_indices: list[int], non_template_indices: set[int]
) -> list[int]:
    """Drop a trailing section that starts with a template heading, if it follows an `<h1>` and further content."""
    headline_pos = next(
        (pos for pos, i in enumerate(main_indices[:-1]) if page.blocks[i].tag == "h1"),
        None,
    )
    if headline_pos is None:
        return main_indices
    section_starts = [
        subtree.first
        for subtree in page.subtrees
        if main_indices[headline_pos + 1]
        < subtree.first
        <= main_indices[-1]
        < subtree.end
        and subtree.first not in non_template_indices
        and page.blocks[subtree.first].tag in SUBHEADING_TAGS
    ]
    return (
        main_indices[: bisect_left(main_indices, min(section_starts))]
        if section_starts
        else main_indices
    )
