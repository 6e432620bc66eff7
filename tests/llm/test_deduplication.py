"""Test near-duplicate document and line removal against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    reference_components,
    to_row_counter,
    documents,
    replace_random_words,
    nulls_first,
    generate_text,
    shingles,
    words,
)
from txnsieve.llm.line_dedup import CharShingleJaccard, drop_repeated_lines
from txnsieve.llm.near_duplicates import (
    WeightedWordJaccard,
    drop_near_duplicates,
    near_duplicate_classes,
)
from txnsieve.llm.queries import deduplicated_lines, duplicate_classes
from txnsieve.llm.similarity import banding, grouping
from txnsieve.llm.similarity.bounds import find_prunable_texts, select_prefix_elements
from txnsieve.llm.similarity.components import connected_components
from txnsieve.llm.similarity.measure import text_key
from txnsieve.llm.similarity.verification import verified_links
from txnsieve.operators import lookup
from txnsieve.workspace import scratch


def reference_duplicate_groups(rows: list[tuple]) -> list[list[tuple]]:
    """Return the rows of each near-duplicate group, sorted by ID."""
    shingle_counts = cache(lambda text: Counter(shingles(words(text), 5)))

    def are_similar(left: str, right: str) -> bool:
        overlap = sum(
            min(shingle_counts(left)[key], shingle_counts(right)[key])
            for key in shingle_counts(left).keys() & shingle_counts(right).keys()
        )
        return (
            overlap > 0
            and overlap
            / (shingle_counts(left).total() + shingle_counts(right).total() - overlap)
            >= 0.8
        )

    representatives = reference_components(
        {text or "" for _, text in rows}, are_similar
    )
    groups = {}
    for row in sorted(rows, key=lambda row: nulls_first(row[0])):
        groups.setdefault(representatives[row[1] or ""], []).append(row)
    return list(groups.values())


def reference_memberships(rows: list[tuple]) -> Counter:
    return Counter(
        (doc_id, members[0][0], len(members))
        for members in reference_duplicate_groups(rows)
        for doc_id, _ in members
    )


def reference_line_dedup(rows: list[tuple]) -> Counter:
    rows = sorted(set(rows), key=lambda row: nulls_first(row[0]))
    shingle_set = cache(lambda line: set(shingles(line, 5)))

    def are_similar(left: str, right: str) -> bool:
        min_size, max_size = sorted((len(shingle_set(left)), len(shingle_set(right))))
        return (
            min_size >= 0.79 * max_size
            and (overlap := len(shingle_set(left) & shingle_set(right)))
            / (min_size + max_size - overlap)
            >= 0.8
        )

    lines = {
        line.strip(" \t\r") for _, text in rows for line in (text or "").split("\n")
    } - {""}
    representatives = reference_components(lines, are_similar)
    seen = set()
    result = Counter()
    for doc_id, text in rows:
        output_lines, n_kept, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            representative = representatives.get(line.strip(" \t\r"))
            if representative in seen:
                n_removed += 1
                continue
            output_lines.append(line)
            if representative:
                seen.add(representative)
                n_kept += 1
        result[doc_id, text and "\n".join(output_lines), n_kept, n_removed] += 1
    return result


def make_templated_lines(count: int) -> list[str]:
    """Generate lines that differ only in a number: below the similarity threshold, but too similar to prune.

    Every tenth line also gets near-duplicate variants.
    """
    rng, lines = random.Random(count), []
    for i in range(count):
        number = "".join(rng.choices("0123456789", k=18))
        line = f"Thank you for your order, which has left our warehouse and can be followed under the number {number}"
        lines += (
            [line] if i % 10 else [line, f"{line[: -(1 + i % 7)]}xyz", line[i % 23 :]]
        )
    return sorted(set(lines))


@pytest.fixture(scope="module")
def odd_copies() -> list[tuple]:
    base = generate_text("base", 104)
    return [
        *EDGE_CASE_ROWS,
        (20, base),
        (21, base.upper().replace(" ", ", ")),
        (22, " ".join(base.split()[:84])),
        (23, " ".join(base.split()[21:])),
        (24, " ".join([base] * 3)),
        (25, replace_random_words(LONG_TEXT, 1, 50)),
        (26, "one!"),
        (27, "?! ... --"),
        (28, "!!!"),
        (29, generate_text("no id", 30)),
    ]


def test_sample_duplicate_classes_match_brute_force(spark, sample_dir, sample_texts):
    actual = duplicate_classes(spark, sample_dir).collect()
    assert Counter(row[:3] for row in actual) == reference_memberships(
        list(sample_texts.items())
    )
    assert (
        sum(row.keep for row in actual)
        == len({row.class_id for row in actual})
        < len(set(sample_texts.values()))
    )


def test_duplicate_classes_handle_edge_cases_and_threshold_boundary(spark, odd_copies):
    actual = to_row_counter(
        near_duplicate_classes(documents(spark, odd_copies, clashing=True))
    )
    assert actual == reference_memberships(odd_copies)
    # Sharing 80 of 100 shingles meets the threshold; sharing 79, or repeating the same shingles three times, does not.
    assert {
        (22, 20, 3),
        (23, 23, 1),
        (24, 24, 1),
        (25, 9, 2),
        (2, 1, 2),
        (28, 28, 1),
        (29, None, 2),
    } <= set(actual)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark, odd_copies):
    deduped_df = drop_near_duplicates(documents(spark, odd_copies, clashing=True))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    extra_values = ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    assert to_row_counter(deduped_df) == Counter(
        members[0] + extra_values for members in reference_duplicate_groups(odd_copies)
    )


@pytest.mark.parametrize(
    ("many_stray_blocks", "split_stray_blocks"), [(1, 1), (1, 1_000), (1_000, 1_000)]
)
def test_finds_all_duplicates_when_buckets_exceed_block_size(
    spark, monkeypatch, many_stray_blocks, split_stray_blocks
):
    monkeypatch.setattr(grouping, "MANY_STRAY_BLOCKS", many_stray_blocks)
    monkeypatch.setattr(grouping, "SPLIT_STRAY_BLOCKS", split_stray_blocks)
    monkeypatch.setattr(grouping, "TEXTS_PER_BLOCK", 4)
    monkeypatch.setattr(banding, "ENTRIES_PER_SHARD", 500)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_LANE", 20)
    passage = generate_text("passage", 150)
    near_duplicates = [
        replace_random_words(passage, seed, 1 + seed % 3) for seed in range(40)
    ]
    # These share LSH buckets with all other texts, but each matches only its own edited copy, if it has one.
    extended_texts = [f"{passage} {generate_text(seed, 50)}" for seed in range(35)]
    rows = list(
        enumerate(
            [
                passage,
                *near_duplicates,
                *extended_texts,
                *[replace_random_words(text, text, 3) for text in extended_texts[:20]],
            ]
        )
    )
    actual = to_row_counter(near_duplicate_classes(documents(spark, rows)))
    assert actual == reference_memberships(rows)
    assert Counter(size for _, _, size in actual) == {41: 41, 2: 40, 1: 15}


def test_prunes_only_texts_with_too_many_unique_shingles(spark):
    passage = generate_text("passage", 84)
    rows = [
        (1, n_unique, f"{passage} {generate_text(n_unique, n_unique)}")
        for n_unique in (0, 20, 21, 90)
    ] + [(2, 5, passage), (2, 6, "other")]
    groups_df = spark.createDataFrame(rows, "hub long, node long, text string")
    assert set(
        to_row_counter(find_prunable_texts(groups_df, WeightedWordJaccard()))
    ) == {(1, 21), (1, 90), (2, 5), (2, 6)}


def test_similar_texts_share_prefix_element_marked_leading_in_either(spark):
    rng, letters = random.Random(3), "abcdefghijklmn"
    texts = sorted(
        {
            "".join(sorted(rng.sample(letters, rng.randint(1, len(letters)))))
            for _ in range(400)
        }
    )
    groups_df = spark.createDataFrame(
        [(1, *row) for row in enumerate(texts)], "hub long, node long, text string"
    )
    prefixes = defaultdict(dict)
    with scratch(spark, "rarest") as workspace:
        for row in select_prefix_elements(
            groups_df, CharShingleJaccard(width=1), workspace
        ).collect():
            prefixes[texts[row.node]][row.element] = row.leads
    similarities = {
        (a, b): len({*a} & {*b}) / len({*a, *b}) for a, b in combinations(texts, 2)
    }
    assert 0.8 in similarities.values()
    for left, right in [
        (prefixes[a], prefixes[b])
        for (a, b), similarity in similarities.items()
        if similarity >= 0.8
    ]:
        assert any(
            left[element] or right[element] for element in left.keys() & right.keys()
        )
    assert all(len(prefixes[text]) <= len(text) // 5 + 1 for text in texts)


def test_deduplicates_templated_lines_without_comparing_all_pairs(spark, monkeypatch):
    candidate_counts = []

    def verified_links_spy(candidates_df, measure):
        candidate_counts.append(candidates_df.count())
        return verified_links(candidates_df, measure)

    monkeypatch.setattr(grouping, "verified_links", verified_links_spy)
    monkeypatch.setattr(grouping, "TEXTS_PER_BLOCK", 2)
    rows = list(enumerate(make_templated_lines(500)))
    expected, totals = reference_line_dedup(rows), []
    assert 50 < sum(n_removed for *_, n_removed in expected) < len(rows) / 2
    for split_threshold in (grouping.MANY_STRAY_BLOCKS, len(rows)):
        monkeypatch.setattr(grouping, "SPLIT_STRAY_BLOCKS", split_threshold)
        assert to_row_counter(drop_repeated_lines(documents(spark, rows))) == expected
        totals.append(candidate_counts[-1])
    assert 5 * totals[0] < totals[1]


def test_sample_line_dedup_matches_brute_force(spark, sample_dir, sample_texts):
    assert to_row_counter(
        deduplicated_lines(spark, sample_dir)
    ) == reference_line_dedup(list(sample_texts.items()))


def test_line_dedup_handles_edge_cases(spark):
    line = generate_text("line", 40)
    chain_words = generate_text("chain", 60).split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{line}\n\nOne\n  {line}\r\nOne.\n{replace_random_words(line, 1, 1)}\n"),
        (21, f"{replace_random_words(line, 2, 1)}\n{generate_text('no id', 30)}"),
        # Grouping is transitive: adjacent lines are similar, so all form one group even though the ends are dissimilar.
        *[
            (30 + step, " ".join(chain_words[2 * step : 2 * step + 40]))
            for step in range(10)
        ],
        (50, replace_random_words(LONG_TEXT, 1, 50)),
    ]
    result = drop_repeated_lines(documents(spark, rows, clashing=True))
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines_kept",
        "n_lines_removed",
    ]
    actual = to_row_counter(result, "doc_id", "text", "n_lines_kept", "n_lines_removed")
    assert actual == reference_line_dedup(rows)
    assert {
        (20, f"{line}\n\nOne.\n", 2, 3),
        (21, "", 0, 2),
        (39, "", 0, 1),
        (1, None, 0, 0),
    } <= set(actual)


def test_line_dedup_splits_text_once_for_banding_and_shuffles_it_once_for_rewrite(
    spark, monkeypatch
):
    banding_inputs = []

    def shared_buckets_spy(texts, *args):
        banding_inputs.append(texts)
        return banding.shared_buckets(texts, *args)

    monkeypatch.setattr(grouping, "shared_buckets", shared_buckets_spy)
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, -1)
    try:
        result = drop_repeated_lines(
            documents(spark, [(1, "first\nsecond"), (2, "second\nthird")])
        )
        read_plan, rewrite_plan = (
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*banding_inputs, result)
        )
    finally:
        spark.conf.set(conf_key, original_threshold)
    assert to_row_counter(result) == Counter(
        [(1, "first\nsecond", 2, 0), (2, "third", 1, 1)]
    )
    # One exchange shuffles the texts; the other shuffles the positions of the retained lines.
    assert (
        read_plan.count("split("),
        len(re.findall(r"\bExchange\b", rewrite_plan)),
    ) == (1, 2)


def test_shared_buckets_collapses_pairs_and_lists_members_of_larger_buckets(spark):
    nodes_by_group = {
        "alone": [1],
        "pair": [-2, 3],
        "three": [4, 5, 6],
        "crowd": [*range(10, 40)],
    }
    rows = [
        (node, generate_text(name, 10))
        for name, nodes in nodes_by_group.items()
        for node in nodes
    ]
    texts_df = spark.createDataFrame(rows * 5, "node long, text string")
    measure = CharShingleJaccard()
    buckets = defaultdict(list)
    for row in banding.shared_buckets(texts_df, len(rows), measure).collect():
        buckets[row.bucket].append((row.node, row.partner))
    assert buckets.pop(None) == [(-2, 3)]
    expected = [
        [(node, None) for node in nodes_by_group[name]] for name in ("three", "crowd")
    ] * measure.bands
    assert sorted(map(sorted, buckets.values())) == sorted(expected)


def test_line_dedup_keeps_distinct_lines_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        grouping,
        "text_key",
        lambda text: [(xxhash64(text) % 3).alias("node"), text_key(text)[1]],
    )
    rows = [
        (doc_id, f"{generate_text(doc_id % 20, 10)}\n{generate_text(doc_id % 7, 10)}")
        for doc_id in range(30)
    ]
    assert to_row_counter(
        drop_repeated_lines(documents(spark, rows))
    ) == reference_line_dedup(rows)


@pytest.mark.parametrize(
    "operator", [near_duplicate_classes, drop_near_duplicates, drop_repeated_lines]
)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_connected_components_spanning_multiple_tasks(spark):
    nodes = random.Random(1).sample(range(-(10**9), 10**9), 90)
    chain, star = nodes[:60], nodes[60:]
    edges = [*zip(chain, chain[1:]), *[(max(star), leaf) for leaf in star]]
    with scratch(spark, "components") as workspace:
        actual = connected_components(
            spark.createDataFrame(edges, "node long, other long"),
            workspace,
            links_per_task=25,
        )
        assert dict(actual.collect()) == {
            node: min(component) for component in (chain, star) for node in component
        }


def test_banding_recall_at_threshold_and_threshold_validation():
    assert WeightedWordJaccard().recall(0.8) > 0.99999
    assert CharShingleJaccard().recall(0.8) > 0.999
    with pytest.raises(ValueError, match="threshold"):
        WeightedWordJaccard(threshold=0)
