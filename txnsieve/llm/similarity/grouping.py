"""Cluster similar texts so that every pair sharing an LSH band is either compared or already connected.

1. The most central text of each shared bucket becomes its hub. Buckets with the same hub form one
   candidate group, so a text is shuffled about once instead of once per band.
2. Each group is split into blocks of bounded size. Texts in a block are compared with each other and
   with the hub, which connects a near-duplicate cluster of any size in linear time.
3. In multi-block groups, unmatched texts (those not yet connected to the hub, flagged `is_stray`) are
   compared with all others, two blocks at a time. No candidate is missed, and no task holds a whole bucket.
   If many are unmatched, as when a passage is quoted throughout the corpus, texts with too many unique
   shingles to meet the threshold with any other are pruned first.
4. If very many unmatched texts remain, as with texts generated from one template, the group is split by
   its texts' rarest shingles. Similar texts always share a subgroup, and the template itself creates none.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from txnsieve.llm.similarity.banding import shared_buckets
from txnsieve.llm.similarity.bounds import find_prunable_texts, select_prefix_elements
from txnsieve.llm.similarity.components import connected_components
from txnsieve.llm.similarity.measure import TEXT_KEY, SimilarityMeasure, text_key
from txnsieve.llm.similarity.verification import verified_links
from txnsieve.llm.tables import graph_lookup, materialize
from txnsieve.operators.lookup import LookupTable
from txnsieve.workspace import Folder

TEXTS_PER_BLOCK = 256
BYTES_PER_BLOCK = 512 * 1024
# With at least this many unmatched blocks, counting a group's shingles is cheaper than comparing all pairs.
MANY_STRAY_BLOCKS = 8
# With at least this many, ranking every text's shingles by those counts is also cheaper.
SPLIT_STRAY_BLOCKS = 128


def cluster_similar_texts(
    texts: DataFrame,
    num_distinct_texts: int,
    measure: SimilarityMeasure,
    work_dir: Folder,
) -> DataFrame:
    """Return the key (`node`, `check`) and `component` of every distinct text that has a near-duplicate.

    Args:
        texts: a non-null `text` column, which may contain duplicates. It is scanned twice.
        num_distinct_texts: approximate distinct count, used only to size a shuffle.
        work_dir: holds the intermediate tables, and must exist for as long as the result is used.
    """
    keyed = texts.select(*text_key("text"), "text")
    buckets = materialize(shared_buckets(keyed, num_distinct_texts, measure), work_dir)
    candidates = materialize(
        _join_texts(_assign_hubs(buckets, work_dir), keyed), work_dir
    )
    return candidates.select(*TEXT_KEY).join(
        _cluster_candidates(candidates, measure, work_dir), "node"
    )


def select_group_representatives(
    first_occurrences: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the minimum `first` per cluster or unclustered text, given one (`node`, `check`, `first`) row per distinct text."""
    representatives = (
        first_occurrences.join(clusters, TEXT_KEY)
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    return (
        first_occurrences.join(clusters, TEXT_KEY, "left_anti")
        .select("first")
        .union(representatives.select("first"))
    )


def find_first_occurrences(
    texts: DataFrame, measure: SimilarityMeasure, work_dir: Folder
) -> DataFrame:
    """Return the minimum `place` of each cluster of identical or similar texts.

    Intended for texts so short that even their keys are a significant cost. The shuffle that fetches the
    candidates' texts also removes exact duplicates, and only candidates are joined afterwards.

    Args:
        texts: (`text`, `place`) rows with non-null texts, which may contain duplicates. They are scanned three times.
        work_dir: holds the intermediate tables, and must exist for as long as the result is used.
    """
    keyed = texts.select(*text_key("text"), "place", "text")
    buckets = materialize(shared_buckets(keyed, texts.count(), measure), work_dir)
    deduplicated = materialize(
        _deduplicate_by_node(keyed, _assign_hubs(buckets, work_dir)), work_dir
    )
    candidates = deduplicated.filter(isnotnull("bytes"))
    singletons = deduplicated.filter(isnull("bytes"))
    clustered = candidates.select("node", "place").join(
        _cluster_candidates(candidates, measure, work_dir), "node", "left"
    )
    representatives = clustered.groupBy(coalesce("component", "node")).agg(
        F.min("place").alias("place")
    )
    return (
        singletons.select("place")
        .union(representatives.select("place"))
        .union(_recover_hash_collisions(keyed, deduplicated, work_dir))
    )


def _cluster_candidates(
    candidates: DataFrame, measure: SimilarityMeasure, work_dir: Folder
) -> DataFrame:
    """Return (`node`, `component`) for the candidates (`node`, `hubs`, `bytes`, `text`) with a verified match."""
    members = candidates.select(explode("hubs").alias("hub"), "node", "bytes", "text")
    block_counts = materialize(
        members.groupBy("hub")
        .agg(_num_blocks(lit(True)).alias("blocks"))
        .filter("blocks > 1"),
        work_dir,
    )
    large_groups = graph_lookup(block_counts, ["hub"])

    components = connected_components(
        verified_links(_build_hub_cells(members, large_groups), measure), work_dir
    )
    if large_groups.size.rows:
        pruned = _prune_candidates(
            _flag_unmatched(members, large_groups, components, work_dir),
            measure,
            work_dir,
        )
        remaining_edges = verified_links(
            _build_unmatched_cells(pruned, work_dir), measure
        )
        components = connected_components(remaining_edges.union(components), work_dir)
    return components


def _assign_hubs(bucket_rows: DataFrame, work_dir: Folder) -> DataFrame:
    """Return (`node`, `hubs`). A bucket's hub is the member whose buckets have the largest total size."""
    pairs = bucket_rows.filter(isnotnull("partner"))
    buckets = bucket_rows.select("bucket", "node").dropna()
    # Most buckets hold two texts and need no ranking: `partner` is the hub.
    pair_assignments = pairs.select(
        explode(array("node", "partner")).alias("node"), col("partner").alias("hub")
    )

    bucket_sizes = graph_lookup(
        materialize(
            buckets.groupBy("bucket").agg(F.count("*").alias("size")), work_dir
        ),
        ["bucket"],
    )
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("reach")
    scored = materialize(
        bucket_sizes.join(buckets, spread_by=["node"]).select(
            "bucket", "node", centrality
        ),
        work_dir,
    )
    hubs = materialize(
        scored.groupBy("bucket").agg(
            F.max(struct("reach", "node"))["node"].alias("hub")
        ),
        work_dir,
    )
    bucket_assignments = (
        graph_lookup(hubs, ["bucket"])
        .join(scored, spread_by=["node"])
        .select("node", "hub")
    )
    return (
        pair_assignments.union(bucket_assignments)
        .distinct()
        .groupBy("node")
        .agg(collect_list("hub").alias("hubs"))
    )


def _join_texts(nodes: DataFrame, keyed: DataFrame) -> DataFrame:
    """Join one text to each node. Duplicates are combined before the shuffle, so a frequent text is not a hot key."""
    distinct = keyed.groupBy("node").agg(
        F.min(struct("check", "text")).alias("content")
    )
    return (
        distinct.join(nodes, "node")
        .select("node", "hubs", "content.*")
        .withColumn("bytes", octet_length("text"))
    )


def _deduplicate_by_node(keyed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep one text per node, with its minimum `place`. `hubs`, `text` and `bytes` are set only for those in `nodes`.

    `chosen_check` identifies the retained text if several hash to the same node, and is null otherwise.
    """
    distinct = keyed.groupBy("node").agg(
        F.min(struct("check", "place", "text")).alias("content"),
        F.max("check").alias("last_check"),
    )
    text = when(isnotnull("hubs"), col("content.text"))
    return distinct.join(nodes, "node", "left").select(
        "node",
        "content.place",
        "hubs",
        text.alias("text"),
        octet_length(text).alias("bytes"),
        nullif("content.check", "last_check").alias("chosen_check"),
    )


def _recover_hash_collisions(
    keyed: DataFrame, deduplicated: DataFrame, work_dir: Folder
) -> DataFrame:
    """Return the minimum `place` of each text dropped by a `node` hash collision, as happens with billions of texts."""
    collisions = graph_lookup(
        materialize(deduplicated.select("node", "chosen_check").dropna(), work_dir),
        ["node"],
    )
    if not collisions.size.rows:
        return deduplicated.select("place").limit(0)
    dropped = collisions.join(keyed.drop("text"), spread_by=["place"]).filter(
        "check <> chosen_check"
    )
    return dropped.groupBy(*TEXT_KEY).agg(F.min("place").alias("place")).select("place")


def _num_blocks(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by a group's texts that satisfy `condition`."""
    count = count_if(condition)
    total_bytes = F.sum(when(condition, col("bytes")).otherwise(0))
    return least(
        count,
        greatest(ceil(count / TEXTS_PER_BLOCK), ceil(total_bytes / BYTES_PER_BLOCK)),
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("hub", "node"), num_blocks)


def _build_hub_cells(members: DataFrame, large_groups: LookupTable) -> DataFrame:
    num_blocks = coalesce("blocks", lit(1))
    hub_blocks = when(col("node") == col("hub"), sequence(lit(0), num_blocks - 1))
    assigned = large_groups.join(members, "left", spread_by=["node"]).select(
        "hub",
        "node",
        "text",
        explode(hub_blocks.otherwise(array(_assign_block(num_blocks)))).alias("block"),
    )
    return assigned.select(xxhash64("hub", "block").alias("cell"), "node", "text")


def _flag_unmatched(
    members: DataFrame,
    large_groups: LookupTable,
    components: DataFrame,
    work_dir: Folder,
) -> DataFrame:
    """Return the members of multi-block groups, with `is_stray` true for those not connected to their hub."""
    hub_components = components.select(
        col("node").alias("hub"), col("component").alias("hub_component")
    )
    hub_lookup = graph_lookup(
        materialize(
            large_groups.facts.select("hub").join(hub_components, "hub", "left"),
            work_dir,
        ),
        ["hub"],
    )
    with_components = hub_lookup.join(members, spread_by=["node"]).join(
        components, "node", "left"
    )
    is_unmatched = coalesce("component", "node") != coalesce("hub_component", "hub")
    return materialize(
        with_components.select(
            "hub", "node", "bytes", "text", is_unmatched.alias("is_stray")
        ),
        work_dir,
    )


def _count_blocks_by_hub(members: DataFrame) -> DataFrame:
    is_unmatched = col("is_stray")
    return members.groupBy("hub").agg(
        _num_blocks(is_unmatched).alias("strays"),
        _num_blocks(~is_unmatched).alias("settled"),
    )


def _prune_candidates(
    members: DataFrame, measure: SimilarityMeasure, work_dir: Folder
) -> DataFrame:
    """Reduce the pairs to compare in groups with many unmatched texts, without losing any similar pair."""
    hubs_to_prune = (
        _count_blocks_by_hub(members)
        .filter(col("strays") >= MANY_STRAY_BLOCKS)
        .select("hub")
    )
    if hubs_to_prune.isEmpty():
        return members
    groups_to_prune = graph_lookup(materialize(hubs_to_prune, work_dir), ["hub"]).join(
        members, spread_by=["node"]
    )
    remaining = materialize(
        members.join(
            find_prunable_texts(groups_to_prune, measure), ["hub", "node"], "left_anti"
        ),
        work_dir,
    )
    return _split_by_rare_elements(remaining, measure, work_dir)


def _split_by_rare_elements(
    members: DataFrame, measure: SimilarityMeasure, work_dir: Folder
) -> DataFrame:
    """Split groups with very many unmatched texts into one subgroup per rare element, if that shuffles less text.

    Every pair that a subgroup must compare includes an unmatched text and a text for which `leads` is true.
    Comparing either set against all other texts is therefore enough, so the smaller one is flagged `is_stray`.
    """
    unmatched_blocks = _num_blocks(col("is_stray"))
    leader_blocks = _num_blocks(col("leads"))
    sizes = members.groupBy("hub").agg(
        unmatched_blocks.alias("strays"),
        (unmatched_blocks * F.sum("bytes")).alias("traffic"),
    )
    oversized = graph_lookup(
        materialize(
            sizes.filter(col("strays") >= SPLIT_STRAY_BLOCKS).drop("strays"), work_dir
        ),
        ["hub"],
    )
    if not oversized.size.rows:
        return members

    prefixes = select_prefix_elements(
        oversized.join(members, spread_by=["node"]), measure, work_dir
    )
    entries = materialize(
        prefixes.join(members.drop("text"), ["hub", "node"]), work_dir
    )
    subgroups = entries.groupBy("hub", "element").agg(
        F.count("*").alias("texts"),
        (leader_blocks < unmatched_blocks).alias("by_leaders"),
        (least(unmatched_blocks, leader_blocks) * F.sum("bytes")).alias("traffic"),
    )
    subgroups = materialize(subgroups.filter("texts > 1 AND traffic > 0"), work_dir)
    shuffle_costs = oversized.facts.join(
        subgroups.groupBy("hub").agg(F.sum("traffic").alias("in_parts")), "hub", "left"
    )
    hubs_to_split = graph_lookup(
        materialize(
            shuffle_costs.filter("zeroifnull(in_parts) < traffic").select("hub"),
            work_dir,
        ),
        ["hub"],
    )

    selected = materialize(
        hubs_to_split.join(subgroups, spread_by=["element"]).select(
            "hub", "element", "by_leaders"
        ),
        work_dir,
    )
    subgroup_members = graph_lookup(selected, ["hub", "element"]).join(
        entries, spread_by=["node"]
    )
    regrouped = subgroup_members.join(
        members.select("hub", "node", "text"), ["hub", "node"]
    ).select(
        xxhash64("hub", "element").alias("hub"),
        "node",
        "bytes",
        "text",
        when(col("by_leaders"), col("leads"))
        .otherwise(col("is_stray"))
        .alias("is_stray"),
    )
    return materialize(
        hubs_to_split.join(members, "left_anti", spread_by=["node"]).unionByName(
            regrouped
        ),
        work_dir,
    )


def _build_unmatched_cells(members: DataFrame, work_dir: Folder) -> DataFrame:
    """Build cells that compare each block of unmatched texts with itself and with every other block in its group."""
    is_unmatched = col("is_stray")
    unmatched_blocks = col("strays")
    matched_blocks = col("settled")
    block = when(is_unmatched, _assign_block(unmatched_blocks)).otherwise(
        unmatched_blocks + _assign_block(matched_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    with_counts = graph_lookup(
        materialize(
            _count_blocks_by_hub(members).filter(unmatched_blocks > 0), work_dir
        ),
        ["hub"],
    ).join(members, spread_by=["node"])
    paired = with_counts.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    # A cell compares all its texts, so a block is paired with itself only if it is the group's only block.
    required = paired.filter(
        (col("block") != col("partner")) | (unmatched_blocks + matched_blocks == 1)
    )
    cell = xxhash64("hub", least("block", "partner"), greatest("block", "partner"))
    return required.select(cell.alias("cell"), "node", "text")
