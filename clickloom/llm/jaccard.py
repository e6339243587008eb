"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one *node*, which gets one key per MinHash band.
2. Nodes that share a key form an LSH bucket. Similar nodes share many buckets, so each node can be
   dropped from its few largest ones and still be paired with all its matches. This empties the hot
   buckets caused by common passages.
3. Overlapping buckets are merged into *candidate groups*. After a single shuffle of all texts by
   digest, each text is shuffled to its one or two groups rather than to each of its buckets.
4. Oversized groups are split by an exact prefix filter, which separates texts that share only a
   template. If a subgroup is still oversized, the nodes within half the maximum distance of its
   consensus form a *core*. By the triangle inequality they are all linked, so pairwise comparison
   is skipped. When only clusters are needed, any connected set of nodes can serve as a core.
5. The rest is partitioned into blocks of bounded size, and each pair of blocks is a *tile*. Within
   a tile, the candidates' MinHash values are compared incrementally, pairs that are very unlikely
   to reach the threshold are pruned, and the remaining pairs are verified exactly.
6. Each tile returns only link counts and a spanning forest, so pairs are never materialized as
   rows. The forests are merged into clusters.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.components import connected_components
from clickloom.llm.frames import annotate, skew_join, pack_row, utf8_bytes
from clickloom.llm.kernels.minhash import (
    ShingleSets,
    compute_band_keys,
    min_matches_by_round,
    match_consensus,
    prune_candidates,
    find_component_roots,
    compute_signatures,
)
from clickloom.llm.kernels.words import (
    WHITESPACE_LOWER_TABLE,
    hash_shingles,
    split_words,
)
from clickloom.llm.prefix_filter import POSTING_SCHEMA, build_postings, split_by_prefix
from clickloom.runtime.session import get_shuffle_partitions
from clickloom.runtime.storage import checkpoint_df, stage_as_parquet

_PAIRS_AT_ONCE = 2**14
# Candidate groups with more blocks than this are worth splitting and searching for a core.
_FEW_BLOCKS = 8
# Sentinel core id for ``is_loner`` nodes, which have no links to each other and skip comparison.
_LONERS = -1


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and tile size settings for the Jaccard join.

    Every pair that shares more than ``spare_bands`` bands is a candidate. With the defaults, the
    false negative rate of this step is 1 in 80,000 at the threshold and 1 in 10^8 at 0.85.
    A pair is pruned once its posterior probability of reaching the threshold is below
    ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    spare_bands: int = 3
    hashes_per_band: int = 5
    tolerance: float = 1e-6
    block_texts: int = 512
    block_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.spare_bands < self.bands < 64):
            raise ValueError(
                "Needs a threshold in (0, 1], and 0 <= spare_bands < bands < 64."
            )

    @property
    def n_hashes(self) -> int:
        """The length of a MinHash signature."""
        return self.bands * self.hashes_per_band

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator()


def _text_digest() -> Column:
    return unhex(substring(sha2(utf8_bytes(), 256), 1, 32)).alias("digest")


def _shingle_texts(
    texts: list[bytes], settings: JoinSettings
) -> tuple[np.ndarray, np.ndarray]:
    return hash_shingles(
        split_words(texts, WHITESPACE_LOWER_TABLE), settings.shingle_words
    )


def _deduplicate_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Materialize one row (digest, first_id, n_copies, size, keys, node) per distinct text."""

    def compute_keys(texts: list[bytes]) -> list:
        signatures = compute_signatures(
            *_shingle_texts(texts, settings), settings.n_hashes
        )
        return [list(compute_band_keys(signatures, settings.bands))]

    keyed = annotate(docs.select("doc_id", "text"), compute_keys, "keys array<long>")
    metadata = keyed.select(
        "doc_id", _text_digest(), octet_length(utf8_bytes()).alias("size"), "keys"
    )
    texts = metadata.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("n_copies"),
        first("size").alias("size"),
        first("keys").alias("keys"),
    )
    return stage_as_parquet(
        texts.withColumn("node", monotonically_increasing_id()), "texts"
    )


def _build_candidate_groups(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Materialize group memberships (home, node, bands, kept_bands, digest, n_copies, size).

    ``home`` is the candidate group id. ``kept_bands`` is a bitmask of the buckets the node remains
    in, and ``bands`` is the subset of those that belong to this group.
    """
    band_keys = texts.select("node", posexplode("keys").alias("band", "key"))
    buckets = band_keys.groupBy("key").agg(
        F.min("node").alias("anchor"), count("*").alias("n")
    )
    shared_buckets = checkpoint_df(buckets.filter("n > 1"))
    node_window = Window.partitionBy("node")
    node_anchors = checkpoint_df(
        skew_join(band_keys, shared_buckets, "key", "inner", "n", "node")
        .withColumn(
            "crowding", row_number().over(node_window.orderBy(desc("n"), "band"))
        )
        .filter(col("crowding") > settings.spare_bands)
        .groupBy("anchor", "node")
        .agg(bit_or(expr("shiftleft(1L, band)")).alias("bands"))
        .withColumn("kept_bands", bit_or("bands").over(node_window))
        .withColumn("lowest", F.min("anchor").over(node_window))
    )
    # Buckets with the same anchor (minimum node) go to one group: the lowest anchor of any member.
    groups = node_anchors.groupBy("anchor").agg(
        F.min("lowest").alias("home"), count("*").alias("n")
    )
    return checkpoint_df(
        skew_join(node_anchors, checkpoint_df(groups), "anchor", "inner", "n", "node")
        .join(texts.select("node", "digest", "n_copies", "size"), "node")
        .groupBy("home", "node", "kept_bands", "digest", "n_copies", "size")
        .agg(bit_or("bands").alias("bands"))
    )


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add each member's ``block`` and ``n_facing``, the number of leading blocks to compare with.

    The blocks of a group's largest ``core`` are numbered after the ``n_outer`` other blocks, and
    are not compared with each other.
    """

    def count_blocks(n: Column, size: Column) -> Column:
        return least(
            n, ceil(greatest(n / settings.block_texts, size / settings.block_bytes))
        )

    core_stats = members.groupBy("home", "core").agg(
        count("*").alias("n"), F.sum("size").alias("size")
    )
    largest_core = F.max(when(col("core").isNotNull(), struct("n", "size", "core")))
    n_core_nodes = zeroifnull(largest_core["n"])
    core_bytes = zeroifnull(largest_core["size"])
    layouts = core_stats.groupBy("home").agg(
        F.sum("n").alias("n_members"),
        largest_core["core"].alias("main"),
        count_blocks(n_core_nodes, core_bytes).alias("n_inner"),
        count_blocks(F.sum("n") - n_core_nodes, F.sum("size") - core_bytes).alias(
            "n_outer"
        ),
    )
    is_inner = col("core") == col("main")
    node_hash = xxhash64("node")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    n_partners = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    joined = skew_join(
        members, checkpoint_df(layouts), "home", "inner", "n_members", "node"
    )
    block_cols = block.alias("block"), n_partners.alias("n_facing"), "n_outer"
    return joined.select(*members.columns, *block_cols)


def _apply_by_group(
    rows: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    # Repartition explicitly to prevent AQE coalescing: these groups are expensive for their size.
    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def _is_oversized_group() -> Column:
    return col("n_outer") > _FEW_BLOCKS


def _split_oversized_groups(
    oversized: DataFrame, bodies: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the members that pass the prefix filter, with a new ``home`` for each subgroup."""

    def build_block_postings(block: pa.Table) -> pa.Table:
        shingles = _shingle_texts(block["text"].to_pylist(), settings)
        return build_postings(block["node"].to_numpy(), *shingles)

    unique_nodes = oversized.groupBy("node", "digest").agg(
        F.min(struct("home", "block")).alias("first")
    )
    blocks = unique_nodes.join(bodies, "digest").select("first.*", "node", "text")
    postings = _apply_by_group(
        blocks, ["home", "block"], build_block_postings, POSTING_SCHEMA
    )
    return (
        oversized.join(split_by_prefix(postings, settings.ratio), "node")
        .withColumn("home", xxhash64("home", "part"))
        .withColumn("core", when(col("is_loner"), _LONERS))
        .select(*oversized.columns)
    )


def _with_cores(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Update ``core`` for members with a (node, core) row in ``cores``, then checkpoint."""
    joined = members.join(cores.toDF("node", "found"), "node", "left")
    return checkpoint_df(
        joined.withColumn("core", coalesce("found", "core")).drop("found")
    )


def _assign_consensus_cores(
    members: DataFrame, bodies: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign cores of pairwise linked nodes. Blocks with the same consensus share a core id."""

    def find_block_core(block: pa.Table) -> pa.Table:
        shingles = _shingle_texts(block["text"].to_pylist(), settings)
        core_id, is_near = match_consensus(*shingles, (1 + settings.ratio) / 2)
        return pa.table(
            {"node": block["node"], "core": np.full(len(block), core_id)}
        ).filter(is_near)

    oversized = _assign_blocks(members, settings).filter(_is_oversized_group())
    blocks = oversized.join(bodies, "digest").select("home", "block", "node", "text")
    cores = _apply_by_group(
        blocks, ["home", "block"], find_block_core, "node long, core long"
    )
    return _with_cores(members, cores.groupBy("node").agg(F.min("core")))


def _build_core_forests(members: DataFrame) -> DataFrame:
    """Return the rows that ``_link_tile`` would produce for the pairs within each core."""
    core_nodes = (
        members.filter(col("core") != _LONERS)
        .select("core", "node", "n_copies")
        .distinct()
    )
    totals = core_nodes.groupBy("core").agg(
        F.min("node").alias("other"),
        F.sum("n_copies").alias("n_docs"),
        count("*").alias("n"),
    )
    linked = skew_join(
        core_nodes, checkpoint_df(totals.filter("n > 1")), "core", "inner", "n", "node"
    )
    return linked.selectExpr("node", "other", "n_docs - n_copies AS n_links")


def _link_tile(
    settings: JoinSettings, needed: dict[int, int], tile: pa.Table
) -> pa.Table:
    """Return (node, other, n_links) for a tile's linked nodes; ``other`` is the component root."""
    tile = tile.sort_by("node")
    names = ("node", "bands", "kept_bands", "block", "core", "n_copies")
    nodes, bands, kept_bands, blocks, cores, n_copies = (
        tile[name].to_numpy() for name in names
    )
    is_candidate = np.triu((bands[:, None] & bands != 0) & (cores[:, None] != cores), 1)
    if tile["low_block"][0] != tile["high_block"][0]:
        is_candidate &= blocks[:, None] != blocks
    candidates = np.argwhere(is_candidate)

    shingles = _shingle_texts(tile["text"].to_pylist(), settings)
    signatures = compute_signatures(*shingles, settings.n_hashes)
    # Use the node id as the key for dropped bands, so they don't match other nodes.
    is_kept = kept_bands[:, None] >> np.arange(settings.bands) & 1
    keys = np.where(
        is_kept, compute_band_keys(signatures, settings.bands), nodes[:, None]
    )
    retained_pairs = []
    for pairs in np.array_split(candidates, len(candidates) // _PAIRS_AT_ONCE + 1):
        # A pair may occur in several groups. Count it only in the group of its first shared band.
        is_shared = keys[pairs[:, 0]] == keys[pairs[:, 1]]
        is_owned = is_shared.any(axis=1) & (
            bands[pairs[:, 0]] >> is_shared.argmax(axis=1) & 1 == 1
        )
        retained_pairs.append(prune_candidates(signatures, pairs[is_owned], needed))
    links = ShingleSets(*shingles).similar(
        np.concatenate(retained_pairs), settings.ratio
    )

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, links.ravel(), n_copies[links[:, ::-1]].ravel())
    forest = pa.table(
        {
            "node": nodes,
            "other": nodes[find_component_roots(len(nodes), links)],
            "n_links": n_links,
        }
    )
    return forest.filter(n_links > 0)


def _all_block_partners() -> Column:
    return when(col("n_facing") > 0, sequence(lit(0), col("n_facing") - 1))


def _sparse_block_partners() -> Column:
    """Pair outer blocks along a binary tree, and assign the core blocks to them round-robin."""
    block, n_outer = col("block"), col("n_outer")
    tree_partners = array(expr("(block - 1) DIV 2"), 2 * block + 1, 2 * block + 2)
    core_partners = array_remove(sequence(block, col("n_facing") - 1, n_outer), block)
    partners = concat(
        F.filter(tree_partners, lambda partner: partner < n_outer), core_partners
    )
    return when(block < n_outer, partners).otherwise(array(block % n_outer))


def _build_tile_forests(
    blocks: DataFrame, partners: Column, settings: JoinSettings
) -> DataFrame:
    """Pair each block with those in its ``partners`` array and run ``_link_tile`` on each pair."""
    tile_keys = ["home", "low_block", "high_block"]
    tiles = (
        blocks.withColumn("facing", explode(partners))
        .withColumn("low_block", least("block", "facing"))
        .withColumn("high_block", greatest("block", "facing"))
        .withColumn("core", coalesce("core", "node"))
        .select(
            *tile_keys,
            "node",
            "bands",
            "kept_bands",
            "block",
            "core",
            "n_copies",
            "text"
        )
    )
    min_matches = min_matches_by_round(
        settings.n_hashes, settings.threshold, settings.tolerance
    )
    link_tile = partial(_link_tile, settings, min_matches)
    return _apply_by_group(
        tiles, tile_keys, link_tile, "node long, other long, n_links long"
    )


def _grow_connected_cores(
    members: DataFrame, bodies: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Grow connected cores while each pass at least halves the outer nodes of oversized groups.

    A pass uses one tile per block, so as fewer nodes remain, each is compared with more of the
    core.
    """
    prev_n_remaining = math.inf
    while True:
        oversized = _assign_blocks(members, settings).filter(_is_oversized_group())
        n_remaining = oversized.filter("block < n_outer").count()
        if not 0 < n_remaining <= prev_n_remaining / 2:
            return members
        forests = _build_tile_forests(
            oversized.join(bodies, "digest"), _sparse_block_partners(), settings
        )
        core_edges = members.filter(col("core") != _LONERS).selectExpr(
            "node", "core AS other"
        )
        cores = connected_components(forests.drop("n_links").unionByName(core_edges))
        members = _with_cores(members, cores)
        prev_n_remaining = n_remaining


def _build_spanning_forests(
    docs: DataFrame, members: DataFrame, settings: JoinSettings, assign_cores: Callable
) -> DataFrame:
    """Return forest edges (node, other, n_links) that together span all clusters.

    Each link is counted once, provided that all pairs within each core are linked.
    """
    bodies = docs.select(_text_digest(), utf8_bytes().alias("text")).dropDuplicates(
        ["digest"]
    )
    blocks = _assign_blocks(
        members.withColumn("core", lit(None).cast("long")), settings
    )
    oversized = blocks.filter(_is_oversized_group())
    if oversized.count() == 0:
        return _build_tile_forests(
            blocks.join(bodies, "digest"), _all_block_partners(), settings
        )
    bodies = stage_as_parquet(bodies.join(members, "digest", "left_semi"), "bodies")
    regrouped = blocks.filter(~_is_oversized_group()).unionByName(
        _split_oversized_groups(oversized, bodies, settings)
    )
    with_cores = assign_cores(
        checkpoint_df(regrouped.select(*members.columns, "core")), bodies, settings
    )
    blocks = _assign_blocks(with_cores, settings).join(bodies, "digest")
    return _build_tile_forests(blocks, _all_block_partners(), settings).unionByName(
        _build_core_forests(with_cores)
    )


def _find_duplicate_texts(
    docs: DataFrame, settings: JoinSettings, assign_cores: Callable
) -> DataFrame:
    """Return (digest, n_copies, n_links, class_id, leads) for texts with exact or near duplicates.

    ``leads`` marks each cluster's representative: the text with the lowest document id.
    """
    texts = _deduplicate_texts(docs, settings)
    forests = checkpoint_df(
        _build_spanning_forests(
            docs, _build_candidate_groups(texts, settings), settings, assign_cores
        )
    )
    linked = checkpoint_df(
        forests.groupBy("node")
        .agg(F.sum("n_links").alias("n_near"))
        .join(connected_components(forests), "node")
        .join(texts.drop("keys", "size"), "node")
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "digest"))
    clusters = linked.groupBy("component").agg(
        representative["first_id"].alias("class_id"),
        representative["digest"].alias("leader"),
        count("*").alias("n"),
    )
    clustered = skew_join(
        linked, checkpoint_df(clusters), "component", "inner", "n", "node"
    )
    return (
        texts.join(
            clustered.select("node", "n_near", "class_id", "leader"), "node", "left"
        )
        .select(
            "digest",
            "n_copies",
            (col("n_copies") - 1 + zeroifnull("n_near")).alias("n_links"),
            coalesce("class_id", "first_id").alias("class_id"),
            (col("digest") == coalesce("leader", "digest")).alias("leads"),
        )
        .filter("n_links > 0")
    )


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return one row (doc_id, class_id, n_links, n_copies) per document, ignoring other columns.

    Two documents are linked if the Jaccard similarity of their shingle sets is at or above the
    threshold. Text is split on ASCII whitespace, with A-Z lowercased. ``n_links`` counts the other
    rows that a row is linked to, and ``n_copies`` the rows with identical text, including itself.
    ``class_id`` is the lowest id in the connected component, and is null only if all its ids are.

    Texts are compared in full. A text with too few words becomes a single shingle, so null, empty
    and blank texts form one cluster. Rows that share an id are still separate documents.
    """
    doc_digests = docs.select("doc_id", _text_digest())
    duplicates = checkpoint_df(
        _find_duplicate_texts(docs, settings, _assign_consensus_cores).drop("leads")
    )
    return skew_join(
        doc_digests, duplicates, "digest", "left", "n_copies", "doc_id"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("n_copies", lit(1)).alias("n_copies"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row with the lowest id per ``jaccard_join`` cluster, with all its columns.

    Link counts aren't needed here, so comparisons within a huge cluster stop once it is connected.
    """
    duplicates = _find_duplicate_texts(docs, settings, _grow_connected_cores)
    digests_to_drop = duplicates.filter("NOT leads").select("digest")
    min_id_row = min_by("row", struct(isnull("row.doc_id"), "row.doc_id")).alias("row")
    unique_docs = pack_row(docs, _text_digest()).groupBy("digest").agg(min_id_row)
    return unique_docs.join(digests_to_drop, "digest", "left_anti").select("row.*")
