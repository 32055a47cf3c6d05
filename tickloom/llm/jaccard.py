"""Exact Jaccard self-join on word shingles, using pigeonhole blocking on parity sketches.

1. Collapse documents with identical shingle sets into one node.
2. Count sketch blocks per size band. A set with more unshared blocks than the allowed number of
   mismatches has no match, which prunes most of a corpus in one narrow aggregation.
3. Join the remaining sets on their rarest blocks (prefix filtering). Using one more block than the
   allowed number of mismatches guarantees that linked sets share one.
4. Group candidates by block leader, the smallest node that has the block. Split each group into
   tiles of bounded size and verify each pair once, under its smallest common leader.
5. Return link counts and spanning trees from each tile instead of pairs, then merge the trees into
   connected components.

Clustering alone needs far fewer comparisons than counting links. A first pass compares each set
with a few candidates, which connects most of a duplicate cluster. Step 4 then verifies only pairs
that are still in different components.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tickloom.folders import Materializer, materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns, ordered_window
from tickloom.llm import parity
from tickloom.llm.batches import map_batch_slices, map_texts
from tickloom.llm.corpus import ROW_KEY, TEXT, semi_join_docs, anti_join_docs
from tickloom.operators.components import connected_components
from tickloom.operators.joins import salted_lookup, with_group_aggregates

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate size limits for each of the two chunks that a tile compares.
SETS_PER_CHUNK = 768
SHINGLES_PER_CHUNK = 400_000

# Approximate tile size for the first pass, which runs only when links aren't counted.
SETS_PER_SMALL_TILE = 32


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sets_per_side: int = SETS_PER_CHUNK,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their word shingles.

    Returns doc_id, row_key, n_shingles, component_id, n_links and is_first for every document.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if their
    similarity is at least ``threshold``. component_id is the smallest doc_id in the connected
    component, n_links counts the directly linked rows, and is_first marks each component's first
    document by doc_id. There are no false negatives; shingles are compared by their 64-bit hashes.

    If ``count_links`` is false, is_linked replaces n_links. The clusters are the same, but already
    connected sets aren't compared, so a cluster of near duplicates takes roughly linear time.

    A text shorter than one shingle becomes a single shingle. Null or blank text has no shingles or
    links. Duplicate rows are linked like any other duplicates. A null id is the component_id only
    if the component has no other id; it sorts first for is_first, and row_key breaks doc_id ties.
    Texts are never truncated, other columns are ignored, and an empty table returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with scratch_tables() as stored:
        profiles = stored(_build_shingle_profiles(docs, shingle_words, exact_threshold))
        distinct_sets = stored(
            aggregate(
                profiles.filter("n_shingles > 0"),
                ["digest", "entries"],
                copies="count(*)",
                least_id="min(doc_id)",
                first="min(struct(doc_id, row_key))",
            )
        )
        candidates = stored(
            _find_candidate_sets(docs, distinct_sets, shingle_words, exact_threshold)
        )
        sets = stored(
            _build_candidate_shingles(docs, candidates, shingle_words, exact_threshold)
        )
        find_edges = _find_all_edges if count_links else _find_spanning_edges
        trees = find_edges(
            sets,
            stored(_find_block_leaders(sets)),
            exact_threshold,
            sets_per_side,
            stored,
        )
        roots = connected_components(trees.select("node", "root"))
        linked = aggregate(trees, ["node"], n_links="sum(n_links)").join(
            roots, "node", "left"
        )
        component_labels = with_group_aggregates(
            stored(
                with_columns(linked, component="coalesce(root, node)").join(
                    candidates, "node"
                )
            ),
            ["component"],
            "node",
            joint_id=("min", "least_id"),
            joint_first=("min", "first"),
        ).select("digest", "n_links", "joint_id", "joint_first")
        clusters = distinct_sets.join(component_labels, "digest", "left").selectExpr(
            "digest",
            "coalesce(joint_id, least_id) AS component_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(joint_first, first) AS first",
        )
        doc_cols = ["doc_id", "row_key", "n_shingles"]
        non_empty_docs = salted_lookup(
            profiles.filter("n_shingles > 0"), clusters, "digest", "row_key"
        )
        empty_docs = profiles.filter("n_shingles = 0").selectExpr(
            *doc_cols, "doc_id", "0L", "true"
        )
        is_first = "doc_id <=> first.doc_id AND row_key = first.row_key AS is_first"
        clustered = non_empty_docs.selectExpr(
            *doc_cols, "component_id", "n_links", is_first
        ).union(empty_docs)
        links_expr = "n_links" if count_links else "n_links > 0 AS is_linked"
        return materialized(
            clustered.selectExpr(*doc_cols, "component_id", links_expr, "is_first")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first document of each ``cluster_by_jaccard`` cluster, with all its columns.

    Duplicate rows are reduced to one. Texts without words belong to no cluster and are all kept.
    """
    linked = cluster_by_jaccard(
        docs, shingle_words, threshold, count_links=False
    ).filter("is_linked")
    representatives = semi_join_docs(docs, linked.filter("is_first")).dropDuplicates(
        ["doc_id", "text"]
    )
    return anti_join_docs(docs, linked).union(representatives)


def _hash_shingle_set(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def _band_member_id(shingles: np.ndarray, band: int) -> int:
    """Hash a shingle set and size band to a signed 64-bit id."""
    return xxhash.xxh3_64_intdigest(shingles, band) - (1 << 63)


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    def profile_texts(texts: pa.Array) -> list[pa.Array]:
        sets = parity.build_shingle_sets(texts, shingle_words)
        entries = [
            [
                (_band_member_id(s, band), max_diff)
                for band, max_diff in parity.get_size_bands(len(s), threshold).items()
            ]
            for s in sets
        ]
        return [
            pa.array(map(_hash_shingle_set, sets), pa.binary()),
            pa.array(map(len, sets), pa.int64()),
            pa.array(
                entries,
                pa.list_(pa.struct({"entry": pa.int64(), "allowed": pa.int64()})),
            ),
        ]

    schema = "digest binary, n_shingles long, entries array<struct<entry: long, allowed: long>>"
    return map_texts(docs, profile_texts, schema, ["doc_id", f"{ROW_KEY} AS row_key"])


def _find_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Select sets whose unshared blocks are within some band's mismatch limit and assign node ids.

    Recomputing the sketches is cheaper than storing a key for every few words.
    """

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys_by_entry = {
            _band_member_id(shingles, band): parity.compute_block_keys(
                shingles, band, threshold
            )
            for shingles in parity.build_shingle_sets(batch["text"], shingle_words)
            for band in parity.get_size_bands(len(shingles), threshold)
        }
        key_lists = pa.array(keys_by_entry.values(), pa.list_(pa.int64()))
        return pa.record_batch(
            {"entry": pa.array(keys_by_entry.keys(), pa.int64()), "keys": key_lists}
        )

    texts = docs.selectExpr(f"{TEXT} AS text")
    sketches = map_batch_slices(
        texts, "text", sketch_batch, "entry bigint, keys array<bigint>"
    )
    blocks = sketches.selectExpr("entry", "explode(keys) AS key")
    block_stats = aggregate(
        blocks, ["key"], entry="min(entry)", is_own="min(entry) = max(entry)"
    )
    unshared_counts = aggregate(
        block_stats.filter("is_own"), ["entry"], n_own="count(*)"
    )
    entries = distinct_sets.selectExpr("digest", "inline(entries)")
    candidate_entries = entries.join(unshared_counts, "entry", "left").filter(
        "coalesce(n_own, 0) <= allowed"
    )
    candidates = distinct_sets.join(candidate_entries, "digest", "left_semi")
    return with_columns(candidates, node="monotonically_increasing_id()")


def _build_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each candidate set's shingles and per-band block keys from its first document."""

    def shingle_texts(texts: pa.Array) -> list[pa.Array]:
        sets = parity.build_shingle_sets(texts, shingle_words)
        block_keys = [
            [
                parity.compute_block_keys(s, band, threshold)
                for band in parity.get_size_bands(len(s), threshold)
            ]
            for s in sets
        ]
        return [
            pa.array(map(_hash_shingle_set, sets), pa.binary()),
            pa.array((s.tobytes() for s in sets), pa.binary()),
            pa.array(block_keys, pa.list_(pa.list_(pa.int64()))),
        ]

    texts = semi_join_docs(docs, candidates.select("first.*")).select("text").distinct()
    schema = "digest binary, shingles binary, keys array<array<bigint>>"
    nodes = candidates.select("digest", "node", "entries.allowed", "copies")
    return (
        map_texts(texts, shingle_texts, schema, keep=[])
        .join(nodes, "digest")
        .drop("digest")
    )


def _find_block_leaders(sets: DataFrame) -> DataFrame:
    """Find the leader (smallest node) of each shared block among a set's rarest blocks.

    Returns node, n_shingles and leaders.
    """
    bands = sets.selectExpr("node", "allowed", "posexplode(keys) AS (band, keys)")
    blocks = bands.selectExpr(
        "node", "band", "allowed[band] AS allowed", "explode(keys) AS key"
    )
    block_stats = with_group_aggregates(
        blocks, ["key"], "node", holders=("sum", "1"), leader=("min", "node")
    )
    ranked = with_columns(
        block_stats,
        rarity=f"row_number() {ordered_window(['node', 'band'], 'holders, key')}",
    )
    prefix_leaders = ranked.filter("rarity <= allowed + 1 AND holders > 1").select(
        "node", "leader"
    )
    leader_lists = aggregate(
        prefix_leaders.distinct(), ["node"], leaders="collect_list(leader)"
    )
    return leader_lists.join(
        sets.selectExpr("node", "length(shingles) div 8 AS n_shingles"), "node"
    )


def _find_all_edges(
    sets: DataFrame,
    leaders: DataFrame,
    threshold: Fraction,
    sets_per_side: int,
    stored: Materializer,
) -> DataFrame:
    """Return per-tile spanning trees, with link counts that include every link exactly once."""
    members = _build_candidate_groups(leaders, "leaders", sets_per_side)
    assignments = _replicate_to_tiles(
        with_columns(members, component="node", in_core="false", n_core_sides="0")
    )
    return stored(
        _verified(
            assignments.join(_join_sets_with_leaders(sets, leaders), "node"),
            _tile_pair_mask,
            threshold,
        )
    )


def _find_spanning_edges(
    sets: DataFrame,
    leaders: DataFrame,
    threshold: Fraction,
    sets_per_side: int,
    stored: Materializer,
) -> DataFrame:
    """Return trees that span every component. Their counts only indicate which nodes are linked.

    A candidate group's core is its largest component after the small-tile pass. Core chunks are
    never compared with each other, so a group that is already fully connected produces no tiles.
    """
    small_tiles = _assign_small_tiles(leaders, min(sets_per_side, SETS_PER_SMALL_TILE))
    tiled_sets = small_tiles.join(sets.select("node", "copies", "shingles"), "node")
    initial_edges = stored(
        _verified(
            tiled_sets, lambda tile: np.tri(len(tile), k=-1, dtype=bool), threshold
        )
    )
    roots = connected_components(initial_edges.select("node", "root"))
    labelled = stored(
        with_columns(
            leaders.join(roots, "node", "left"), component="coalesce(root, node)"
        )
    )
    members = labelled.selectExpr(
        "node", "n_shingles", "component", "explode(leaders) AS leader"
    )
    component_stats = aggregate(
        members, ["leader", "component"], n="count(*)", size="sum(n_shingles)"
    )
    group_stats = aggregate(
        component_stats,
        ["leader"],
        core="max(struct(n, size, component))",
        n="sum(n)",
        size="sum(size)",
    )
    chunk_counts = group_stats.filter("n > core.n").selectExpr(
        "leader",
        "core.component AS core",
        f"{_chunk_count_expr('core.n', 'core.size', sets_per_side)} AS n_core_sides",
        f"{_chunk_count_expr('n - core.n', 'size - core.size', sets_per_side)} AS n_sides",
    )
    linked_nodes = labelled.join(initial_edges, "node", "left_semi")
    trees = linked_nodes.selectExpr("node", "component AS root", "1L AS n_links")
    if (unresolved_groups := stored(chunk_counts)).isEmpty():
        return stored(trees)
    unresolved_members = salted_lookup(members, unresolved_groups, "leader", "node")
    assignments = stored(
        _replicate_to_tiles(
            with_columns(unresolved_members, in_core="component = core")
        )
    )
    remaining_edges = _verified(
        assignments.join(_join_sets_with_leaders(sets, leaders), "node"),
        _tile_pair_mask,
        threshold,
    )
    return stored(trees.union(remaining_edges))


def _chunk_count_expr(n_sets: str, n_shingles: str, sets_per_side: int) -> str:
    chunks_needed = (
        f"greatest(({n_sets}) / {sets_per_side}, ({n_shingles}) / {SHINGLES_PER_CHUNK})"
    )
    return f"ceil(least({n_sets}, {chunks_needed}))"


def _build_candidate_groups(
    leaders: DataFrame, leaders_expr: str, sets_per_side: int
) -> DataFrame:
    """Explode nodes by ``leaders_expr``, drop singleton groups and add the chunk count, n_sides."""
    members = with_group_aggregates(
        leaders.selectExpr("* EXCEPT (leaders)", f"explode({leaders_expr}) AS leader"),
        ["leader"],
        "node",
        n_sets=("sum", "1"),
        total=("sum", "n_shingles"),
    )
    return with_columns(
        members.filter("n_sets > 1"),
        n_sides=_chunk_count_expr("n_sets", "total", sets_per_side),
    )


def _assign_small_tiles(leaders: DataFrame, tile_size: int) -> DataFrame:
    """Assign each node up to three tiles: two under its smallest leader and one under its largest.

    The second assignment connects the tiles of the first, and the third connects candidate groups.
    """
    min_max_leaders = "array_distinct(array(lowest, array_max(leaders)))"
    members = _build_candidate_groups(
        with_columns(leaders, lowest="array_min(leaders)"), min_max_leaders, tile_size
    )
    hash_rounds = "explode(sequence(0, int(n_sides > 1 AND leader = lowest)))"
    return with_columns(members, deal=hash_rounds).selectExpr(
        "node",
        "leader",
        "deal AS low",
        "pmod(xxhash64(node, leader, deal), n_sides) AS high",
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its chunk. Core chunks are numbered from n_sides."""
    node_hash = "xxhash64(node)"
    chunked = with_columns(
        members,
        side=f"if(in_core, n_sides + pmod({node_hash}, n_core_sides), pmod({node_hash}, n_sides))",
        other="explode(sequence(0, n_sides + if(in_core, 0, n_core_sides) - 1))",
    )
    tile_keys = ["leader", "least(side, other) AS low", "greatest(side, other) AS high"]
    return chunked.selectExpr("node", "component", "side", *tile_keys)


def _join_sets_with_leaders(sets: DataFrame, leaders: DataFrame) -> DataFrame:
    return sets.select("node", "copies", "shingles").join(
        leaders.drop("n_shingles"), "node"
    )


def _verified(
    tiles: DataFrame,
    build_pair_mask: Callable[[pa.Table], np.ndarray],
    threshold: Fraction,
) -> DataFrame:
    """Verify candidate pairs, returning each linked node's root and linked document count per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        shingles = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        left, right = parity.linked_pairs(shingles, build_pair_mask(tile), threshold)
        sources = np.concatenate([left, right])
        targets = np.concatenate([right, left])
        n_links = np.bincount(sources, copies[targets], len(nodes)).astype(np.int64)
        roots = nodes[parity.find_component_roots(len(nodes), left, right)]
        is_linked = n_links > 0
        return pa.table(
            {
                "node": nodes[is_linked],
                "root": roots[is_linked],
                "n_links": n_links[is_linked],
            }
        )

    grouped = tiles.groupBy("leader", "low", "high")
    return grouped.applyInArrow(verify_tile, "node bigint, root bigint, n_links bigint")


def _tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix of the row pairs that are unconnected and covered by no other tile."""
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    order = np.arange(len(tile)) if low == high else tile["side"].to_numpy()
    components = tile["component"].to_numpy()
    mask = (order[:, None] < order) & (components[:, None] != components)
    leader_lists = tile["leaders"].combine_chunks()
    leaders = leader_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(leader_lists).to_numpy()
    smaller_leader_idx = np.argsort(leaders)[: np.count_nonzero(leaders < leader)]
    for covered_rows in np.split(
        row_indices[smaller_leader_idx],
        np.flatnonzero(np.diff(leaders[smaller_leader_idx])) + 1,
    ):
        if len(covered_rows) > 1:
            mask[np.ix_(covered_rows, covered_rows)] = False
    return mask
