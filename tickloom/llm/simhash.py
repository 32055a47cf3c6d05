"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

1. Collapse documents with the same fingerprint into a single node.
2. Split the bits into radius + 1 blocks. Fingerprints within the radius match on at least one whole
   block, so they share that block's bucket.
3. Recursively split oversized buckets on their remaining bits. This loses no matches and always
   terminates, since n free bits allow at most 2^n fingerprints. Keys thus grow with the corpus.
4. Compare the fingerprints in each bucket as bit planes, and emit spanning trees, not all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tickloom.folders import Materializer, materialized, scratch_tables
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.batches import map_texts, lengths_to_offsets
from tickloom.llm.bitplanes import N_BITS, find_roots_within_radius
from tickloom.llm.corpus import ROW_KEY, anti_join_docs
from tickloom.llm.windows import to_lowercase_bytes, pack_words
from tickloom.operators.components import connected_components
from tickloom.operators.joins import salted_lookup, with_group_aggregates

SHINGLE_WORDS = 5
RADIUS = 2
HASH_SEED = 42

# Buckets above MAX_BUCKET_SIZE are split again. A task processes about ROWS_PER_CELL rows at a time.
MAX_BUCKET_SIZE = 4096
ROWS_PER_CELL = 1 << 16

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return doc_id, row_key and a signed 64-bit SimHash ``fingerprint`` for each document.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the XXH64 hashes of the text's shingles, including duplicates. A text shorter than one
    shingle is treated as a single shingle, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingles need a word or more")

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        text_bytes, text_starts = to_lowercase_bytes(texts)
        boundaries = np.flatnonzero(np.diff(_IS_SPACE[text_bytes], prepend=True))
        words = pack_words(text_bytes, text_starts, boundaries[::2], boundaries[1::2])
        shingles, counts = words.windows(np.minimum(words.n_words, shingle_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        return [_majority_bits(hashes, counts).view(np.int64)]

    return map_texts(
        docs,
        fingerprint_batch,
        "fingerprint bigint",
        ["doc_id", f"{ROW_KEY} AS row_key"],
    )


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, row_key, fingerprint, component_id and is_first.

    Two documents match if their fingerprints differ in at most ``radius`` bits. No match is missed.
    component_id is the minimum doc_id in the connected component, and is_first flags that document.

    Null and blank texts have fingerprint 0 and are matched as usual, as are duplicate rows. A null
    id is the component_id only if the component has no other id. For is_first, nulls sort first and
    row_key breaks ties in doc_id. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    with scratch_tables() as stored:
        fingerprints = stored(compute_fingerprints(docs, shingle_words))
        first_expr = "min(struct(doc_id, row_key))"
        nodes = stored(
            aggregate(
                fingerprints, ["fingerprint"], least_id="min(doc_id)", first=first_expr
            )
        )
        roots = hamming_components(nodes.select("fingerprint"), radius)
        members = roots.union(
            roots.selectExpr("root AS fingerprint", "root").distinct()
        )
        representatives = with_group_aggregates(
            stored(members.join(nodes, "fingerprint")),
            ["root"],
            "fingerprint",
            joint_id=("min", "least_id"),
            joint_first=("min", "first"),
        ).select("fingerprint", "joint_id", "joint_first")
        clusters = nodes.join(representatives, "fingerprint", "left").selectExpr(
            "fingerprint",
            "coalesce(joint_id, least_id) AS component_id",
            "coalesce(joint_first, first) AS first",
        )
        is_first = "doc_id <=> first.doc_id AND row_key = first.row_key AS is_first"
        clustered_docs = salted_lookup(fingerprints, clusters, "fingerprint", "row_key")
        return materialized(
            clustered_docs.selectExpr(*fingerprints.columns, "component_id", is_first)
        )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep each SimHash cluster's first document, with all its columns and any repeated rows."""
    return anti_join_docs(
        docs, cluster_by_simhash(docs, shingle_words, radius).filter("NOT is_first")
    )


def hamming_components(
    fingerprints: DataFrame, radius: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return fingerprint and root for every matched fingerprint except each component's minimum.

    ``fingerprints`` must be a materialized table with one row per distinct ``fingerprint``.
    """
    if radius < 0 or max_bucket < 1 << radius:
        raise ValueError(
            "the radius can't be negative, and a bucket must hold 2^radius rows"
        )
    with scratch_tables() as stored:
        bucketed = reduce(
            DataFrame.union, _assign_buckets(fingerprints, radius, max_bucket, stored)
        )
        return connected_components(_find_spanning_edges(bucketed, radius)).toDF(
            "fingerprint", "root"
        )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of consecutive hashes, sized by ``counts``."""
    non_empty = counts > 0
    starts = lengths_to_offsets(counts)[:-1][non_empty]
    thresholds = (counts[non_empty] // 2).astype(np.uint64)
    majority = np.zeros(len(counts), np.uint64)
    for bit in range(N_BITS):
        votes = np.add.reduceat(hashes >> bit & 1, starts)
        majority[non_empty] |= (votes > thresholds).astype(np.uint64) << bit
    return majority


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits into ``radius`` + 1 blocks and return ``mask`` extended with each."""
    bit_values = [*(1 << bit for bit in range(N_BITS - 1)), -(1 << N_BITS - 1)]
    free_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(free_bits[block :: radius + 1]) for block in range(radius + 1)]


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_bucket: int, stored: Materializer
) -> Iterator[DataFrame]:
    """Yield (bucket, fingerprint) DataFrames where each matching pair shares a size-capped bucket."""
    pending, masks = with_columns(fingerprints, mask="0L"), [0]
    while masks:
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{extended}L' for extended in _extend_mask(mask, radius))})"
            for mask in masks
        )
        exploded = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        keyed = with_columns(exploded, key="fingerprint & mask")
        with_sizes = with_group_aggregates(
            keyed, ["mask", "key"], "fingerprint", size=("sum", "1")
        )
        candidates = stored(with_sizes.filter("size > 1"))
        within_limit = candidates.filter(f"size <= {max_bucket}")
        yield within_limit.selectExpr("xxhash64(mask, key) AS bucket", "fingerprint")
        # Deduplicate, since different sequences of splits can produce the same mask.
        pending = (
            candidates.filter(f"size > {max_bucket}")
            .select("fingerprint", "mask")
            .distinct()
        )
        masks = [row.mask for row in pending.select("mask").distinct().collect()]


def _find_spanning_edges(bucketed: DataFrame, radius: int) -> DataFrame:
    """Return edges that give the same connectivity as all matching pairs within the buckets."""
    n_cells = max(-(-bucketed.count() // ROWS_PER_CELL), 1)

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("bucket")
        buckets = cell["bucket"].to_numpy()
        nodes = cell["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        roots = nodes[
            find_roots_within_radius(nodes.view(np.uint64), bucket_ends, radius)
        ]
        return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})

    n_partitions = int(bucketed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = with_columns(
        bucketed, cell=f"pmod(bucket, {max(n_cells, 4 * n_partitions)})"
    ).groupBy("cell")
    return cells.applyInArrow(find_cell_edges, "node bigint, root bigint")
