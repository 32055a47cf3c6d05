"""Connect unmatched lines to the rest of their group without materializing a row per pair.

Each group is hashed into buckets of bounded size. Each bucket of unmatched lines is paired with
every other bucket in a tile, stored as one row. Sketches first select the lines that may have a
match in the tile. Only those are joined to their words and clustered. A line joins a cluster at its
first match, so near-duplicates take about one comparison each and a tile has fewer edges than lines.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from tickloom.folders import Materializer
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.line_signatures import might_be_similar
from tickloom.llm.word_edits import are_similar
from tickloom.operators.bloom import narrowed
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.reshape import add_columns_with_pushdown_barrier

# Approximate size limits per bucket (``share``). A bucket holds fewer lines if they are long.
LINES_PER_SHARE, WORDS_PER_SHARE = 256, 65_536

_TILE_KEYS = ["group", "low", "high"]

_ARE_CONNECTED = "arrays_overlap(line.reached, fellow.reached)"


def find_unmatched_line_edges(
    followers: DataFrame, forms: DataFrame, similarity: Fraction, stored: Materializer
) -> DataFrame:
    """Return (node, other) edges connecting each unmatched line to all similar lines in its group.

    ``followers`` has ``group``, ``node``, ``sketch``, ``is_stray`` and ``reached``, the nodes already
    known to be connected to the line, including itself. The edges only supplement those connections.
    """
    unresolved = stored(
        _filter_unresolved_lines(_replicate_to_tiles(followers, stored), similarity)
    )
    with_forms = unresolved.join(narrowed(forms, unresolved, "node"), "node")
    tiles = _aggregate_by_tile(
        with_forms, lines="collect_list(struct(node, side, sketch, reached, form))"
    )
    tokenized_lines = """transform(lines, line ->
        struct(line.node, line.side, line.sketch, line.reached, split(line.form, ' ') AS words))"""
    star_edges = f"""transform({_cluster_lines(tokenized_lines, similarity)}, cluster -> transform(
        slice(cluster.node, 2, size(cluster)), node -> struct(node, cluster[0].node)))"""
    return stored(tiles.selectExpr(f"inline(flatten({star_edges})) AS (node, other)"))


def _replicate_to_tiles(followers: DataFrame, stored: Materializer) -> DataFrame:
    """Replicate each line to its tiles, each identified by the bucket pair ``low`` and ``high``.

    Unmatched lines take the first buckets. The remaining lines start in the last of those buckets,
    so a small group fits in a single tile.
    """
    line_weight = (
        f"least(greatest(1 / {LINES_PER_SHARE}, sketch.n_words / {WORDS_PER_SHARE}), 1)"
    )
    bucket_counts = aggregate(
        followers,
        ["group"],
        n_low=f"ceil(sum(if(is_stray, {line_weight}, 0)))",
        n_high=f"ceil(sum(if(is_stray, 0, {line_weight})))",
    )
    large_groups = broadcast_if_small(
        stored(bucket_counts.filter("greatest(n_low, n_high) > 1"))
    )
    with_counts = (
        followers.join(large_groups, "group", "left")
        .fillna(1, ["n_low", "n_high"])
        .filter("n_low > 0")
    )
    replicated = with_columns(
        with_counts,
        share="if(is_stray, pmod(xxhash64(node), n_low), n_low - 1 + pmod(xxhash64(node), n_high))",
        partner="explode(sequence(0, n_low - 1 + if(is_stray, greatest(n_high - 1, 0), 0)))",
    )
    return with_columns(
        replicated, low="least(share, partner)", high="greatest(share, partner)"
    )


def _filter_unresolved_lines(tiled_lines: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep lines that may match a line in their tile to which they are not yet connected.

    Lines with the same ``side`` are skipped here, as they are compared in their bucket's own tile.
    """
    line_struct = "struct(node, if(low = high, node, share) AS side, sketch, reached)"
    tiles = _aggregate_by_tile(
        tiled_lines,
        strays=f"collect_list(if(is_stray AND share = low, {line_struct}, NULL))",
        fellows=f"collect_list(if(share = high, {line_struct}, NULL))",
    )
    is_unresolved = f"{_candidate_pair_condition(similarity)} AND NOT {_ARE_CONNECTED}"
    left_candidates = (
        f"filter(strays, line -> exists(fellows, fellow -> {is_unresolved}))"
    )
    right_candidates = f"""filter(fellows, fellow ->
        NOT array_contains(asking.node, fellow.node) AND exists(asking, line -> {is_unresolved}))"""
    return add_columns_with_pushdown_barrier(tiles, asking=left_candidates).selectExpr(
        *_TILE_KEYS, f"inline(asking || {right_candidates})"
    )


def _cluster_lines(lines: str, similarity: Fraction) -> str:
    """Build a SQL expression that splits an array of lines into one array per connected component.

    Each line in turn merges the clusters in which it has a match and leaves the rest unchanged.
    """
    similarity_check = are_similar("line.words", "fellow.words", similarity)
    is_match = f"{_candidate_pair_condition(similarity)} AND {similarity_check}"
    match_flags = f"""transform(clusters, cluster ->
        exists(cluster, fellow -> {_ARE_CONNECTED}) OR exists(cluster, fellow -> {is_match}))"""
    merged = "array(flatten(filter(earlier, (cluster, i) -> hits[i])) || array(line))"
    unmerged = "filter(earlier, (cluster, i) -> NOT hits[i])"
    # This aggregate only binds the flags to a name. With transform, each step would copy all words.
    merge_step = f"aggregate(array({match_flags}), clusters, (earlier, hits) -> {merged} || {unmerged})"
    return f"aggregate({lines}, array_repeat({lines}, 0), (clusters, line) -> {merge_step})"


def _candidate_pair_condition(similarity: Fraction) -> str:
    sketch_check = might_be_similar("line.sketch", "fellow.sketch", similarity)
    return f"line.side != fellow.side AND {sketch_check}"


def _aggregate_by_tile(df: DataFrame, /, **columns: str) -> DataFrame:
    """Aggregate by tile, fixing the partition count so AQE can't coalesce small, CPU-heavy tasks."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return aggregate(df.repartition(n_partitions, *_TILE_KEYS), _TILE_KEYS, **columns)
