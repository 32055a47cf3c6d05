"""Build the edges that connect all similar lines in a corpus, using only Spark SQL.

1. Most lines share too few rare word n-grams with any other line to have a match. A single shuffle
   of the n-grams, packed into arrays, filters them out.
2. The remaining lines get a SimHash and are grouped by each of its blocks. A few edits leave at
   least one block unchanged, but a threshold such as 0.8 allows more edits than any short signature
   can tolerate. Lines are therefore also grouped by shared rare n-grams, so no edge is missed.
3. Each line is compared with the leaders of its groups. Two lines that match the same leader are
   already connected, so only unmatched lines are compared with the rest of their group.
   ``line_tiles`` does this without materializing a row per pair.
4. A group with very many unmatched lines, such as lines quoting the same passage, is first split by
   the words that are rare within it. This does not miss any edges either.
"""

import math
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame

from tickloom.folders import Materializer, chained_tables
from tickloom.functions.clauses import (
    partition_window,
    aggregate,
    with_columns,
    ordered_window,
    cumulative_window,
)
from tickloom.llm.line_signatures import (
    WORDS,
    compute_key_counts,
    might_be_similar,
    run_keys,
    compute_signatures,
)
from tickloom.llm.line_tiles import find_unmatched_line_edges
from tickloom.llm.shared_keys import REPEAT, TAG, find_shared_keys
from tickloom.llm.word_edits import allowed_edits, are_similar
from tickloom.operators.bloom import narrowed
from tickloom.operators.joins import (
    broadcast_if_small,
    salted_lookup,
    with_group_aggregates,
)
from tickloom.operators.reshape import add_columns_with_pushdown_barrier

# Comparing a line's sketch with this many unmatched lines is still cheaper than shuffling its words.
MAX_STRAYS = 4096

# Shuffling all shared keys at once as rows could exceed the text size. Each slice rescans them.
KEYS_PER_SLICE, MAX_SLICES = 20_000_000, 16

# Above this many keys, the Bloom filter's false positive rate exceeds 2%, so an exact join follows.
MAX_FILTERED_KEYS = 7_000_000


def find_similar_line_edges(
    forms: DataFrame, similarity: Fraction, stored: Materializer
) -> DataFrame:
    """Return (node, other) edges with the same connected components as all similar pairs.

    ``forms`` has one row per distinct line: ``node``, ``n_copies`` and its joined words as ``form``.
    """
    candidates = _find_candidate_lines(forms, similarity, stored)
    forms = narrowed(forms.select("node", "form"), candidates, "node")
    if candidates.count() > MAX_FILTERED_KEYS:
        forms = forms.join(candidates, "node", "left_semi")
    forms = stored(forms)
    signatures = stored(compute_signatures(forms).join(candidates, "node"))
    members = signatures.selectExpr("explode(blocks || groups) AS group", "rank")
    leaders = signatures.selectExpr("node AS other", "sketch AS other_sketch")
    edge_dfs, follower_dfs = [], []
    for allow_split in (True, False):
        followers = stored(
            _pair_followers_with_leaders(members).join(
                signatures["node", "sketch"], "node"
            )
        )
        leader_pairs = salted_lookup(followers.drop("group"), leaders, "other", "node")
        pairs = leader_pairs.filter(
            might_be_similar("sketch", "other_sketch", similarity)
        )
        edge_dfs.append(
            _verified(pairs.select("node", "other"), forms, similarity, stored)
        )
        followers = stored(_with_leader_matches(followers, edge_dfs[-1]))
        unmatched = followers.filter("is_stray")
        is_oversized = f"n > {MAX_STRAYS}" if allow_split else "false"
        oversized_groups = stored(
            aggregate(unmatched, ["group"], n="count(*)")
            .filter(is_oversized)
            .select("group")
        )
        if oversized_groups.isEmpty():
            follower_dfs.append(followers)
            break
        oversized_groups = broadcast_if_small(oversized_groups)
        follower_dfs.append(followers.join(oversized_groups, "group", "left_anti"))
        to_regroup = stored(
            followers.join(oversized_groups, "group", "left_semi").select(
                "group", "node"
            )
        )
        with_forms = stored(
            to_regroup.join(narrowed(forms, to_regroup, "node"), "node")
        )
        regrouped = _regroup_by_rare_words(with_forms, similarity).join(
            signatures, "node"
        )
        members = stored(regrouped.select("group", "rank"))
    edge_dfs.append(
        find_unmatched_line_edges(
            reduce(DataFrame.unionByName, follower_dfs), forms, similarity, stored
        )
    )
    return reduce(DataFrame.union, edge_dfs)


def _find_candidate_lines(
    forms: DataFrame, similarity: Fraction, stored: Materializer
) -> DataFrame:
    """Return ``node``, ``rank`` and ``groups`` for lines that share enough keys to have a match.

    Keys with the same minimum tag form one group. The lowest-ranked line makes the best leader:
    it has the fewest unshared keys, with ties broken by the most copies.
    """
    rank = (
        "struct(n_keys - n_shared AS n_own, -n_copies AS rarity, n_keys, node) AS rank"
    )
    with chained_tables() as materialize_temp:
        key_counts = compute_key_counts(forms, similarity)
        lines = materialize_temp(with_columns(key_counts, task="spark_partition_id()"))
        keys_per_task = aggregate(lines, ["task"], n="sum(n_keys)")
        n_keys, max_task_keys = (
            n or 0 for n in keys_per_task.selectExpr("sum(n)", "max(n)").first()
        )
        shared_keys = find_shared_keys(
            forms,
            partial(run_keys, similarity=similarity),
            n_keys,
            max_task_keys,
            materialize_temp,
        )
        n_slices = min(math.ceil(n_keys / KEYS_PER_SLICE), MAX_SLICES) or 1
        slices = (
            shared_keys.filter(f"pmod(first, {n_slices}) = {slice_id}")
            for slice_id in range(n_slices)
        )
        group_counts = reduce(
            DataFrame.union,
            [materialize_temp(_ties(key_slice)) for key_slice in slices],
        )
        shared_counts = with_columns(lines, tag=TAG).join(
            aggregate(group_counts, ["tag"], n_shared="sum(n)"), "tag"
        )
        candidates = shared_counts.filter("n_shared >= n_needed").selectExpr(
            "node", "tag", "n_needed", rank
        )
        lines = materialize_temp(candidates)
        members = materialize_temp(
            narrowed(group_counts, lines, "tag").join(lines, "tag").drop("tag", "rank")
        )
        remaining = _prune_largest_groups(members).join(lines, "node")
        return stored(remaining.select("node", "rank", "groups"))


def _ties(held: DataFrame) -> DataFrame:
    """Count shared keys as ``n``, grouped by ``tag`` and the key's minimum tag, ``first``."""
    return aggregate(held, ["tag", "first"], n="count(key)")


def _prune_largest_groups(members: DataFrame) -> DataFrame:
    """Return each node's ``groups``, dropping the largest that total under ``n_needed`` of its keys.

    Two similar lines share more keys than that, so both keep their smallest common group.
    """
    with_sizes = with_group_aggregates(members, ["first"], "node", size=("sum", "1"))
    largest_first = cumulative_window(["node"], f"first != {REPEAT}, size DESC, first")
    running_totals = with_columns(
        with_sizes.filter(f"size > 1 OR first = {REPEAT}"),
        total=f"sum(n) {largest_first}",
    )
    required_groups = running_totals.filter(f"total >= n_needed AND first != {REPEAT}")
    return aggregate(required_groups, ["node"], groups="collect_list(bigint(first))")


def _pair_followers_with_leaders(members: DataFrame) -> DataFrame:
    """Return ``group`` and ``node`` for each non-leader line, with its group's leader as ``other``."""
    with_leaders = with_group_aggregates(
        members, ["group"], "rank.node", leader=("min", "rank")
    )
    pairs = with_leaders.selectExpr(
        "group", "rank.node AS node", "leader.node AS other"
    )
    return pairs.filter("node != other")


def _with_leader_matches(followers: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``is_stray`` (does not match its leader) and ``reached`` (itself and its matched leaders)."""
    matches = aggregate(edges, ["node"], matched="collect_list(other)")
    return with_columns(
        followers.join(matches, "node", "left"),
        is_stray="array_contains(matched, other) IS NOT TRUE",
        reached="array(node) || coalesce(matched, array())",
    ).drop("other", "matched")


def _regroup_by_rare_words(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Split groups by each line's least frequent words within its current group.

    Each line uses one more word than a similar line can be missing, so any two similar lines share
    at least one. Lines that only have a template in common do not.
    """
    line_keys = ["group", "node"]
    words = members.selectExpr(*line_keys, f"explode({WORDS}) AS word")
    word_hashes = words.selectExpr(*line_keys, "hash(word) AS key")
    word_counts = with_group_aggregates(
        word_hashes, ["group", "key"], "node", uses=("sum", "1"), first=("min", "node")
    )
    ranked = with_columns(
        word_counts,
        rarity=f"row_number() {ordered_window(line_keys, 'uses, key')}",
        n=f"count(*) {partition_window(line_keys)}",
    )
    rare_words = ranked.filter(
        f"uses > 1 AND rarity <= {allowed_edits('n', similarity)} + 1"
    )
    return rare_words.selectExpr("xxhash64(group, first) AS group", "node").distinct()


def _verified(
    pairs: DataFrame, forms: DataFrame, similarity: Fraction, stored: Materializer
) -> DataFrame:
    """Return the distinct (node, other) pairs whose edit similarity meets the threshold."""
    pairs = stored(pairs.distinct())
    endpoints = pairs.selectExpr("explode(array(node, other)) AS node")
    endpoint_forms = stored(narrowed(forms.select("node", "form"), endpoints, "node"))
    other_forms = endpoint_forms.toDF("other", "other_form")
    with_forms = salted_lookup(pairs, other_forms, "other", "node").join(
        endpoint_forms, "node"
    )
    tokenized = add_columns_with_pushdown_barrier(
        with_forms, words=WORDS, other_words="split(other_form, ' ')"
    )
    similar_pairs = tokenized.filter(are_similar("words", "other_words", similarity))
    return stored(similar_pairs.select("node", "other"))
