"""Find keys shared by multiple lines, in data where nearly all keys are unique.

Shuffling one row per key would be expensive, so each key is packed with its line's ``tag`` into a
single bigint, and the entries are shuffled as one array per bucket. Sorting the array makes entries
with the same key adjacent. Tags and packed keys are hashes, so collisions can cause false positives
but never false negatives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.folders import Materializer
from tickloom.functions.clauses import partition_window, aggregate, with_columns
from tickloom.operators.joins import broadcast_if_small
from tickloom.settings import default_setting

TAG = "int(shiftrightunsigned(node, 33))"

# Sentinel tag for a key that is repeated within a line. No real line has this tag.
REPEAT = -1

KEYS_PER_BUCKET = 100_000

# Sample at most about SAMPLED_KEYS keys, and at most one in every MIN_SAMPLE_STEP lines.
SAMPLED_KEYS, MIN_SAMPLE_STEP = 1_000_000, 16

# A key found in at least this many sampled lines is a hot key that could skew its bucket.
MIN_SAMPLED_HOLDERS = 8

# In-progress collect_list buffers can't spill. Above MAX_KEYS_IN_MEMORY keys per task, fall back to
# sort-based aggregation, which builds one list at a time.
OPEN_LISTS_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
MAX_KEYS_IN_MEMORY = 4_000_000


def find_shared_keys(
    lines: DataFrame,
    extract_keys: Callable[[DataFrame], DataFrame],
    n_keys: int,
    max_keys_per_task: int,
    stored: Materializer,
) -> DataFrame:
    """Return ``key``, ``tag`` and ``first`` for each occurrence of a shared key.

    ``first`` is a representative tag for all lines that share the key. ``extract_keys`` maps lines
    to rows of node, key and is_repeat. For ``lines`` it yields ``n_keys`` rows in total and
    ``max_keys_per_task`` in the largest partition. A key repeated within a line counts as shared.

    Hot keys found by sampling are known to be shared, so their rows need not be co-located and are
    salted across separate buckets. Sampling only reduces skew and never causes a missed key.
    """
    sample_step = max(n_keys // SAMPLED_KEYS, MIN_SAMPLE_STEP)
    sample = extract_keys(lines.filter(f"node % {sample_step} = 0")).filter(
        "NOT is_repeat"
    )
    key_counts = aggregate(sample, ["key"], n="count(*)", first=f"min({TAG})")
    hot_keys = broadcast_if_small(
        stored(key_counts.filter(f"n >= {MIN_SAMPLED_HOLDERS}").drop("n"))
    )
    keys = extract_keys(lines).join(hot_keys, "key", "left")
    n_buckets = n_keys // KEYS_PER_BUCKET + 1
    packed = with_columns(
        keys, tag=TAG, known=f"if(is_repeat, {REPEAT}, first)"
    ).selectExpr(
        f"if(known IS NULL, pmod(xxhash64(key), {n_buckets}), -1 - tag % {n_buckets}) AS bucket",
        "shiftleft(bigint(coalesce(known, hash(key))), 32) | tag AS entry",
    )
    buckets = aggregate(packed, ["bucket"], entries="sort_array(collect_list(entry))")
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = (
        max(max_keys_per_task, n_keys // n_partitions) <= MAX_KEYS_IN_MEMORY
    )
    with default_setting(
        lines.sparkSession,
        OPEN_LISTS_SETTING,
        2 * n_buckets + 1 if fits_in_memory else 1,
    ):
        return stored(_explode_shared_entries(buckets))


def _explode_shared_entries(buckets: DataFrame) -> DataFrame:
    """Unpack entries whose key matches an adjacent entry, plus all entries in negative buckets."""
    neighbours = (
        "arrays_zip(entries, array(NULL) || entries, slice(entries, 2, size(entries)))"
    )
    entries = buckets.selectExpr(
        "bucket", f"inline({neighbours}) AS (entry, before, after)"
    )
    matches_neighbour = (
        "shiftright(entry, 32) IN (shiftright(before, 32), shiftright(after, 32))"
    )
    shared = entries.filter(
        f"entry IS NOT NULL AND (bucket < 0 OR {matches_neighbour})"
    ).selectExpr(
        "bucket",
        "int(shiftright(entry, 32)) AS key",
        f"int(entry & {(1 << 32) - 1}L) AS tag",
    )
    first_expr = (
        f"if(bucket < 0, key, min(tag) {partition_window(['key', 'bucket'])}) AS first"
    )
    return shared.selectExpr("key", "tag", first_expr)
