"""Prefilter a large table by a set of keys before a shuffle.

A semi join would be exact, but unless the keys can be broadcast it needs a shuffle of its own, which
sends all rows of a hot key to a single task. A filter avoids both the shuffle and the skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get

from tickloom.functions.clauses import aggregate

# Up to this many keys use an IN list, which can be pushed down to skip files, buckets and pages.
MAX_LISTED_KEYS = 200

# These settings give a false positive rate of about 0.1%. The filter is capped at 8 MB, so the rate
# increases beyond two million keys.
BITS_PER_KEY = 4
KEYS_PER_WORD = 2
MAX_WORDS = 1 << 20


def narrowed(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to rows whose non-null ``column`` is in ``keys``. May keep false positives."""
    keys = keys.select(column)
    collected_keys = [key for (key,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(collected_keys) <= MAX_LISTED_KEYS:
        return df.filter(col(column).isin(collected_keys))
    cast_keys = keys.select(keys[column].cast(df.schema[column].dataType).alias(column))
    return df.filter(bloom_filter(cast_keys, column))


def bloom_filter(keys: DataFrame, column: str, max_words: int = MAX_WORDS) -> Column:
    """Build a predicate that tests whether ``column`` is in ``keys``, with rare false positives.

    This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of a key are in one
    64-bit word, so a membership test is a single lookup in generated code. Only the words are
    collected to the driver, never the keys.

    For a composite key, pass comma-separated column names as ``column``.
    """
    n_words = min(keys.count() // KEYS_PER_WORD + 1, max_words)
    key_hash = f"xxhash64({column})"
    word_index = f"int(shiftrightunsigned({key_hash}, {6 * BITS_PER_KEY}) % {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    key_masks = keys.selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
    word_masks = aggregate(key_masks, ["word"], bits="bit_or(bits)").toArrow()
    inverted_bitset = np.full(n_words, -1, np.int64)
    inverted_bitset[word_masks["word"].to_numpy()] = ~word_masks["bits"].to_numpy()
    bitset_subquery = keys.sparkSession.createDataFrame(
        pa.table({"unset": [inverted_bitset]})
    ).scalar()
    return get(bitset_subquery, expr(word_index)).bitwiseAND(expr(bitmask)) == 0
