"""Line signatures for candidate matching: rare word n-grams, a SimHash and a sketch.

Input DataFrames have a ``node`` column and the line's space-separated words as ``form``.
"""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame

from tickloom.functions.clauses import aggregate, with_columns
from tickloom.llm.word_edits import allowed_edits
from tickloom.operators.reshape import add_columns_with_pushdown_barrier

WORDS = "split(form, ' ')"

# More spare keys mean fewer false positives from lines that only share a phrase.
MIN_SPARE_KEYS, WORDS_PER_SPARE_KEY = 2, 8

# Each distinct word votes on one SimHash block. A block needs MIN_VOTERS words to be a join key.
N_BLOCKS, MIN_VOTERS = 3, 8

# Vote counts for a block's 33 bits are packed into 11 sums, each with three 21-bit lanes.
_N_SUMS, _N_LANES, _LANE_BITS = 11, 3, 21
_LANES = range(0, _N_LANES * _LANE_BITS, _LANE_BITS)
_LANE_MAX = (1 << _LANE_BITS) - 1

_SKETCH_COLUMNS = [f"bits_{n}" for n in range(8)]

# The sketch distinguishes repeats of a word by bucketing its prior count at these thresholds.
_REPEATS = (1, 2, 3, 4, 6, 8, 12, 16)

# Later occurrences go into packed counters instead, one lane per selected bit of the word's hash.
_COUNTER_COLUMNS = [f"tally_{n}" for n in range(4)]

# Longer words get lower hashes. Inside a lambda, CRC-32 is by far Spark's cheapest hash function.
_WORD_HASH = "crc32(word) - shiftleft(octet_length(word) & 63L, 36)"

# Hash expressions for each n-gram size. Arrays with non-nullable elements sort faster.
_BIGRAM_HASHES = (
    "zip_with(marks, after, (mark, next) -> shiftleft(mark, 2) + 5L * next)"
)
_TRIGRAM_HASHES = f"zip_with({_BIGRAM_HASHES}, before, (pair, last) -> coalesce(pair + 3L * last, 0L))"
_NGRAM_HASHES = {1: "marks", 2: _BIGRAM_HASHES, 3: _TRIGRAM_HASHES}


def run_keys(forms: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``node``, ``key`` and ``is_repeat`` for each of a line's rarest word n-grams.

    This is prefix filtering (Xiao, Wang and Lin, "Ed-Join", 2008). One edit changes at most n
    n-grams. All lines use the same ordering and select more n-grams than their edits can change, so
    the first n-gram common to two similar lines is a key of both. Each spare key adds one to the
    guaranteed overlap. Any ordering is correct; this one uses length because long words are rare.
    """
    hashed = add_columns_with_pushdown_barrier(
        forms.selectExpr("node", f"transform({WORDS}, word -> {_WORD_HASH}) AS marks"),
        n_words="size(marks)",
        before="array(0L) || slice(marks, 1, size(marks) - 1)",
        after="slice(marks, 2, size(marks)) || array(0L)",
    )
    prefix_expr = f"slice(sort_array({_NGRAM_HASHES[_ngram_size(similarity)]}), 1, {_key_count(similarity)}) AS runs"
    # Use an outer explode. With an inner one, Catalyst would compute the n-grams a second time just
    # to filter out lines that have none.
    exploded = hashed.selectExpr("node", prefix_expr).selectExpr(
        "*", "posexplode_outer(runs) AS (i, key)"
    )
    is_repeat = "get(runs, i - 1) <=> key AS is_repeat"
    return exploded.filter("key IS NOT NULL").selectExpr("node", "key", is_repeat)


def compute_key_counts(forms: DataFrame, similarity: Fraction) -> DataFrame:
    """Replace ``form`` with the key count, ``n_keys``, and the overlap a match needs, ``n_needed``."""
    word_counts = add_columns_with_pushdown_barrier(
        forms, n_words="octet_length(form) - octet_length(replace(form, ' ')) + 1"
    )
    min_match_length = f"(n_words - {allowed_edits('n_words', similarity)})"
    min_overlap = f"least(1 + {_spare_key_count(min_match_length)}, n_words - {_max_changed_ngrams(similarity)})"
    return with_columns(
        word_counts, n_keys=_key_count(similarity), n_needed=min_overlap
    ).drop("form", "n_words")


def _ngram_size(similarity: Fraction) -> int:
    return max(n for n in _NGRAM_HASHES if n * (1 - similarity) < 1)


def _max_changed_ngrams(similarity: Fraction) -> str:
    return allowed_edits(f"{_ngram_size(similarity)} * n_words", similarity)


def _spare_key_count(n_words: str) -> str:
    return f"{MIN_SPARE_KEYS} + int({n_words} div {WORDS_PER_SPARE_KEY})"


def _key_count(similarity: Fraction) -> str:
    """Build the key count expression. Lines too short to allow even one insertion get no keys."""
    prefix_length = f"least({_max_changed_ngrams(similarity)} + 1 + {_spare_key_count('n_words')}, n_words)"
    return f"if({allowed_edits('n_words + 1', similarity)} > 0, {prefix_length}, 0)"


def compute_signatures(forms: DataFrame) -> DataFrame:
    """Return ``node``, its SimHash ``blocks`` as join keys, and a ``sketch`` with a bit per word.

    Replacing a word changes at most two blocks, so by the pigeonhole principle the third matches.
    """
    hashed = with_columns(
        forms, hashes=f"sort_array(transform({WORDS}, word -> crc32(word)))"
    )
    repeat_bucket = " + ".join(f"int(get(hashes, i - {n}) <=> code)" for n in _REPEATS)
    words = hashed.selectExpr(
        "node", "hashes", "posexplode_outer(hashes) AS (i, code)"
    ).selectExpr("node", "i", "xxhash64(code) AS bits", f"{repeat_bucket} AS repeat")
    bucketed = with_columns(
        words,
        block=f"if(repeat = 0, pmod(hash(bits), {N_BLOCKS}), -1)",
        spot=f"hash(bits, repeat) & {64 * len(_SKETCH_COLUMNS) - 1}",
        tallied=f"if(repeat = {len(_REPEATS)} AND i < {_LANE_MAX}, bits, 0)",
    )
    low_bit_mask = sum(1 << lane for lane in _LANES)

    def build_block_key(block: int) -> str:
        n_voters = f"count_if(block = {block})"
        packed_sums = (
            f"sum(if(block = {block}, shiftright(bits, {shift}) & {low_bit_mask}L, 0))"
            for shift in range(_N_SUMS)
        )
        majority_bits = ", ".join(
            f"2 * {n_votes} > {n_voters}" for n_votes in _lane_counts(packed_sums)
        )
        return (
            f"if({n_voters} >= {MIN_VOTERS}, xxhash64({block}, {majority_bits}), NULL)"
        )

    blocks = {f"block_{block}": build_block_key(block) for block in range(N_BLOCKS)}
    sketch = {"n_words": "int(count(*))"} | {
        name: f"bit_or(if(shiftright(spot, 6) = {n}, shiftleft(1L, spot & 63), 0))"
        for n, name in enumerate(_SKETCH_COLUMNS)
    }
    sketch |= {
        name: f"sum(shiftright(tallied, {n}) & {low_bit_mask}L)"
        for n, name in enumerate(_COUNTER_COLUMNS)
    }
    return aggregate(bucketed, ["node"], **blocks, **sketch).selectExpr(
        "node",
        f"array_compact(array({', '.join(blocks)})) AS blocks",
        f"struct({', '.join(sketch)}) AS sketch",
    )


def might_be_similar(left: str, right: str, similarity: Fraction) -> str:
    """Build a SQL predicate on two sketches with no false negatives and few false positives.

    Each bit set in only one sketch is a word missing from the other line. That costs one edit, as
    does each word by which the other line is longer. An edit also changes each counter by at most
    one, which distinguishes lines that repeat a few words and therefore set few bits.
    """
    max_length = f"greatest({left}.n_words, {right}.n_words)"
    min_overlap = f"{max_length} - {allowed_edits(max_length, similarity)}"

    def build_overlap_check(source: str, target: str) -> str:
        n_missing = " + ".join(
            f"bit_count({source}.{name} & ~{target}.{name})" for name in _SKETCH_COLUMNS
        )
        return f"{source}.n_words - ({n_missing}) >= {min_overlap}"

    length_check = f"least({left}.n_words, {right}.n_words) >= {min_overlap}"
    counters = (
        _lane_counts(f"{sketch}.{name}" for name in _COUNTER_COLUMNS)
        for sketch in (left, right)
    )
    counter_diffs = ", ".join(
        f"abs({left_count} - {right_count})"
        for left_count, right_count in zip(*counters)
    )
    counter_check = f"({max_length} > {_LANE_MAX} OR {max_length} - greatest({counter_diffs}) >= {min_overlap})"
    overlap_check = (
        f"{build_overlap_check(left, right)} AND {build_overlap_check(right, left)}"
    )
    return f"{length_check} AND {overlap_check} AND {counter_check}"


def _lane_counts(packed_sums: Iterable[str]) -> list[str]:
    return [
        f"(shiftright({total}, {lane}) & {_LANE_MAX})"
        for total in packed_sums
        for lane in _LANES
    ]
