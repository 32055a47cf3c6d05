"""Spark SQL expressions for the edit similarity of two word arrays."""

from fractions import Fraction

# Edit distance takes quadratic time, so longer lines are first compared in segments of this size.
SEGMENT_WORDS = 64

# Up to this many words, it is worth prefiltering pairs of lines on short hashes of their words.
MAX_HASHED_WORDS = 2048

_FIRST_SURROGATE, _FIRST_ASTRAL = 0xD800, 0x10000


def allowed_edits(n_words: str, similarity: Fraction) -> str:
    """Build SQL for the maximum edits between two similar lines when the longer has ``n_words``."""
    numerator, denominator = (1 - similarity).as_integer_ratio()
    return f"int({numerator}L * ({n_words}) div {denominator})"


def are_similar(left: str, right: str, similarity: Fraction) -> str:
    """Build a SQL predicate for 1 - edits / max length >= ``similarity`` on two word array columns.

    The result is exact, but most pairs are decided in linear time: the number of words missing from
    the other line is a lower bound on the edit distance, and any alignment gives an upper bound.
    The distance between short word hashes is also a lower bound, as collisions can only hide edits.
    """
    max_length = f"greatest(size({left}), size({right}))"
    max_edits = allowed_edits(max_length, similarity)
    n_segments = f"({max_length} div {SEGMENT_WORDS} + 1)"

    def slice_segment(words: str) -> str:
        start, end = (
            f"size({words}) * {index} div {n_segments}" for index in ("(n - 1)", "n")
        )
        return f"slice({words}, int({start}) + 1, int({end} - {start}))"

    segmented_distance = f"""aggregate(sequence(1L, {n_segments}), 0,
        (total, n) -> total + {_word_edit_distance(slice_segment(left), slice_segment(right))})"""
    n_mismatches = (
        f"size(array_remove(zip_with({left}, {right}, (a, b) -> a <=> b), true))"
    )
    n_missing = f"""transform(array(array_except({left}, {right})),
        own -> size(filter({left}, word -> array_contains(own, word))))[0]"""
    hashed_args = ", ".join(
        f"array_join(transform({words}, word -> chr(crc32(word) % 128)), '')"
        for words in (left, right)
    )
    return f"""CASE WHEN {n_mismatches} <= {max_edits} THEN true
        WHEN size(array_except({left}, {right})) > {max_edits} THEN false
        WHEN size(array_except({right}, {left})) > {max_edits} THEN false
        WHEN {n_missing} > {max_edits} THEN false
        WHEN {max_length} <= {MAX_HASHED_WORDS} AND levenshtein({hashed_args}, {max_edits}) < 0 THEN false
        WHEN {n_segments} > 1 AND {segmented_distance} <= {max_edits} THEN true
        ELSE {_word_edit_distance(left, right, max_edits)} >= 0 END"""


def _word_edit_distance(left: str, right: str, *threshold: str) -> str:
    """Build SQL for the word-level edit distance, or -1 if it exceeds the optional ``threshold``.

    Each distinct word in ``left`` maps to a unique character, and all other words share one. This
    lets ``levenshtein`` compare whole words without ever matching two different ones.
    """
    code_point = f"if(code < {_FIRST_SURROGATE}, code, code + {_FIRST_ASTRAL - _FIRST_SURROGATE})"

    def encode_words(words: str) -> str:
        codes = f"transform({words}, word -> array_position(pair.known, word))"
        hex_codes = f"transform({codes}, code -> lpad(hex({code_point}), 8, '0'))"
        return f"decode(unhex(array_join({hex_codes}, '')), 'UTF-32')"

    arguments = ", ".join(
        [encode_words("pair.one"), encode_words("pair.other"), *threshold]
    )
    pair = f"struct({left} AS one, {right} AS other, array_distinct({left}) AS known)"
    return f"transform(array({pair}), pair -> levenshtein({arguments}))[0]"
