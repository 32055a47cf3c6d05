"""Extract pattern-matched PII (seeds) and possible identifiers (candidates) from a single text."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import regex

PII_KINDS = ["email", "ip", "card", "phone"]

# One pattern per PII kind. The first two also match their prefix without the capture group, so a
# long non-matching sequence is skipped in one step instead of being rescanned at each character.
_SEED_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+((?:\.[0-9]+){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])+)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}

# Possible identifiers: groups of digits, or tokens containing a digit, an at sign or an underscore.
MARKER_CHAR_PATTERN = "[0-9@_]"
MIN_CANDIDATE_CHARS = 5
_CANDIDATE_RE = regex.compile(
    rf"""(?<![\w.%+@-])(?:
        \+?\(?[0-9]++(?:(?:\)\ ?|[\ ./-]\(?)[0-9]++)++(?![\w@])
        | (?=[\w.%+-]*?{MARKER_CHAR_PATTERN})\w(?:[\w.%+@-]*\w)?
    )""",
    regex.VERBOSE,
)

# The words that make up a mention's context.
CUE_WORD_PATTERN = r"[\p{L}\p{N}]+"
_CUE_WORD_RE = regex.compile(CUE_WORD_PATTERN)


def extract_mentions(text: str, min_chars: int = MIN_CANDIDATE_CHARS) -> list[dict]:
    """Return all seeds with their PII kind, plus candidates that overlap no seed, with kind None.

    Each mention has start and end offsets in code points, its value, and up to two whole words on
    each side, regardless of length or distance. Candidates have at least ``min_chars`` characters.
    """
    seeds = sorted(_find_seeds(text))
    starts = [seed[0] for seed in seeds]
    max_ends = [0, *accumulate((seed[1] for seed in seeds), max)]
    candidates = [
        (start, end, None)
        for start, end in (match.span() for match in _CANDIDATE_RE.finditer(text))
        if end - start >= min_chars and max_ends[bisect_left(starts, end)] <= start
    ]
    if not seeds and not candidates:
        return []
    words = list(_CUE_WORD_RE.finditer(text))
    mentions = []
    for start, end, kind in seeds + candidates:
        n_before = bisect_right(words, start, key=regex.Match.end)
        first_after = bisect_left(words, end, key=regex.Match.start)
        context = {
            "before": [word[0] for word in words[max(n_before - 2, 0) : n_before]],
            "after": [word[0] for word in words[first_after : first_after + 2]],
        }
        mentions.append(
            {"kind": kind, "start": start, "end": end, "value": text[start:end]}
            | context
        )
    return mentions


def _find_seeds(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    for kind, pattern in _SEED_PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and _is_valid(kind, match[0]):
                    yield *match.span(), kind


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "card":
        luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return (
            16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(luhn_doubled)) % 10 == 0
        )
    return kind == "email" or 8 <= len(digits) <= 15
