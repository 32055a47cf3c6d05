"""Test PII seed detection against reference regexes and discovery against synthetic contexts.

All addresses, numbers and handles here are made up for the tests.
"""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, make_text
from tickloom.llm import personal_data as rules
from tickloom.llm.mentions import extract_mentions
from tickloom.llm.personal_data import find_personal_data, redact

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@..+- ()é٣0",
    "255",
    "256",
    "0001",
    "1.2.",
    "4111 1111-1111 1111",
    "b.org",
    "+1555",
]

TEXTS = [
    *(
        f"{make_text(n, 3)} write to: user{n}@example.org {make_text(50 + n, 2)}"
        for n in range(12)
    ),
    *(
        f"{make_text(20 + n, 3)} Write to handle_{n} {make_text(70 + n, 2)}"
        for n in range(6)
    ),
    *(
        f"{make_text(30 + n, 3)} alias handle_{n} {make_text(80 + n, 2)}"
        for n in range(6)
    ),
    "😀 alias distant_7",
    *(f"{make_text(40 + n, 2)} of the 10.0.0.{n} {'of the ' * 30}" for n in range(12)),
    "part of the model_9000",
    "+4111111111111111@example.org or +1 (555) 010-0199",
    *["ping me 10.1.1.1 now", "ping me 10.1.1.2 now", "ping me build_42 now"] * 5,
]
ROWS = [
    *enumerate(TEXTS),
    *EDGE_CASE_ROWS,
    (None, "a@example.org"),
    (None, "a@example.org"),
]


def is_valid_match(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(
        sum(map(int, str(int(d) * (1 + n % 2)))) for n, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    checks = {
        "card": 16 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


def find_reference_seeds(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def discover_reference_values(texts: list[str]) -> dict[str, float]:
    """Run pattern bootstrapping in pure Python and map each discovered value to its confidence."""
    mentions = [mention for text in texts for mention in extract_mentions(text)]
    ngram_counts = Counter()
    values_by_context = defaultdict(list)
    for text in texts:
        tokens = re.findall("[a-z0-9]+", text)
        ngram_counts.update([*zip(tokens), *zip(tokens, tokens[1:])])
    for m in mentions:
        for side, n_words in [("before", 1), ("before", 2), ("after", 2)]:
            if len(m[side]) >= n_words:
                values_by_context[side, tuple(m[side][-n_words:])].append(m["value"])
    patterns = [
        set(values)
        for (_, context), values in values_by_context.items()
        if len(set(values)) > rules.MIN_SUPPORT
        and len(values) >= rules.MIN_SPECIFICITY * ngram_counts[context]
    ]
    seeds = {m["value"]: 1 for m in mentions if m["kind"]}
    discovered = {}
    for _ in range(rules.BOOTSTRAP_STEPS):
        accepted, error_probs = discovered | seeds, defaultdict(list)
        for values in patterns:
            known_scores = [accepted[value] for value in values & accepted.keys()]
            confidence = sum(known_scores) / (
                len(known_scores) + rules.DOUBT * (len(values) - len(known_scores)) + 1
            )
            if (
                len(known_scores) >= rules.MIN_SUPPORT
                and confidence >= rules.MIN_CONFIDENCE
            ):
                for value in values - seeds.keys():
                    error_probs[value].append(1 - confidence)
        discovered = {
            value: rules.DECAY * (1 - math.prod(probs))
            for value, probs in error_probs.items()
        }
        if len(discovered | seeds) == len(accepted):
            break
    return discovered


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_seeds_match_reference_patterns(text):
    actual = [
        (m["kind"], m["start"], m["end"]) for m in extract_mentions(text) if m["kind"]
    ]
    assert sorted(actual) == sorted(find_reference_seeds(text))


@pytest.mark.parametrize("run", ["a", "7", "7 ", "a.", "+", "@", "_-", "1-"])
def test_long_non_matching_runs_avoid_catastrophic_backtracking(run):
    assert not any(
        mention["kind"] for mention in extract_mentions(f"{run * 200_000}x @")
    )


@pytest.mark.parametrize(("steps", "distant"), [(1, set()), (3, {"distant_7"})])
def test_bootstrapping_discovers_values_from_specific_contexts(spark, steps, distant):
    actual = find_personal_data(documents(spark, ROWS), steps).collect()
    seeds = [(row.doc_id, *(s[:3] for s in row.spans if s.is_seed)) for row in actual]
    assert to_multiset(seeds) == to_multiset(
        (doc_id, *find_reference_seeds(text or "")) for doc_id, text in ROWS
    )
    discovered = [
        (TEXTS[row.doc_id], s) for row in actual for s in row.spans if not s.is_seed
    ]
    handles = {f"handle_{n}" for n in range(6)}
    assert {text[s.start : s.end] for text, s in discovered} == handles | distant
    assert all(s.kind == "email" and 0.5 < s.confidence < 1 for _, s in discovered)


def test_discovery_matches_reference_and_finds_all_injected_identifiers(spark):
    rng, texts, injected = Random(0), [], set()
    for n in range(500):
        context = rng.choice(["mail me", "reach us", "signed", "known as", "chapter"])
        value = f"user_{rng.randrange(120)}"
        if context == "chapter":
            value = f"no_{n:04}"
        elif context != "known as" and rng.random() < 0.5:
            value = f"u{n}@example.org"
        else:
            injected.add(value)
        texts.append(f"{make_text(n, 4)} {context} {value} {make_text(-n - 999, 3)}")
    rows = find_personal_data(documents(spark, [*enumerate(texts)])).collect()
    spans = [
        (texts[row.doc_id], span)
        for row in rows
        for span in row.spans
        if not span.is_seed
    ]
    discovered = {text[span.start : span.end]: span.confidence for text, span in spans}
    assert discovered == pytest.approx(discover_reference_values(texts), abs=1e-5)
    assert set(discovered) == injected and len(injected) > 100


def test_contexts_use_whole_words_and_min_chars_is_configurable():
    long_word = "w" * 200
    (mention,) = extract_mentions(
        f"first {long_word}{' ' * 100}id_7 ... {long_word}", min_chars=4
    )
    assert (mention["before"], mention["after"]) == (["first", long_word], [long_word])
    assert extract_mentions("id_7") == []


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    text = "é +4111111111111111@example.org or +1 (555) 010-0199."
    docs = documents(spark, [(1, text), *EDGE_CASE_ROWS])
    redacted_df = redact(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(
        [(1, "é <email> or <phone>."), *EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
