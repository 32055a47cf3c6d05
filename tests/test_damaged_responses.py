"""Fuzz response validation against Python's JSON parser using synthetic corrupted payloads."""

import json
import math
import random
import re
from datetime import date

from tests.builders import make_df, make_response
from tickloom.schemas import MACRO_PAYLOADS
from tickloom.sources.responses import validate_responses

VALID_PAYLOAD = (
    '{"n": [1, {"a": null}], "observations": [{"date": "2020-01-01", "value": "1.5"},'
    ' {"x": true, "date": "2020-02-01", "value": -2e1}], "z": "t"}'
)
NOISE_FRAGMENTS = [*"{}[]\",: \n\t\\'/0.1e-+é\x00", ""]
NOISE_FRAGMENTS += ["null", "[]", "{}", '""', "7", "[{}]", '"2020-01-01"']


def make_corrupted_payload(rng: random.Random) -> str:
    tokens = (
        re.findall(r'"[^"]*"|\w+|.', VALID_PAYLOAD)
        if rng.random() < 0.6
        else list(VALID_PAYLOAD)
    )
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(tokens) + 1)
        tokens[start : start + rng.choice([0, 1, 1, rng.randrange(40)])] = [
            rng.choice(NOISE_FRAGMENTS)
        ]
    return "".join(tokens)


def is_date(text: object) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except (TypeError, ValueError):
        return False


def is_blank_or_number(value: object) -> bool:
    try:
        has_only_numeric_chars = set(str(value)) <= set("0123456789+-.eE ")
        return value in (None, "") or (
            has_only_numeric_chars and math.isfinite(float(value))
        )
    except ValueError:
        return False


def expected_status(payload: str) -> str:
    try:
        observations = json.loads(payload).get("observations")
    except (ValueError, AttributeError):
        return "bad_json"
    if not isinstance(observations, list) or not observations:
        return "no_observations"
    if not all(
        isinstance(obs, dict) and is_date(obs.get("date")) for obs in observations
    ):
        return "bad_date"
    if not all(is_blank_or_number(obs.get("value")) for obs in observations):
        return "bad_value"
    dates = [obs["date"] for obs in observations]
    return "ok" if len(set(dates)) == len(dates) else "repeated_date"


def test_validation_statuses_match_strict_parser(spark):
    rng = random.Random(0)
    payloads = {make_corrupted_payload(rng) for _ in range(20_000)}
    responses = make_df(
        spark, MACRO_PAYLOADS, [make_response(payload, payload) for payload in payloads]
    )
    statuses = {
        row.series_id: row.status for row in validate_responses(responses).collect()
    }
    assert len(set(statuses.values())) == 6
    assert [
        (p, statuses[p]) for p in payloads if statuses[p] != expected_status(p)
    ] == []
