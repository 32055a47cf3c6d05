"""Tests for macro response validation and the features derived from the responses.

The malformed responses are synthetic test data.
"""

from datetime import date

import pytest

from tests.builders import (
    make_df,
    make_monthly_payload,
    make_national_responses,
    make_response,
)
from tickloom.dates import DEFAULT_DATES, RunDates
from tickloom.features.macro import compute_current_macro_facts
from tickloom.schemas import MACRO_PAYLOADS
from tickloom.sources.responses import (
    get_current_observations,
    decode_responses,
    report_rejections,
    validate_responses,
)


def body(value: str = '"1"', day: str = '"2020-01-01"', more: str = "") -> str:
    return f'{{"observations": [{{"date": {day}, "value": {value}}}{more}]}}'


PAYLOADS = {
    "bad_json": [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            '""',
            "[]",
            "<html></html>",
            body()[:-1],
        ],
        *[
            f"[{body()}]",
            f"{body()} x",
            f"{body()}{body()}",
            f"{body()}, {body()}",
            f"{body()}]}}",
        ],
        *[
            body().replace('"', "'"),
            body("NaN"),
            body("01"),
            body(more=","),
            body('"a\nb"'),
        ],
        '{"observations": 5, "note": oops}',
    ],
    "no_observations": [
        *[
            "{}",
            '{"error_code": 429}',
            '{"seal": "1", "flaw": "2"}',
            body().replace("obs", "Obs"),
        ],
        *[
            f'{{"observations": {value}}}'
            for value in ("[]", "null", "3", '""', '"[1]"', "{}")
        ],
        '{"observations": {"date": "2020-01-01", "value": "1"}}',
    ],
    "bad_date": [
        *[
            body(day=day)
            for day in ('"2021-02-30"', '"2020-1-1"', "20200101", "null", "{}")
        ],
        *[
            body(day=day)
            for day in ('"2020-01-01 "', '"2020-01-01\\n"', '"2020-01-01T00"')
        ],
        *[body(more=f", {element}") for element in ("7", "null", "[]", '""', "{}")],
        body('"."').replace("date", "Date"),
    ],
    "bad_value": [
        *map(
            body,
            ['"."', '"1,5"', '" "', '"NaN"', '"Infinity"', '"1e999"', "1e999", '"1d"'],
        ),
        *map(body, ['"0x10"', '"1\\n"', "true", "[1]", "{}", '"١"']),
        body('"."', more=', {"date": "2020-01-01"}'),
    ],
    "repeated_date": [body(more=', {"date": "2020-01-01", "value": "1"}')],
    "ok": [
        *map(
            body, ['"1.25"', "1.25", "-3", '" +1e-3 "', '""', "null", '".5"', '"007"']
        ),
        *[
            f"\n {body()}\r\n",
            body(more=', {"date": "2020-02-29", "extra": [{"date": 1}]}'),
        ],
    ],
}
CASES = [
    (status, payload) for status, payloads in PAYLOADS.items() for payload in payloads
]


@pytest.fixture(scope="module")
def statuses(spark):
    rows = [make_response(repr(payload), payload) for _, payload in CASES]
    results = validate_responses(make_df(spark, MACRO_PAYLOADS, rows + rows)).collect()
    assert len(results) == len(rows)
    return {row.series_id: row.status for row in results}


@pytest.mark.parametrize(("status", "payload"), CASES)
def test_response_validation_status(statuses, status, payload):
    assert statuses[repr(payload)] == status


def test_uses_only_latest_valid_response_and_reports_rejections(spark):
    rows = [
        make_response("S", make_monthly_payload([1, 2, 3]), fetched=1),
        make_response("S", make_monthly_payload([4, 5]), fetched=2),
        make_response("S", make_monthly_payload([6, ""]), fetched=2),
        make_response("S", make_monthly_payload([7, "."]), fetched=3),
    ]
    payloads_df = make_df(spark, MACRO_PAYLOADS, rows)
    observations = (
        get_current_observations(payloads_df, DEFAULT_DATES).orderBy("date").collect()
    )
    assert [row.value for row in observations] == [6, None]
    assert report_rejections(decode_responses(payloads_df)) == {"bad_value": 1}


def collect_macro_facts(spark, cutoff: date, rows: list[dict]) -> list:
    run_dates = RunDates(cutoff.replace(year=cutoff.year + 20))
    return compute_current_macro_facts(
        make_df(spark, MACRO_PAYLOADS, rows), run_dates
    ).collect()


@pytest.mark.parametrize(
    ("cutoff", "n_facts"),
    [(date(2005, 6, 1), 105), (date(2001, 6, 15), 708), (date(1999, 6, 1), 828)],
)
def test_retention(spark, cutoff, n_facts):
    assert len(collect_macro_facts(spark, cutoff, make_national_responses())) == n_facts


def test_retains_one_pre_cutoff_row_per_attribute_at_longest_horizon(spark):
    cutoff = date(2005, 6, 15)
    facts = collect_macro_facts(spark, cutoff, make_national_responses())
    pre_cutoff_facts = sorted(fact for fact in facts if fact.date < cutoff)
    assert len(facts) == 96
    assert {fact.date for fact in pre_cutoff_facts} == {date(2005, 6, 1)}
    assert [fact.horizon for fact in pre_cutoff_facts] == [0, 0, 0, 48, 48, 48]
    expected = [17.25, 1.078431, 1.875, 12, -0.035854, -6]
    assert [fact.value for fact in pre_cutoff_facts] == pytest.approx(
        expected, abs=1e-6
    )


def test_missing_national_series_produces_no_facts(spark):
    assert (
        collect_macro_facts(spark, date(2005, 6, 15), make_national_responses()[:2])
        == []
    )
