"""Test that subtracting sketches recovers exactly the digests of the paragraphs that differ."""

import pytest

from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_text
from tickloom.llm.fingerprints import (
    SKETCH_WIDTHS,
    difference,
    fingerprint,
    paragraph_digests,
)


def make_paragraphs(seeds) -> str:
    return "\n".join(make_text(seed, 5) for seed in seeds)


def compare_fingerprints(spark, pairs):
    versions_df = spark.createDataFrame(pairs, "cells string, width string")
    fingerprints_df = versions_df.withColumns(
        {"old": fingerprint("cells"), "state": fingerprint("width")}
    )
    return fingerprints_df.select(
        "old",
        "state",
        paragraph_digests("cells").alias("before"),
        paragraph_digests("width").alias("after"),
        difference("old", "state").alias("unaided"),
        difference("old", "state", ("cells", "width")).alias("retried"),
    ).collect()


def test_peeling_recovers_changed_digests_and_retries_with_wider_sketches(spark):
    shifts = [(n, k) for n in (3, 20, 150) for k in range(0, n, 3)]
    pairs = [
        (make_paragraphs(range(n)), make_paragraphs(range(k, n + k // 2)))
        for n, k in shifts
    ]
    pairs += [
        (text, new_text) for _, text in EDGE_CASE_ROWS for new_text in (None, text)
    ]
    pairs.append((LONG_TEXT, LONG_TEXT.replace("\n", " ", 1)))
    rows = compare_fingerprints(spark, pairs)
    assert len(rows) == len(pairs)
    for row in rows:
        before, after = set(row.before), set(row.after)
        assert row.retried.complete
        assert row.retried.removed == sorted(before - after)
        assert row.retried.added == sorted(after - before)
        jaccard_similarity = (
            len(before & after) / len(before | after) if before | after else 1
        )
        assert row.retried.likeness == pytest.approx(jaccard_similarity)
        assert row.unaided.complete == (row.retried.width == SKETCH_WIDTHS[0])
        assert row.unaided == row.retried or row.unaided.likeness is None
        assert set(row.unaided.removed) <= before - after
    assert rows[-1].unaided.complete and len(rows[-1].old) < 1300
    assert max(row.retried.width for row in rows) > 1000


def test_recovers_large_set_difference(spark):
    (row,) = compare_fingerprints(spark, [("\n".join(map(str, range(20_000))), "0")])
    assert (len(row.retried.removed), row.retried.added) == (19_999, [])


def test_paragraphs_are_trimmed_and_deduplicated_lines(spark):
    equivalent_row, blank_row = compare_fingerprints(
        spark, [("a b\nc", " c\r\n\n\ta b \nc\n"), (None, " \n")]
    )
    assert (
        equivalent_row.old == equivalent_row.state and len(equivalent_row.before) == 2
    )
    assert blank_row.old == blank_row.state == ""


def test_handles_empty_input(spark):
    assert compare_fingerprints(spark, []) == []
