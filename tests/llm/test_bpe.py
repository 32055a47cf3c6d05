"""Test prefix-table BPE against tiktoken's rank-based merging, including after appends and edits."""

import subprocess
import sys

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents
from tickloom.llm import bpe
from tickloom.llm.corpus import get_tokenizer_path

FRAGMENTS = [
    *"aaeinst  \n\t'.!1é漢😀\u0558\x1c\x85 ",
    "'ll",
    "ing",
    " the",
    "\n\n",
    "00",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(path) -> bpe.Encoder:
    return bpe.Encoder(bpe.read_ranks(path))


@pytest.fixture(scope="module")
def by_merging(path):
    options = {"mergeable_ranks": bpe.read_ranks(path), "special_tokens": {}}
    return tiktoken.Encoding(
        "test", pat_str=bpe.PRETOKENIZE_PATTERN.pattern, **options
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(TEXTS | st.text(st.characters(exclude_categories=["Cs"])))
def test_encode_matches_tiktoken(encoder, by_merging, text):
    assert encoder.encode(text)[0].tolist() == by_merging(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_encode_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    tokens, text
):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert bpe.Encoder(ranks).encode(text)[0].tolist() == reference.encode_ordinary(
        text
    )


def test_encode_matches_tiktoken_on_recently_assigned_code_points(encoder, by_merging):
    code_points = [
        *range(0x500, 0x900),
        *range(0x10900, 0x12000),
        *range(0x32000, 0x40000, 50),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encoder.encode(text)[0].tolist() == by_merging(text)


def test_prefix_table_contains_last_token_of_each_prefix(encoder, by_merging):
    word = "antidisestablishmentarianismaaaaaaaaa"
    expected = [by_merging(word[: end + 1])[-1] for end in range(len(word))]
    assert encoder.last_tokens(word.encode()) == expected


@settings(deadline=None, max_examples=500)
@given(TEXTS, st.integers(0, 45), st.integers(0, 6), TEXTS)
def test_incremental_edit_matches_full_reencode(
    encoder, text, start, length, replacement
):
    ids, table = encoder.encode(text)
    expected_ids, expected_table = encoder.encode(
        text[:start] + replacement + text[start + length :]
    )
    actual = encoder.replace(ids.tolist(), table, start, start + length, replacement)
    assert actual == (expected_ids.tolist(), expected_table)


def test_encode_decode_round_trip(spark, path, by_merging):
    encoded_df = bpe.encode(documents(spark, EDGE_CASE_ROWS), path, decoded=True)
    expected = to_multiset(
        (i, tuple(by_merging(t or "")), (t or "").encode()) for i, t in EDGE_CASE_ROWS
    )
    for df in (encoded_df, bpe.decode(encoded_df.drop("decoded"), path)):
        actual = (
            (row.doc_id, tuple(row.token_ids), bytes(row.decoded))
            for row in df.collect()
        )
        assert to_multiset(actual) == expected


def test_encoded_documents_support_appends_and_edits(spark, path, by_merging):
    appended_df = bpe.append(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), path), path, lit("ing on")
    )
    edited_rows = bpe.apply_edit(appended_df, path, lit(2), lit(4), lit("é ")).collect()
    texts = [(doc_id, f"{text or ''}ing on") for doc_id, text in EDGE_CASE_ROWS]
    expected = to_multiset(
        (doc_id, tuple(by_merging(f"{t[:2]}é {t[4:]}"))) for doc_id, t in texts
    )
    assert (
        to_multiset((row.doc_id, tuple(row.token_ids)) for row in edited_rows)
        == expected
    )


def test_handles_unknown_token_ids_and_empty_input(spark, path):
    token_ids_df = spark.createDataFrame(
        [([-1],), ([10**6],), ([None],), (None,)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, path).collect()] == [
        None,
        None,
        None,
        b"",
    ]
    assert bpe.encode(documents(spark, []), path).collect() == []


def test_pickled_encoder_works_without_package_installed(path, by_merging):
    script = (
        "import pickle, sys; sys.modules['tickloom'] = None;"
        "build, ranks, text = pickle.load(sys.stdin.buffer);"
        "print(build(ranks).encode(text)[0].tolist())"
    )
    payload = cloudpickle.dumps((bpe.Encoder, bpe.read_ranks(path), "Ünï 漢字"))
    result = subprocess.run(
        [sys.executable, "-c", script], input=payload, capture_output=True
    )
    assert result.stdout.decode().strip() == str(
        by_merging("Ünï 漢字")
    ), result.stderr.decode()
