"""Test that chunked token counts match the tokenizer's count for the full text."""

from random import Random

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, make_text
from tickloom.llm.corpus import get_tokenizer_path
from tickloom.llm.token_counts import count_tokens

FRAGMENTS = [*"aeinst  \n'.!1é漢字😀𐍈\x85", "'ll", " the", "\n\n", "<|endoftext|>"]
TEXTS = [
    *("".join(Random(seed).choices(FRAGMENTS, k=40 * seed)) for seed in range(40)),
    *(f"x{char * 3001} y" for char in ("a", " ", "\n", "=", "7", "鬱", "😀")),
    *(make_text(1, 200)[:length] for length in (299, 300, 301, 500, 501)),
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS]


def make_reference_token_counter(path: str):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    path = get_tokenizer_path(name)
    actual = count_tokens(documents(spark, ROWS), path, 200, 100).collect()
    reference_counter = make_reference_token_counter(path)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in ROWS
    ]
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    assert max(row.n_chunks for row in actual) > 100


def test_overlap_widens_only_when_chunk_tokens_disagree(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, make_text(1, 900)[:4000]), (2, "b " + "a" * 3998)]
    actual = (
        count_tokens(documents(spark, rows), path, 200, 100).orderBy("doc_id").collect()
    )
    assert [row.n_tokens for row in actual] == [
        make_reference_token_counter(path)(text) for _, text in rows
    ]
    assert [row.n_chunks for row in actual] == [20, 1]


def test_preserves_doc_id_type(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [("long", make_text(1, 300)), ("007", "short"), (None, make_text(2, 300))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    counts_df = count_tokens(docs, path, 200, 100).select("doc_id", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, make_reference_token_counter(path)(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )
