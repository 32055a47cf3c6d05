"""Builders for small corpora. All words, names and numbers are synthetic test data."""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row_key number node word words line score shard slot n_removed spans key doc digest held_out
    toxic masks position term _text _share row range order
""".split()


def words(seed: int, n_words: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for position, word in zip(
        Random(seed).sample(range(len(tokens)), n_edits), words(-seed, n_edits)
    ):
        tokens[position] = word + "0"
    return " ".join(tokens)


LONG_TEXT = "\n".join(make_text(10_000 + seed, 12) + "." for seed in range(2500))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n\x0b\x0c"),
    (None, "A text without an id"),
    (None, "Another one, which is different"),
    (None, None),
    (9004, "The very same row, twice over"),
    (9004, "The very same row, twice over"),
    (9005, "One id with two texts"),
    (9005, "Ünï ÇÖDE 漢字 😀😀 a b \x00\x1f\x85   it's we'll <|endoftext|>  \n\n x"),
    (-(2**63), "!!! ... ???"),
    (2**63 - 1, "word"),
    (9006, LONG_TEXT),
    (9007, "ab" * 10_000),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a DataFrame of doc_id, text and extra columns that collide with internal column names."""
    ids, texts = zip(*rows) if rows else ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = dict.fromkeys(
        CLASHING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
