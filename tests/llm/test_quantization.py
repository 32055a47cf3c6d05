"""Test product quantisation against a reference using arbitrary-precision Python integers."""

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import to_multiset
from tickloom.llm import limbs, quantization, queries
from tickloom.llm.quantization import Codebooks

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.5] * 15 + [None],
    [math.nan] * 16,
    [math.inf] * 16,
    [-math.inf] + [0] * 15,
]


def make_embeddings_table(rows) -> pa.Table:
    """Build a (vec_id, embedding, label) table plus columns whose names clash with the operator's."""
    ids, vectors, labels = zip(*rows) if rows else ([], [], [])
    extra = pa.array(["extra"] * len(rows), pa.string())
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
            "label": pa.array(labels, pa.int32()),
            **dict.fromkeys(
                ["vector", "code", "error", "kind", "length", "_share"], extra
            ),
        }
    )


def squared_distance(left, right) -> int:
    return sum((a - b) ** 2 for a, b in zip(left, right))


def find_nearest_centroid(point, codebook) -> tuple[int, int]:
    return min(
        (squared_distance(point, centroid), index)
        for index, centroid in enumerate(codebook)
    )


def brute_force(rows) -> list[tuple]:
    valid_rows = [
        row for row in rows if row[1] and np.isfinite(np.array(row[1], float)).all()
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvector_dim = len(valid_rows[0][1]) // 8
    codebook_values = []
    subspace_codes = []
    for start in range(0, 8 * subvector_dim, subvector_dim):
        points = [
            [math.floor(4096 * x) for x in row[1][start : start + subvector_dim]]
            for row in valid_rows
        ]
        codebook = points[:16]
        for _ in range(6):
            assignments = [
                find_nearest_centroid(point, codebook)[1] for point in points
            ]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebook_values += [value for centroid in codebook for value in centroid]
        subspace_codes.append(
            [find_nearest_centroid(point, codebook) for point in points]
        )
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    error_by_label = Counter()
    encoded_rows = []
    for (vec_id, _, label), parts in zip(valid_rows, zip(*subspace_codes)):
        errors, indexes = zip(*parts)
        error_by_label[label] += sum(errors)
        encoded_rows.append((vec_id, bytes(indexes).hex(), sum(errors), label))
    return [(*row[:3], error_by_label[row[3]], digest) for row in encoded_rows]


@given(st.integers(0, 999), st.integers(1, 300), st.integers(0, 63), st.integers(0, 63))
def test_limb_dot_products_are_exact_at_any_magnitude(
    seed, n_dims, left_bits, right_bits
):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**n), 2**n, (3, n_dims)) for n in (left_bits, right_bits)
    )
    left[0], right[0], right[1] = 2**left_bits - 1, -(2**right_bits), 2**right_bits - 1
    expected = left.astype(object) @ right.astype(object).T
    assert (
        (limbs.exact_dot_products(left, right).astype(object) - expected) % 2**64 == 0
    ).all()


def test_finds_nearest_centroid_beyond_float64_precision():
    point = np.full((1, 8), 2**29 + 12345)
    centroids = point + np.array([[2, 0] * 4, [1, 0] * 4, [0, -1] * 4, [3, 0] * 4])
    float_products = point.astype(float) @ centroids.T.astype(float)
    assert (
        float_products.astype(np.int64) != limbs.exact_dot_products(point, centroids)
    ).any()
    assert [result.item() for result in limbs.nearest(point, centroids)] == [1, 4]


@pytest.mark.parametrize("spread, n_rows", [(0.0004, 900), (1, 5), (60_000, 100)])
def test_codes_match_brute_force_on_edge_cases(spark, tmp_path, spread, n_rows):
    vectors = np.random.default_rng(0).uniform(-spread, spread, (n_rows, 16)).tolist()
    rows = [
        (37 * n % 1009, vector, [None, 1, 2][n % 3]) for n, vector in enumerate(vectors)
    ]
    rows += [rows[0], (None, vectors[1], None), (0, vectors[2], 7)]
    rows += [(-n, vector, 1) for n, vector in enumerate(INVALID_EMBEDDINGS)]
    pq.write_table(make_embeddings_table(rows), tmp_path / "embeddings.parquet")
    assert to_multiset(queries.embedding_codes(spark, str(tmp_path))) == to_multiset(
        brute_force(rows)
    )


def test_embedding_codes_query_matches_brute_force(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/embeddings.parquet").to_pydict()
    expected = brute_force(
        list(zip(table["vec_id"], table["embedding"], table["label"]))
    )
    assert to_multiset(queries.embedding_codes(spark, medium_tables)) == to_multiset(
        expected
    )


def test_restored_codebooks_decode_with_reported_error(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(200, 10))
    rows = [(n, vector, 0) for n, vector in enumerate([*vectors.tolist(), [1.0] * 3])]
    embeddings_df = spark.createDataFrame(make_embeddings_table(rows))
    codebooks = quantization.train(
        embeddings_df.repartition(5), n_parts=4, n_entries=150
    )
    assert "whose length isn't 10" in caplog.text
    assert (
        quantization.train(embeddings_df.coalesce(1), n_parts=4, n_entries=150).digest
        == codebooks.digest
    )
    restored = Codebooks.from_json(codebooks.to_json())
    decoded = restored.decode(
        codebooks.encode(embeddings_df), ["vec_id", "error"]
    ).collect()
    assert len(decoded) == 200
    for vec_id, error, embedding in decoded:
        assert (
            squared_distance(
                np.floor(4096 * vectors[vec_id]), 4096 * np.array(embedding)
            )
            == error
        )


def test_train_raises_when_distances_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        quantization.train(
            spark.createDataFrame(make_embeddings_table([(1, [1e30] * 8, 0)]))
        )


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, vectors):
    rows = [(n, vector, None) for n, vector in enumerate(vectors)]
    pq.write_table(make_embeddings_table(rows), tmp_path / "embeddings.parquet")
    assert queries.embedding_codes(spark, str(tmp_path)).collect() == []
