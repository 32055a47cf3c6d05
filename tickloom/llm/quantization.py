"""Compress embeddings to a few bytes each with product quantization, in exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its codebook (Jégou, Douze and Schmid, 2011). There is no floating-point rounding after
the initial scaling, so codebooks and codes are deterministic across machines and partitionings.

Vectors are never shuffled. Each training iteration is one scan, in which every task computes a
partial sum and count per centroid. Only the totals, which are the size of the codebooks, are
collected to the driver.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.functions.clauses import aggregate
from tickloom.functions.numbers import INFINITY, NAN
from tickloom.llm import limbs
from tickloom.operators.arrays import vectors_to_matrix

log = logging.getLogger(__name__)

N_SUBVECTORS = 8
N_CENTROIDS = 16
N_ITERATIONS = 6
SCALE = 4096

# Also rejects arrays with null elements, for which the NaN check evaluates to null.
_IS_VALID_VECTOR = f"""NOT array_contains(vector, {NAN})
    AND array_min(vector) > -{INFINITY} AND array_max(vector) < {INFINITY}"""


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroid ``entries`` indexed by (subvector, centroid, component), in units of 1 / ``scale``."""

    entries: np.ndarray
    dimension: int
    scale: int

    @property
    def digest(self) -> str:
        """The SHA-256 of all centroid components in order, as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"entries": self.entries.tolist()})

    @classmethod
    def from_json(cls, text: str) -> Codebooks:
        fields = json.loads(text)
        return cls(**fields | {"entries": np.array(fields["entries"], np.int64)})

    def encode(
        self, vectors: DataFrame, keep_cols: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, a ``code`` of one byte per subvector, and its squared ``error``.

        Ties between centroids go to the lowest index. Duplicate rows and rows with null IDs are
        all encoded. A row is dropped if its embedding is null, contains a null or non-finite value,
        or does not match the training dimension. Other columns are ignored, and empty input returns
        no rows.
        """
        valid_df = _filter_valid_vectors(vectors, *keep_cols).filter(
            f"size(vector) = {self.dimension}"
        )
        schema = StructType(
            [*valid_df.schema[:-1], *StructType.fromDDL("code binary, error bigint")]
        )
        column_names = schema.names

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                centroid_ids, errors = zip(
                    *map(limbs.nearest, self.parts_of(batch), self.entries)
                )
                codes = pa.array(
                    map(bytes, np.column_stack(centroid_ids).astype(np.uint8)),
                    pa.binary(),
                )
                yield pa.record_batch(
                    [*batch.columns[:-1], codes, sum(errors)], column_names
                )

        return valid_df.mapInArrow(encode_batches, schema)

    def decode(
        self, codes: DataFrame, keep_cols: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Return ``keep_cols`` and the ``embedding`` reconstructed from each non-null ``code``."""
        valid_df = codes.select(*keep_cols, "code").filter("code IS NOT NULL")
        schema = StructType(
            [*valid_df.schema[:-1], *StructType.fromDDL("embedding array<double>")]
        )
        column_names = schema.names

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                centroid_ids = np.frombuffer(
                    b"".join(batch["code"].to_pylist()), np.uint8
                )
                subvectors = self.entries[
                    np.arange(len(self.entries)), centroid_ids.reshape(len(batch), -1)
                ]
                embeddings = (
                    subvectors.reshape(len(batch), -1)[:, : self.dimension] / self.scale
                )
                yield pa.record_batch(
                    [*batch.columns[:-1], pa.array(list(embeddings))], column_names
                )

        return valid_df.mapInArrow(decode_batches, schema)

    def parts_of(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Scale, floor and zero-pad vectors into an array indexed by (subvector, row, component)."""
        n_parts, _, subvector_dim = self.entries.shape
        scaled = np.floor(vectors_to_matrix(batch).astype(np.float64) * self.scale)
        max_magnitude = math.isqrt(((1 << 63) - 1) // self.dimension) // 2
        if np.abs(scaled).max() > max_magnitude:
            raise ValueError(
                f"a component beyond {max_magnitude / self.scale:g} could make a squared distance"
                " overflow 64 bits; choose a smaller scale"
            )
        padded = np.pad(
            scaled.astype(np.int64),
            [(0, 0), (0, n_parts * subvector_dim - self.dimension)],
        )
        return np.ascontiguousarray(
            padded.reshape(len(batch), n_parts, subvector_dim).swapaxes(0, 1)
        )


def train(
    vectors: DataFrame,
    n_parts: int = N_SUBVECTORS,
    n_entries: int = N_CENTROIDS,
    n_iterations: int = N_ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Fit codebooks with k-means on all of ``vectors``, which needs vec_id and ``embedding``.

    Centroids are initialized from the vectors with the smallest IDs. Each iteration replaces every
    centroid with the floored mean of its assigned subvectors; a centroid with none is unchanged.

    Embeddings that are null, empty, or contain a null or non-finite value are skipped. Those that
    don't have the most common dimension are skipped with a warning. Duplicate rows each count. Null
    IDs sort last, and ties in vec_id are broken by the embedding. Fewer rows than ``n_entries``
    yield fewer centroids, and empty input yields none. Other columns are ignored.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256 or scale < 1:
        raise ValueError(
            "name a part or more, 1 to 256 entries, and a scale of 1 or more"
        )
    valid_df = _filter_valid_vectors(vectors, "vec_id")
    dimension = _most_common_dimension(valid_df)
    codebooks = Codebooks(
        np.empty((n_parts, 0, -(-dimension // n_parts)), np.int64), dimension, scale
    )
    if not dimension:
        return codebooks
    valid_df = valid_df.filter(f"size(vector) = {dimension}")
    initial_vectors = valid_df.orderBy(
        valid_df["vec_id"].asc_nulls_last(), "vector"
    ).limit(n_entries)
    codebooks = replace(
        codebooks, entries=codebooks.parts_of(initial_vectors.toArrow())
    )
    for _ in range(n_iterations):
        centroids = _update_centroids(valid_df.select("vector"), codebooks)
        if np.array_equal(centroids, codebooks.entries):
            break
        codebooks = replace(codebooks, entries=centroids)
    return codebooks


def _filter_valid_vectors(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    return vectors.select(*keep_cols, vectors["embedding"].alias("vector")).filter(
        _IS_VALID_VECTOR
    )


def _most_common_dimension(vectors: DataFrame) -> int:
    length_counts = aggregate(
        vectors.selectExpr("size(vector) AS length"), ["length"], n="count(*)"
    )
    most_common = length_counts.orderBy(length_counts["n"].desc(), "length").take(2)
    if len(most_common) > 1:
        log.warning("left out the vectors whose length isn't %d", most_common[0].length)
    return most_common[0].length if most_common else 0


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> np.ndarray:
    """Return the centroids after one k-means iteration.

    A column of ones is appended to the subvectors so that summing them also yields the counts.
    """
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    shape = n_parts, n_entries, subvector_dim + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in filter(len, batches):
            for total, subvectors, centroids in zip(
                totals, codebooks.parts_of(batch), codebooks.entries
            ):
                is_assigned = (
                    np.arange(n_entries)[:, None]
                    == limbs.nearest(subvectors, centroids)[0]
                )
                augmented = np.pad(subvectors, [(0, 0), (0, 1)], constant_values=1)
                total += limbs.exact_dot_products(
                    is_assigned.astype(np.int64), augmented.T
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = vectors.mapInArrow(compute_partial_sums, "cell bigint, total bigint")
    totals = np.zeros(shape, object)
    for flat_index, total in aggregate(
        partial_sums, ["cell"], total="sum(total::decimal(28, 0))"
    ).collect():
        totals.flat[flat_index] = int(total)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(
        counts > 0, sums // np.maximum(counts, 1), codebooks.entries
    ).astype(np.int64)
