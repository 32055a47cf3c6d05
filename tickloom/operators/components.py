"""Connected components, with an iteration count logarithmic in component size.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edges of a high-degree node are split across tasks to avoid skew.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tickloom.folders import release_broadcasts, create_scratch_folder
from tickloom.functions.clauses import aggregate
from tickloom.operators.joins import with_group_aggregates
from tickloom.operators.reshape import explode_records

_BIDIRECTIONAL_EDGES = [
    {"node": "node", "root": "root"},
    {"node": "root", "root": "node"},
]


def connected_components(edges: DataFrame, sql_only: bool = False) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's minimum node.

    ``edges`` must have two non-null columns of the same type; direction and duplicates are ignored.
    Before each iteration, every partition contracts its edges locally in Python to speed up
    convergence. ``sql_only`` skips that step and, since it needs more iterations, releases the
    broadcasts after each one.
    """

    def reduce_edges(df: DataFrame) -> DataFrame:
        if not sql_only:
            # Contraction depends on row order, so it must not be followed by a shuffle: after a
            # task retry, downstream tasks could read parts of different spanning forests.
            return df.mapInPandas(_contract_batch_edges, df.schema)
        canonical_edges = df.selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS root"
        )
        return canonical_edges.where("node != root").distinct()

    folder = create_scratch_folder(edges.sparkSession, "links")
    star_edges = folder.fill(reduce_edges(edges.toDF("node", "root")))
    while not _has_converged(star_edges):
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession, "links")
        star_edges = folder.fill(reduce_edges(_small_star(_large_star(star_edges))))
        previous_folder.discard()
        if sql_only:
            release_broadcasts(star_edges)
    return star_edges if sql_only else star_edges.distinct()


def _contract_batch_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find per batch, linking each non-root node to its local component's minimum."""
    for batch in batches:
        parent = {}
        for edge in zip(batch["node"], batch["root"]):
            min_root, max_root = sorted(_find_root(parent, node) for node in edge)
            if min_root != max_root:
                parent[max_root] = min_root
        if parent:
            nodes = list(parent)
            yield pd.DataFrame(
                {"node": nodes, "root": [_find_root(parent, node) for node in nodes]}
            )


def _find_root(parent: dict, node: object) -> object:
    while node in parent:
        parent[node] = parent.get(parent[node], parent[node])
        node = parent[node]
    return node


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that points to a root has no other neighbour."""
    neighbour_bounds = aggregate(
        explode_records(edges, [], _BIDIRECTIONAL_EDGES),
        ["node"],
        low="min(root)",
        high="max(root)",
    )
    return neighbour_bounds.where("low < node AND low != high").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(
        explode_records(edges, [], _BIDIRECTIONAL_EDGES)
    ).where("root > node")
    return larger_neighbours.selectExpr(
        "root AS node", "least(node, target) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(root = target, node, root) AS node", "target AS root"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "root", target=("min", "root"))
