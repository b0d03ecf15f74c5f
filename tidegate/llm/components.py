"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, coalesce, collect_set

from tidegate.llm.arrays import as_numpy, coalesce_batches
from tidegate.llm.columns import join_skewed_aggregates, prepare_workers
from tidegate.storage import materialize

MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for every node that can reach a smaller id.

    ``edges`` has two non-null integer columns; direction and duplicates are ignored. Each iteration contracts
    edges within each task, so a high-degree node is emitted as one row. It then hooks every node to its smallest
    neighbour and applies one round of pointer jumping, which halves long chains. Every iteration is materialized.
    """
    prepare_workers(edges.sparkSession)
    edges = edges.toDF("id", "component")
    while True:
        contracted = edges.mapInArrow(_contract, "id BIGINT, parent BIGINT")
        parents = contracted.groupBy("id").agg(
            array_sort(collect_set("parent")).alias("parents")
        )
        hooked = parents.selectExpr(
            "explode(array_append(slice(parents, 2, size(parents)), id)) AS id",
            "parents[0] AS parent",
            "size(parents) > 1 AS merges",
        )
        grandparents = parents.selectExpr("id AS parent", "parents[0] AS grandparent")
        updated_edges = materialize(
            join_skewed_aggregates(hooked, grandparents, "parent", "left").selectExpr(
                "id",
                "coalesce(grandparent, parent) AS component",
                "merges OR grandparent IS NOT NULL AS moved",
            )
        )
        edges = updated_edges.drop("moved")
        if updated_edges.filter("moved").isEmpty():
            return edges


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``id``. An unmatched id is its own component."""
    return rows.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, MAX_EDGES_PER_BATCH):
        endpoints = np.concatenate(
            [as_numpy(column) for column in edges.columns], dtype=np.int64
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_roots(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch(
            {"id": nodes[roots != nodes], "parent": roots[roots != nodes]}
        )


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
