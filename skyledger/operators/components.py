"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes in a new random order, labels every node with the lowest-ranked node it
is known to be connected to, and contracts nodes that share a label. On average an iteration removes at
least a quarter of the nodes, regardless of graph topology. Each task also resolves transitive
connections within its own edge partition, which usually removes far more.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.workspace import pinned


def label_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, task_edges: int = 500_000
) -> DataFrame:
    """Add a ``component`` column to ``nodes`` with the id of each node's connected component.

    ``edges`` is undirected and has two bigint columns, ``source`` and ``target``. Each task processes
    about ``task_edges`` edges, even if a single node has far more.
    """
    label_history = []
    while n_edges := (edges := pinned(_normalise_edges(edges))).count():
        seed = len(label_history)
        # Nodes with nearby ids tend to be connected, so range partitioning lets each task contract long paths.
        partitioned = edges.repartitionByRange(
            math.ceil(n_edges / task_edges), "source", "target"
        )
        ranked = partitioned.selectExpr(
            "source", "target", f"xxhash64(source, {seed})", f"xxhash64(target, {seed})"
        )
        roots = ranked.mapInArrow(
            _make_local_root_finder(), "member bigint, root bigint, rank bigint"
        )
        labels = pinned(
            roots.groupBy("member").agg(F.expr("min_by(root, rank) AS label"))
        )
        label_history.append(labels)
        edges = _relabel(_relabel(edges, "source", labels), "target", labels)

    labelled = nodes.withColumn("component", F.col(node_col))
    if not label_history:
        return labelled
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        final_labels = pinned(_relabel(labels, "label", final_labels))
    return _relabel(labelled, "component", final_labels)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("source <> target")
    return non_loop_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(
        df,
        labels.selectExpr(f"member AS {column}", "label AS new_label"),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")


def _make_local_root_finder() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a function that finds each node's root within a partition.

    As a closure it is serialised by value, so executors do not need to import this package.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        source, target, *ranks = (
            column.to_numpy() for column in pa.Table.from_batches(partition).columns
        )
        # For a fixed seed, xxhash64 is a bijection on 64-bit integers, so a rank uniquely identifies its node.
        rank, first_indices, endpoints = np.unique(
            np.concatenate(ranks), return_index=True, return_inverse=True
        )
        node_ids = np.concatenate([source, target])[first_indices]
        left, right = np.split(endpoints, 2)
        root = np.arange(len(node_ids))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"member": node_ids, "root": node_ids[root], "rank": rank[root]}
        )

    return find_roots
