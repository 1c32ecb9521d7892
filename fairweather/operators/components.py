"""Connected components by iterative graph contraction.

Each iteration range-partitions the edge list into partitions of bounded size, and each task contracts every
component in its partition to a single root node. A node that appears in several partitions links their roots, and
these links are the edges of the next iteration. Nearby nodes have similar ids, so few cross-partition edges remain.
Even without that locality, choosing roots at random removes a constant fraction of the nodes per iteration
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), so even long paths converge quickly.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    struct,
    xxhash64,
)

from fairweather.execution import (
    coalesce_by_row_count,
    materialize_with_count,
    materialize_with_metric,
)
from fairweather.operators.joins import lookup_join, sparse_join
from fairweather.schemas import make_struct

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, by_smallest: bool = False
) -> DataFrame:
    """Return (node, component) for every node in the undirected (src, dst) edges. A component's id is one of its nodes.

    With ``by_smallest``, integer nodes are contracted to the smallest node instead of a random one, and that node
    becomes the component id. Star graphs centred on their smallest node then converge in a single iteration.
    """
    node_type = edges.schema["src"].dataType
    edges, edge_count = materialize_with_count(edges.select("src", "dst"))
    if not edge_count:
        return edges.toDF("node", "component")

    edges = coalesce_by_row_count(edges, edge_count)
    root_mappings = []
    while edge_count:
        symmetric_edges = edges.union(edges.select("dst", "src"))
        partitioned = symmetric_edges.repartitionByRange(
            math.ceil(edge_count / edges_per_task), "src", "dst"
        )
        seed = lit(len(root_mappings))
        priorities = {
            f"{endpoint}_draw": (
                col(endpoint) if by_smallest else xxhash64(seed, endpoint)
            )
            for endpoint in ("src", "dst")
        }
        with_priorities = partitioned.withColumns(priorities)
        contracted = with_priorities.mapInArrow(
            _make_edge_contractor(), make_struct(node=node_type, root=node_type)
        )
        # A node has at most one root per partition.
        roots, (node_count, edge_count) = materialize_with_metric(
            contracted.groupBy("node").agg(collect_set("root").alias("roots")),
            struct(count("*"), F.sum(size("roots") - 1)),
        )
        roots = coalesce_by_row_count(roots, node_count)
        root_mappings.append(
            roots.select("node", array_min("roots").alias("component"))
        )
        root_edges = roots.select(
            array_min("roots").alias("src"), explode("roots").alias("dst")
        )
        edges = root_edges.filter("src != dst").distinct()

    components = root_mappings.pop()
    while root_mappings:
        components = with_component(
            root_mappings.pop().toDF("node", "root"), "root", components
        ).drop("root")
    return components


def with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labelled = lookup_join(
        rows, components.withColumnRenamed("node", node), [node], "left"
    )
    return labelled.withColumn("component", coalesce("component", node))


def with_sparse_component(
    rows: DataFrame, node: str, components: DataFrame
) -> DataFrame:
    """Like ``with_component``, for rows that are cheap to scan twice. Avoids shuffling most rows of isolated nodes."""
    labelled = sparse_join(rows, components.withColumnRenamed("node", node), node)
    return labelled.withColumn("component", coalesce("component", node))


def _make_edge_contractor() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a ``mapInArrow`` function that maps each node in a partition to the connected node with the lowest priority value."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("src", "dst") for batch in batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(nodes), dtype=np.int64)
        priorities[codes] = np.concatenate(
            [batch[column] for column in ("src_draw", "dst_draw") for batch in batches]
        )
        priority_order = np.argsort(priorities)
        src, dst = np.split(np.argsort(priority_order)[codes], 2)

        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            [nodes.take(priority_order), nodes.take(priority_order[root])],
            names=["node", "root"],
        )

    return contract_partition
