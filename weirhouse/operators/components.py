"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): alternating
large-star and small-star steps redirect edges to smaller nodes until every component is a star. In
practice it converges in a logarithmic number of iterations, and the edge count never grows. Each
task also contracts its local edges, which saves iterations without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from weirhouse.operators.joins import salted_lookup_join
from weirhouse.session import create_temp_folder, register_module_by_value, written

register_module_by_value(__name__)

_MAX_BUFFERED_EDGES = 1_000_000


def connected_components(df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for an undirected graph given as a two-column edge list.

    The root is the smallest node in its component. Roots and isolated nodes have no output row.
    """
    node_cols = df.columns
    edges = df.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = edges.where(col("node") != col("root")).distinct()
    previous_dir = None
    while True:
        # Write to files to reset Spark's size estimate. A checkpoint would keep the estimate, whose
        # digit count multiplies with each iteration until planning takes longer than execution.
        current_dir = create_temp_folder(df.sparkSession)
        contracted = edges.mapInArrow(_contract_local_edges, edges.schema)
        edges = written(contracted, current_dir.path / "edges")
        if previous_dir:
            previous_dir.remove()
        if _is_star_forest(edges):
            return edges
        # Larger partitions let each task contract more edges locally.
        num_partitions = math.ceil(edges.count() / _MAX_BUFFERED_EDGES)
        large_star_edges = written(_large_star(edges), current_dir.path / "half-way")
        edges = _small_star(large_star_edges).distinct().coalesce(num_partitions)
        previous_dir = current_dir


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = salted_lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(new_node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where((col("points") == 1) & (col("edges") > 1)).isEmpty()


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield _union_find(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _union_find(pa.Table.from_batches(buffer))


def _union_find(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on ``edges``, indexing nodes in sorted order so the smallest is the root."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    indices = np.arange(len(nodes))
    root = indices.copy()
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != indices)
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], schema=edges.schema
    )
