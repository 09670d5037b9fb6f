"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets a score from a hash of the key and its own name, scaled by its
weight, and the highest score is selected (Weil et al., "CRUSH", 2006, with exponential straws). A
child is selected in proportion to its weight, and its score is independent of its siblings. So when
a weight changes, rows move only into or out of the affected subtrees, never between unchanged ones.

Everything is implemented with native Spark expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from weirhouse.operators.sequences import KeyedSequences, sum_before

# Maps region -> rack -> shard number -> weight.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]

_LEVELS = "region", "rack", "shard"
_CHILDREN_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double, children: {}>>"
_TREE_SCHEMA = _CHILDREN_SCHEMA_TEMPLATE.format(
    _CHILDREN_SCHEMA_TEMPLATE.format(_CHILDREN_SCHEMA_TEMPLATE.format("string"))
)


def build_uniform_topology(
    shards: int, racks_per_region: int = 2, shards_per_rack: int = 2
) -> Topology:
    """Assign equally weighted shards 0 to ``shards - 1`` to racks and regions in order."""
    topology: dict = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        racks = topology.setdefault(f"region-{rack // racks_per_region}", {})
        racks.setdefault(f"rack-{rack}", {})[shard] = 1.0
    return topology


def add_shard(topology: Topology, weight: float = 1.0) -> Topology:
    """Add the next shard in its own region, so that rows move only into that shard.

    Adding it to an existing rack would increase the whole region's weight, and some of the rows
    reassigned to that region would go to its other shards.
    """
    shard = max(shard_id for shard_id, _ in _list_shard_weights(topology)) + 1
    return {**topology, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def shard_for_key(key: Column, topology: Topology) -> Column:
    """Return the shard for ``key``. Null is a valid key, and zero-weight shards get no rows."""
    shard_weights = _list_shard_weights(topology)
    if len(dict(shard_weights)) < len(shard_weights):
        raise ValueError("Each shard number may occur only once.")
    if not any(w > 0 for _, w in shard_weights) or not all(
        0 <= w < math.inf for _, w in shard_weights
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    children = from_json(
        lit(json.dumps(_build_subtree("", topology)["children"])), _TREE_SCHEMA
    )
    for level in _LEVELS:
        selected = _select_by_rendezvous_hash(children, level, key)
        children = selected["children"]
    return selected["name"].cast("int")


def assign_shards(df: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a gapless 0-based index in shuffled order per shard.

    Both depend only on the keys. Rows with equal or null keys share a shard and get consecutive
    slots. Slots come from a distributed sort, so no task holds a whole shard. Existing ``shard``
    and ``slot`` columns are overwritten, and empty input gives empty output.
    """
    sharded = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        shard_for_key(col(key), topology).alias("shard"),
        xxhash64(key).alias("draw"),
        spark_partition_id().alias("origin"),
    )
    ordered = KeyedSequences.by_ranges(sharded, "shard", ["draw", "origin"])
    return ordered.scan(slot=sum_before(lit(1))).rows.select("row.*", "shard", "slot")


def _list_shard_weights(topology: Topology) -> list[tuple[int, float]]:
    return [
        pair
        for racks in topology.values()
        for rack in racks.values()
        for pair in rack.items()
    ]


def _build_subtree(name: str | int, node: Mapping | float) -> dict:
    if not isinstance(node, Mapping):
        return {"name": str(name), "weight": node}
    children = [
        child for pair in node.items() if (child := _build_subtree(*pair))["weight"] > 0
    ]
    return {
        "name": name,
        "weight": sum(c["weight"] for c in children),
        "children": children,
    }


def _select_by_rendezvous_hash(children: Column, level: str, key: Column) -> Column:
    def score_child(child: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(lit(level), child["name"], key), 11)
        score = log((hash_bits + 1) / float(1 << 53)) / child["weight"]
        return struct(score.alias("straw"), child.alias("child"))

    return array_max(transform(children, score_child))["child"]
