"""Exact Jaccard self-join of documents and near-duplicate grouping.

Identical shingle sets are deduplicated first. Candidate sets are blocked into cells, where
T-occurrence search finds the pairs with the required overlap. An oversized cell is split into
*tiles*: each set is indexed in one tile and replicated to others to probe their indexes.

Grouping needs only a small fraction of the edges. A search therefore skips sets already in the same
component, and only sets left outside a cell's largest component by the first pass probe every tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from weirhouse.llm.divide_skip import InvertedIndex
from weirhouse.llm.frames import Batches, document_key, map_groups, staged
from weirhouse.llm.shingles import (
    SimilarityConfig,
    find_candidate_sets,
    assign_candidate_cells,
    compute_set_metadata,
)
from weirhouse.operators.components import connected_components
from weirhouse.operators.joins import salted_lookup_join

_EDGE_SCHEMA = "set_id binary, other_id binary, similarity double"
_EDGES_PER_BATCH = 10_000
_UNREACHABLE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TaskSizes:
    """Approximate per-task size targets. These do not affect results."""

    shard_bytes: int = 8 << 20
    sets_per_tile: int = 256
    shingles_per_tile: int = 500_000


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Assign each row to a connected component of the document similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``document_key``. A
    component is identified by its smallest ``doc_id`` (nulls last), whose rows are marked
    ``is_first``. A null text or one without words forms its own component. Rows with the same id
    but different text are separate documents, and other columns are ignored.
    """
    metadata = staged(compute_set_metadata(documents, similarity))
    sets = find_candidate_sets(documents, metadata, similarity, sizes.shard_bytes)
    roots = _find_component_roots(
        _assign_tiles(assign_candidate_cells(sets, similarity), similarity, sizes),
        sets,
        similarity,
    )

    singleton_root = when(
        col("n_shingles") == 0, col("document_key").cast("string").cast("binary")
    )
    grouped = salted_lookup_join(metadata, roots, ["set_id"])
    grouped = staged(
        grouped.withColumn("root", coalesce(singleton_root, "root", "set_id"))
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "document_key")
    representatives = grouped.groupBy("root").agg(F.min(sort_key).alias("first"))
    return salted_lookup_join(grouped, representatives, ["root"]).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("first.document_key") == col("document_key")).alias("is_first"),
        "document_key",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id``, with all columns."""
    groups = near_duplicate_groups(documents, similarity)
    keys_to_keep = staged(groups.where("is_first").select("document_key").distinct())
    rows = documents.select(
        struct("*").alias("row"), document_key().alias("document_key")
    )
    return (
        rows.dropDuplicates(["document_key"])
        .join(keys_to_keep, "document_key")
        .select("row.*")
    )


def similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct similar sets, and the document-to-set mapping.

    Edges are ``(set_id, other_id, similarity)`` rows with the smaller id first; the mapping has
    ``(doc_id, set_id)`` rows. Nulls, empty texts and repeated ids are handled as in
    ``near_duplicate_groups``. Prefer that function when thousands of texts may be mutually similar.
    """
    metadata = staged(compute_set_metadata(documents, similarity))
    sets = find_candidate_sets(documents, metadata, similarity, sizes.shard_bytes)
    members = _assign_tiles(assign_candidate_cells(sets, similarity), similarity, sizes)
    probes = _replicate_to_tiles(
        members.where("tile > 0"), sequence(lit(0), col("tile") - 1)
    )
    edges = _search_tiles(
        members, probes, sets, partial(_search_tile, similarity, False)
    )
    ordered_ids = {
        "set_id": least("set_id", "other_id"),
        "other_id": greatest("set_id", "other_id"),
    }
    return edges.withColumns(ordered_ids).distinct(), metadata.select(
        "doc_id", "set_id"
    )


def _assign_tiles(
    members: DataFrame, similarity: SimilarityConfig, sizes: TaskSizes
) -> DataFrame:
    """Drop members that cannot match in their cell and assign the rest a ``tile`` of ``tiles``."""
    members = staged(members)
    tiles_by_count = count("*") / sizes.sets_per_tile
    tiles_by_size = F.sum("n_shingles") / sizes.shingles_per_tile
    cell_stats = members.groupBy("cell").agg(
        count("*").alias("sets"),
        F.min("n_shingles").alias("smallest"),
        ceil(greatest(tiles_by_count, tiles_by_size)).alias("tiles"),
    )
    numerator, denominator = similarity.ratio
    combined_size = col("n_shingles") + col("smallest")
    can_match = col("n_shared") * (numerator + denominator) >= combined_size * numerator
    candidates = salted_lookup_join(
        members, cell_stats.where("sets > 1"), ["cell"], "inner"
    ).where(can_match)
    tile = pmod(xxhash64("set_key"), col("tiles")).alias("tile")
    return staged(candidates.select("cell", "tiles", tile, "set_id", "n_shared"))


def _find_component_roots(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each connected ``set_id`` that is not itself a root."""
    search_fn = partial(_search_tile, similarity, True)
    # The tiles of an oversized cell form a tree, and each tile probes its parent.
    probes = _replicate_to_tiles(
        members.where("tile > 0"), array(shiftright("tile", 1))
    )
    edges = _search_tiles(members, probes, sets, search_fn).drop("similarity")
    roots = connected_components(staged(edges)).toDF("set_id", "root")
    large_cells = members.where("tiles > 1")
    if large_cells.isEmpty():
        return roots

    large_cells = large_cells.join(roots, "set_id", "left")
    large_cells = staged(large_cells.withColumn("root", coalesce("root", "set_id")))
    component_sizes = large_cells.groupBy("cell", "root").count()
    main_roots = component_sizes.groupBy("cell").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    unmerged = (
        salted_lookup_join(large_cells, main_roots, ["cell"])
        .where("root != main")
        .drop("main")
    )
    other_tiles = array_remove(sequence(lit(0), col("tiles") - 1), col("tile"))
    new_edges = _search_tiles(
        large_cells, _replicate_to_tiles(unmerged, other_tiles), sets, search_fn
    ).drop("similarity")
    return connected_components(roots.union(staged(new_edges))).toDF("set_id", "root")


def _replicate_to_tiles(members: DataFrame, tiles: Column) -> DataFrame:
    return members.withColumn("tile", explode(tiles))


def _search_tiles(
    members: DataFrame, probes: DataFrame, sets: DataFrame, search_fn: Callable
) -> DataFrame:
    build_side = members.withColumn("visits", lit(False))
    rows = build_side.unionByName(probes.withColumn("visits", lit(True)))
    rows = rows.join(sets.select("set_id", "shingles"), "set_id").select(
        xxhash64("cell", "tile").alias("tile"),
        "set_id",
        col("root" if "root" in rows.columns else "set_id").alias("root"),
        "visits",
        "n_shared",
        "shingles",
    )
    # Sets with the fewest unshared shingles are the most likely to match, so try them first.
    sort_cols = col("visits"), size("shingles") - col("n_shared"), col("set_id")
    return map_groups(rows, "tile", search_fn, _EDGE_SCHEMA, sort_cols)


class _ShingleSet(NamedTuple):
    set_id: bytes
    root: bytes
    visits: bool
    n_shared: int
    shingles: np.ndarray


class _TileIndex:
    """Inverted index over a tile's build-side sets that tracks each set's known component."""

    def __init__(
        self,
        build_sets: list[_ShingleSet],
        similarity: SimilarityConfig,
        merge_components: bool,
    ) -> None:
        self._residents = build_sets
        self._ratio = similarity.ratio
        self._connecting = merge_components
        self._lists = InvertedIndex([entry.shingles for entry in build_sets])
        self._sizes = np.array([len(entry.shingles) for entry in build_sets])
        self._shared = np.array([entry.n_shared for entry in build_sets])
        self._one_with_root = {entry.root: i for i, entry in enumerate(build_sets)}
        self._groups = np.array(
            [self._one_with_root[entry.root] for entry in build_sets]
        )

    def links(
        self, query: _ShingleSet, n_candidates: int
    ) -> Iterator[tuple[bytes, bytes, float]]:
        """Yield edges from ``query`` to matches among the first ``n_candidates`` indexed sets."""
        numerator, denominator = self._ratio
        combined_sizes = self._sizes + len(query.shingles)
        min_overlap = -(-combined_sizes * numerator // (numerator + denominator))
        min_overlap[np.minimum(self._shared, query.n_shared) < min_overlap] = (
            _UNREACHABLE
        )
        min_overlap[n_candidates:] = _UNREACHABLE
        representative = self._one_with_root.get(query.root)
        if representative is not None:
            min_overlap[self._groups == self._groups[representative]] = _UNREACHABLE
        for member, overlap in self._lists.search(query.shingles, min_overlap):
            union_size = combined_sizes[member] - overlap
            yield query.set_id, self._residents[member].set_id, overlap / union_size
            if self._connecting:
                representative = member if representative is None else representative
                to_merge = self._groups == self._groups[member]
                self._groups[to_merge], min_overlap[to_merge] = (
                    self._groups[representative],
                    _UNREACHABLE,
                )


def _iter_shingle_sets(batches: Batches) -> Iterator[_ShingleSet]:
    for batch in batches:
        metadata = (batch[name].to_pylist() for name in _ShingleSet._fields[:-1])
        yield from map(
            _ShingleSet,
            *metadata,
            (shingles.values.to_numpy() for shingles in batch["shingles"]),
        )


def _search_tile(
    similarity: SimilarityConfig, merge_components: bool, _: int, batches: Batches
) -> Batches:
    """Index the build-side sets, which must come first, in memory and stream the probe side."""
    sides = groupby(_iter_shingle_sets(batches), lambda entry: entry.visits)
    only_probes, first_side = next(sides)
    if only_probes:
        return
    build_sets = list(first_side)
    index = _TileIndex(build_sets, similarity, merge_components)
    queries = chain(build_sets, chain.from_iterable(probes for _, probes in sides))
    edges = (edge for i, query in enumerate(queries) for edge in index.links(query, i))
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        columns = [pa.array(column) for column in zip(*edge_batch, strict=True)]
        yield pa.record_batch(columns, ["set_id", "other_id", "similarity"])
