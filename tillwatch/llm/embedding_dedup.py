"""Near-duplicate embeddings: cross-polytope buckets propose pairs, and the cosine verifies them.

Pairs never leave a task. Each is counted in just the first bucket that its two vectors share, and
tasks pass on only counts and enough links to keep groups connected. Crowded places are handled in
three ways, all exact:

* Identical vectors are merged first, and carry their number as a weight.
* Vectors that link with the centre of a crowded bucket form a *hub*. They would meet in most
  tables, so their pairs are verified once, in a bucket of their own. Those within half the angle
  are its *core*: by the triangle inequality they all link, which takes no comparison at all.
* A large bucket is cut into *tiles*, and each pair of tiles is a task's unit of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.batches import (
    ranges,
    group_offsets,
    weighted_slices,
    rebatch_by_group,
)
from tillwatch.llm.components import component_ids, union_components
from tillwatch.llm.cross_polytope import CrossPolytopeLsh, has_common_key
from tillwatch.llm.expressions import digest
from tillwatch.llm.workers import Batches, map_batches
from tillwatch.operators.joins import salted_join
from tillwatch.runtime.scratch import materialise

_MAX_HUBS = 4096
_NO_HUB = 0
_HUB_TABLE = -1
_VECTOR_BATCH_SIZE = 1024
_COMPARISON_BATCH_SIZE = 128


def embedding_groups(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.999,
    tile_size: int = 256,
) -> DataFrame:
    """Link the rows whose ``embedding`` has at least this cosine, in double precision.

    No pair below the threshold is ever linked. A vector that is null, empty or zero, or holds a
    null or non-finite component, links with nothing. Shorter vectors are padded with zeros. Each
    input row gives one output row, and repeated rows link with each other. A null ``vec_id`` is
    never kept and names no group. An empty table gives no rows. Other columns are ignored.

    Args:
        recall: the chance of finding a pair that lies exactly on the threshold.
        tile_size: larger buckets are cut into tiles, and are searched for hubs.

    Returns:
        ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id that
        links lead to, its own included) and ``kept`` (whether that is its own).
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie between 0 and 1")
    rows = embeddings.select(
        "vec_id", "embedding", _vector_digest(col("embedding")).alias("identity")
    )
    nodes = (
        rows.filter(isnotnull("identity"))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
        .select("*", digest("embedding").alias("identity"))
    )
    nodes = materialise(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    count, dimensions = nodes.agg(F.count("*"), F.max(size("embedding"))).first()
    hashing = CrossPolytopeLsh.tuned(dimensions or 1, count, cosine, recall)
    findings = materialise(_find_links(nodes, hashing, cosine, tile_size), "findings")

    link_counts = findings.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("weight") - 1
    verdicts = (
        nodes.join(component_ids(nodes, findings), "node")
        .join(link_counts, "node", "left")
        .select("identity", n_links.alias("n_links"), "component_id")
    )
    members = materialise(rows.select("vec_id", "identity"), "members")
    component_id = coalesce("component_id", "vec_id")
    return salted_join(members, verdicts, "identity").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _vector_digest(vector: Column) -> Column:
    """Return a digest of the vector, or null if it cannot link. NaN sorts above infinity."""
    largest = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    is_complete = size(array_compact(vector)) == size(vector)
    return when(is_complete & (largest > 0) & (largest < math.inf), digest(vector))


def _find_links(
    nodes: DataFrame, hashing: CrossPolytopeLsh, cosine: float, tile_size: int
) -> DataFrame:
    """Return ``node``, a share of its ``links``, and some ``other`` node of its component."""
    centres = _compute_hub_centroids(nodes, hashing, tile_size)
    shared = nodes.sparkSession.sparkContext.broadcast(centres)
    vectors = nodes.select("node", "weight", "embedding")
    signed = map_batches(
        vectors,
        partial(_add_signatures, hashing=hashing, centres=shared, cosine=cosine),
        f"{vectors.schema.toDDL()}, hub long, in_core boolean, keys array<long>",
    )
    signed = materialise(signed, "keys")

    work = _assign_tile_pairs(signed, hashing, tile_size).join(
        signed.drop("hub").hint("merge"), "node"
    )
    verified = map_batches(
        work.repartition("work").sortWithinPartitions("work"),
        partial(_verify_candidates, hashing=hashing, cosine=cosine),
        "node long, links long, other long",
    )

    cores = signed.filter("in_core")
    core_weights = cores.groupBy("hub").agg(F.sum("weight").alias("core_weight"))
    # A core is a node of its own. Its number is negated, as those of vectors never are.
    implied = cores.join(broadcast(core_weights), "hub").select(
        "node", (col("core_weight") - col("weight")).alias("links"), -col("hub")
    )
    return verified.union(implied)


def _compute_hub_centroids(
    nodes: DataFrame, hashing: CrossPolytopeLsh, tile_size: int
) -> np.ndarray:
    """Return the mean directions of the fullest buckets of one table. Tiles handle any others."""
    one_table = replace(hashing, tables=1, probes=1)

    def add_cells(batches: Batches) -> Batches:
        for batch, units in _iter_normalised_batches(batches, hashing.dimensions):
            yield pa.record_batch(
                {"node": batch["node"], "cell": one_table.keys(units).ravel()}
            )

    cells = map_batches(
        nodes.select("node", "embedding"), add_cells, "node long, cell long"
    )
    cells = materialise(cells, "cells")
    sizes = cells.groupBy("cell").count().filter(col("count") > tile_size)
    crowded = [row.cell for row in sizes.orderBy(desc("count"), "cell").take(_MAX_HUBS)]
    centres = np.zeros((len(crowded), hashing.dimensions))
    if crowded:
        inside = nodes.join(cells.filter(col("cell").isin(crowded)), "node")
        values = inside.select("cell", posexplode("embedding").alias("axis", "value"))
        means = values.groupBy("cell", "axis").agg(avg("value").alias("mean")).toArrow()
        places = pc.index_in(means["cell"], pa.array(crowded)).to_numpy()
        centres[places, means["axis"].to_numpy()] = means["mean"].to_numpy()
    return _normalise_rows(
        centres[np.isfinite(centres).all(axis=1) & centres.any(axis=1)]
    )


def _add_signatures(
    batches: Batches, hashing: CrossPolytopeLsh, centres: Broadcast, cosine: float
) -> Batches:
    """Add each vector's bucket ``keys``, and the first ``hub`` that takes it, counted from 1."""
    core_cosine = math.cos(math.acos(cosine) / 2) + 1e-9
    for batch, units in _iter_normalised_batches(batches, hashing.dimensions):
        to_centres = np.pad(units @ centres.value.T, ((0, 0), (1, 0)))
        hubs = (to_centres >= cosine).argmax(axis=1)
        in_core = to_centres[np.arange(len(hubs)), hubs] >= core_cosine
        keys = hashing.keys(units).ravel()
        keys = pa.FixedSizeListArray.from_arrays(keys, hashing.tables * hashing.probes)
        yield (
            batch.append_column("hub", pa.array(hubs))
            .append_column("in_core", pa.array(in_core))
            .append_column("keys", keys.cast(pa.list_(pa.int64())))
        )


def _bucket_entries(signed: DataFrame, hashing: CrossPolytopeLsh) -> DataFrame:
    """Return ``node``, ``table`` and ``bucket``. There, nodes of one ``hub`` need no comparing."""
    probes = signed.select("node", "hub", posexplode("keys").alias("place", "bucket"))
    table = floor(col("place") / hashing.probes).alias("table")
    hub = col("hub")
    own = signed.filter(hub != _NO_HUB).select(
        "node", when(col("in_core"), hub).otherwise(_NO_HUB), lit(_HUB_TABLE), -hub
    )
    return probes.select("node", "hub", table, "bucket").union(own)


def _assign_tile_pairs(
    signed: DataFrame, hashing: CrossPolytopeLsh, tile_size: int
) -> DataFrame:
    """List the units of ``work`` that each node takes part in.

    Only ids are shuffled here. Most buckets hold one vector and cause no work.
    """
    entries = _bucket_entries(signed, hashing)
    share = struct("hub", ceil(col("count") / tile_size).alias("tiles"))
    has_own_pairs = (col("hub") == _NO_HUB) & (col("count") > 1)
    layouts = (
        entries.groupBy("bucket", "hub")
        .count()
        .groupBy("bucket")
        .agg(
            collect_list(share).alias("shares"),
            bool_or(has_own_pairs).alias("has_pairs"),
        )
        .filter(col("has_pairs") | (size("shares") > 1))
        .drop("has_pairs")
    )

    def tile(hub: Column, number: Column) -> Column:
        return shiftleft(hub, 32) + number

    def tiles(share: Column) -> Column:
        return sequence(
            tile(share["hub"], lit(0)), tile(share["hub"], share["tiles"] - 1)
        )

    hub = col("hub")
    own_tile = tile(hub, pmod(xxhash64("node"), map_from_entries("shares")[hub]))
    rivals = F.filter("shares", lambda share: (share["hub"] != hub) | (hub == _NO_HUB))
    paired = salted_join(
        entries, materialise(layouts, "layouts"), "bucket", "inner"
    ).select(
        "node",
        "bucket",
        "table",
        own_tile.alias("tile"),
        explode(flatten(transform(rivals, tiles))).alias("rival"),
    )
    work = xxhash64("bucket", least("tile", "rival"), greatest("tile", "rival"))
    return paired.withColumn("work", work)


def _verify_candidates(
    batches: Batches, hashing: CrossPolytopeLsh, cosine: float
) -> Batches:
    """Compare whole units of work, several small ones in one matrix product."""
    for batch in rebatch_by_group(batches, "work"):
        names = ("node", "weight", "bucket", "table", "tile", "rival")
        node, weight, bucket, table, tile, rival = (
            batch[name].to_numpy() for name in names
        )
        keys = (
            batch["keys"]
            .flatten()
            .to_numpy()
            .reshape(-1, hashing.tables, hashing.probes)
        )
        units = _to_unit_vectors(batch["embedding"], hashing.dimensions)
        links = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        bounds = group_offsets(batch["work"].to_numpy())
        for part in weighted_slices(np.diff(bounds), _COMPARISON_BATCH_SIZE):
            block = units[bounds[part.start] : bounds[part.stop]]
            pairs = (
                np.argwhere(np.triu(block @ block.T >= cosine, 1)) + bounds[part.start]
            )
            a, b = pairs.T
            is_due = (
                (bucket[a] == bucket[b]) & (tile[a] == rival[b]) & (tile[b] == rival[a])
            )
            a, b = _filter_first_collisions(pairs[is_due], keys, bucket, table).T
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            union_components(roots, a, b)
        found = links > 0
        yield pa.record_batch(
            {"node": node[found], "links": links[found], "other": node[roots[found]]}
        )


def _filter_first_collisions(
    pairs: np.ndarray, keys: np.ndarray, bucket: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Keep the pairs that share no bucket of an earlier table, nor a lower one of this table."""
    for earlier in range(table[pairs[:, 0]].max(initial=0)):
        a, b = pairs.T
        pairs = pairs[
            (table[a] <= earlier) | ~has_common_key(keys[a, earlier], keys[b, earlier])
        ]
    a, b = pairs.T
    mine = keys[a, table[a]]
    theirs = keys[b, table[a]]
    is_lower = ((mine < bucket[a, None]) & (table[a, None] != _HUB_TABLE))[:, :, None]
    return pairs[~((mine[:, :, None] == theirs[:, None]) & is_lower).any(axis=(1, 2))]


def _iter_normalised_batches(
    batches: Batches, dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            portion = batch.slice(start, _VECTOR_BATCH_SIZE)
            yield portion, _to_unit_vectors(portion["embedding"], dimensions)


def _to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros(len(vectors) * dimensions)
    places = ranges(
        dimensions * np.arange(len(vectors)), vectors.value_lengths().to_numpy()
    )
    matrix[places] = vectors.flatten().to_numpy()
    return _normalise_rows(matrix.reshape(-1, dimensions))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale by the largest component first, so that no square overflows or vanishes."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
