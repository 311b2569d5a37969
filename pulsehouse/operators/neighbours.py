"""Approximate nearest neighbour search across owners, using a two-level k-means index.

Spark assigns each vector to the region with the nearest centroid, and each task clusters its tile of a region into
local cells. Both levels run k-means on all their points until convergence. At each level a query probes its own
cluster first, then any cluster whose boundary is close relative to the distance to its current k-th neighbour.

Clustering and probing use coordinates quantised to fine-grained integers. Their sums and products are
exact in any order, so the result does not depend on how the points are partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsehouse.operators.joins import lookup_join
from pulsehouse.session import materialize

_POINT_KEY = ["owner", "item"]
_TILE_KEY = ["region", "tile_row", "tile_column"]
_PAIR_SCHEMA = "owner bigint, item bigint, neighbour_owner bigint, neighbour_item bigint, distance double"

_COORDINATE_BITS = 20
_POINTS_PER_CELL = 256
# K-means has converged when an iteration reduces the total distance to the centroids by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.02
# Maximum number of distance matrix entries computed at a time.
_MAX_BLOCK_ELEMENTS = 2_000_000


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    reach: float
    units: float
    """Scale factor from vector values to quantised integer coordinates."""

    def coordinates(self, vectors: pd.Series) -> np.ndarray:
        return np.rint(np.stack(vectors) * self.units)

    def further_cells(
        self, points: np.ndarray, centroids: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a [point, centroid] mask of the other cells whose boundary is within `reach` times the radius."""
        sq_dists = _squared_distances(points, centroids)
        assigned_cells = sq_dists.argmin(axis=1)
        centroid_dists = np.sqrt(
            _squared_distances(centroids[assigned_cells], centroids)
        )
        with np.errstate(invalid="ignore"):
            return (
                sq_dists - sq_dists.min(axis=1, keepdims=True)
                < 2 * centroid_dists * self.reach * radii[:, None]
            )

    def search_tile(
        self, queries: pd.DataFrame, candidates: pd.DataFrame
    ) -> pd.DataFrame:
        """Return each query's `k` nearest candidates from other owners, within the cells it probes."""
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        candidates = candidates.sort_values(_POINT_KEY)
        query_coords = self.coordinates(queries.vector)
        candidate_coords = self.coordinates(candidates.vector)
        query_owners = queries.owner.to_numpy()
        candidate_owners = candidates.owner.to_numpy()
        centroids, cells = _fit_local_cells(candidate_coords)
        best_sq_dists = np.full((len(query_coords), self.k), np.inf)
        best_idx = np.zeros((len(query_coords), self.k), int)

        def probe_cell(query_rows: np.ndarray, cell: int) -> None:
            members = np.flatnonzero(cells == cell)
            for rows in (
                query_rows[block] for block in _row_blocks(query_rows, members)
            ):
                sq_dists = _squared_distances(
                    query_coords[rows], candidate_coords[members]
                )
                sq_dists[query_owners[rows, None] == candidate_owners[members]] = np.inf
                sq_dists = np.hstack([best_sq_dists[rows], sq_dists])
                indices = np.hstack(
                    [
                        best_idx[rows],
                        np.broadcast_to(members, (len(rows), len(members))),
                    ]
                )
                top_k = sq_dists.argpartition(self.k - 1, axis=1)[:, : self.k]
                best_sq_dists[rows], best_idx[rows] = np.take_along_axis(
                    sq_dists, top_k, 1
                ), np.take_along_axis(indices, top_k, 1)

        query_cells, _ = _find_nearest_centroids(query_coords, centroids)
        for cell in range(len(centroids)):
            probe_cell(np.flatnonzero(query_cells == cell), cell)
        radii = np.minimum(
            np.sqrt(best_sq_dists.max(axis=1)), queries.radius.to_numpy() * self.units
        )
        probe_mask = np.vstack(
            [
                self.further_cells(query_coords[rows], centroids, radii[rows])
                for rows in _row_blocks(query_coords, centroids)
            ]
        )
        for cell in range(len(centroids)):
            probe_cell(np.flatnonzero(probe_mask[:, cell]), cell)

        query_idx, slot = np.nonzero(np.isfinite(best_sq_dists))
        left = queries.iloc[query_idx]
        right = candidates.iloc[best_idx[query_idx, slot]]
        differences = (
            np.stack(queries.vector)[query_idx]
            - np.stack(candidates.vector)[best_idx[query_idx, slot]]
        )
        keys = {name: left[name].to_numpy() for name in _POINT_KEY}
        keys |= {f"neighbour_{name}": right[name].to_numpy() for name in _POINT_KEY}
        return pd.DataFrame(keys | {"distance": np.linalg.norm(differences, axis=1)})


def find_nearest_neighbours(
    points: DataFrame, k: int, reach: float = 0.3, tile_size: int = 100_000
) -> DataFrame:
    """Find up to `k` nearest neighbours from other owners for each (owner bigint, item bigint, vector) row.

    Returns `neighbour_owner`, `neighbour_item`, the exact `distance` and a rank, `place`, ordered by distance, then
    neighbour key. A query probes clusters whose boundary is closer than `reach` times the distance to its current
    k-th neighbour; `reach=1` gives full recall. A task holds at most about `tile_size` queries and `tile_size`
    candidates, regardless of region size.
    """
    points = materialize(points)
    count, max_abs = points.agg(
        F.count("*"), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    ).first()
    if count < 2:
        return _keep_top_k(points.sparkSession.createDataFrame([], _PAIR_SCHEMA), k)
    search = _NeighbourSearch(
        k, reach, units=2.0 ** (_COORDINATE_BITS - math.frexp(max_abs)[1])
    )
    # The centroids are small enough to broadcast: a trillion points yield only 125,000 regions.
    centroids = points.sparkSession.sparkContext.broadcast(
        _fit_region_centroids(points, math.isqrt(count) // 8 + 1, search)
    )

    @F.pandas_udf("int")
    def assign_region(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            _find_nearest_centroids(search.coordinates(vectors), centroids.value)[0]
        )

    @F.pandas_udf("array<int>")
    def find_probe_regions(vectors: pd.Series, radii: pd.Series) -> pd.Series:
        coords = search.coordinates(vectors)
        scaled_radii = radii.to_numpy() * search.units
        blocks = (
            search.further_cells(coords[rows], centroids.value, scaled_radii[rows])
            for rows in _row_blocks(coords, centroids.value)
        )
        return pd.Series(
            [np.flatnonzero(row).astype(np.int32) for block in blocks for row in block],
            dtype=object,
        )

    assigned = materialize(
        points.withColumns(
            {"region": assign_region("vector"), "radius": F.lit(math.inf)}
        )
    )
    candidates = materialize(_drop_excess_duplicates(assigned, k))
    in_region_pairs = materialize(
        _keep_top_k(_search_regions(assigned, candidates, search, tile_size), k)
    )
    radii = in_region_pairs.where(F.col("place") == k).select(
        *_POINT_KEY, F.col("distance").alias("radius")
    )
    with_radius = points.join(radii, _POINT_KEY, "left").fillna(math.inf, "radius")
    routed = materialize(
        with_radius.withColumn("regions", find_probe_regions("vector", "radius"))
    )
    cross_region_pairs = _search_regions(
        routed.withColumn("region", F.explode("regions")), candidates, search, tile_size
    )
    return _keep_top_k(cross_region_pairs.union(in_region_pairs.drop("place")), k)


def _fit_region_centroids(
    points: DataFrame, num_regions: int, search: _NeighbourSearch
) -> np.ndarray:
    """Run k-means over all points, seeded with the lowest-hash point from each of `num_regions` hash buckets."""
    key_hash = F.xxhash64(*_POINT_KEY)
    seeds = points.groupBy(F.pmod(key_hash, num_regions).alias("lot")).agg(
        F.min_by("vector", key_hash).alias("vector")
    )
    centroids = search.coordinates(seeds.toPandas().sort_values("lot").vector)
    cost = math.inf
    while True:
        sums = _aggregate_region_sums(points, centroids, search)
        centroids = np.rint(sums[:, 2:] / sums[:, :1])
        previous_cost = cost
        cost = sums[:, 1].sum()
        if cost >= (1 - _CONVERGENCE_TOLERANCE) * previous_cost:
            return centroids


def _aggregate_region_sums(
    points: DataFrame, centroids: np.ndarray, search: _NeighbourSearch
) -> np.ndarray:
    def sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        zeros = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        sums = sum(
            (
                _compute_cell_sums(search.coordinates(batch.vector), centroids)
                for batch in batches
            ),
            zeros,
        )
        if len(non_empty := np.flatnonzero(sums[:, 0])):
            yield pd.DataFrame({"region": non_empty, "sums": list(sums[non_empty])})

    partial_sums = points.select("vector").mapInPandas(
        sum_batches, "region int, sums array<bigint>"
    )
    totals = F.array(
        *[F.sum(F.get("sums", column)) for column in range(centroids.shape[1] + 2)]
    )
    return np.stack(
        partial_sums.groupBy("region")
        .agg(totals.alias("sums"))
        .toPandas()
        .sort_values("region")
        .sums
    )


def _fit_local_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means within a task and return the centroids and each point's cell index."""
    centroids = points[::_POINTS_PER_CELL]
    cost = math.inf
    while True:
        sums = _compute_cell_sums(points, centroids)
        sums = sums[sums[:, 0] > 0]
        centroids = np.rint(sums[:, 2:] / sums[:, :1])
        previous_cost = cost
        cost = sums[:, 1].sum()
        if cost >= (1 - _CONVERGENCE_TOLERANCE) * previous_cost:
            return centroids, _find_nearest_centroids(points, centroids)[0]


def _compute_cell_sums(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the count, total distance and coordinate sums of the points assigned to each centroid."""
    cells, sq_dists = _find_nearest_centroids(points, centroids)
    sums = np.zeros((len(centroids), points.shape[1] + 2), np.int64)
    np.add.at(
        sums,
        cells,
        np.column_stack([np.ones(len(points)), np.sqrt(sq_dists), points]).astype(
            np.int64
        ),
    )
    return sums


def _drop_excess_duplicates(points: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that can never be selected as neighbours, since ties go to the smallest key.

    At most `k` duplicates per owner are needed, and 2k of those always include `k` that the query's owner does not own.
    """
    owner_rank = F.row_number().over(
        Window.partitionBy("vector", "owner").orderBy("item")
    )
    overall_rank = F.row_number().over(
        Window.partitionBy("vector").orderBy(*_POINT_KEY)
    )
    capped_per_owner = points.withColumn("copy", owner_rank).where(F.col("copy") <= k)
    return (
        capped_per_owner.withColumn("copy", overall_rank)
        .where(F.col("copy") <= 2 * k)
        .drop("copy")
    )


def _search_regions(
    queries: DataFrame, candidates: DataFrame, search: _NeighbourSearch, tile_size: int
) -> DataFrame:
    """Return each query's nearest candidates from every tile of its `region`."""

    def count_tiles_per_region(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("region").agg(F.ceil(F.count("*") / tile_size).alias(name))

    grid = count_tiles_per_region(queries, "tile_row").join(
        count_tiles_per_region(candidates, "tile_column"), "region"
    )

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        """Assign rows to tiles. Columns are re-aliased because both sides of the cogroup share the same lineage."""
        return (
            lookup_join(df, grid, ["region"], "inner")
            .withColumn(hash_axis, F.pmod(F.xxhash64(*_POINT_KEY), hash_axis))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            .select(
                [
                    F.col(name).alias(name)
                    for name in (*_POINT_KEY, "vector", "radius", *_TILE_KEY)
                ]
            )
        )

    tiled_queries = assign_tiles(queries, "tile_row", "tile_column")
    tiled_candidates = assign_tiles(candidates, "tile_column", "tile_row")
    tiles = tiled_queries.groupBy(*_TILE_KEY).cogroup(
        tiled_candidates.groupBy(*_TILE_KEY)
    )
    return tiles.applyInPandas(
        lambda query_pdf, candidate_pdf: search.search_tile(query_pdf, candidate_pdf),
        _PAIR_SCHEMA,
    )


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy(*_POINT_KEY).orderBy(
        "distance", "neighbour_owner", "neighbour_item"
    )
    return pairs.withColumn("place", F.row_number().over(nearest_first)).where(
        F.col("place") <= k
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    blocks = (
        _squared_distances(points[rows], centroids)
        for rows in _row_blocks(points, centroids)
    )
    cells, sq_dists = zip(
        *((block.argmin(axis=1), block.min(axis=1)) for block in blocks)
    )
    return np.concatenate(cells), np.concatenate(sq_dists)


def _row_blocks(rows: np.ndarray, columns: np.ndarray) -> list[slice]:
    step = max(_MAX_BLOCK_ELEMENTS // max(len(columns), 1), 1)
    return [slice(start, start + step) for start in range(0, len(rows), step)]


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        (rows**2).sum(axis=1, keepdims=True)
        + (columns**2).sum(axis=1)
        - 2 * rows @ columns.T
    )
