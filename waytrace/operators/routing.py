"""Find shortest paths between nearby junctions in a street network of any size.

A path of bounded length stays near its source, so the network is partitioned into tiles. Each task
receives one tile's queries and the streets within range of that tile, never the whole network.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.geo import (
    KM_PER_DEGREE,
    cell_key,
    unpack_cell_key,
    coordinates,
    haversine_km,
    position,
)
from waytrace.primitives.batches import get_group_slices
from waytrace.primitives.sizing import (
    prepare_lookup_table,
    max_group_rows,
    get_shuffle_partitions,
)
from waytrace.sources.scratch import checkpoint

# Endpoints that match when rounded to 1e-7 degrees (about 1 cm) snap to the same junction.
_UNITS_PER_DEGREE = 10**7
# Streets may extend past the antimeridian, as long as the longitude fits in a junction key.
_MAX_LONGITUDE = 200

_TILE_KEY = ["tile_x", "tile_y"]


def build_street_links(segments: DataFrame) -> DataFrame:
    """Return the endpoints, junction keys and length of each street segment.

    The output columns are ``segment_id, start, end, source, target, km``. Segments with a null or
    out-of-range coordinate are dropped.
    """

    def junction_key(endpoint: str) -> Column:
        y, x = (
            F.rint(degrees * _UNITS_PER_DEGREE).cast("bigint")
            for degrees in coordinates(endpoint)
        )
        return cell_key(x, y)

    for endpoint in ("start", "end"):
        latitude = F.col(f"{endpoint}_latitude")
        longitude = F.col(f"{endpoint}_longitude")
        segments = segments.where(
            (F.abs(latitude) <= 90) & (F.abs(longitude) <= _MAX_LONGITUDE)
        )
        segments = segments.withColumn(endpoint, position(latitude, longitude))
    return segments.select(
        *["segment_id", "start", "end"],
        junction_key("start").alias("source"),
        junction_key("end").alias("target"),
        haversine_km("start", "end").alias("km"),
    )


def max_longitude_delta(km: float, latitude: Column) -> Column:
    """Return the maximum longitude change for a path of length ``km`` starting at ``latitude``."""
    degrees = km / KM_PER_DEGREE
    min_cos_latitude = F.cos(F.radians(F.abs(latitude) + degrees))
    return degrees / F.greatest(min_cos_latitude, F.lit(degrees / 360))


def find_shortest_paths(links: DataFrame, pairs: DataFrame, max_km: float) -> DataFrame:
    """Return ``source, target, way_km`` for junction ``pairs`` within ``max_km`` network distance.

    Pairs are deduplicated, and a single search covers all targets of a source. Tiles with many
    pairs are salted to spread them across several tasks.
    """
    spark = links.sparkSession
    radius_degrees = max_km / KM_PER_DEGREE
    tile_size = 2 * radius_degrees
    source_coords = dict(zip(_TILE_KEY, unpack_cell_key("source")))
    tile = {
        name: F.floor(value / _UNITS_PER_DEGREE / tile_size)
        for name, value in source_coords.items()
    }
    pairs = checkpoint(pairs.select("source", "target").distinct().withColumns(tile))
    n_salts = F.ceil(F.count("*") / max_group_rows(spark)).alias("n_shares")
    tiles = prepare_lookup_table(pairs.groupBy(_TILE_KEY).agg(n_salts))

    def explode_nearby_tiles(degrees: Column, margin: Column | float) -> Column:
        bounds = (
            F.floor((degrees + sign * (margin + 1e-6)) / tile_size) for sign in (-1, 1)
        )
        return F.explode(F.sequence(*bounds))

    latitude, longitude = coordinates("start")
    pairs = pairs.join(tiles, _TILE_KEY).withColumn(
        "share", F.pmod(F.xxhash64("source"), "n_shares")
    )
    streets = (
        links.withColumn("tile_y", explode_nearby_tiles(latitude, radius_degrees))
        .withColumn(
            "tile_x",
            explode_nearby_tiles(longitude, max_longitude_delta(max_km, latitude)),
        )
        .join(tiles, _TILE_KEY)
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))
    )

    def group_by_salted_tile(df: DataFrame, *columns: str):
        # An explicit partition count stops Spark from coalescing these small but costly partitions.
        aliased = df.select(
            [F.col(name).alias(name) for name in (*_TILE_KEY, "share", *columns)]
        )
        return aliased.repartition(
            get_shuffle_partitions(spark), *_TILE_KEY, "share"
        ).groupBy(*_TILE_KEY, "share")

    cogrouped = group_by_salted_tile(pairs, "source", "target").cogroup(
        group_by_salted_tile(streets, "source", "target", "km")
    )
    schema = "source bigint, target bigint, way_km double"
    return cogrouped.applyInArrow(
        lambda tile_pairs, tile_streets: _search_tile(tile_pairs, tile_streets, max_km),
        schema,
    )


def _search_tile(pairs: pa.Table, streets: pa.Table, max_km: float) -> pa.Table:
    pairs = pairs.select(["source", "target"]).sort_by("source")
    endpoints = [
        table[name].to_numpy()
        for table in (streets, pairs)
        for name in ("source", "target")
    ]
    junctions, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    edge_sources, sources, targets = np.split(
        indices, [2 * len(streets), len(indices) - len(pairs)]
    )
    order = np.argsort(edge_sources)
    edge_offsets = np.searchsorted(
        edge_sources[order], np.arange(len(junctions) + 1)
    ).tolist()
    edge_targets = np.roll(edge_sources, len(streets))[order].tolist()
    edge_lengths = np.tile(streets["km"].to_numpy(), 2)[order].tolist()

    def run_dijkstra(source: int, target_junctions: list[int]) -> list[float]:
        """Return the shortest distance to each target, stopping once all have been reached."""
        distances = {}
        remaining = set(target_junctions)
        queue = [(0.0, source)]
        while remaining and queue and queue[0][0] <= max_km:
            km, junction = heapq.heappop(queue)
            if junction not in distances:
                distances[junction] = km
                remaining.discard(junction)
                for edge in range(edge_offsets[junction], edge_offsets[junction + 1]):
                    if edge_targets[edge] not in distances:
                        heapq.heappush(
                            queue, (km + edge_lengths[edge], edge_targets[edge])
                        )
        return [distances.get(junction, math.inf) for junction in target_junctions]

    path_lengths = np.empty(len(pairs))
    for group_slice in get_group_slices(np.diff(sources, prepend=-1) != 0):
        path_lengths[group_slice] = run_dijkstra(
            int(sources[group_slice.start]), targets[group_slice].tolist()
        )
    return pairs.append_column("way_km", pa.array(path_lengths)).filter(
        np.isfinite(path_lengths)
    )
