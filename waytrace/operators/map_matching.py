"""Map matching of GPS tracks using the hidden Markov model of Newson and Krumm (2009).

The nearest street is often the wrong one: GPS noise can move a fix onto a parallel service road.
In that case the route distance between consecutive fixes is much longer than the straight-line
distance. Each point's *candidates* are therefore scored jointly with those of its neighbours, and
the minimum-cost sequence is found exactly, for chains of any length.

Each point remains a single row and is shuffled with only its links, which repeat across points and
compress well. Costs are computed only in the task that solves the chain. Streets far from all
points are never shuffled, and paths are looked up once for all steps between the same junctions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import is_valid_point
from waytrace.functions.geo import (
    CELL,
    KM_PER_DEGREE,
    coordinates,
    grid_cell,
    haversine_km,
    km_from_position,
    position,
)
from waytrace.operators.routing import (
    max_longitude_delta,
    find_shortest_paths,
    build_street_links,
)
from waytrace.operators.tracks import ORDER_BY_TIME, POSITION_COLUMNS
from waytrace.primitives.groups import (
    join_lookup_uncached,
    apply_bloom_filter,
    union_all,
)
from waytrace.primitives.sequences import Sequences, running_count, up_to
from waytrace.primitives.trellis import find_min_cost_states
from waytrace.sources.outputs import save_result
from waytrace.sources.scratch import checkpoint

_CHAIN_POSITION_KEY = ["activity_id", "chain", "position"]
# Exit junctions of the previous point's candidates and entry junctions of the current point's.
_JUNCTION_COLUMNS = ["outs", "backs"]
_ENDPOINT_COLUMNS = ["source", "target"]
_BBOX_COLUMNS = ["south", "north", "west", "east"]

# Penalty for a transition with no path; exceeds the total cost of any connected alternative.
_UNREACHABLE_COST = 1e6
_MAX_CELL_DEGREES = 0.02
# For task sizing, a point with its links or costs counts as this many rows.
_ROWS_PER_POINT = 2


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for map matching.

    ``radius_km``: search radius; the nearest position on each segment within it is a candidate.
    ``max_step_degrees``: a step at least this large in either coordinate starts a new chain.
    ``max_way_km``: junctions with a longer route between them are treated as disconnected.
    ``max_latitude``: points above this absolute latitude are excluded.
    """

    radius_km: float = 0.03
    max_step_degrees: float = 0.02
    max_way_km: float = 10.0
    max_latitude: float = 85.0


def match_to_streets(
    points: DataFrame, segments: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Match each usable point to a street segment.

    Returns ``point_id, activity_id, matched_latitude, matched_longitude, street_km, segment_id``,
    with null match columns if no segment is in range. A *chain* is a time-ordered run of an
    activity's points that have candidates. Its cost is the sum of each point's distance to its
    match and each step's difference between ``street_km`` (the shortest route from the previous
    match) and the straight-line distance. ``street_km`` is 0 at the start of a chain, and null
    where the network forces a jump between disconnected streets.
    """
    valid_points = points.where(
        is_valid_point() & (F.abs("latitude") <= rules.max_latitude)
    )
    valid_points = valid_points.select("activity_id", *ORDER_BY_TIME, *POSITION_COLUMNS)
    links = build_street_links(segments)
    point_counts = valid_points.groupBy("activity_id").count()
    n_rows = _ROWS_PER_POINT * points.count()
    tracks = Sequences.of(
        _with_nearby_links(valid_points, links, rules),
        ["activity_id"],
        ORDER_BY_TIME,
        point_counts,
    )
    steps = save_result(
        _assign_chains(tracks.in_bounded_tasks(n_rows), rules), None, "steps"
    )

    on_street = steps.where(F.isnotnull("chain"))
    point_counts = on_street.groupBy(_CHAIN_POSITION_KEY[:2]).count()
    chains = Sequences.of(
        _with_path_distances(on_street, links, rules),
        _CHAIN_POSITION_KEY[:2],
        _CHAIN_POSITION_KEY[2:],
        point_counts,
    )
    matched_columns = [f"matched_{name}" for name in POSITION_COLUMNS]
    scored_chains = _with_transition_costs(chains.in_bounded_tasks(n_rows))
    matches = find_min_cost_states(
        scored_chains, ["id"], [*matched_columns, "segment_id"], ["street_km"], n_rows
    )
    matches = matches.select(
        *["id", "activity_id", *matched_columns],
        F.when(~F.isnan("street_km"), F.col("street_km")).alias("street_km"),
        F.col("segment_id").cast(segments.schema["segment_id"].dataType),
    )
    off_street = steps.where(F.isnull("chain")).select("id", "activity_id")
    return union_all([matches, off_street]).withColumnRenamed("id", "point_id")


def street_distances(matches: DataFrame) -> DataFrame:
    """Return the point count, matched point count and total ``street_km`` per activity."""
    return matches.groupBy("activity_id").agg(
        F.count("*").alias("n_points"),
        F.count("matched_latitude").alias("n_matched"),
        F.coalesce(F.sum("street_km"), F.lit(0.0)).alias("street_km"),
    )


def _with_nearby_links(
    points: DataFrame, links: DataFrame, rules: MatchRules
) -> DataFrame:
    """Add each point's nearby ``links``, nearest first. Null its position if there are none."""
    cell_degrees = links.agg(F.avg(_link_extent())).first()[0] or 0
    cell_degrees = max(
        min(2 * cell_degrees, _MAX_CELL_DEGREES), 4 * rules.radius_km / KM_PER_DEGREE
    )
    points = points.select("*", *grid_cell(cell_degrees))
    links_by_cell = apply_bloom_filter(
        _index_links_by_cell(links, cell_degrees, rules), points, CELL
    )
    links_by_cell = links_by_cell.groupBy(CELL).agg(
        F.collect_set("link").alias("links")
    )
    y, x = coordinates()

    def is_in_bbox(link: Column) -> Column:
        return y.between(link["south"], link["north"]) & x.between(
            link["west"], link["east"]
        )

    def project_onto_link(link: Column) -> Column:
        snapped_position = _interpolate_position(link, _share(link))
        return F.struct(
            snapped_position.alias("spot"),
            link.dropFields(*_BBOX_COLUMNS).alias("link"),
        )

    def build_candidate(projection: Column) -> Column:
        snapped_position = projection["spot"]
        link = projection["link"]
        offset_km = km_from_position(snapped_position).alias("off_km")
        return F.struct(
            offset_km, link["segment_id"], snapped_position, link.alias("link")
        )

    candidates = F.transform(
        F.transform(F.filter("links", is_in_bbox), project_onto_link), build_candidate
    )
    within_radius = F.sort_array(
        F.filter(candidates, lambda candidate: candidate["off_km"] <= rules.radius_km)
    )
    has_links = F.array_size("links") > 0
    return (
        join_lookup_uncached(
            points, links_by_cell, CELL, ["id"], "left", weight=F.size("links")
        )
        .select(
            "activity_id",
            *ORDER_BY_TIME,
            *POSITION_COLUMNS,
            within_radius["link"].alias("links"),
        )
        .withColumns(
            {
                name: F.when(has_links, F.col(name))
                for name in (*POSITION_COLUMNS, "links")
            }
        )
    )


def _index_links_by_cell(
    links: DataFrame, cell_degrees: float, rules: MatchRules
) -> DataFrame:
    """Index each ``link``, with its radius-buffered bounding box, by the grid cells along it."""

    def build_bbox(endpoints: list[Column], radius_km: float) -> dict[str, Column]:
        ys, xs = ([end[name] for end in endpoints] for name in POSITION_COLUMNS)
        max_abs_latitude = F.least(
            F.greatest(*map(F.abs, ys)), F.lit(rules.max_latitude)
        )
        lat_buffer = radius_km / KM_PER_DEGREE
        lon_buffer = max_longitude_delta(radius_km, max_abs_latitude)
        return {
            "south": F.least(*ys) - lat_buffer,
            "north": F.greatest(*ys) + lat_buffer,
            "west": F.least(*xs) - lon_buffer,
            "east": F.greatest(*xs) + lon_buffer,
        }

    def explode_cell_range(low: Column, high: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(low / cell_degrees), F.floor(high / cell_degrees))
        )

    link_bbox = build_bbox([F.col("start"), F.col("end")], 1.001 * rules.radius_km)
    link = F.struct(
        *links.columns, *[bound.alias(name) for name, bound in link_bbox.items()]
    )
    n_pieces = F.greatest(F.ceil(_link_extent() / cell_degrees), F.lit(1))
    fractions = [(F.col("piece") - n) / F.col("n_pieces") for n in (0, 1)]
    piece_bbox = build_bbox(
        [_interpolate_position(F.col("link"), fraction) for fraction in fractions],
        rules.radius_km,
    )
    return (
        links.select(link.alias("link"), n_pieces.alias("n_pieces"))
        .withColumn("piece", F.explode(F.sequence(F.lit(1), "n_pieces")))
        .withColumn(
            "cell_y", explode_cell_range(piece_bbox["south"], piece_bbox["north"])
        )
        .withColumn(
            "cell_x", explode_cell_range(piece_bbox["west"], piece_bbox["east"])
        )
        .select(*CELL, "link")
    )


def _link_extent() -> Column:
    return F.greatest(
        *[F.abs(b - a) for a, b in zip(coordinates("start"), coordinates("end"))]
    )


def _share(link: Column, point: str | None = None) -> Column:
    """Project a point onto a link and return the fraction along it, from 0 (start) to 1 (end)."""
    y, x = coordinates(point)
    y0, x0, y1, x1 = (
        link[end][name] for end in ("start", "end") for name in POSITION_COLUMNS
    )
    # A planar approximation is accurate enough within the search radius.
    lon_scale_sq = F.pow(F.cos(F.radians(y)), 2)
    fraction = F.try_divide(
        (x - x0) * (x1 - x0) * lon_scale_sq + (y - y0) * (y1 - y0),
        F.pow(x1 - x0, 2) * lon_scale_sq + F.pow(y1 - y0, 2),
    )
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))


def _interpolate_position(link: Column, fraction: Column) -> Column:
    """Interpolate the position at ``fraction`` of the distance from a link's start to its end."""
    start, end = link["start"], link["end"]
    return position(
        *[
            start[name] + fraction * (end[name] - start[name])
            for name in POSITION_COLUMNS
        ]
    )


def _assign_chains(tracks: Sequences, rules: MatchRules) -> DataFrame:
    """Assign a ``chain`` id to each point with links. ``previous`` is null at a chain's start."""
    deltas = [
        F.abs(current - previous)
        for current, previous in zip(coordinates(), coordinates("previous"))
    ]
    continues_chain = F.greatest(*deltas) < rules.max_step_degrees
    return (
        tracks.scan(position=running_count())
        .with_previous(*POSITION_COLUMNS, "links")
        .with_columns(previous=F.when(continues_chain, F.col("previous")))
        .scan(chain=up_to("max", F.when(F.isnull("previous"), F.col("position"))))
        .with_columns(chain=F.when(F.isnotnull("links"), F.col("chain")))
        .rows()
        .drop("date_time")
    )


def _with_transition_costs(chains: Sequences) -> Sequences:
    """Add each point's candidates, with ``street_km`` and ``costs`` for every transition."""

    def build_candidates(point: str | None, junction_column: str) -> Column:
        def build_candidate(link: Column, fraction: Column) -> Column:
            junction_indices = [
                F.array_position(junction_column, link[end]) - 1
                for end in _ENDPOINT_COLUMNS
            ]
            return F.struct(
                _interpolate_position(link, fraction).alias("spot"),
                (fraction * link["km"]).alias("source_km"),
                ((1 - fraction) * link["km"]).alias("target_km"),
                *[link[end].alias(end) for end in _ENDPOINT_COLUMNS],
                *[
                    index.alias(f"{end}_place")
                    for end, index in zip(_ENDPOINT_COLUMNS, junction_indices)
                ],
            )

        links = F.col(f"{point}.links" if point else "links")
        return F.zip_with(
            links, F.transform(links, lambda link: _share(link, point)), build_candidate
        )

    def compute_route_km(previous: Column, current: Column) -> Column:
        def compute_km_via(exit_end: str, entry_end: str) -> Column:
            index = (
                previous[f"{exit_end}_place"] * F.size("backs")
                + current[f"{entry_end}_place"]
            )
            return (
                previous[f"{exit_end}_km"]
                + current[f"{entry_end}_km"]
                + F.col("between_km")[index]
            )

        is_same_link = (previous["source"] == current["source"]) & (
            previous["target"] == current["target"]
        )
        same_link_km = F.when(
            is_same_link, F.abs(previous["source_km"] - current["source_km"])
        )
        return F.least(
            same_link_km,
            *[
                compute_km_via(exit_end, entry_end)
                for exit_end in _ENDPOINT_COLUMNS
                for entry_end in _ENDPOINT_COLUMNS
            ],
        )

    def compute_cost(route_km: Column, index: Column) -> Column:
        offset_km = F.col("off_km")[(index / F.size("earlier")).cast("int")]
        return offset_km + F.coalesce(
            F.abs(route_km - F.col("step_km")), F.lit(_UNREACHABLE_COST)
        )

    route_distances = F.transform(
        "candidates",
        lambda current: F.transform(
            "earlier", lambda previous: compute_route_km(previous, current)
        ),
    )
    has_previous = F.isnotnull("step_km")
    zero_distances = F.array_repeat(F.lit(0.0), F.col("n_states"))
    return (
        chains.with_columns(
            n_states=F.size("links"),
            step_km=haversine_km("previous"),
            candidates=build_candidates(None, "backs"),
            earlier=build_candidates("previous", "outs"),
        )
        .with_columns(
            off_km=F.transform("candidates.spot", km_from_position),
            street_km=F.when(has_previous, F.flatten(route_distances)).otherwise(
                zero_distances
            ),
            **{
                f"matched_{name}": F.col(f"candidates.spot.{name}")
                for name in POSITION_COLUMNS
            },
            # Cast ids to strings so they pass through NumPy unchanged even if some are null.
            segment_id=F.col("links.segment_id").cast("array<string>"),
        )
        .with_columns(
            costs=F.when(
                has_previous, F.transform("street_km", compute_cost)
            ).otherwise(F.col("off_km"))
        )
    )


def _with_path_distances(
    steps: DataFrame, links: DataFrame, rules: MatchRules
) -> DataFrame:
    """Join ``_junction_path_distances`` onto each point that has a previous point."""

    def get_junctions(links_column: str) -> Column:
        endpoints = F.array_union(
            *[f"{links_column}.{end}" for end in _ENDPOINT_COLUMNS]
        )
        return F.coalesce(F.sort_array(endpoints), F.array())

    steps = steps.withColumns(
        {"outs": get_junctions("previous.links"), "backs": get_junctions("links")}
    )
    path_distances = _junction_path_distances(
        steps.where(F.isnotnull("previous.latitude")), links, rules
    )
    return join_lookup_uncached(
        steps,
        path_distances,
        _JUNCTION_COLUMNS,
        _CHAIN_POSITION_KEY,
        "left",
        weight=F.size("between_km"),
    )


def _junction_path_distances(
    steps: DataFrame, links: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return each distinct ``outs, backs`` with its row-major distance matrix, ``between_km``."""
    transitions = (
        steps.select(_JUNCTION_COLUMNS)
        .distinct()
        .withColumn("move", F.monotonically_increasing_id())
    )
    transitions = checkpoint(transitions)
    junction_pairs = (
        transitions.select("move", "backs", F.posexplode("outs").alias("row", "out"))
        .select("move", "row", "out", F.posexplode("backs").alias("column", "back"))
        .withColumns(
            {"source": F.least("out", "back"), "target": F.greatest("out", "back")}
        )
    )
    shortest_paths = find_shortest_paths(links, junction_pairs, rules.max_way_km)
    distance_matrix = F.sort_array(F.collect_list(F.struct("row", "column", "way_km")))[
        "way_km"
    ]
    return (
        join_lookup_uncached(
            junction_pairs, shortest_paths, ["source", "target"], ["move"], "left"
        )
        .groupBy("move")
        .agg(distance_matrix.alias("between_km"))
        .join(transitions, "move")
        .drop("move")
    )
