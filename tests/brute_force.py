"""Brute-force reference implementations for jobs that cannot be expressed in SQL."""

import heapq
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

from tests.support import km_between


def longest_non_decreasing_indices(values):
    """Return the indices of the longest non-decreasing subsequence, preferring earlier indices."""
    lengths = [1] * len(values)
    for i in reversed(range(len(values))):
        tail_lengths = [
            lengths[j] for j in range(i + 1, len(values)) if values[j] >= values[i]
        ]
        lengths[i] += max(tail_lengths, default=0)
    indices, max_length = [], max(lengths)
    for i, value in enumerate(values):
        if lengths[i] == max_length - len(indices) and (
            not indices or value >= values[indices[-1]]
        ):
            indices.append(i)
    return indices


def expected_order_repairs(points):
    tracks, repairs = defaultdict(list), []
    for point_id, activity_id, *_, time in sorted(points):
        if None in (activity_id, time):
            repairs.append((point_id, activity_id, "unusable", None, None))
        else:
            tracks[activity_id].append((point_id, time))
    for activity_id, track in tracks.items():
        forward_ids, reverse_ids = (
            [
                ordered[n][0]
                for n in longest_non_decreasing_indices([time for _, time in ordered])
            ]
            for ordered in (track, track[::-1])
        )
        is_reversed = len(reverse_ids) > len(forward_ids)
        seq = {
            point_id: n
            for n, point_id in enumerate(reverse_ids if is_reversed else forward_ids, 1)
        }
        for point_id, _ in track:
            status = "kept" if point_id in seq else "out_of_order"
            repairs.append(
                (point_id, activity_id, status, is_reversed, seq.get(point_id))
            )
    return repairs


def convex_hull(points):
    """Return hull vertices anticlockwise from the smallest point (Andrew's monotone chain)."""

    def build_half_hull(sorted_points):
        hull = []
        for x, y in sorted_points:
            while len(hull) > 1:
                (ax, ay), (bx, by) = hull[-2:]
                if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                    break
                hull.pop()
            hull.append((x, y))
        return hull[:-1]

    distinct = sorted(set(points))
    return build_half_hull(distinct) + build_half_hull(distinct[::-1]) or distinct


def min_cost_matching(costs):
    """Return the size and total cost of a minimum-cost maximum matching, using Bellman-Ford.

    ``costs`` has the form ``{(file, label): cost}``.
    """
    arcs = {
        (("file", file), ("label", label)): cost
        for (file, label), cost in costs.items()
    }
    arcs |= {arc: 0 for file, label in arcs for arc in (("in", file), (label, "out"))}
    n_pairs = total_cost = 0
    while True:
        reached, improved = {"in": (0, None)}, True
        while improved:
            improved = False
            for (a, b), cost in arcs.items():
                if (
                    a in reached
                    and reached[a][0] + cost < reached.get(b, [math.inf])[0]
                ):
                    reached[b], improved = (reached[a][0] + cost, a), True
        if "out" not in reached:
            return n_pairs, total_cost
        n_pairs = n_pairs + 1
        total_cost = total_cost + reached["out"][0]
        node = "out"
        while predecessor := reached[node][1]:
            arcs[node, predecessor], node = -arcs.pop((predecessor, node)), predecessor


def assert_aligned(files, labels, actual):
    """Assert that one user's time shift and file-to-label matching are optimal.

    The arguments are ``{name: span}``, ``{line_no: span}`` and ``{name: (shift, line_no)}``.
    """
    costs = defaultdict(dict)
    for name, file_span in files.items():
        for line_no, label_span in labels.items():
            offsets = [
                int((a - b).total_seconds()) for a, b in zip(file_span, label_span)
            ]
            for shift in (
                range(-50_400, 50_401, 900) if abs(offsets[0]) < 60_000 else ()
            ):
                if max(residuals := [abs(offset - shift) for offset in offsets]) <= 300:
                    costs[shift][name, line_no] = sum(residuals)
    votes = {shift: len({name for name, _ in pairs}) for shift, pairs in costs.items()}
    best = min(
        votes, key=lambda shift: (-votes[shift], abs(shift), shift), default=None
    )
    assert {name: shift for name, (shift, _) in actual.items()} == dict.fromkeys(
        files, best
    )

    pairs = [(name, line_no) for name, (_, line_no) in actual.items() if line_no]
    used = Counter(line_no for _, line_no in pairs)
    assert max(used.values(), default=1) == 1
    assert (len(pairs), sum(costs[best][pair] for pair in pairs)) == min_cost_matching(
        costs[best]
    )
    assert all(
        n in used for m in used for n in labels if n < m and labels[n] == labels[m]
    )


class StreetNetwork:
    """A small street graph whose segments are pairs of (latitude, longitude) endpoints."""

    def __init__(self, segments):
        self.neighbours = defaultdict(list)
        self.by_cell = defaultdict(list)
        for a, b in segments:
            self.neighbours[a].append(b)
            self.neighbours[b].append(a)
            ys, xs = (
                range(
                    math.floor(min(v) * 100 - 0.4), math.floor(max(v) * 100 + 0.4) + 1
                )
                for v in zip(a, b)
            )
            for cell in [(y, x) for y in ys for x in xs]:
                self.by_cell[cell].append((a, b))
        self.between_junctions = cache(self._search)

    def candidates(self, point):
        """Yield ``(nearest position, segment)`` pairs within 30 metres, using ternary search."""
        for a, b in self.by_cell[
            math.floor(point[0] * 100), math.floor(point[1] * 100)
        ]:
            if km_between(point, a) + km_between(point, b) > km_between(a, b) + 0.061:
                continue
            low, high = a, b
            for _ in range(45):
                left, right = (
                    [(p * (3 - n) + q * n) / 3 for p, q in zip(low, high)]
                    for n in (1, 2)
                )
                is_left_closer = km_between(point, left) < km_between(point, right)
                low, high = (low, right) if is_left_closer else (left, high)
            if km_between(point, low) <= 0.03:
                yield tuple(low), (a, b)

    def way(self, start, end):
        (start_position, start_segment), (end_position, end_segment) = start, end
        if start_segment == end_segment:
            return km_between(start_position, end_position)
        return min(
            km_between(start_position, a)
            + self.between_junctions(a, b)
            + km_between(b, end_position)
            for a in start_segment
            for b in end_segment
        )

    def _search(self, source, target):
        visited, queue = set(), [(0, source)]
        while queue:
            km, junction = heapq.heappop(queue)
            if junction == target:
                return km
            if junction not in visited:
                visited.add(junction)
                for neighbour in self.neighbours[junction]:
                    heapq.heappush(
                        queue, (km + km_between(junction, neighbour), neighbour)
                    )
        return math.inf


def assert_min_cost_matches(streets, track, actual):
    """Assert that one activity's map matching has minimum cost, using the Viterbi algorithm.

    ``track`` holds the ordered positions and ``actual`` their ``(latitude, longitude, street_km)``.
    """
    chains = [[]]
    for prev_point, point, (*snapped, km) in zip([track[0], *track], track, actual):
        candidates = list(streets.candidates(point))
        if not candidates or max(abs(a - b) for a, b in zip(prev_point, point)) >= 0.02:
            chains.append([])
        if candidates:
            match = min(
                candidates, key=lambda candidate: km_between(candidate[0], snapped)
            )
            assert km_between(match[0], snapped) < 1e-4
            chains[-1].append((point, candidates, match, km))
        else:
            assert [*snapped, km] == [None] * 3
    for chain in filter(None, chains):
        point, candidates, match, km = chain[0]
        assert km == 0
        min_costs = {
            candidate: km_between(point, candidate[0]) for candidate in candidates
        }
        total_cost = min_costs[match]
        for (prev_point, _, prev_match, _), (point, candidates, match, km) in pairwise(
            chain
        ):
            assert abs(km - streets.way(prev_match, match)) < 1e-4
            step_km = km_between(prev_point, point)
            total_cost += km_between(point, match[0]) + abs(km - step_km)
            min_costs = {
                curr: km_between(point, curr[0])
                + min(
                    cost + abs(streets.way(prev, curr) - step_km)
                    for prev, cost in min_costs.items()
                )
                for curr in candidates
            }
        assert total_cost < min(min_costs.values()) + 5e-4
