"""Builders for small test tables and file trees. All users, tracks and bad lines are synthetic."""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from waytrace import schema

TABLES = [
    *schema.CORE_TABLES,
    schema.TRACK_LINES,
    schema.LABEL_LINES,
    schema.LABELED_IDS,
    schema.PLACES,
    schema.ZONES,
    schema.STREET_SEGMENTS,
    schema.PURGE_REQUESTS,
]

HEADER = [
    "export",
    "unit 1",
    "firmware 2",
    "degrees",
    "sample",
    "0,0,0,0,0,2000-01-01,00:00:00",
]
LABEL_HEADER = "from\tuntil\tmode"

# Cover a city centre, antimeridian crossings, the North Pole and the grid origin.
_START_POSITIONS = [
    (39.916, 116.397),
    (39.916, 116.397),
    (-16.6, 179.9995),
    (89.9995, 10.0),
    (0.0, 0.0),
]

# Start just before a DST gap, a year boundary and the Unix epoch.
_START_TIMES = [
    datetime(2008, 3, 9, 1, 50),
    datetime(2008, 12, 31, 23, 45),
    datetime(1969, 12, 31, 23, 50),
]

_USERS = ["112", "112", "128", "128", "010", "10", "", "Ünï", "999", None]
_MODES = ["walk", "walk", "Walk", "bus", "TAXI", " taxi", "car", "TÉLÉSKI", "", None]


def write_table(path, table, rows):
    arrow_schema = to_arrow_schema(table.schema)
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(folder, **rows):
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        write_table(
            Path(folder, f"{table.name}.parquet"), table, rows.get(table.name, [])
        )
    return str(folder)


def write_files(folder, files, line_ending="\n"):
    """Write files specified as ``{relative path: lines or text}`` under ``folder``."""
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        text = (
            content
            if isinstance(content, str)
            else "".join(line + line_ending for line in content)
        )
        path.write_bytes(text.encode())
    return str(folder)


def track_line(time, latitude=39.0, longitude=116.0, altitude=10):
    return f"{latitude},{longitude},0,{altitude},0,{time:%Y-%m-%d},{time:%H:%M:%S}"


def label_line(start, end, mode):
    return f"{start:%Y/%m/%d %H:%M:%S}\t{end:%Y/%m/%d %H:%M:%S}\t{mode}"


def make_edge_case_tables(seed=1):
    """Generate tables clustered in space and time, with frequent and varied data quality issues."""
    rng = random.Random(seed)
    activities, trackpoints = _make_edge_case_store_rows(rng)
    track_lines, label_lines = _make_edge_case_raw_rows(rng)
    users = [
        ("112", True),
        ("128", None),
        ("010", False),
        ("", False),
        ("Ünï", None),
        ("7", True),
    ]
    places = [
        (1, "gate", "park", 39.916, 116.397, 0.005),
        (2, "twin", None, 39.916, 116.397, 0.04),
    ]
    places += [
        (3, "world", None, 10.0, 10.0, 200.0),
        (4, "isle", None, -16.6, -179.999, 0.3),
    ]
    places += [
        (
            n,
            "shop",
            "office",
            39.9 + rng.random() / 20,
            116.38 + rng.random() / 20,
            0.003,
        )
        for n in range(5, 30)
    ]
    requested_at = datetime(2012, 1, 1)
    return {
        "users": users,
        "activities": activities,
        "trackpoints": trackpoints,
        "track_lines": track_lines,
        "label_lines": label_lines,
        "labeled_ids": [
            (line,) for line in [" 128\r", "128", "10", "", "005", "# remark"]
        ],
        "places": places,
        "purge_requests": [
            (1, "010", None, requested_at),
            (1, "010", None, requested_at),
            (2, "999", 4, requested_at),
            (3, None, 7, requested_at),
            (4, None, None, requested_at),
        ],
    }


def _make_edge_case_store_rows(rng):
    activities, trackpoints = [], []
    point_ids = (n for n in itertools.count(-40) if rng.random() > 0.05)
    for activity_id in range(1, 81):
        n_points = 600 if activity_id == 20 else rng.choice([0, 1, 2, 8, 20, 30, 45])
        points = list(_generate_random_track(rng, n_points))
        start, end = (
            (points[0][3], points[-1][3])
            if points
            else (rng.choice(_START_TIMES), None)
        )
        if activity_id % 17 == 0:
            end = start + timedelta(days=rng.choice([-2, 23]), seconds=1234)
        if activity_id % 7:
            user, mode = (
                map(rng.choice, (_USERS, _MODES))
                if activity_id % 4
                else ("112", "walk")
            )
            start = _maybe_null(rng, start)
            activities.append(
                (activity_id, user, mode, start, end, f"{activity_id}.plt")
            )
        for point in points:
            trackpoints.append(
                (next(point_ids), *[_maybe_null(rng, v) for v in (activity_id, *point)])
            )
    duplicates = [(100 + n, *activities[n % 3][1:]) for n in range(32)]
    return activities + duplicates, trackpoints


def _generate_random_track(rng, n_points):
    """Yield plausible GPS points with occasional duplicates, jumps and out-of-order timestamps."""
    (latitude, longitude), altitude = rng.choice(_START_POSITIONS), 50
    time = rng.choice(_START_TIMES) + timedelta(
        days=rng.randrange(2), seconds=rng.randrange(600)
    )
    max_step = 0.0
    for _ in range(n_points):
        if rng.random() < 0.08:
            max_step = rng.choice([0.0, 0.00005, 0.0008, 0.006])
        time += timedelta(
            seconds=rng.choice([0, 1, 20, 60, 60, 90, 240, 359, 360, -359, -360])
        )
        latitude = round(latitude + rng.uniform(-max_step, max_step), 5)
        longitude = round(
            (longitude + rng.uniform(-max_step, max_step) + 180) % 360 - 180, 5
        )
        altitude += rng.randint(-9, 9)
        reported_altitude = rng.choice(
            [altitude] * 6 + [-777, -777, -9000, -776, 2**31 - 1]
        )
        yield latitude + rng.choice(
            [0] * 30 + [1, 400]
        ), longitude, reported_altitude, time


def _maybe_null(rng, value):
    return None if rng.random() < 0.02 else value


def _make_edge_case_raw_rows(rng):
    corruptions = [
        lambda line: "",
        lambda line: line + ",extra",
        lambda line: line[:-3],
        lambda line: line[:-8] + "24:00:00",
        lambda line: "NaN" + line[line.index(",") :],
        lambda line: "1.2.3" + line[line.index(",") :],
        lambda line: "1e999" + line[line.index(",") :],
        lambda line: "+.5e1" + line[line.index(",") :],
        lambda line: " " + line.replace(",", " ,\t") + "\t\r",
        lambda line: line.replace("-0", "-").replace(":0", ":"),
    ]
    tracks = {}
    labels = {user: [] for user in _USERS if user is not None}
    for file_no in range(70):
        user = rng.choice(_USERS[:-1])
        points = list(
            _generate_random_track(
                rng, 2501 if file_no == 3 else rng.choice([0, 1, 5, 12, 30])
            )
        )
        lines = [track_line(point[3], *point[:3]) for point in points]
        lines = [
            rng.choice(corruptions)(line) if rng.random() < 0.05 else line
            for line in lines
        ]
        tracks[user, f"{file_no}{rng.choice(['.plt'] * 9 + ['.PLT'])}"] = HEADER + lines
        if file_no % 9 == 0:
            tracks["128", f"_copy {file_no}.plt"] = HEADER[::-1] + [
                f"{x.strip()}\r" for x in lines
            ]
        for _ in range(rng.randrange(3) if points else 0):
            labels[user].append(
                label_line(points[0][3], points[-1][3], rng.choice(_MODES[:-1]))
            )
    tracks["010", "half a header.plt"] = HEADER[:3]
    for _ in range(150):
        start = rng.choice(_START_TIMES) + timedelta(minutes=rng.randrange(40))
        end = start + timedelta(minutes=rng.choice([-5, 0, 1, 2, 5, 5, 20, 3000]))
        labels[rng.choice(["128", "112"])].append(
            label_line(start, end, rng.choice(_MODES[:-1]))
        )
    multi_century_label = label_line(_START_TIMES[0], datetime(2908, 1, 1), "boat")
    labels["010"] += [multi_century_label, "", "2008/02/30 1:1:1\t\tbus"]
    for lines in labels.values():
        rng.shuffle(lines)
    return (
        [
            (*file, n, line)
            for file, lines in tracks.items()
            for n, line in enumerate(lines, 1)
        ],
        [
            (user, *line)
            for user, lines in labels.items()
            for line in enumerate([LABEL_HEADER, *lines], 1)
        ],
    )
