"""Tests for loading directories of raw text files, using synthetic tracks and malformed lines."""

import hashlib
from datetime import timedelta

import pytest

from tests.datasets import (
    HEADER,
    LABEL_HEADER,
    label_line,
    track_line,
    write_files,
    write_tables,
)
from tests.support import at, rows
from waytrace.operators import archive, parsing
from waytrace.plans import raw_files
from waytrace.schema import CORE_TABLES, REJECTS, TRACK_LINES
from waytrace.sources.delivery import Delivery
from waytrace.sources.store import TableStore

START, MIDDLE, END = (at(f"2008-05-01 10:0{minute}:00") for minute in range(3))
FIRST_LINE = track_line(START, altitude=10.9)
SECOND_LINE = track_line(MIDDLE, 39.001, altitude=-777)
LAST_LINE = track_line(END, 39.002, altitude=-12.9)
LABELS = [
    LABEL_HEADER,
    label_line(START, END, "Walk"),
    label_line(START, END, "bus"),
    "two\tfields",
    label_line(END, START, "bike"),
    label_line(START, START, "taxi"),
]

# File name -> (data lines, expected point count or None if no activity, expected reject or None).
CASES = {
    "plain": ([FIRST_LINE, SECOND_LINE, LAST_LINE], 3, None),
    "name with 100% + [more]": ([FIRST_LINE, LAST_LINE], 2, None),
    "longest": ([FIRST_LINE, *[SECOND_LINE] * 2498, LAST_LINE], 2500, None),
    "one point": ([FIRST_LINE], 1, None),
    "backwards": ([LAST_LINE, SECOND_LINE, FIRST_LINE], 3, None),
    "too long": (
        [FIRST_LINE, *[SECOND_LINE] * 2499, LAST_LINE],
        None,
        (None, "too_long"),
    ),
    "header only": ([], None, (None, "empty")),
    "blank at the end": ([FIRST_LINE, LAST_LINE, ""], None, (None, "bad_bounds")),
    "bad first time": ([FIRST_LINE[:-1] + "x", LAST_LINE], None, (None, "bad_bounds")),
    "a second late": (
        [FIRST_LINE, track_line(END + timedelta(seconds=1))],
        None,
        (None, "no_label"),
    ),
    "bad time": ([FIRST_LINE, SECOND_LINE[:-2] + "60", LAST_LINE], 2, (8, "bad_time")),
    "bad time and number": (
        [FIRST_LINE, "x" + SECOND_LINE[:-3], LAST_LINE],
        2,
        (8, "bad_time"),
    ),
    "bad number": ([FIRST_LINE, "x" + SECOND_LINE, LAST_LINE], 0, (None, "bad_record")),
    "six fields": ([FIRST_LINE, SECOND_LINE[:-9], LAST_LINE], 0, (None, "bad_record")),
    "eight fields": ([FIRST_LINE, LAST_LINE + ",1"], 0, (None, "bad_record")),
}


def make_track_files(user_id, **files):
    return {
        f"Data/{user_id}/Trajectory/{name}.plt": HEADER + data
        for name, data in files.items()
    }


def write_small_raw_dataset(root, **files):
    files = files or {
        "a": [FIRST_LINE, LAST_LINE],
        "b": [FIRST_LINE, SECOND_LINE, LAST_LINE],
        "c": [],
    }
    return write_files(
        root, {**make_track_files("112", **files), "Data/112/labels.txt": LABELS}
    )


def read_store_tables(spark, root):
    store = TableStore(spark, root)
    return {table.name: rows(store.read(table)) for table in (*CORE_TABLES, REJECTS)}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    valid_lines = HEADER + [FIRST_LINE, LAST_LINE]
    return write_files(
        tmp_path_factory.mktemp("tree") / "Data" / "a delivery [1]",
        {
            **make_track_files(
                "112", **{name: case[0] for name, case in CASES.items()}
            ),
            **make_track_files("999", stranger=[FIRST_LINE, LAST_LINE]),
            **make_track_files("010", unlabelled=[FIRST_LINE, LAST_LINE]),
            "Data/112/labels.txt": LABELS,
            "Data/999/labels.txt": LABELS[:2],
            "Data/112/Trajectory/capitals.PLT": valid_lines,
            "Data/112/Trajectory/deeper/nested.plt": valid_lines,
            "Data/112/misplaced.plt": valid_lines,
            "labeled_ids.txt": [" 010\t", "10", "999", ""],
        },
    )


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 10])
def test_line_numbering_across_line_endings_and_read_modes(
    spark, tmp_path, whole_file_bytes
):
    lines = [f"línea {n}" if n % 5 else "" for n in range(1, 20_000)]
    texts = {
        "lf": "\n".join(lines) + "\n",
        "crlf": "\r\n".join(lines),
        "cr": "\r".join(lines),
    }
    write_files(
        tmp_path,
        {f"Data/7/Trajectory/{name}.plt": text for name, text in texts.items()},
    )
    result = Delivery(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    ).track_lines()
    assert sorted(map(tuple, result.collect())) == sorted(
        ("7", f"{name}.plt", *line) for name in texts for line in enumerate(lines, 1)
    )


def test_packed_delivery_matches_source_directory(spark, tree, tmp_path):
    manifest = raw_files.pack_delivery(spark, tree, str(tmp_path))
    bounds = rows(raw_files.track_bounds(spark, tree))
    assert rows(raw_files.track_bounds(spark, str(tmp_path))) == bounds
    assert rows(manifest, "user_id", "source_file") == [row[:2] for row in bounds]


def test_archive_is_lossless_for_any_file_size(spark, tmp_path):
    texts = {
        "_a": "é\r\n" * 50,
        ".b": "x" * 90 + "\n\nno end",
        "[%20]c": "\n",
        "d": "1\r2",
        "": "",
    }
    root = write_files(
        tmp_path, {f"Data/_7/Trajectory/{n}.plt": text for n, text in texts.items()}
    )
    blocks = Delivery(spark, root, whole_file_bytes=15).track_blocks().checkpoint()
    block_rows = sorted(blocks.collect())
    manifest = {row[1]: row[2:] for row in rows(archive.manifest(blocks))}
    for name, data in ((f"{name}.plt", text.encode()) for name, text in texts.items()):
        assert (
            b"".join(block.content for block in block_rows if block.file_name == name)
            == data
        )
        digest = hashlib.sha256(data).hexdigest()
        assert manifest[name] == (len(data.splitlines()), len(data), digest)


def test_point_cloud_filters_by_user_and_keeps_fractional_altitudes(spark, tree):
    point_cloud = raw_files.user_point_cloud(spark, tree, user_id="010")
    assert rows(point_cloud) == [(116.0, 39.0, 10.9), (116.0, 39.002, -12.9)]
    assert raw_files.user_point_cloud(spark, tree, user_id="011").isEmpty()


def parse_lines(spark, lines):
    line_rows = [("1", "a.plt", line_no, line) for line_no, line in enumerate(lines, 7)]
    points = parsing.decode_points(spark.createDataFrame(line_rows, TRACK_LINES.schema))
    return points.orderBy("line_no").collect()


def test_parses_valid_altitudes_and_nulls_invalid_ones(spark):
    valid = {
        "+39.9": 39,
        "1.2e+02": 120,
        "5.": 5,
        "-.9": 0,
        " 7\t": 7,
        "-2147483648.9": -(2**31),
    }
    invalid = [
        "",
        ".",
        "-",
        "1-2",
        "NaN",
        "inf",
        "120f",
        "1d",
        "0x1p3",
        "1e",
        "1 2",
        "٣",
        "7\x0b",
    ]
    invalid += ["2147483648", "1e999", "9" * 400]
    points = parse_lines(
        spark, [track_line(START, altitude=text) for text in [*valid, *invalid]]
    )
    assert [point.altitude for point in points] == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parses_valid_timestamps_and_nulls_invalid_ones(spark):
    valid = {
        "2008-2-29,1:2:3": "2008-02-29 01:02:03",
        " 2008-03-09 , 02:30:00\r": "2008-03-09 02:30:00",
        "0001-01-01,00:00:00": "0001-01-01 00:00:00",
    }
    invalid = ["2009-02-29,10:00:00", "2008-05-01,24:00:00", "2008-05-01,23:59:60"]
    invalid += ["2008-05-01,10:00", "2008-05-01,10:00:00Z", "2008-05-01,10:00:00.5"]
    invalid += ["08-05-01,1:1:1", "0000-1-1,0:0:0"]
    invalid += ["2008/05/01,10:00:00", "2008-05-01 10:00:00,"]
    points = parse_lines(spark, [f"1,2,0,3,0,{text}" for text in [*valid, *invalid]])
    assert [p.date_time for p in points] == [
        *map(at, valid.values()),
        *[None] * len(invalid),
    ]
