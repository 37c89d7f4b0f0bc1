"""Schema definitions for the raw input tables and the stored tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
RINGS = ArrayType(
    ArrayType(StructType().add("longitude", DOUBLE).add("latitude", DOUBLE))
)

# How a row's partition is derived from the partition key; see `sources.partitions`.
PartitionRule = Literal["range", "days", "hash", "value"]

_LOSSLESS_CASTS = {
    (ShortType(), INT),
    (ShortType(), BIGINT),
    (INT, BIGINT),
    (INT, DOUBLE),
    (FloatType(), DOUBLE),
}


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


@dataclass(frozen=True)
class Table:
    """A table's name and schema. A column named ``id`` is its primary key."""

    name: str
    schema: StructType
    partitioning: tuple[str, PartitionRule] | None = field(default=None, compare=False)

    @classmethod
    def of(cls, name: str, /, **columns: DataType) -> Table:
        return cls(
            name, StructType([StructField(*column) for column in columns.items()])
        )

    def partitioned(self, column: str, rule: PartitionRule) -> Table:
        return replace(self, partitioning=(column, rule))

    def extended(self, name: str, /, **columns: DataType) -> Table:
        """Return a new table with ``columns`` appended to the schema and the same partitioning."""
        schema = StructType([*self.schema, *Table.of(name, **columns).schema])
        return replace(self, name=name, schema=schema)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def empty(self, spark: SparkSession) -> DataFrame:
        null_row = spark.range(1).select(F.lit(None).cast(self.schema).alias("row"))
        return null_row.select("row.*").limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the table schema, reordering and casting its columns to match.

        Missing columns, extra columns and lossy casts raise ``SchemaMismatch`` immediately.
        A null primary key fails the job when the result is evaluated.
        """
        if sorted(df.columns) != sorted(self.columns):
            raise SchemaMismatch(
                f"{self.name} has columns {self.columns}, not {df.columns}"
            )
        return df.select(
            [
                self._fitted(expected, df.schema[expected.name])
                for expected in self.schema
            ]
        )

    def _fitted(self, expected: StructField, actual: StructField) -> Column:
        column = F.col(expected.name)
        expected_type = expected.dataType.simpleString()
        actual_type = actual.dataType.simpleString()
        if actual_type != expected_type:
            if (actual.dataType, expected.dataType) not in _LOSSLESS_CASTS:
                raise SchemaMismatch(
                    f"{self.name}.{expected.name} is {expected_type}, not {actual_type}"
                )
            column = column.cast(expected.dataType)
        if expected.name == "id":
            column = F.coalesce(
                column, F.raise_error(f"{self.name}.id must not be null")
            )
        return column.alias(expected.name)


TRACK_LINES = Table.of(
    "track_lines", user_id=STRING, file_name=STRING, line_no=BIGINT, line=STRING
)
LABEL_LINES = Table.of("label_lines", user_id=STRING, line_no=BIGINT, line=STRING)
LABELED_IDS = Table.of("labeled_ids", line=STRING)

# A second delivery in packed form, from volunteers who labelled every leg of their journeys.
DIARY_LINES = Table("diary_lines", TRACK_LINES.schema)
DIARY_LABEL_LINES = Table("diary_label_lines", LABEL_LINES.schema)

# Track file archive: each file's bytes are stored as ordered blocks, split on line boundaries.
TRACK_BLOCKS = Table.of(
    "track_blocks", user_id=STRING, file_name=STRING, block=BIGINT, content=BINARY
)
MANIFEST = Table.of(
    "manifest",
    user_id=STRING,
    source_file=STRING,
    n_lines=BIGINT,
    n_bytes=BIGINT,
    sha256=STRING,
)

USERS = Table.of("users", id=STRING, has_label=BOOLEAN)
ACTIVITIES = Table.of(
    "activities",
    id=BIGINT,
    user_id=STRING,
    transportation_mode=STRING,
    start_date_time=TIME,
    end_date_time=TIME,
    source_file=STRING,
).partitioned("id", "range")
TRACKPOINTS = Table.of(
    "trackpoints",
    id=BIGINT,
    activity_id=BIGINT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    date_time=TIME,
).partitioned("activity_id", "range")
CORE_TABLES = (USERS, ACTIVITIES, TRACKPOINTS)

REJECTS = Table.of(
    "rejects", user_id=STRING, source_file=STRING, line_no=BIGINT, reason=STRING
)
QUARANTINED_POINTS = TRACKPOINTS.extended("quarantined_points", status=STRING)

PLACES = Table.of(
    "places",
    place_id=BIGINT,
    place_name=STRING,
    category=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    half_width=DOUBLE,
)
# Planar longitude/latitude polygons: an exterior ring of vertices, followed by any holes.
ZONES = Table.of("zones", place_id=BIGINT, rings=RINGS)
# Straight two-way street segments, connected where their endpoints have identical coordinates.
STREET_SEGMENTS = Table.of(
    "street_segments",
    segment_id=BIGINT,
    start_latitude=DOUBLE,
    start_longitude=DOUBLE,
    end_latitude=DOUBLE,
    end_longitude=DOUBLE,
)
PURGE_REQUESTS = Table.of(
    "purge_requests",
    request_id=BIGINT,
    user_id=STRING,
    activity_id=BIGINT,
    requested_at=TIME,
)

_AUXILIARY_TABLES = (PLACES, ZONES, STREET_SEGMENTS, PURGE_REQUESTS)
STORED_TABLES = (*CORE_TABLES, REJECTS, QUARANTINED_POINTS, *_AUXILIARY_TABLES)
