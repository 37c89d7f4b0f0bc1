"""Read and write tracks as newline-delimited GeoJSON, one ``LineString`` feature per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waytrace.sources import files

FEATURE_SCHEMA = (
    "type string, "
    "properties struct<activity_id: bigint, user_id: string, transportation_mode: string>, "
    "geometry struct<type: string, coordinates: array<array<double>>>"
)

_KEEP_NULLS = {"ignoreNullFields": "false"}

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def write_features(linestrings: DataFrame, path: str) -> None:
    """Write rows of ``properties`` and ``coordinates`` as features to the new folder ``path``."""
    geometry = F.struct(F.lit("LineString").alias("type"), "coordinates").alias(
        "geometry"
    )
    feature = F.struct(F.lit("Feature").alias("type"), "properties", geometry)
    linestrings.select(F.to_json(feature, _KEEP_NULLS)).write.text(path)


def append_long_features(chunks: DataFrame, path: str) -> None:
    """Append features too large for a single value, given as chunks numbered by ``piece_no``.

    A line cannot span files, so one task has to write each feature. The chunks are serialized in
    parallel and only streamed through that task, as space-separated records.
    """
    serialized_chunks = chunks.select(
        "properties.activity_id",
        "piece_no",
        F.to_json("properties", _KEEP_NULLS).alias("properties"),
        F.regexp_replace(F.to_json("coordinates"), r"\A\[|\]\z", "").alias("positions"),
    )
    activity_window = Window.partitionBy("activity_id").orderBy("piece_no")
    feature_prefix = F.concat(
        F.when(F.col("opens_file"), "").otherwise("\n"),
        F.lit('{"type":"Feature","properties":'),
        "properties",
        F.lit(',"geometry":{"type":"LineString","coordinates":['),
    )
    record = F.concat(
        F.when(F.isnull("piece_before"), feature_prefix).otherwise(","),
        "positions",
        F.when(F.isnull("piece_after"), "]}}").otherwise(""),
    )
    records = (
        serialized_chunks.withColumn(
            "piece_before", F.lag("piece_no").over(activity_window)
        )
        .withColumn("piece_after", F.lead("piece_no").over(activity_window))
        .sortWithinPartitions("activity_id", "piece_no")
        .withColumn(
            "opens_file",
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0,
        )
        .select(record)
    )
    records.write.mode("append").option("maxRecordsPerFile", 0).text(path, lineSep=" ")


def read_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read exported features as one row per vertex, numbered from 1, with their properties."""
    features = spark.read.json(files.escape_glob(path), FEATURE_SCHEMA, mode="FAILFAST")
    vertices = F.posexplode("geometry.coordinates").alias("index", "position")
    return features.select("properties.*", vertices).select(
        "activity_id",
        (F.col("index") + 1).alias("vertex_no"),
        "user_id",
        "transportation_mode",
        F.col("position")[0].alias("longitude"),
        F.col("position")[1].alias("latitude"),
    )
