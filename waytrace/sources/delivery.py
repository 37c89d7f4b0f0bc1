"""Read raw data deliveries as tables with one row per line.

A delivery is a folder of text files::

    labeled_ids.txt
    Data/<user>/labels.txt
    Data/<user>/Trajectory/<name>.plt

Since listing and opening millions of small files costs more than parsing them, some or all of the
files may be *packed* into tables: as lines in ``track_lines``, ``label_lines`` and
``labeled_ids``, or as raw bytes in the ``track_blocks`` archive.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.schema import LABEL_LINES, LABELED_IDS, TRACK_BLOCKS, TRACK_LINES
from waytrace.sources import files, trees
from waytrace.sources.store import TableStore
from waytrace.sources.trees import DATA_FOLDER, LABELED_IDS_FILE, LABEL_FILE


class Delivery:
    """Reader for the delivery at ``root``, optionally restricted to the files of ``user_id``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        user_id: str | None = None,
        whole_file_bytes: int = trees.BLOCK_BYTES,
    ):
        self._spark = spark
        self._packed = TableStore(spark, root)
        self._user_id = user_id
        self._whole_file_bytes = whole_file_bytes
        self._data_folder = f"{self._packed.root}/{DATA_FOLDER}"
        if not files.exists(spark, self._packed.root):
            raise FileNotFoundError(f"no delivery at {root}")

    def track_lines(self) -> DataFrame:
        """Return ``user_id, file_name, line_no, line`` (1-based); empty files get a null line 0."""
        lines = self._packed.read_or_empty(TRACK_LINES).union(
            self._loose_lines(_is_track_file())
        )
        if self._packed.has(TRACK_BLOCKS):
            blocks = self._packed.read(TRACK_BLOCKS)
            large_files = blocks.where(F.col("block") == 1).select(
                "user_id", "file_name"
            )
            large_file_blocks = (
                None
                if large_files.isEmpty()
                else blocks.join(prepare_lookup_table(large_files), large_files.columns)
            )
            lines = lines.union(
                trees.split_blocks_into_lines(blocks, large_file_blocks)
            )
        return self._of_user(lines)

    def track_blocks(self) -> DataFrame:
        """Return the byte blocks of both archived and unpacked track files."""
        blocks = self._of_user(self._packed.read_or_empty(TRACK_BLOCKS))
        return (
            blocks
            if self._listing is None
            else blocks.union(self._loose_blocks(_is_track_file()))
        )

    def label_lines(self) -> DataFrame:
        """Return ``user_id, line_no, line`` for the label files, with 1-based line numbers."""
        unpacked_lines = (
            self._loose_lines(~_is_track_file())
            .where(F.col("line_no") > 0)
            .drop("file_name")
        )
        return self._of_user(
            self._packed.read_or_empty(LABEL_LINES).union(unpacked_lines)
        )

    def labeled_ids(self) -> DataFrame:
        """Return the raw lines listing the users declared to have labels."""
        lines = self._packed.read_or_empty(LABELED_IDS)
        path = f"{self._packed.root}/{LABELED_IDS_FILE}"
        if files.exists(self._spark, path):
            lines = lines.union(self._spark.read.text(files.escape_glob(path)))
        return lines

    def _of_user(self, df: DataFrame) -> DataFrame:
        return (
            df if self._user_id is None else df.where(F.col("user_id") == self._user_id)
        )

    def _loose_lines(self, file_filter: Column) -> DataFrame:
        if self._listing is None:
            return TRACK_LINES.empty(self._spark)
        large_file_blocks = (
            self._loose_blocks(file_filter & self._is_large())
            if self._has_large
            else None
        )
        return trees.split_blocks_into_lines(
            self._loose_blocks(file_filter), large_file_blocks
        )

    def _loose_blocks(self, file_filter: Column) -> DataFrame:
        listing = self._listing.where(file_filter)
        return trees.read_blocks(listing, self._data_folder, self._whole_file_bytes)

    def _is_large(self) -> Column:
        return F.col("n_bytes") > self._whole_file_bytes

    @cached_property
    def _has_large(self) -> bool:
        return self._listing.where(self._is_large()).count() > 0

    @cached_property
    def _listing(self) -> DataFrame | None:
        """The file listing, cached on first access; ``None`` if the data folder does not exist."""
        if not files.exists(self._spark, self._data_folder):
            return None
        return trees.list_files(self._spark, self._data_folder, self._user_id)


def _is_track_file() -> Column:
    return F.col("file_name") != LABEL_FILE
