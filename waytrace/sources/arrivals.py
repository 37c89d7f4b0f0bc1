"""A streaming source that discovers new track files in a directory tree, of any name or size.

Spark's file source skips empty files and names that start with ``_`` or ``.``, and it lists and
tracks every file on the driver. Here the driver only lists the user folders, tasks list the files,
and an offset is just the poll timestamp.

Each poll emits the files that were modified, or whose folder was modified, since the previous poll:
moving a file in updates the folder's mtime, however old the file is. In case a copy tool backdated
the mtimes, a full scan (``sweep``) emits all files on every start and periodically afterwards.
Files are therefore emitted at least once, and the consumer must skip those already processed.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from waytrace.functions.times import HOUR, MINUTE
from waytrace.primitives.sizing import get_shuffle_partitions
from waytrace.sources.trees import TRACK_FOLDER, TRACK_SUFFIX, open_file_system


def watch_tracks(
    spark: SparkSession,
    data_folder: str,
    lookback_seconds: int = MINUTE,
    rescan_seconds: int = HOUR,
) -> DataFrame:
    """Stream ``user_id, file_name, n_bytes, modified`` for the track files under ``data_folder``.

    Consecutive polls overlap by ``lookback_seconds`` to tolerate clock skew and slow uploads.
    """
    spark.dataSource.register(TrackArrivalDataSource)
    return spark.readStream.format(TrackArrivalDataSource.name()).load(
        folder=data_folder,
        tasks=get_shuffle_partitions(spark),
        slack=lookback_seconds,
        sweep=rescan_seconds,
        run=uuid.uuid4().hex,
    )


class TrackArrivalDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "track_arrivals"

    def schema(self) -> str:
        return "user_id string, file_name string, n_bytes bigint, modified double"

    def streamReader(self, schema) -> DataSourceStreamReader:
        folder = self.options["folder"]
        run_id = self.options["run"]
        int_options = [int(self.options[name]) for name in ("tasks", "slack", "sweep")]
        return TrackArrivalStreamReader(folder, run_id, *int_options)


class TrackArrivalStreamReader(DataSourceStreamReader):
    """Offsets hold the poll ``time`` and a ``sweep`` token that changes when a full scan is due."""

    def __init__(self, folder: str, run: str, n_tasks: int, slack: int, sweep: int):
        self._folder = folder
        self._run = run
        self._n_tasks = n_tasks
        self._slack, self._sweep = slack, sweep

    def initialOffset(self) -> dict:
        return {"time": 0, "sweep": ""}

    def latestOffset(self) -> dict:
        now = int(time.time())
        return {"time": now, "sweep": f"{self._run}-{now // self._sweep}"}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        file_system, root = open_file_system(self._folder)
        min_mtime = start["time"] - self._slack
        if (
            start["sweep"] != end["sweep"]
            or _get_modified_time(file_system.get_file_info(root)) >= min_mtime
        ):
            min_mtime = -math.inf
        user_ids = [
            entry.base_name
            for entry in _list_folder(file_system, root)
            if not entry.is_file
        ]
        n_tasks = max(min(self._n_tasks, len(user_ids)), 1)
        return [
            InputPartition((user_ids[i::n_tasks], min_mtime)) for i in range(n_tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        (file_system, root), (user_ids, min_mtime) = (
            open_file_system(self._folder),
            partition.value,
        )
        for user_id in user_ids:
            folders = [f"{root}/{user_id}", f"{root}/{user_id}/{TRACK_FOLDER}"]
            folder_mtime = max(
                map(_get_modified_time, file_system.get_file_info(folders))
            )
            for file in _list_folder(file_system, folders[-1]):
                is_track = file.is_file and file.path.endswith(TRACK_SUFFIX)
                if (
                    is_track
                    and max(folder_mtime, _get_modified_time(file)) >= min_mtime
                ):
                    yield user_id, file.base_name, file.size, _get_modified_time(file)


def _list_folder(file_system: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    if file_system.get_file_info(folder).type != fs.FileType.Directory:
        return []
    return file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))


def _get_modified_time(entry: fs.FileInfo) -> float:
    """Return the mtime in epoch seconds, or 0 for object store folders, which have none."""
    return (entry.mtime_ns or 0) / 1e9
