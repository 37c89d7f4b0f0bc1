"""Streaming ingestion of track files as they are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from waytrace.operators import ingest, maintenance, parsing
from waytrace.operators.ingest import LoadRules
from waytrace.operators.labels import deduplicate_label_modes
from waytrace.operators.parsing import FILE_KEY
from waytrace.primitives.groups import union_all
from waytrace.primitives.sequences import Sequences, running_count
from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.schema import ACTIVITIES, REJECTS, TRACK_LINES, TRACKPOINTS, USERS
from waytrace.sources.arrivals import watch_tracks
from waytrace.sources.delivery import Delivery
from waytrace.sources.ids import LastIds
from waytrace.sources.scratch import checkpoint
from waytrace.sources.trees import DATA_FOLDER, read_lines
from waytrace.streaming.job import StreamJob
from waytrace.streaming.tables import BatchChanges


class LoadPackedFiles(StreamJob):
    """Ingest track files that arrive as Parquet tables of lines, each containing complete files.

    Files are validated with the same rules as a batch load, using the labels and labeled user IDs
    from ``delivery``. ID sequences continue across batches, and duplicate files are skipped. If
    the store has no users table, it is initialized from ``users``.
    """

    reads = TRACK_LINES

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        delivery: Delivery,
        users: DataFrame,
        rules: LoadRules = LoadRules(),
    ):
        super().__init__(spark, target)
        self._rules = rules
        label_lines = delivery.label_lines()
        rejected_labels = ingest.label_rejects(label_lines, rules.strict)
        self._modes = checkpoint(
            deduplicate_label_modes(parsing.sound_labels(label_lines))
        )
        known_users = self.store.read(USERS) if self.store.has(USERS) else users
        changes = BatchChanges(self.store, notes=self.store.notes)
        changes.replace(USERS, ingest.sync_users(known_users, delivery.labeled_ids()))
        changes.append(REJECTS, self._unrecorded(rejected_labels))
        changes.commit()

    def apply(self, lines: DataFrame, changes: BatchChanges) -> None:
        existing_activities = self.store.read_or_empty(ACTIVITIES)
        last_ids = LastIds.of(self.store)
        batch_user_ids = prepare_lookup_table(lines.select("user_id").distinct())
        modes = self._modes.join(batch_user_ids, "user_id", "left_semi")
        users = self.store.read(USERS).join(
            batch_user_ids.toDF("id"), "id", "left_semi"
        )
        files = ingest.screen_files(
            lines, modes, users, existing_activities, self._rules
        )
        ingested = ingest.take_in(lines, files, last_ids)
        changes.append(ACTIVITIES, ingested.activities)
        changes.append(TRACKPOINTS, ingested.points)
        changes.append(REJECTS, self._unrecorded(ingested.rejects))
        changes.notes.update(ingested.last_ids.as_notes())

    def _unrecorded(self, rejects: DataFrame) -> DataFrame:
        return ingest.not_among(
            self.store.read_or_empty(REJECTS), rejects, REJECTS.columns
        )

    def result(self) -> DataFrame:
        activities, points = map(self.store.read_or_empty, (ACTIVITIES, TRACKPOINTS))
        return maintenance.activity_inventory(activities, points)


class LoadLooseFiles(LoadPackedFiles):
    """Load track files that arrive as ``Data/<user>/Trajectory/<name>.plt`` in the landing folder.

    A file must appear in one step, for example by being moved there once it is complete. Each is
    loaded or rejected once, even if it is empty or its name starts with ``_`` or ``.``: the
    activities and rejects themselves tell which of the announced files are new.
    """

    is_idempotent = True

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        self._max_files = max_files
        return super().start(landing_dir, every)

    def open(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        self._data_folder = f"{landing_dir}/{DATA_FOLDER}"
        return watch_tracks(self.spark, self._data_folder)

    def apply(self, batch: DataFrame, changes: BatchChanges) -> None:
        discovered = checkpoint(batch.withColumnRenamed("file_name", "source_file"))
        if discovered.isEmpty():
            return
        processed = union_all(
            self.store.read_or_empty(t).select(FILE_KEY) for t in (ACTIVITIES, REJECTS)
        )
        for chunk in self._in_turns(
            checkpoint(ingest.not_among(processed, discovered, FILE_KEY))
        ):
            listing = chunk.selectExpr("user_id", "source_file AS file_name", "n_bytes")
            chunk_changes = BatchChanges(self.store, changes.batch_id)
            super().apply(
                checkpoint(read_lines(listing, self._data_folder)), chunk_changes
            )
            chunk_changes.commit()

    def _in_turns(self, files: DataFrame) -> list[DataFrame]:
        """Split the files into chunks, oldest first, to be loaded and committed sequentially."""
        n_files = files.count()
        max_files = self._max_files
        if not max_files or n_files <= max_files:
            return [files] if n_files else []
        ranked = Sequences.single(files, ["modified", *FILE_KEY], n_files).scan(
            place=running_count()
        )
        ranked = checkpoint(ranked.rows())
        return [
            ranked.where(F.col("place").between(n + 1, n + max_files))
            for n in range(0, n_files, max_files)
        ]
