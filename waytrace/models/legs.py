"""Segment raw tracks into legs of a single transport mode with a hidden Markov model.

Sampling rates vary widely between loggers, so tracks are resampled to one observation per minute:
its speed band. Counts over labelled minutes estimate the mode transition probabilities and each
mode's emission probabilities. Emissions are conditioned on the previous band, which distinguishes a
bicycle's steady speed from a bus's frequent stops. The Viterbi algorithm then finds each file's
most likely mode sequence. It takes several minutes of evidence to outweigh the transition penalty,
so a wait at a red light does not start a new leg.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waytrace.functions.conventions import GAP_SECONDS, MODE
from waytrace.functions.geo import has_valid_coordinates
from waytrace.functions.times import MINUTE, speed_kmh, to_epoch
from waytrace.models import training
from waytrace.models.training import MAX_TRAIN_ROWS, TEST, TRAIN, in_fold
from waytrace.operators import parsing
from waytrace.operators.labels import label_points
from waytrace.operators.parsing import FILE_KEY
from waytrace.operators.tracks import GPS_FIX_COLUMNS, with_steps
from waytrace.primitives import viterbi
from waytrace.primitives.batches import Arrays, mark_group_ends, map_groups, take
from waytrace.primitives.groups import union_all
from waytrace.primitives.sequences import (
    BLOCK_COLUMN,
    Sequences,
    after,
    before,
    overall,
    running_count,
)
from waytrace.primitives.sizing import prepare_lookup_table
from waytrace.sources.scratch import checkpoint

# Speed bands grow by a factor of 1.3 from 1 km/h. The last band is a sentinel for uninformative
# minutes: those without a timed step, and those faster than any aircraft.
_BAND_RATIO = 1.3
_N_BANDS = 29
_NO_BAND = _N_BANDS - 1

# Each row of a mode's band-to-band counts is smoothed with this many minutes of its overall
# speed distribution.
_PRIOR_MINUTES = 20.0

# A predicted leg boundary is correct if a labelled mode change is within this many seconds.
TOLERANCE_SECONDS = 60

# These rows include user, file and mode strings, so they count double when sizing tasks.
_ROW_WEIGHT = 2

_BLOCK_SCHEMA = f"user_id string, source_file string, {BLOCK_COLUMN} bigint"
_TOTALS = ["n_points", "distance_km"]
_LEG_SCHEMA = (
    "user_id string, source_file string, fold string, date_time timestamp_ntz, "
    "last_time timestamp_ntz, state bigint, n_points bigint, distance_km double"
)


@dataclass(frozen=True)
class LegModel:
    """HMM log probabilities, indexed as ``emission[prev_band, band, mode]`` and ``change[from, to]``."""

    modes: list[str | None]
    prior: np.ndarray
    change: np.ndarray
    emission: np.ndarray

    def to_json(self) -> str:
        return json.dumps(vars(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> LegModel:
        fields = json.loads(text)
        return cls(
            fields.pop("modes"),
            **{name: np.array(rows) for name, rows in fields.items()},
        )


def build_labelled_sequences(track_lines: DataFrame, labels: DataFrame) -> Sequences:
    """Return each file's valid points in time order, with mode labels and the file's ``fold``."""
    points = (
        parsing.parse_valid_points(track_lines)
        .where(has_valid_coordinates())
        .select(*FILE_KEY, "line_no", *GPS_FIX_COLUMNS)
    )
    labelled = label_points(points, labels).drop("label_line_no")
    return (
        _partition_by_file(labelled, ["date_time", "line_no"])
        .scan(fold=overall("min", "date_time"))
        .with_columns(fold=training.fold("fold"))
    )


def build_observations(points: Sequences) -> Sequences:
    """Return each file's recorded minutes in order, with their speed band and first mode label."""
    is_timed = F.col("seconds").between(1, GAP_SECONDS - 1)
    timed_totals = (F.sum(F.when(is_timed, F.col(name))) for name in ("km", "seconds"))
    band = F.ceil(
        F.log(_BAND_RATIO, F.when(F.col("kmh") < 1, 1.0).otherwise(F.col("kmh")))
    )
    minutes = (
        with_steps(points)
        .rows()
        .groupBy(
            *FILE_KEY, "fold", F.floor(to_epoch("date_time") / MINUTE).alias("minute")
        )
        .agg(
            F.min("date_time").alias("date_time"),
            F.max("date_time").alias("last_time"),
            F.count("*").alias("n_points"),
            F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"),
            speed_kmh(*timed_totals).alias("kmh"),
            F.min_by(MODE, F.when(F.isnotnull(MODE), F.col("date_time"))).alias(MODE),
        )
        .withColumn("band", F.least(band, F.lit(_NO_BAND)))
        .drop("minute", "kmh")
    )
    return (
        _partition_by_file(minutes, ["date_time"])
        .scan(
            band_before=before("adjacent", "band"), mode_before=before("nearest", MODE)
        )
        .with_columns(band_before=F.coalesce("band_before", F.lit(_NO_BAND)))
    )


def fit(observations: Sequences, max_rows: int = MAX_TRAIN_ROWS) -> LegModel:
    """Fit the model on up to about ``max_rows`` labelled minutes from the train fold.

    If there are none, the model has a single null mode.
    """
    labelled = observations.rows().where(in_fold(TRAIN) & F.isnotnull(MODE))
    train = training.bounded_sample(labelled, [*FILE_KEY, "date_time"], max_rows)
    modes = training.modes_of(train) or [None]
    states = [_mode_index(modes, name) for name in ("mode_before", MODE)]
    counts = train.groupBy("band_before", "band", *states).count()

    # Safe to collect: there is at most one row per band pair and mode pair, whatever the input size.
    band_counts = np.zeros((_N_BANDS, _N_BANDS, len(modes)))
    transition_counts = np.zeros((len(modes), len(modes)))
    for prev_band, band, prev_state, state, count in counts.collect():
        band_counts[prev_band, band, state] += count
        if prev_state >= 0:
            transition_counts[prev_state, state] += count

    band_probs = _normalise(band_counts.sum(axis=0) + 0.1, axis=0)
    emission = np.log(_normalise(band_counts + _PRIOR_MINUTES * band_probs, axis=1))
    emission[:, _NO_BAND] = 0.0
    prior = np.log(_normalise(band_counts.sum(axis=(0, 1)) + 1, axis=0))
    return LegModel(
        modes, prior, np.log(_normalise(transition_counts + 0.1, axis=1)), emission
    )


def split_into_legs(model: LegModel, observations: Sequences) -> DataFrame:
    """Return one row per leg, numbered per file, with its mode, time span, point count and distance.

    A file too large for one task is decoded in blocks, with the same result.
    """
    minutes = observations.frame.select(
        *observations.piece,
        "date_time",
        "last_time",
        "band_before",
        "band",
        "n_points",
        "distance_km",
        "fold",
        F.xxhash64("date_time").alias("hash"),
    )
    n_rows = _ROW_WEIGHT * minutes.count()
    if observations.is_cut:
        boundary_states = _decode_block_boundaries(
            model, minutes.where(F.col(BLOCK_COLUMN) > 0)
        )
        minutes = minutes.join(boundary_states, observations.piece, "left")
        minutes = minutes.fillna(-1, ["first_state", "last_state"])
    decode = partial(_decode, model)
    legs = map_groups(
        minutes, observations.piece, ["date_time"], decode, _LEG_SCHEMA, n_rows
    )
    mode = F.lit(model.modes).cast("array<string>")[F.col("state")]
    return (
        _partition_by_file(legs, ["date_time"])
        .scan(state_before=before("adjacent", "state"))
        .scan(leg_no=running_count(~F.col("state").eqNullSafe(F.col("state_before"))))
        .rows()
        .groupBy(
            *FILE_KEY,
            F.col("leg_no").cast("int").alias("leg_no"),
            "fold",
            mode.alias(MODE),
        )
        .agg(
            F.min("date_time").alias("start_date_time"),
            F.max("last_time").alias("end_date_time"),
            *[F.sum(name).alias(name) for name in _TOTALS],
        )
    )


def evaluate(model: LegModel, legs: DataFrame, points: Sequences) -> DataFrame:
    """Return one row with point accuracy and boundary precision and recall on labelled test files.

    A *cut* is a predicted leg boundary. A *change* is a labelled point whose mode differs from the
    previous label. The accuracy baseline predicts the most frequent mode. The boundary baseline is
    one leg per file, which detects no changes.
    """

    def match_rate(source: str, target: str) -> Column:
        gaps = [
            F.abs(F.col(source) - F.col(f"{target}_{side}"))
            for side in ("before", "after")
        ]
        return F.try_divide(
            F.count_if(F.least(*gaps) <= TOLERANCE_SECONDS), F.count(source)
        )

    def accuracy(prediction: Column) -> Column:
        return F.try_divide(F.count_if(F.col(MODE) == prediction), F.count(MODE))

    epoch_seconds = to_epoch("date_time")
    # A leg start has a null line number, so it sorts just before the leg's first point.
    starts = legs.selectExpr(
        *FILE_KEY, "fold", "leg_no", "start_date_time date_time", f"{MODE} begins"
    )
    events = union_all([points.rows(), starts]).where(in_fold(TEST))
    return (
        _partition_by_file(events, points.order)
        .scan(
            predicted=before("nearest", "begins"),
            mode_before=before("nearest", MODE),
            any_mode=overall("max", MODE),
        )
        .with_columns(
            cut=F.when((F.col("leg_no") > 1) & F.isnotnull("any_mode"), epoch_seconds),
            change=F.when(F.col(MODE) != F.col("mode_before"), epoch_seconds),
        )
        .scan(
            cut_before=before("nearest", "cut"),
            cut_after=after("nearest", "cut"),
            change_before=before("nearest", "change"),
            change_after=after("nearest", "change"),
        )
        .rows()
        .agg(
            F.count(MODE).alias("n_test"),
            accuracy(F.col("predicted")).alias("accuracy"),
            accuracy(F.lit(model.modes[0])).alias("baseline_accuracy"),
            F.count("cut").alias("n_cuts"),
            match_rate("cut", "change").alias("cut_precision"),
            F.count("change").alias("n_changes"),
            match_rate("change", "cut").alias("cut_recall"),
        )
    )


def _partition_by_file(df: DataFrame, order_by: Sequence[str]) -> Sequences:
    """Partition by file and sort by ``order_by``, keeping task size independent of file count."""
    df = checkpoint(df)
    return Sequences.of(df, FILE_KEY, order_by).in_bounded_tasks(
        _ROW_WEIGHT * df.count()
    )


def _normalise(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)


def _mode_index(modes: list[str | None], column: str) -> Column:
    """Return the index of the mode in ``column``, or -1 if it is null or not modelled."""
    known_modes = F.lit(modes).cast("array<string>")
    return F.coalesce(F.array_position(known_modes, F.col(column)), F.lit(0)) - 1


def _emission_scores(model: LegModel, minutes: Arrays) -> np.ndarray:
    scores = viterbi.whole(model.emission)[minutes["band_before"], minutes["band"]]
    return viterbi.break_ties(scores, minutes["hash"])


def _decode_block_boundaries(model: LegModel, minutes: DataFrame) -> DataFrame:
    """Return each block's ``first_state, last_state`` on the Viterbi path through its whole file."""
    prior = viterbi.whole(model.prior)
    transition = viterbi.whole(model.change)

    def compute_transfers(batch: Arrays, starts: np.ndarray) -> Arrays:
        blocks = np.split(_emission_scores(model, batch), np.flatnonzero(starts)[1:])
        matrices = [viterbi.transfer(block, transition).ravel() for block in blocks]
        return {**take(batch, starts), "transfer": matrices}

    def decode_boundaries(batch: Arrays, starts: np.ndarray) -> Arrays:
        matrices = np.stack(batch["transfer"]).reshape(-1, *transition.shape)
        files = np.split(matrices, np.flatnonzero(starts)[1:])
        first, last = np.concatenate(
            [viterbi.decode_block_boundaries(file, prior, transition) for file in files]
        ).T
        return {**batch, "first_state": first, "last_state": last}

    schema = f"{_BLOCK_SCHEMA}, transfer array<bigint>"
    transfers = map_groups(
        minutes, [*FILE_KEY, BLOCK_COLUMN], ["date_time"], compute_transfers, schema
    )
    schema = f"{_BLOCK_SCHEMA}, first_state bigint, last_state bigint"
    return prepare_lookup_table(
        map_groups(transfers, FILE_KEY, [BLOCK_COLUMN], decode_boundaries, schema)
    )


def _decode(model: LegModel, minutes: Arrays, starts: np.ndarray) -> Arrays:
    scores = _emission_scores(model, minutes)
    scores[starts] += viterbi.whole(model.prior)
    for name, is_boundary in ("first_state", starts), (
        "last_state",
        mark_group_ends(starts),
    ):
        if name in minutes:
            indices = np.flatnonzero(is_boundary & (minutes[name] >= 0))
            viterbi.constrain_states(scores, indices, minutes[name][indices])
    states = viterbi.decode_states(scores, viterbi.whole(model.change), starts)
    minutes["state"] = states
    is_leg_start = starts | (np.diff(states, prepend=-1) != 0)
    return {
        **take(minutes, is_leg_start),
        **{
            name: np.add.reduceat(minutes[name], np.flatnonzero(is_leg_start))
            for name in _TOTALS
        },
        "last_time": minutes["last_time"][mark_group_ends(is_leg_start)],
    }
