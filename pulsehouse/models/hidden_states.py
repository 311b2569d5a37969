"""Label every steps and heart rate sample as rest, light movement or exercise with a hidden Markov model.

A single model is fitted to the whole study by expectation maximisation (EM). Each subject-day is a sequence
of at most 1,440 minutes, so tasks smooth days independently and each iteration returns only sufficient statistics.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import (
    bind_once,
    coalesce_to_empty,
    optimization_barrier,
    struct_of,
    aggregate_by_key,
    total,
)
from pulsehouse.functions.clock import MINUTE, add_seconds
from pulsehouse.functions.numeric import clip
from pulsehouse.session import materialize
from pulsehouse.sources.payloads import case_by_record_type
from pulsehouse.staging.activity import pack_current_series

STATES = ("rest", "light", "exercise")

# Devices sample every 1, 5 or 15 minutes, and each interval has its own transition matrix. The Markov chain
# restarts after a longer gap and at the start of each day.
_GAP_MINUTES = (1, 5, 15)
_RESTART_GAP_INDEX = len(_GAP_MINUTES)

# The two signals are log(1 + steps per minute) and heart rate above the day's resting rate, in units of 10 bpm.
_SIGNALS = ("movement", "effort")
_INITIAL_MEANS = np.array([[0.0, 0.5], [2.5, 2.0], [4.7, 6.0]])
_MIN_VARIANCE = 0.05

# Smoothing uses about 300 bytes per sampled minute, so this caps memory at 55 MB regardless of batch size.
DAYS_PER_BLOCK = 128


class NotConvergedError(RuntimeError):
    """Raised when the model does not converge within the maximum number of EM iterations."""


@dataclass(frozen=True)
class StateModel:
    """Gaussian emission parameters indexed by [state, signal] and transition probabilities by [gap, from, to]."""

    means: np.ndarray
    variances: np.ndarray
    transitions: np.ndarray

    @classmethod
    def first_guess(cls) -> "StateModel":
        transitions = np.full(
            (_RESTART_GAP_INDEX + 1, len(STATES), len(STATES)), 1 / len(STATES)
        )
        return cls(_INITIAL_MEANS, np.ones_like(_INITIAL_MEANS), transitions)

    @classmethod
    def from_sums(cls, stats: np.ndarray) -> "StateModel":
        """M-step: estimate parameters from `expected_sums`. One pseudo-observation keeps unused states at their prior."""
        moments, transition_counts = np.split(stats[:-1], [3 * _INITIAL_MEANS.size])
        weights, sums, squared_sums = moments.reshape(3, *_INITIAL_MEANS.shape)
        means = (sums + _INITIAL_MEANS) / (weights + 1)
        variances = np.maximum(
            (squared_sums + _INITIAL_MEANS**2 + 1) / (weights + 1) - means**2,
            _MIN_VARIANCE,
        )
        transition_counts = transition_counts.reshape(-1, len(STATES), len(STATES)) + 1
        transition_counts[_RESTART_GAP_INDEX] = transition_counts[
            _RESTART_GAP_INDEX
        ].sum(axis=0)
        return cls(means, variances, _normalise(transition_counts))

    def expected_sums(self, days: pd.DataFrame) -> np.ndarray:
        """E-step: return the expected signal moments per state, transition counts per gap, and the log-likelihood."""
        return sum(map(self._block_sums, _iter_day_blocks(days)))

    def state_probabilities(self, days: pd.DataFrame) -> Iterator[np.ndarray]:
        """Yield each day's posterior state probabilities, indexed by [minute, state]."""
        for block in _iter_day_blocks(days):
            yield from np.split(
                self._smooth(block)[0].sum(axis=1),
                block.gap.map(len).cumsum().to_numpy()[:-1],
            )

    def _block_sums(self, days: pd.DataFrame) -> np.ndarray:
        posteriors, gaps, signals, log_likelihood = self._smooth(days)
        moments = [
            posteriors.sum(axis=1).T @ np.where(np.isnan(signals), 0, signals**power)
            for power in range(3)
        ]
        transition_counts = [
            posteriors[gaps == gap].sum(axis=0) for gap in range(_RESTART_GAP_INDEX + 1)
        ]
        return np.concatenate([moments, transition_counts, log_likelihood], axis=None)

    def _smooth(
        self, days: pd.DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Run forward-backward on a block of days to get transition posteriors indexed by [minute, from, to]."""
        lengths = days.gap.map(len).to_numpy()
        gaps = np.concatenate(days.gap.to_numpy())
        signals = np.column_stack(
            [np.concatenate(days[name].to_numpy()) for name in _SIGNALS]
        ).astype(float)
        deviance = np.nansum(
            (signals[:, None] - self.means) ** 2 / self.variances
            + np.log(self.variances),
            axis=2,
        )
        potentials = (
            self.transitions[gaps]
            * np.exp((deviance.min(axis=1, keepdims=True) - deviance) / 2)[:, None]
        )

        starts = lengths.cumsum() - lengths
        timestep_indices = [starts[lengths > n] + n for n in range(lengths.max())]
        forward, backward = np.ones((2, len(gaps), len(STATES)))
        log_likelihood = -deviance.min(axis=1).sum() / 2
        for idx in timestep_indices:
            joint = np.einsum(
                "ni,nij->nj", _normalise(forward[idx - 1]), potentials[idx]
            )
            forward[idx], log_likelihood = (
                _normalise(joint),
                log_likelihood + np.log(joint.sum(axis=1)).sum(),
            )
        for idx in reversed(timestep_indices[1:]):
            backward[idx - 1] = _normalise(
                np.einsum("nij,nj->ni", potentials[idx], backward[idx])
            )
        posteriors = (
            np.roll(forward, 1, axis=0)[:, :, None] * potentials * backward[:, None]
        )
        return _normalise(posteriors, axis=(1, 2)), gaps, signals, log_likelihood


def label_activity_states(payloads: DataFrame) -> DataFrame:
    """Fit the model and label each sample in current payloads, including null values, with its most probable state."""
    days = materialize(build_day_sequences(payloads))
    return label_samples(days, fit_state_model(days))


def build_day_sequences(payloads: DataFrame) -> DataFrame:
    """Return one row per subject and day, with per-minute arrays (`gap` and the signals) and per-sample arrays.

    The per-sample arrays are `seconds` and `values`. Their first `step_samples` elements are steps and the rest are
    heart rates. Each day stays packed in one row, so samples are never shuffled, sorted or stored as separate rows.
    """
    group_keys = ["subject_id", "record_date"]
    record_types = ["steps", "heartrate"]
    series = F.struct("seconds", "values", "covers")
    pivot_columns = [
        F.first(case_by_record_type({name: series}), ignorenulls=True).alias(name)
        for name in record_types
    ]
    days = (
        pack_current_series(payloads, record_types, valued_only=False)
        .groupBy(*group_keys)
        .agg(*pivot_columns)
    )

    def concat_field(field: str) -> Column:
        return F.concat(
            *[coalesce_to_empty(F.col(name)[field]) for name in record_types]
        ).alias(field)

    step_samples = F.size(coalesce_to_empty(F.col("steps.seconds"))).alias(
        "step_samples"
    )
    days = days.select(
        *group_keys,
        concat_field("seconds"),
        concat_field("values"),
        step_samples,
        "steps.covers",
    )
    days = days.where(F.size("seconds") > 0).withColumn(
        "chain",
        optimization_barrier(bind_once(_sampled_minutes(), _build_sequence_arrays)),
    )
    return days.select(*group_keys, "chain.*", "seconds", "values", "step_samples")


def fit_state_model(
    days: DataFrame, max_passes: int = 200, tolerance: float = 1e-3
) -> StateModel:
    """Run EM on `build_day_sequences` output until the log-likelihood changes by at most `tolerance` per minute."""
    (total_minutes,) = days.agg(F.zeroifnull(F.sum(F.size("gap")))).first()
    model = StateModel.first_guess()
    log_likelihood = -np.inf
    for _ in range(max_passes):
        stats = _aggregate_expected_statistics(days, model)
        model = StateModel.from_sums(stats)
        improvement = stats[-1] - log_likelihood
        log_likelihood = stats[-1]
        if abs(improvement) <= tolerance * total_minutes:
            return model
    raise NotConvergedError(f"The state model did not converge in {max_passes} passes")


def label_samples(days: DataFrame, model: StateModel) -> DataFrame:
    """Return each sample from `build_day_sequences` with its minute's most probable `state` and its `probability`."""

    @F.pandas_udf("state array<int>, probability array<double>")
    def predict_states(sequences: pd.DataFrame) -> pd.DataFrame:
        predictions = []
        for minute_probs, seconds in zip(
            model.state_probabilities(sequences), sequences.seconds
        ):
            sample_probs = minute_probs[
                np.unique(seconds // MINUTE, return_inverse=True)[1]
            ]
            predictions.append(
                (sample_probs.argmax(axis=1).astype(np.int32), sample_probs.max(axis=1))
            )
        return pd.DataFrame(predictions, columns=["state", "probability"])

    labelled = days.withColumn(
        "labels", predict_states(F.struct("gap", *_SIGNALS, "seconds"))
    ).select("*", "labels.*")
    samples = F.posexplode(
        F.arrays_zip("seconds", "values", "state", "probability")
    ).alias("index", "sample")
    return labelled.select("subject_id", "record_date", "step_samples", samples).select(
        "subject_id",
        F.when(F.col("index") < F.col("step_samples"), "steps")
        .otherwise("heartrate")
        .alias("record_type"),
        add_seconds(F.col("record_date"), F.col("sample.seconds")).alias("sample_time"),
        F.col("sample.values").alias("value"),
        F.get(F.lit(list(STATES)), F.col("sample.state")).alias("state"),
        F.round("sample.probability", 6).alias("probability"),
    )


def _sampled_minutes() -> Column:
    """Aggregate a packed day's samples into one struct of `minute`, `movement` and mean `pulse` per sampled minute."""

    def build_sample(second: Column, index: Column) -> Column:
        is_steps = index < F.col("step_samples")
        value = F.get("values", index)
        return struct_of(
            second=second, steps=F.when(is_steps, value), pulse=F.when(~is_steps, value)
        )

    def aggregate_minute(minute: Column, samples: Column) -> Column:
        covered_minutes = F.coalesce(
            F.size(F.array_compact(samples.steps)) * F.col("covers") / MINUTE, F.lit(1)
        )
        cadence = F.try_divide(total(samples.steps, "double"), covered_minutes)
        pulse = F.try_divide(
            total(samples.pulse, "double"), F.size(F.array_compact(samples.pulse))
        )
        return struct_of(
            minute=minute,
            movement=bind_once(cadence, lambda steps: F.log1p(clip(steps, 0, 200))),
            pulse=pulse,
        )

    return aggregate_by_key(
        F.transform("seconds", build_sample),
        lambda sample: F.floor(sample.second / MINUTE),
        aggregate_minute,
    )


def _build_sequence_arrays(minutes: Column) -> Column:
    """Build the `gap`, `movement` and `effort` arrays from a day's `_sampled_minutes`."""

    def get_gap_index(current: Column, index: Column) -> Column:
        gap_minutes = current.minute - F.get(minutes, index - 1).minute
        return F.coalesce(
            *[F.when(gap_minutes <= limit, i) for i, limit in enumerate(_GAP_MINUTES)],
            F.lit(_RESTART_GAP_INDEX),
        )

    def compute_effort(resting_pulse: Column) -> Column:
        return F.transform(
            minutes.pulse, lambda pulse: clip((pulse - resting_pulse) / 10, -1, 10)
        )

    resting_pulse = bind_once(
        F.sort_array(F.array_compact(minutes.pulse)), _first_decile
    )
    return struct_of(
        gap=F.transform(minutes, get_gap_index),
        movement=minutes.movement,
        effort=bind_once(resting_pulse, compute_effort),
    )


def _first_decile(ascending: Column) -> Column:
    """Return the 10th percentile of a sorted array, interpolated like `percentile`, or null if the array is empty."""
    position = (F.size(ascending) - 1) * 0.1
    low_index = F.floor(position).cast("int")
    high_index = F.ceil(position).cast("int")
    low = F.get(ascending, low_index)
    high = F.get(ascending, high_index)
    return F.when(low == high, low).otherwise(
        (high_index - position) * low + (position - low_index) * high
    )


def _aggregate_expected_statistics(days: DataFrame, model: StateModel) -> np.ndarray:
    def sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"amount": model.expected_sums(batch)}).reset_index()

    partial_sums = days.select("gap", *_SIGNALS).mapInPandas(
        sum_batches, "index bigint, amount double"
    )
    totals = np.zeros(3 * model.means.size + model.transitions.size + 1)
    for index, amount in partial_sums.groupBy("index").sum("amount").collect():
        totals[index] = amount
    return totals


def _iter_day_blocks(days: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (
        days.iloc[start : start + DAYS_PER_BLOCK]
        for start in range(0, len(days), DAYS_PER_BLOCK)
    )


def _normalise(weights: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
