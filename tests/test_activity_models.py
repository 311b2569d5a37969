"""Test activity and sleep sketches and models against brute-force results or held-out data."""

import tracemalloc
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsehouse.analytics.active_subjects import estimate_rolling_active_subjects
from pulsehouse.models.change_points import segment_daily_steps
from pulsehouse.models.day_profiles import get_centroid_table, cluster_days
from pulsehouse.models.hidden_states import (
    DAYS_PER_BLOCK,
    STATES,
    NotConvergedError,
    StateModel,
    build_day_sequences,
    fit_state_model,
    label_activity_states,
)
from pulsehouse.models.sleep_detection import detect_sleep, build_labelled_hours
from pulsehouse.models.step_forecast import forecast_steps
from pulsehouse.queries import sql
from pulsehouse.queries.catalog import QUERIES
from pulsehouse.sources.inputs import PAYLOADS
from tests.builders import (
    make_activity_payload,
    parse_day,
    make_source_df,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, check_neighbours

DAY_KEY = ["subject_id", "record_date"]


def query_as_pandas(duck, name):
    return duck.sql(sql.build_statement(name)).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def profiles(duck):
    shares = query_as_pandas(duck, "day_profiles").pivot(
        index=DAY_KEY, columns="hour_of_day", values="share"
    )
    return shares.reindex(columns=range(24)).fillna(0).sort_index()


def test_heartrate_quantile_rank_error_is_within_one_percent(
    spark, odd_study, odd_duck
):
    samples = query_as_pandas(odd_duck, "current_samples").query(
        "record_type == 'heartrate'"
    )
    samples = samples.merge(odd_duck.table("subjects").df(), how="left").fillna(
        {"cohort": "(none)"}
    )
    groups = samples.value.astype(float).groupby(
        [samples.cohort, samples.sample_time.dt.hour]
    )
    result = QUERIES["heartrate_quantiles"](spark, odd_study).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups.get_group((row.cohort, row.hour_of_day))
        assert row.samples == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_active_subject_counts_are_exact_at_low_cardinality(spark, odd_study, odd_duck):
    active_samples = query_as_pandas(odd_duck, "current_samples").query(
        "record_type == 'steps' and value > 0"
    )

    def count_distinct_subjects(end_date, window_days):
        return active_samples[
            active_samples.record_date.between(
                end_date - timedelta(window_days - 1), end_date
            )
        ].subject_id.nunique()

    expected = [
        (
            end_date,
            *(
                count_distinct_subjects(end_date, window_days)
                for window_days in (1, 7, 28)
            ),
        )
        for end_date in sorted(set(active_samples.record_date))
    ]
    assert collect_sorted_rows(QUERIES["active_subjects"](spark, odd_study)) == expected


def test_merged_hll_sketches_are_within_five_percent_at_high_cardinality(spark):
    """Each day has 50,000 subjects, a fifth of whom are new."""
    visits_df = spark.range(50_000).withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(9)))
    )
    sketches_df = visits_df.groupBy(
        F.date_from_unix_date("day").alias("record_date")
    ).agg(F.hll_sketch_agg(F.col("id") + F.col("day") * 10_000, 14).alias("sketch"))
    assert collect_sorted_rows(estimate_rolling_active_subjects(sketches_df))[-1][
        1:
    ] == pytest.approx((50_000, 110_000, 140_000), rel=0.05)


def test_similar_days_have_high_nearest_neighbour_recall(spark, study, profiles):
    neighbours = QUERIES["similar_days"](spark, study).toPandas()
    neighbours["item"] = profiles.index.get_indexer(
        pd.MultiIndex.from_frame(neighbours[DAY_KEY])
    )
    neighbours["neighbour_owner"] = neighbours.neighbour_subject_id
    neighbours["neighbour_item"] = profiles.index.get_indexer(
        pd.MultiIndex.from_frame(neighbours[["neighbour_subject_id", "neighbour_date"]])
    )
    assert (
        check_neighbours(
            profiles.index.get_level_values(0).to_numpy(),
            profiles.to_numpy(),
            neighbours,
            5,
        )
        >= 0.9
    )


def compute_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


def test_day_clusters_are_converged_near_optimal_and_deterministic(
    spark, study, profiles, tmp_path
):
    clusters = (
        QUERIES["day_profile_clusters"](spark, study)
        .toPandas()
        .set_index(DAY_KEY)
        .sort_index()
    )
    assert clusters.index.equals(profiles.index)
    points = profiles.to_numpy()
    labels = clusters.cluster_id.to_numpy()
    centroids = profiles.groupby(labels).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert set(labels) == {0, 1, 2, 3}
    assert np.allclose(
        clusters.distance, distances[np.arange(len(points)), labels], rtol=0, atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (clusters.distance**2).sum() <= 1.05 * min(
        compute_kmeans_cost(points, seed) for seed in range(10)
    )

    reversed_profiles = (
        profiles.index.to_frame().assign(profile=points.tolist()).iloc[::-1]
    )
    centroid_table = get_centroid_table(spark, str(tmp_path))
    rerun_df = cluster_days(spark.createDataFrame(reversed_profiles), centroid_table)
    assert [
        row[-1] for row in collect_sorted_rows(rerun_df, *DAY_KEY, "cluster_id")
    ] == labels.tolist()
    assert np.allclose(
        [centroid for *_, centroid in collect_sorted_rows(centroid_table.read())],
        centroids,
    )


@pytest.mark.parametrize("hours", [[8] * 60 + [9, 10, 11], [8, 8, 9], [8]])
def test_each_distinct_profile_gets_own_cluster_when_at_most_k_exist(
    spark, tmp_path, hours
):
    rows = [
        (i, parse_day("03-01"), np.eye(24)[hour].tolist())
        for i, hour in enumerate(hours)
    ]
    profiles_df = spark.createDataFrame(
        rows, "subject_id bigint, record_date date, profile array<double>"
    )
    clusters_df = cluster_days(profiles_df, get_centroid_table(spark, str(tmp_path)))
    assert collect_sorted_rows(clusters_df, "cluster_id", "distance") == [
        (hour - 8, 0) for hour in hours
    ]


def compute_segment_lengths(values):
    def compute_sse(segment):
        return sum(
            (value - Fraction(sum(segment), len(segment))) ** 2 for value in segment
        )

    candidate_splits = range(5, len(values) - 4)
    best_split = min(
        candidate_splits,
        key=lambda i: compute_sse(values[:i]) + compute_sse(values[i:]),
        default=None,
    )
    if best_split is None or (
        compute_sse(values[:best_split]) + compute_sse(values[best_split:])
    ) * 100 >= 85 * compute_sse(values):
        return [len(values)]
    return compute_segment_lengths(values[:best_split]) + compute_segment_lengths(
        values[best_split:]
    )


def test_change_points_match_recursive_binary_segmentation(spark):
    rng = np.random.default_rng(4)
    edge_cases = [
        [7],
        [3] * 30,
        [0] * 5 + [9] * 4,
        [0] * 5 + [9] * 5,
        [0] * 5 + [5] + [10] * 5,
        [2**40] * 6 + [-5] * 6,
    ]
    base_histories = [
        (rng.integers(0, 4, 4).repeat(rng.integers(3, 12)) * 3000).tolist()
        for _ in range(20)
    ]
    histories = edge_cases + [
        [value + int(rng.integers(4000)) for value in history]
        for history in base_histories
    ]
    dates = [date(2023, 1, 1) + timedelta(days=2 * i) for i in range(50)]
    expected = []
    for subject_id, history in enumerate(histories):
        start = 0
        for length in compute_segment_lengths(history):
            mean = sum(history[start : start + length]) / length
            expected.append(
                (subject_id, dates[start], dates[start + length - 1], length, mean)
            )
            start += length
    rows = [
        (subject_id, record_date, steps)
        for subject_id, history in enumerate(histories)
        for record_date, steps in zip(dates, history)
    ]
    steps_df = spark.createDataFrame(
        rows[::-1], "subject_id bigint, record_date date, num_steps bigint"
    )
    assert collect_sorted_rows(segment_daily_steps(steps_df)) == expected


def test_forecast_rmse_is_comparable_to_hourly_mean_baseline_without_data_leakage(
    spark, study, duck
):
    hourly_steps = query_as_pandas(duck, "hourly_dashboard_export")[
        ["subject_id", "recorded_time", "num_steps"]
    ].dropna()
    is_train = hourly_steps.recorded_time <= "2023-03-20"
    train = hourly_steps[is_train]
    forecast = (
        QUERIES["hourly_steps_forecast"](spark, study)
        .toPandas()
        .sort_values(["subject_id", "recorded_time"])
    )
    eligible_subjects = (
        train.groupby("subject_id").size().loc[lambda count: count >= 168].index
    )
    horizon = pd.date_range("2023-03-20 01:00", "2023-03-27", freq="h")
    assert list(zip(forecast.subject_id, forecast.recorded_time)) == [
        (subject_id, time) for subject_id in eligible_subjects for time in horizon
    ]
    assert (forecast.forecast_steps >= 0).all()
    assert np.array_equal(
        forecast.actual_steps,
        forecast.merge(hourly_steps, how="left").num_steps,
        equal_nan=True,
    )

    hourly_means = train.groupby(
        ["subject_id", train.recorded_time.dt.hour]
    ).num_steps.mean()
    baseline = [
        hourly_means.get(key, 0)
        for key in zip(forecast.subject_id, forecast.recorded_time.dt.hour)
    ]
    rmse, baseline_rmse = (
        ((forecast.actual_steps - predicted) ** 2).mean() ** 0.5
        for predicted in (forecast.forecast_steps, baseline)
    )
    assert rmse <= 1.05 * baseline_rmse

    perturbed_steps = hourly_steps.assign(
        num_steps=hourly_steps.num_steps.where(is_train, 1e6)
    ).astype({"recorded_time": str})
    recorded_time_ntz = F.col("recorded_time").cast("timestamp_ntz")
    rerun_df = forecast_steps(
        spark.createDataFrame(perturbed_steps).withColumn(
            "recorded_time", recorded_time_ntz
        ),
        parse_day("03-20"),
    )
    assert [row[-1] for row in collect_sorted_rows(rerun_df)] == pytest.approx(
        forecast.forecast_steps.tolist()
    )


SLEEP_LABELS_SQL = """
    SELECT h.subject_id, h.recorded_time,
        CASE WHEN (h.subject_id, h.record_date) IN (
            SELECT (subject_id, record_date) FROM ({spans})
            WHERE is_current AND is_main_log AND kind = 'stage' AND level = 'light')
        THEN coalesce(round(light + rem + deep, 6) >= 30, false) END AS asleep
    FROM ({hourly_dashboard_export}) AS h LEFT JOIN ({sleep_hourly_exact}) USING (subject_id, recorded_time)
    WHERE avg_heartrate IS NOT NULL
"""


def test_sleep_detection_beats_hour_of_day_baseline_on_held_out_data(
    spark, study, duck
):
    subqueries = {
        name: sql.build_statement(name)
        for name in ("spans", "hourly_dashboard_export", "sleep_hourly_exact")
    }
    labels = duck.sql(SLEEP_LABELS_SQL.format(**subqueries))
    predictions = QUERIES["sleep_detection_model"](spark, study).toArrow()
    assert_same_rows(
        predictions.drop_columns("p_asleep"),
        labels.filter("recorded_time > '2023-03-13'").to_arrow_table(),
    )

    hourly_sleep_rates = labels.filter("recorded_time <= '2023-03-13'").aggregate(
        "hour(recorded_time), avg(asleep::INTEGER)"
    )
    predictions = predictions.to_pandas()
    assert predictions.p_asleep.between(0, 1).all()
    asleep = predictions.asleep.astype(float)
    baseline = predictions.recorded_time.dt.hour.map(
        dict(hourly_sleep_rates.fetchall())
    )
    assert ((predictions.p_asleep - asleep) ** 2).mean() < 0.7 * (
        (baseline - asleep) ** 2
    ).mean()


def test_sleep_probability_defaults_to_half_without_training_data(spark):
    heartrate_payloads = [
        make_activity_payload("heartrate", day, [("03:00", 55)])
        for day in ("03-01", "03-20")
    ]
    hours_df = build_labelled_hours(make_source_df(spark, PAYLOADS, heartrate_payloads))
    assert collect_sorted_rows(
        detect_sleep(hours_df, parse_day("03-13")), "asleep", "p_asleep"
    ) == [(None, 0.5)]


def test_hmm_recovers_true_states_from_synthetic_samples(spark):
    """Simulate persistent hidden states that emit noisy step counts and heart rates.

    One day has no steps, one has no heart rate, and one has out-of-range values.
    """
    rng = np.random.default_rng(6)
    times = [f"{minute // 60:02}:{minute % 60:02}" for minute in range(0, 1440, 5)]
    payloads = [
        make_activity_payload(
            "steps",
            "03-01",
            [("10:00", 2**31 - 1), ("10:00", -4), ("10:01", None)],
            subject=99,
        )
    ]
    true_states = {}
    for subject_id in range(12):
        states = rng.choice(3, 48, p=[0.6, 0.25, 0.15]).repeat(6)
        steps = rng.poisson(
            np.array([0.1, 110, 560])[states] * rng.uniform(0.7, 1.3, 288)
        )
        heartrates = rng.normal(
            np.array([0, 18, 62])[states] + 55 + subject_id, 5
        ).round()
        true_states |= {
            (subject_id, time): STATES[state] for time, state in zip(times, states)
        }
        for index, (record_type, values) in enumerate(
            (("steps", steps), ("heartrate", heartrates))
        ):
            if subject_id != index:
                samples = zip(times, values.tolist())
                payloads.append(
                    make_activity_payload(
                        record_type, "03-01", samples, subject=subject_id, interval=5
                    )
                )
    labelled_rows = label_activity_states(
        make_source_df(spark, PAYLOADS, payloads)
    ).collect()
    assert len(labelled_rows) == 22 * 288 + 3
    assert all(
        1 / 3 <= row.probability <= 1 for row in labelled_rows if row.value is not None
    )
    assert [row.probability for row in labelled_rows if row.value is None] == [
        pytest.approx(1 / 3, abs=1e-6)
    ]
    assert (
        np.mean(
            [
                true_states.get((row.subject_id, f"{row.sample_time:%H:%M}"))
                == row.state
                for row in labelled_rows
            ]
        )
        > 0.97
    )


def test_fit_state_model_raises_when_not_converged(spark):
    sequences_df = build_day_sequences(
        make_source_df(
            spark,
            PAYLOADS,
            [
                make_activity_payload(
                    "steps", "03-01", [(f"10:{n:02}", n) for n in range(60)]
                )
            ],
        )
    )
    with pytest.raises(NotConvergedError):
        fit_state_model(sequences_df, max_passes=2)


def test_smoothing_peak_memory_is_independent_of_batch_size():
    def compute_sums_and_peak_memory(num_blocks: int) -> tuple[np.ndarray, int]:
        sequence = {
            "gap": np.array([3] + [0] * 99),
            "movement": np.linspace(0, 5, 100),
            "effort": np.full(100, np.nan),
        }
        batch = pd.DataFrame([sequence] * num_blocks * DAYS_PER_BLOCK)
        tracemalloc.start()
        sums = StateModel.first_guess().expected_sums(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return sums, peak_bytes

    (small_sums, small_peak), (large_sums, large_peak) = compute_sums_and_peak_memory(
        1
    ), compute_sums_and_peak_memory(8)
    assert np.allclose(large_sums, 8 * small_sums)
    assert large_peak < 1.2 * small_peak


def test_day_sequences_avoid_window_functions_and_keep_samples_in_arrays(spark):
    steps_payload = make_activity_payload(
        "steps", "03-01", [("10:00", 10), ("10:00:30", 30), ("10:05", None)], interval=5
    )
    heartrate_payload = make_activity_payload(
        "heartrate",
        "03-01",
        [("10:00", 50), ("10:00:20", 70), ("10:01", 80), ("12:00", 200)],
    )
    sequences_df = build_day_sequences(
        make_source_df(
            spark,
            PAYLOADS,
            [
                steps_payload,
                heartrate_payload,
                make_activity_payload("steps", "03-02", []),
            ],
        )
    )
    assert "Window" not in sequences_df._jdf.queryExecution().optimizedPlan().toString()
    (sequence,) = sequences_df.collect()
    assert sequence.gap == [3, 0, 1, 3]
    assert sequence.movement == [pytest.approx(np.log1p(4)), None, None, None]
    assert sequence.effort == [pytest.approx(-0.4), pytest.approx(1.6), None, 10]
    assert (sequence.step_samples, sequence["values"]) == (
        3,
        [10, 30, None, 50, 70, 80, 200],
    )
