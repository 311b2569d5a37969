"""Test that physical plans keep the properties the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pulsehouse.analytics import bouts, cohorts, daily, hourly, loads, nights
from pulsehouse.analytics.schema_census import json_skeleton
from pulsehouse.plans.landing import Batch, land_payloads
from pulsehouse.session import get_shared_folder
from pulsehouse.sources.inputs import PAYLOADS, SUBJECTS
from pulsehouse.sources.payloads import filter_valid_payloads
from pulsehouse.staging import activity, sleep
from pulsehouse.staging.facts import FACTS, STEPS
from tests import builders
from tests.settings import overridden

# Maps each case name to (transformation, expected file scans, maximum shuffles).
PLAN_BUDGETS = {
    **{fact.name: (fact.stage, 1, 1) for fact in FACTS},
    "timeline": (sleep.timeline, 1, 1),
    "samples": (activity.intraday_samples, 1, 1),
    "architecture": (nights.sleep_architecture, 1, 1),
    "daily activity": (daily.daily_activity, 1, 1),
    "all hourly measures": (activity.current_hours, 1, 1),
    "anomalies": (hourly.heartrate_anomalies, 1, 2),
    "sedentary bouts": (bouts.sedentary_bouts, 1, 2),
    "quality": (loads.quality_report, 1, 2),
    "pulse by level": (nights.heartrate_by_level, 2, 4),
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def payloads(spark, study):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield PAYLOADS.load(spark, study)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_payload_json_is_parsed_once_in_jvm_and_never_shuffled(payloads, name):
    transform, expected_scans, max_shuffles = PLAN_BUDGETS[name]
    plan = get_executed_plan(transform(payloads))
    assert plan.count("FileScan") == expected_scans
    assert plan.count("Exchange") <= max_shuffles
    assert (
        len([line for line in plan.splitlines() if "from_json" in line])
        == expected_scans
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert not any(
        re.search("Aggregate|Sort|Exchange", line[:80])
        for line in plan.splitlines()
        if "load_json" in line
    )


def test_record_type_filter_is_pushed_down(payloads):
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(record_type,steps\)",
        get_executed_plan(STEPS.stage(payloads)),
    )


def test_fact_staging_prunes_landing_partitions_and_avoids_shuffle(spark, warehouse):
    land_payloads(
        builders.make_source_df(
            spark, PAYLOADS, [builders.make_activity_payload("steps", "03-01", [])]
        ),
        warehouse,
    )
    plan = get_executed_plan(
        STEPS.stage(warehouse.landing.read(), warehouse.landing_rules)
    )
    assert "Exchange" not in plan
    assert re.search(r"PartitionFilters: \[[^]]*= steps", plan)


def test_landing_shuffles_payload_json_once(payloads):
    def get_shuffle_depth(node) -> int:
        child_depths = [
            get_shuffle_depth(node.children().apply(i))
            for i in range(node.children().size())
        ]
        return max(child_depths, default=0) + (node.nodeName() == "Exchange")

    new_payloads_df = Batch.of(payloads).new_payloads(
        payloads, payloads.where("subject_id < 0")
    )
    assert (
        get_shuffle_depth(
            new_payloads_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        == 1
    )


def test_samples_are_sliced_to_each_span_before_explode(payloads):
    generators = re.findall(
        r"Generate (?:pos)?explode\(.*",
        get_executed_plan(nights.heartrate_by_level(payloads)),
    )
    assert "slice(values" in generators[0]
    assert not any("explode(seconds" in generator for generator in generators)


def test_schema_profiling_reduces_json_to_under_one_percent_for_python(payloads):
    valid_df = filter_valid_payloads(payloads)
    skeletons_df = valid_df.select(json_skeleton("load_json").alias("text")).distinct()
    assert (
        skeletons_df.agg(F.sum(F.length("text"))).first()[0]
        < valid_df.agg(F.sum(F.length("load_json"))).first()[0] / 100
    )


def test_weekly_leaders_apply_window_group_limit_before_shuffle(spark, study, payloads):
    plan = get_executed_plan(
        cohorts.rank_weekly_leaders(
            daily.compute_daily_steps(payloads), SUBJECTS.load(spark, study)
        )
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.fixture
def skewed_rows(spark):
    """Yield a DataFrame where one subject has a third of the rows, with skew thresholds scaled down to test size."""
    subject_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    skew_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, skew_conf):
        yield spark.range(300_000, numPartitions=8).select(
            subject_id.alias("subject_id"), F.xxhash64("id").alias("time")
        )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
