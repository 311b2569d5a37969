"""Test that each plan parses a payload's samples only once, since parsing dominates query cost."""

from pulsehouse.analytics import daily
from pulsehouse.sources.inputs import PAYLOADS
from pulsehouse.staging.activity import intraday_samples
from tests.builders import make_activity_payload, make_source_df

STEPS_PAYLOADS = [make_activity_payload("steps", "03-01", [("10:00", 5)])]


def count_dataset_parses(df) -> int:
    """Count dataset parses in the optimized plan. Each parse validates its sample times with one `array_join`."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("array_join(")


def test_intraday_samples_parses_dataset_once(spark):
    assert (
        count_dataset_parses(
            intraday_samples(make_source_df(spark, PAYLOADS, STEPS_PAYLOADS))
        )
        == 1
    )


def test_reconcile_day_totals_parses_dataset_once(spark):
    assert (
        count_dataset_parses(
            daily.reconcile_day_totals(make_source_df(spark, PAYLOADS, STEPS_PAYLOADS))
        )
        == 1
    )
