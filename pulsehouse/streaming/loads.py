"""Streaming versions of the two daily loads. Each micro-batch runs the batch job, and replays are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulsehouse.plans.questionnaire import load_listings
from pulsehouse.plans.warehouse import Warehouse
from pulsehouse.plans.wearable import load_payloads
from pulsehouse.staging.questionnaire import DEFAULT_FORM_RULES, FormRules
from pulsehouse.streaming.sinks import start_stream


def stream_wearable(
    payloads: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally load the landing layer and the seven fact tables from a stream of payloads."""
    return start_stream(
        payloads,
        checkpoint_dir,
        lambda batch_df: load_payloads(batch_df, warehouse),
        interval,
    )


def stream_questionnaire(
    listings: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str,
    interval: str | None = None,
    rules: FormRules = DEFAULT_FORM_RULES,
) -> StreamingQuery:
    """Append new responses to the questionnaire table from a stream of listings."""
    return start_stream(
        listings,
        checkpoint_dir,
        lambda batch_df: load_listings(batch_df, warehouse, rules, skip_loaded=True),
        interval,
    )
