"""Test that parsed payloads can be reused for every load selection. The malformed payloads are synthetic."""

from collections import Counter

import pytest

from pulsehouse.sources.inputs import PAYLOADS
from pulsehouse.sources.payloads import Loads
from pulsehouse.staging.facts import STEPS, FactRules, precompute_fact_rows, stage_facts
from tests.builders import make_activity_payload, make_source_df, make_payload


@pytest.mark.parametrize("loads", [Loads.EVERY, Loads.CURRENT])
def test_precomputed_rows_match_direct_staging_without_reparsing(spark, loads):
    reloads = [
        make_activity_payload("steps", "03-01", [("10:00", n)], f"03-0{n} 20:30")
        for n in (2, 2, 3)
    ]
    malformed = [
        make_payload("steps", "03-01", body, f"03-0{n} 20:30")
        for n, body in enumerate(("{", "{}", None), 4)
    ]
    payloads_df = make_source_df(spark, PAYLOADS, reloads + malformed)
    rules = FactRules(loads=loads)
    precomputed = precompute_fact_rows(payloads_df, [STEPS], rules)
    assert (
        "from_json" not in precomputed.rows._jdf.queryExecution().analyzed().toString()
    )
    actual, expected = (
        Counter(stage_facts(source, [STEPS], rules)[STEPS].collect())
        for source in (precomputed, payloads_df)
    )
    assert actual == expected != Counter()
