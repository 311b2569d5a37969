"""Test that per-hour and per-sample parsing of a dataset return the same rows. The malformed bodies are synthetic."""

import json
import random
from collections import Counter

import pytest

from pulsehouse.settings import ACTIVITY_RESOURCES
from pulsehouse.sources.inputs import PAYLOADS
from pulsehouse.sources.payloads import Loads
from pulsehouse.staging.activity import bucketed_measures, parse_samples
from pulsehouse.staging.facts import ACTIVITY_FACTS, FactRules
from tests.builders import make_activity_body, make_source_df, make_payload

CANONICAL_VALUES = [
    "0",
    "0",
    "0",
    "1",
    "61",
    "9999999",
    "3.0",
    "0.00005",
    "1.0005",
    "9999999.9995",
    "0.1234567890123456785",
]
NON_CANONICAL_VALUES = [
    "-1",
    "01",
    "1.",
    "1e2",
    "10000000",
    "99999999999",
    '"7"',
    "null",
    "[1]",
    '1,"value":2',
]


def make_sample_json(time: str, value: str = "1", mets: str | None = "10") -> str:
    leading_fields = "" if mets is None else f'"level":0,"mets":{mets},'
    return f'{{{leading_fields}"time":"{time}","value":{value}}}'


def make_body_json(record_type: str, *elements: str) -> str:
    empty_body = json.dumps(
        make_activity_body(record_type, "03-01", []), separators=(",", ":")
    )
    return empty_body.replace('"dataset":[]', f'"dataset":[{",".join(elements)}]')


def make_canonical_bodies(record_type: str) -> list[str]:
    rng = random.Random(0)

    def make_random_samples(values: list[str]) -> list[str]:
        times = [
            f"{hour:02}:{rng.randrange(60):02}:59"
            for hour in sorted(rng.choices([0, 9, 10, 23], k=9))
        ]
        return [
            make_sample_json(
                time, rng.choice(values), rng.choice(["10", "13", "1.5", "40000", None])
            )
            for time in times
        ]

    bodies = [
        make_body_json(record_type, *make_random_samples(values))
        for values in (CANONICAL_VALUES[:1], CANONICAL_VALUES[:6], CANONICAL_VALUES)
        for _ in range(15)
    ]
    return [
        *bodies,
        *(body.replace('":', '": ').replace(",", ", ") for body in bodies[::5]),
    ]


def make_non_canonical_bodies(record_type: str) -> list[str | None]:
    first_sample = make_sample_json("09:00:00")
    second_sample = make_sample_json("10:00:00", "2")
    valid_body = make_body_json(record_type, first_sample, second_sample)
    intraday_key = f'"activities-{ACTIVITY_RESOURCES[record_type]}-intraday"'
    return [
        *(
            make_body_json(
                record_type, first_sample, make_sample_json("09:30:00", value)
            )
            for value in NON_CANONICAL_VALUES
        ),
        *(
            make_body_json(record_type, first_sample, invalid_element, second_sample)
            for invalid_element in ("5", "null", "{}", "", make_sample_json("24:00:00"))
        ),
        make_body_json(record_type, first_sample, second_sample, first_sample),
        make_body_json(record_type, first_sample, ""),
        make_body_json(record_type, first_sample + second_sample),
        make_body_json(record_type),
        f'{{"é":{{"dataset":[{make_sample_json("05:00:00")}]}},{valid_body[1:]}',
        f'{valid_body[:-1]},{intraday_key}:{{"dataset":[{make_sample_json("06:00:00")}]}}}}',
        valid_body.replace(intraday_key, '"other"'),
        valid_body.replace('"dataset":[', '"dataset":,'),
        *(
            valid_body[:-1],
            valid_body + "x",
            valid_body[: valid_body.rindex("]")],
            "{}",
            "",
            None,
        ),
    ]


def payloads(spark, record_type: str, bodies: list[str | None]):
    rows = [
        make_payload(record_type, "03-01", body, "03-02 20:30", subject_id)
        for subject_id, body in enumerate(bodies)
    ]
    return make_source_df(spark, PAYLOADS, rows)


def test_canonical_dataset_samples_bypass_json_parser(spark):
    canonical_bodies = make_canonical_bodies("steps")
    parsed_df = parse_samples(
        payloads(spark, "steps", canonical_bodies + make_non_canonical_bodies("steps")),
        ["steps"],
        by_hour=True,
    ).rows
    fast_path_df = parsed_df.where("hour_texts IS NOT NULL").selectExpr(
        "subject_id", "size(intraday.dataset)"
    )
    assert dict(fast_path_df.collect()) == dict.fromkeys(
        range(len(canonical_bodies)), 1
    )


@pytest.mark.parametrize("fact", ACTIVITY_FACTS, ids=lambda fact: fact.name)
def test_per_hour_parsing_matches_per_sample_parsing(spark, fact):
    canonical_bodies = make_canonical_bodies(fact.record_type)
    header_variants = [
        canonical_bodies[-1].replace("2023-03-01", day)
        for day in ("2023-02-30", "2023-03-12", '2023-03-01", "é😀": "')
    ]
    payloads_df = payloads(
        spark,
        fact.record_type,
        canonical_bodies
        + header_variants
        + make_non_canonical_bodies(fact.record_type),
    )
    by_hour_df = fact.stage(payloads_df, FactRules(loads=Loads.AS_GIVEN))
    by_sample_df = parse_samples(payloads_df, [fact.record_type]).unnest(
        bucketed_measures(fact.columns[2:]), Loads.AS_GIVEN
    )
    assert "hour_texts" in by_hour_df._jdf.queryExecution().analyzed().toString()
    assert Counter(by_hour_df.collect()) == Counter(by_sample_df.collect()) != Counter()
