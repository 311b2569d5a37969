"""Builders for small test inputs. All data created with these helpers is synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulsehouse.settings import ACTIVITY_RESOURCES, QUESTIONS
from pulsehouse.sources.inputs import InputSource

_SQL_TO_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_QUESTION_IDS = {name: question_id for question_id, name in QUESTIONS.items()}


def parse_day(text: str) -> date:
    """Parse MM-DD as a date in 2023."""
    return date.fromisoformat(f"2023-{text}")


def parse_local_time(text: str) -> datetime:
    """Parse MM-DD HH:MM[:SS] as a naive datetime in 2023."""
    return datetime.fromisoformat(f"2023-{text}")


def instant(text: str) -> datetime:
    """Parse MM-DD HH:MM[:SS] as a UTC datetime in 2023."""
    return parse_local_time(text).replace(tzinfo=UTC)


def make_payload(
    record_type: str,
    day: str,
    body: dict | str | None,
    loaded_at: str,
    subject: int = 1,
) -> tuple:
    return (
        subject,
        record_type,
        parse_day(day),
        instant(loaded_at),
        json.dumps(body) if isinstance(body, dict) else body,
    )


def make_activity_body(
    record_type: str,
    day: str,
    samples: Iterable,
    interval: object = 1,
    total: object = "0",
) -> dict:
    """Build an activity body. Each sample is (HH:MM[:SS], value[, mets]); non-tuples are passed through unchanged."""

    def format_sample(sample: object) -> object:
        if not isinstance(sample, tuple):
            return sample
        time, *values = sample
        return {
            "time": f"{time}:00" if len(time) == 5 else time,
            **dict(zip(("value", "mets"), values)),
        }

    resource_key = f"activities-{ACTIVITY_RESOURCES[record_type]}"
    intraday = {
        "dataset": list(map(format_sample, samples)),
        "datasetInterval": interval,
        "datasetType": "minute",
    }
    return {
        resource_key: [{"dateTime": f"2023-{day}", "value": total}],
        f"{resource_key}-intraday": intraday,
    }


def make_activity_payload(
    record_type: str,
    day: str,
    samples: Iterable,
    loaded_at: str = "",
    subject: int = 1,
    **options,
) -> tuple:
    """Build an activity payload. The load timestamp defaults to the end of `day`."""
    body = make_activity_body(record_type, day, samples, **options)
    return make_payload(record_type, day, body, loaded_at or f"{day} 23:59", subject)


def make_sleep_log(stages: Iterable = (), wakes: Iterable = (), **fields) -> dict:
    """Build a main sleep log. Each span is (MM-DD HH:MM[:SS], level, seconds); non-tuples are passed through."""

    def format_span(span: object) -> object:
        if not isinstance(span, tuple):
            return span
        start, level, seconds = span
        return {
            "dateTime": format_device_time(start),
            "level": level,
            "seconds": seconds,
        }

    levels = {
        "data": list(map(format_span, stages)),
        "shortData": list(map(format_span, wakes)),
    }
    return {
        "logId": 40_000_000_001,
        "isMainSleep": True,
        "levels": levels | fields.pop("levels", {}),
        **fields,
    }


def format_device_time(text: str) -> str:
    return parse_local_time(text).isoformat(timespec="milliseconds")


def make_sleep_payload(
    day: str, logs: Sequence, loaded_at: str = "", subject: int = 1, **summary
) -> tuple:
    """Build a sleep payload. The load timestamp defaults to the end of `day`."""
    return make_payload(
        "sleep",
        day,
        {"sleep": list(logs), "summary": summary},
        loaded_at or f"{day} 23:59",
        subject,
    )


def make_answer(question_id: str | None, *values: object) -> dict:
    return {
        "questionId": question_id,
        "textAnswers": {"answers": [{"value": value} for value in values]},
    }


def make_response(
    submitted_at: str, response_id: str | None = None, **answers: object
) -> dict:
    """Build a response submitted at MM-DD HH:MM[:SS[.fff]] UTC. Pass a list for a multi-valued answer."""
    entries = {
        name: make_answer(
            _QUESTION_IDS[name], *(value if isinstance(value, list) else [value])
        )
        for name, value in answers.items()
    }
    return {
        "responseId": response_id,
        "lastSubmittedTime": f"{parse_local_time(submitted_at).isoformat()}Z",
        "answers": entries,
    }


def make_listing(
    exported_at: str, responses: list | str | None, subject: int = 1
) -> tuple:
    """Build a listing row from a list of responses or from raw body text."""
    text = (
        json.dumps({"responses": responses})
        if isinstance(responses, list)
        else responses
    )
    return subject, instant(exported_at), text


def table(source: InputSource, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (name, _SQL_TO_ARROW_TYPES[dtype])
        for name, dtype in map(str.split, source.schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_source_df(
    spark: SparkSession, source: InputSource, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(table(source, rows))


def write_parquet_file(
    directory: Path, source: InputSource, rows: Iterable[tuple]
) -> None:
    """Write the rows to a new Parquet file in `directory`."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(source, rows), directory / f"{len(list(directory.iterdir()))}.parquet"
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )
