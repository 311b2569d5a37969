"""SQL definitions of the eight staging views, since a catalog can only persist a view as SQL text.

They have the same columns as the temporary views in `views` under the default rules, and share their JSON parsing
and leaf value formats. `landing` is a relation of deduplicated payloads.
"""

from pulsehouse.functions.leaves import parse_leaf_sql
from pulsehouse.settings import ACTIVITY_RESOURCES, SLEEP, STAGE_LEVELS
from pulsehouse.sources.payloads import LOG_LEAF_FIELDS, parse_body_sql
from pulsehouse.staging.activity import EXACT, ROUNDED_TYPE, VALUE_TYPES


def _rounded_mean_sql(column: str) -> str:
    """Return SQL for a mean rounded to two decimal places, using integer division to avoid double rounding."""
    scaled_sum = f"CAST(floor(abs(sum({column})), 3) AS decimal(24,3)) * 200"
    return f"CAST(signum(sum({column})) AS int) * (({scaled_sum} + count({column})) div (2 * count({column}))) * 0.01"


_MEASURES = {
    "steps": {"num_steps": ("sum(value)", "bigint")},
    "calories": {
        "avg_mets": (_rounded_mean_sql("mets"), ROUNDED_TYPE),
        "sum_calories": ("round(sum(value), 2)", ROUNDED_TYPE),
    },
    "distance": {"distance_meters": ("round(sum(value), 5) * 1000", ROUNDED_TYPE)},
    "sedentary": {"sedentary": ("sum(value)", EXACT)},
    "heartrate": {
        "avg_heartrate": (_rounded_mean_sql("value"), ROUNDED_TYPE),
        "max_heartrate": ("max(value)", EXACT),
        "min_heartrate": ("min(value)", EXACT),
    },
}


def build_view_statements(landing: str) -> dict[str, str]:
    """Return each view's SQL query, keyed by view name."""
    return {
        **{
            f"stg_{record_type}": _activity_hours_sql(landing, record_type)
            for record_type in _MEASURES
        },
        "stg_sleep": _sleep_timeline_sql(landing),
        "int_sleep": _sleep_hours_sql(landing),
        "stg_sleep_daily_summary": _sleep_summaries_sql(landing),
    }


def _parsed_bodies_sql(landing: str, record_type: str, in_depth: bool = True) -> str:
    body = parse_body_sql([record_type], [record_type] if in_depth else [])
    return f"""(
        SELECT subject_id, load_timestamp, explode(array({body})) AS body
        FROM {landing} WHERE record_type = '{record_type}'
    )"""


def _hour_end_sql(timestamp_expr: str) -> str:
    return f"timestampadd(HOUR, hour({timestamp_expr}) + 1, CAST(date({timestamp_expr}) AS timestamp_ntz))"


def _activity_hours_sql(landing: str, record_type: str) -> str:
    header = f"activities-{ACTIVITY_RESOURCES[record_type]}"
    measures = ", ".join(
        f"try_cast({sql} AS {sql_type}) AS {name}"
        for name, (sql, sql_type) in _MEASURES[record_type].items()
    )
    hour = f"int(left({parse_leaf_sql('element.time', 'time')}, 2))"
    mets = (
        parse_leaf_sql("element.mets", "smallint")
        if record_type == "calories"
        else "NULL"
    )
    return f"""
        WITH days AS (
            SELECT subject_id, load_timestamp, body.`{header}-intraday`.dataset,
                CAST({parse_leaf_sql(f"get(body.`{header}`, 0).dateTime", "date")} AS timestamp_ntz) AS midnight
            FROM {_parsed_bodies_sql(landing, record_type)}
        ), samples AS (
            SELECT subject_id, load_timestamp,
                timestampadd(HOUR, {hour} + 1, midnight) AS recorded_time,
                {parse_leaf_sql("element.value", VALUE_TYPES[record_type])} AS value, {mets} AS mets
            FROM days LATERAL VIEW explode(dataset) AS element
        )
        SELECT subject_id, recorded_time, {measures}, load_timestamp
        FROM samples WHERE recorded_time IS NOT NULL
        GROUP BY subject_id, load_timestamp, recorded_time
    """


def _intervals_sql(elements: str) -> str:
    start = parse_leaf_sql("span.dateTime", "timestamp_ntz")
    end = f"timestampadd(SECOND, {parse_leaf_sql('span.seconds', 'int')}, {start})"
    interval = f"({start} AS start_time, {end} AS end_time, span.level AS level)"
    spans = f"transform(ifnull({elements}, array()), span -> {interval})"
    return f"filter({spans}, span -> span.level IS NOT NULL AND span.start_time <= span.end_time)"


def _sleep_timeline_sql(landing: str) -> str:
    return f"""
        WITH logs AS (
            SELECT subject_id, load_timestamp, log.logId AS log_id, {_intervals_sql("log.levels.data")} AS stages,
                sort_array({_intervals_sql("log.levels.shortData")}) AS wakes
            FROM {_parsed_bodies_sql(landing, SLEEP)} LATERAL VIEW explode(slice(body.sleep, 1, 1)) AS log
        ), stages AS (
            SELECT *, filter(wakes, w -> w.start_time >= stage.start_time AND w.end_time <= stage.end_time) AS inside
            FROM logs LATERAL VIEW explode(stages) AS stage
        ), cut AS (
            SELECT *, zip_with(array(stage.start_time) || inside.end_time, inside.start_time || array(stage.end_time),
                (opens, closes) -> (opens AS start_time, closes AS end_time, stage.level AS level)) AS remains
            FROM stages
        )
        SELECT subject_id, log_id, piece.level, piece.start_time, piece.end_time, load_timestamp
        FROM cut
        LATERAL VIEW explode(filter(remains, r -> size(inside) = 0 OR r.start_time != r.end_time) || inside) AS piece
    """


def _sleep_hours_sql(landing: str) -> str:
    level_sums = ", ".join(
        f"sum(if(level = '{level}', bigint(length), 0)) AS level_{level}"
        for level in STAGE_LEVELS
    )
    return f"""
        WITH pieces AS (
            SELECT *, {_hour_end_sql("start_time")} AS first_hour, {_hour_end_sql("end_time")} AS last_hour
            FROM ({_sleep_timeline_sql(landing)})
        )
        SELECT subject_id, recorded_time, {level_sums}, log_id, load_timestamp
        FROM pieces LATERAL VIEW inline(if(first_hour = last_hour,
            array((first_hour AS hour, end_time - start_time AS length)),
            array((first_hour AS hour, first_hour - start_time AS length),
                (last_hour AS hour, end_time - first_hour AS length))
        )) AS recorded_time, length
        GROUP BY subject_id, load_timestamp, log_id, recorded_time
    """


def _sleep_summaries_sql(landing: str) -> str:
    field_exprs = {name: f"get(body.sleep, 0).{name}" for name in LOG_LEAF_FIELDS}
    field_exprs["dateOfSleep"] = parse_leaf_sql(field_exprs["dateOfSleep"], "date")
    fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    return f"SELECT subject_id, {fields}, body.summary.*, load_timestamp FROM {_parsed_bodies_sql(landing, SLEEP, in_depth=False)}"
