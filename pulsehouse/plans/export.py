"""Export hourly activity as CSV files for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from pulsehouse.staging.activity import MEASURES, current_hours

EXPORT_NAME = "hourly_activity"

_SCHEMA = (
    "subject_id bigint, recorded_time timestamp_ntz, record_date date, "
    + ", ".join(f"{name} {measure.sql_type}" for name, measure in MEASURES.items())
)
_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def export_hourly_activity(payloads: DataFrame, output_dir: str) -> None:
    """Write all measures from the current payloads to `<output_dir>/hourly_activity`, overwriting the previous export.

    The sort is range-partitioned, so rows are ordered by subject and hour within each file and across files by name.
    """
    hourly_df = current_hours(payloads).orderBy("subject_id", "recorded_time")
    # Cast to string, since the CSV writer would render a zero with scale 18 as 0E-18.
    formatted_df = hourly_df.withColumns(
        {name: hourly_df[name].cast("string") for name in MEASURES}
    )
    formatted_df.write.options(**_CSV_OPTIONS).csv(
        f"{output_dir}/{EXPORT_NAME}", mode="overwrite"
    )


def read_hourly_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest export with its original column types."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        f"{output_dir}/{EXPORT_NAME}", schema=_SCHEMA, mode="FAILFAST"
    )
