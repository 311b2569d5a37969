"""Input source definitions with batch and streaming file readers. Schemas are explicit, never inferred."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# File format with one unmodified API response per file. File names start with the UTC fetch time, for example
# `subject_id=7/record_type=steps/record_date=2023-03-01/20230302T203000Z.json`. Fractional seconds are allowed.
RAW_DOCUMENTS_FORMAT = "documents"

_FETCH_TIME_PATTERN = r"\A.*/([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2}(?:\.[0-9]{1,6})?)Z[^/]*\z"


@dataclass(frozen=True)
class InputSource:
    """A named input and its schema. It can be stored in any Spark file format that preserves strings exactly."""

    name: str
    schema: str
    holds_documents: bool = False
    """Whether the last two columns are a fetch time and a JSON string, as `RAW_DOCUMENTS_FORMAT` requires."""

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read all rows under `path` as a batch."""
        df = self._open(spark.read, path, file_format)
        return (
            df.union(self._empty_documents(spark, path))
            if file_format == RAW_DOCUMENTS_FORMAT
            else df
        )

    def stream(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Stream rows from files as they arrive under `path`.

        Each micro-batch processes all pending files. Splitting a backlog could let a later day advance a
        high-water mark and cause an earlier day to be skipped. Spark's streaming source ignores empty raw
        documents, which have no data to load; a batch job over the same directory quarantines them.
        """
        return self._open(spark.readStream, path, file_format)

    def path_in(self, data_dir: str) -> str:
        """Return the path of this input in a study's data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this input from a study's data directory."""
        return self.read(spark, self.path_in(data_dir))

    def _open(
        self, reader: DataFrameReader | DataStreamReader, path: str, file_format: str
    ) -> DataFrame:
        if file_format != RAW_DOCUMENTS_FORMAT:
            return reader.load(
                path, format=file_format, schema=self.schema, mode="FAILFAST"
            )
        if not self.holds_documents:
            raise ValueError(f"{self.name} cannot be read from raw documents")
        schema = StructType.fromDDL(self.schema)
        files_df = reader.schema(schema[:-2].add("value", "string")).text(
            path, wholetext=True
        )
        return files_df.select(
            *schema.names[:-2], _parse_fetch_time(F.col("_metadata.file_path")), "value"
        ).toDF(*schema.names)

    def _empty_documents(self, spark: SparkSession, path: str) -> DataFrame:
        """Return one row per zero-byte file, since Spark lists these files but does not scan them."""

        def strip_scheme(uri_col: str) -> Column:
            return F.regexp_replace(uri_col, r"\A[^/]*/+", "/").alias("address")

        def extract_partition_value(name: str) -> Column:
            escaped = F.regexp_extract(
                F.url_decode(F.regexp_replace("address", r"\+", "%252B")),
                f".*/{name}=([^/]*)/",
                1,
            )
            return F.url_decode(escaped)

        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        listed_df = spark.createDataFrame(
            pa.table({"listed": pa.array(files_df.inputFiles(), pa.string())})
        )
        scanned_df = files_df.select(strip_scheme("_metadata.file_path"))
        empty_files_df = listed_df.select(strip_scheme("listed")).join(
            scanned_df, "address", "left_anti"
        )
        partition_cols = [
            extract_partition_value(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)[:-2]
        ]
        return empty_files_df.select(
            *partition_cols, _parse_fetch_time(F.col("address")), F.lit("")
        )


def _parse_fetch_time(file_path: Column) -> Column:
    fetch_time = F.regexp_replace(
        file_path, _FETCH_TIME_PATTERN, "$1-$2-$3T$4:$5:$6Z"
    ).try_cast("timestamp")
    return F.coalesce(
        fetch_time,
        F.raise_error(
            F.concat(
                F.lit("No fetch time like 20230302T203000Z in the name of "), file_path
            )
        ),
    )


PAYLOADS = InputSource(
    "wearable_payloads",
    "subject_id bigint, record_type string, record_date date, load_timestamp timestamp, load_json string",
    holds_documents=True,
)
LISTINGS = InputSource(
    "form_listings",
    "subject_id bigint, exported_at timestamp, listing_json string",
    holds_documents=True,
)
LOAD_RUNS = InputSource(
    "load_runs",
    "run_id bigint, subject_id bigint, started_at timestamp, manual_date_to_load string",
)
SUBJECTS = InputSource(
    "subjects",
    "subject_id bigint, cohort string, time_zone string, enrolled_on date, token_expires_on date",
)
FORM_QUESTIONS = InputSource(
    "form_questions",
    "question_id string, question_name string, kind string, min_value int, max_value int",
)
WEATHER = InputSource(
    "weather_observations",
    "station_id bigint, time_zone string, observed_at timestamp, load_timestamp timestamp, "
    "temperature_c double, rain_mm double, cloud_share double",
)
APP_SESSIONS = InputSource(
    "app_sessions",
    "session_id bigint, subject_id bigint, app string, start_time timestamp, end_time timestamp",
)
INPUTS = (
    PAYLOADS,
    LISTINGS,
    LOAD_RUNS,
    SUBJECTS,
    FORM_QUESTIONS,
    WEATHER,
    APP_SESSIONS,
)
