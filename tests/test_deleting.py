"""Test that deleting rows reads and rewrites only the partitions it needs to."""

from pyspark.sql import functions as F

from pulsehouse.sources.tables import Table


def test_delete_rescans_only_partially_deleted_partitions(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), "numbers", "subject_id bigint, n int, part int", ("part",)
    )
    rows = [
        (1, -1, 0),
        (1, -1, 1),
        (2, 1, 1),
        (2, 1, 1),
        (3, 2, 2),
        (None, -1, None),
        (3, 3, None),
    ]
    table.append(spark.createDataFrame(rows, table.ddl))
    scanned_partitions = []

    def record_scanned_partitions(df):
        scanned_partitions.append({file.split("/")[-2] for file in df.inputFiles()})
        return df

    assert dict(
        table.delete(
            record_scanned_partitions, F.col("n") < 0, by="subject_id"
        ).collect()
    ) == {1: 2, 2: 0, 3: 0, None: 1}
    assert scanned_partitions[1:] == [{"part=1", "part=__HIVE_DEFAULT_PARTITION__"}]
    assert sorted(table.read().collect()) == [row for row in rows if row[1] > 0]
