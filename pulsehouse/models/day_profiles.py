"""Similarity search and clustering on day profiles: the fraction of a day's steps taken in each hour."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsehouse.functions.arrays import bind_once, struct_of, aggregate_by_key, total
from pulsehouse.functions.clock import DAY, HOUR
from pulsehouse.functions.numeric import euclidean_distance
from pulsehouse.operators.neighbours import find_nearest_neighbours
from pulsehouse.session import materialize, run_concurrently
from pulsehouse.sources.tables import Table
from pulsehouse.staging.activity import parse_samples, non_null_samples

HOURS_PER_DAY = DAY // HOUR

_DAY_KEY = ("subject_id", "record_date")
_DAYS_PER_TASK = 50_000


def day_profiles(payloads: DataFrame) -> DataFrame:
    """Build the hourly `profile` of each current steps payload with a positive total."""

    def normalise_steps(steps: Column) -> Column:
        by_hour = F.transform(
            F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
            lambda hour: F.coalesce(steps[hour], F.lit(0)),
        )
        day_total = total(F.map_values(steps), "bigint")
        return bind_once(
            day_total,
            lambda total_steps: F.when(
                total_steps > 0, F.transform(by_hour, lambda x: x / total_steps)
            ),
        )

    hourly_steps = F.map_from_entries(
        aggregate_by_key(
            non_null_samples(["steps"]),
            lambda sample: F.floor(sample.second / HOUR),
            lambda hour, samples: struct_of(
                hour=hour, steps=total(samples.value, "bigint")
            ),
        )
    )
    days = parse_samples(payloads, ["steps"]).digest(
        struct_of(profile=bind_once(hourly_steps, normalise_steps))
    )
    return days.dropna(subset="profile").select(*_DAY_KEY, "profile")


def similar_days(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each day's `k` approximate nearest neighbours by profile among other subjects' days."""
    points = profiles.select(
        F.col("subject_id").alias("owner"),
        F.unix_date("record_date").cast("bigint").alias("item"),
        F.col("profile").alias("vector"),
    )
    return find_nearest_neighbours(points, k).select(
        F.col("owner").alias("subject_id"),
        F.date_from_unix_date(F.col("item").cast("int")).alias("record_date"),
        "place",
        F.col("neighbour_owner").alias("neighbour_subject_id"),
        F.date_from_unix_date(F.col("neighbour_item").cast("int")).alias(
            "neighbour_date"
        ),
        "distance",
    )


def get_centroid_table(spark: SparkSession, directory: str) -> Table:
    """Return the table of cluster centroids in `directory`."""
    ddl = "cluster_id int, days bigint, centre array<double>"
    return Table(spark, directory, "day_profile_centres", ddl, sort_by=("cluster_id",))


def cluster_days(
    profiles: DataFrame, centroid_table: Table, k: int = 4, restarts: int = 4
) -> DataFrame:
    """Cluster days with k-means, overwrite `centroid_table`, and return each day's cluster and distance to its centroid.

    Cluster IDs are assigned in ascending order of the centroid's step-weighted mean hour.
    """
    assigned = _assign_clusters(materialize(profiles), k, restarts)
    mean_profile = F.array(
        *[F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY)]
    )
    clusters = (
        assigned.groupBy("prediction")
        .agg(F.count("*").alias("days"), mean_profile.alias("centre"))
        .collect()
    )
    clusters.sort(
        key=lambda cluster: sum(
            hour * share for hour, share in enumerate(cluster.centre)
        )
    )
    centroids = profiles.sparkSession.createDataFrame(
        [
            (cluster_id, cluster.days, cluster.centre, cluster.prediction)
            for cluster_id, cluster in enumerate(clusters)
        ],
        f"{centroid_table.ddl}, prediction int",
    )
    centroid_table.overwrite(centroids)
    distance = euclidean_distance(F.col("profile"), F.col("centre")).alias("distance")
    return assigned.join(F.broadcast(centroids), "prediction").select(
        *_DAY_KEY, "cluster_id", distance
    )


def _assign_clusters(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add `prediction` from the best k-means run, ranked by fewest empty clusters and then lowest training cost."""
    num_days = profiles.count()
    if num_days == 0:
        return profiles.withColumn("prediction", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # Initial centroids are sampled per partition, so partitioning and row order must be deterministic.
    num_partitions = math.ceil(num_days / _DAYS_PER_TASK)
    training_df = materialize(
        vectors.repartition(num_partitions, *_DAY_KEY)
        .sortWithinPartitions(*_DAY_KEY)
        .select("features")
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer than k distinct points.
        return KMeans(
            k=k, solver="row", initSteps=4, maxIter=200, tol=1e-5, seed=seed
        ).fit(training_df)

    models = run_concurrently(profiles.sparkSession, fit, range(restarts))
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            round(model.summary.trainingCost, 6),
        ),
    )
    return best_model.transform(vectors).drop("features")
