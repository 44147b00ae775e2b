"""Station clustering and similarity search on normalized hourly ridership profiles."""

from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    col,
    expr,
    lit,
    sqrt,
    when,
    zip_with,
)

from faregate.functions.clock import is_weekend
from faregate.functions.numbers import sum_where
from faregate.operators.neighbours import nearest_neighbours
from faregate.operators.records import (
    clean_fare_counts,
    service_month,
    sum_ridership_by,
)
from faregate.schemas import STATION
from faregate.sources.scratch import materialize

_STATIONS_PER_TASK = 100_000


def build_station_profiles(
    records: DataFrame, slot: Column, num_slots: int, min_dates: int = 28
) -> DataFrame:
    """Build a `profile` of ridership shares by `slot` for stations with at least `min_dates` dates.

    Records are pre-aggregated by hour before repartitioning, so the date range bounds the rows per
    station. For each station-month, a task keeps one sum per slot and a bitmask of dates.
    Collecting dates into sets instead would make Spark buffer and sort every row in the partition.
    """
    hourly_totals = sum_ridership_by(
        records, STATION, "hour_start", slot.alias("slot")
    ).repartition(STATION)
    slot_conditions = {
        f"riders_{index}": col("slot") == index for index in range(num_slots)
    }
    per_month = hourly_totals.groupBy(STATION, service_month()).agg(
        bit_or(expr("shiftleft(1L, day(hour_start))")).alias("date_bits"),
        F.sum("total_ridership").alias("total"),
        *(
            sum_where(condition, "total_ridership").alias(name)
            for name, condition in slot_conditions.items()
        ),
    )
    per_station = per_month.groupBy(STATION).agg(
        F.sum(bit_count("date_bits")).alias("dates"),
        array(*(F.sum(name) / F.sum("total") for name in slot_conditions)).alias(
            "profile"
        ),
    )
    return per_station.filter(col("dates") >= min_dates).select(STATION, "profile")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 6
) -> DataFrame:
    """Return each station's k-means `cluster_id` and `distance` from the cluster centroid.

    A single run often converges to a poor local optimum, so several run in parallel and the
    lowest-cost model is used. Random initialization depends on row layout, so rows are partitioned
    and sorted by station id for reproducibility.
    """
    profiles = materialize(profiles)
    count = profiles.count()
    if count == 0:
        return profiles.select(
            STATION, lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    features_df = (
        profiles.repartition(ceil(count / _STATIONS_PER_TASK), STATION)
        .sortWithinPartitions(STATION)
        .withColumn("features", array_to_vector("profile"))
    )

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        options = {
            "initSteps": 3,
            "maxIter": 300,
            "tol": 1e-9,
            "predictionCol": "cluster_id",
        }
        return KMeans(k=num_clusters, seed=seed, **options).fit(features_df)

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(
            pool.map(fit, range(num_runs)), key=lambda model: model.summary.trainingCost
        )
    centroid = lit([centre.tolist() for centre in best_model.clusterCenters()])[
        col("cluster_id")
    ]
    diffs = zip_with(
        "profile", centroid, lambda share, centroid_share: share - centroid_share
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    return best_model.transform(features_df).select(
        STATION, "cluster_id", distance.alias("distance")
    )


def similar_stations(
    spark: SparkSession, data_dir: str, num_neighbours: int = 5
) -> DataFrame:
    """Find each station's nearest neighbours by weekday and weekend hourly ridership profile."""
    hour = col("hour_start")
    slot = F.hour(hour) + when(is_weekend(hour), 24).otherwise(0)
    profiles = build_station_profiles(clean_fare_counts(spark, data_dir), slot, 48)
    neighbours = nearest_neighbours(profiles.toDF("id", "vector"), num_neighbours)
    return neighbours.toDF(STATION, "match_rank", "similar_station_id", "distance")


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by hourly ridership profile into four types, e.g. residential or office."""
    records = clean_fare_counts(spark, data_dir)
    return cluster_profiles(build_station_profiles(records, F.hour("hour_start"), 24))
