"""Cluster stations by relative price level and repricing frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    median,
    stddev_pop,
)

from pricelake.analytics.histories import with_previous_visit
from pricelake.marts.summary import with_relative_price
from pricelake.models.linear import feature_vector
from pricelake.storage.scratch import keep

FEATURES = ("price_level", "change_rate")


def pricing_behaviour(observations: DataFrame, min_steps: int = 10) -> DataFrame:
    """Compute each station's median market-relative price and the fraction of repeat visits with a price change."""
    # Repartition by station once so the per-product window and per-station aggregation share a single shuffle.
    visits = with_previous_visit(
        with_relative_price(observations).repartition("tax_id")
    )
    price_changed = col("sale_price") != col("previous_price")
    station_features = visits.groupBy("tax_id").agg(
        median("relative_price").alias("price_level"),
        avg(price_changed.cast("double")).alias("change_rate"),
        count(price_changed).alias("n_steps"),
    )
    return station_features.filter(col("n_steps") >= min_steps).drop("n_steps")


def cluster_stations(
    observations: DataFrame, n_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster stations with k-means on standardised pricing features. Segments are numbered by ascending price level."""
    station_features = keep(pricing_behaviour(observations))
    stddevs = station_features.agg(*map(stddev_pop, FEATURES)).first()
    if not any(stddevs):
        return station_features.withColumn("segment", lit(0))
    scaled = [col(name) / (stddev or 1.0) for name, stddev in zip(FEATURES, stddevs)]
    model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=0.005).fit(
        station_features.select(feature_vector(scaled))
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(scaled, centroid))
            for centroid in centroids
        )
    )
    return station_features.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
