"""Wind regimes: clusters of stations with similar wind direction distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from airledger.functions import compass
from airledger.operators.grouping import STATION_KEYS, aggregate
from airledger.operators.joins import lookup_join
from airledger.session import checkpoint
from airledger.sources.store import save_table

N_REGIMES = 4
_MAX_KMEANS_ATTEMPTS = 20


def direction_profiles(readings: DataFrame) -> DataFrame:
    """Compute each station's ``profile``: the fraction of its ``n`` non-calm readings in each compass sector."""
    non_calm = readings.filter("wind_speed_kmh > 0 AND wind_dir IS NOT NULL")
    shares = ", ".join(
        f"count_if(sector = {sector}) / count(*)" for sector in range(compass.N_SECTORS)
    )
    sectors = non_calm.selectExpr(
        "station_id", f"{compass.sector('wind_dir')} AS sector"
    )
    return aggregate(
        sectors, STATION_KEYS, "count(*) AS n", f"array({shares}) AS profile"
    )


def _cluster_profiles(profiles: DataFrame, n_regimes: int) -> DataFrame:
    """Add a k-means ``cluster`` column, retrying with a new seed and more init steps if any cluster is empty."""
    k = profiles.select("profile").distinct().limit(n_regimes).count()
    if k < 2:
        return profiles.selectExpr("*", "0 AS cluster")
    features = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(predictionCol="cluster", k=k, tol=1e-6, maxIter=1000)
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features)
    raise RuntimeError(
        f"k-means left one of {k} regimes empty in each of {_MAX_KMEANS_ATTEMPTS} starts"
    )


def wind_regimes(
    readings: DataFrame, output_path: str, n_regimes: int = N_REGIMES
) -> DataFrame:
    """Return each station's ``cluster`` and ``distance`` to its centroid, and save the centroids as ``regimes``."""
    clustered = _cluster_profiles(checkpoint(direction_profiles(readings)), n_regimes)
    mean_profile = ", ".join(
        f"avg(profile[{sector}])" for sector in range(compass.N_SECTORS)
    )
    regimes = save_table(
        aggregate(
            clustered,
            ["cluster"],
            "count(*) AS n_stations",
            f"array({mean_profile}) AS mean_profile",
        ),
        f"{output_path}/regimes",
    )
    diff_expr = "zip_with(profile, mean_profile, (own, mean) -> own - mean)"
    return lookup_join(clustered, regimes, ["cluster"]).selectExpr(
        "station_id",
        "n",
        "cluster",
        f"sqrt(aggregate({diff_expr}, 0D, (total, gap) -> total + gap * gap)) AS distance",
    )
