"""Compare companies by balance sheet structure, regardless of size or industry."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, least, lit

from yieldmill.functions.numbers import ratio
from yieldmill.operators.merge import newest
from yieldmill.operators.neighbours import nearest_neighbours
from yieldmill.schemas import CLUSTER_CENTRES, PERIOD
from yieldmill.session import checkpoint
from yieldmill.warehouse import Warehouse

# Maps each profile feature to the column that is divided by total assets to compute it.
PROFILE = {
    "debt_share": "total_liabilities",
    "liquid_share": "current_assets",
    "short_debt_share": "current_liabilities",
}


def build_company_profiles(balance: DataFrame) -> DataFrame:
    """Compute the `PROFILE` ratios, capped at 1, from each company's latest balance sheet with all inputs positive."""
    valid_df = balance.where(
        " AND ".join(
            f"{amount_col} > 0" for amount_col in ("total_assets", *PROFILE.values())
        )
    )
    ratio_exprs = (
        least(ratio(col(amount_col), col("total_assets")), lit(1.0)).alias(name)
        for name, amount_col in PROFILE.items()
    )
    return newest(valid_df, ["stock_code"], PERIOD).select("stock_code", *ratio_exprs)


def similar_companies(balance: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each company's exact nearest neighbours by Euclidean distance between profiles."""
    peers = nearest_neighbours(
        checkpoint(build_company_profiles(balance)),
        "stock_code",
        list(PROFILE),
        n_peers,
    )
    return peers.withColumnRenamed("peer", "peer_code")


def cluster_companies(
    warehouse: Warehouse, balance: DataFrame, n_clusters: int = 5
) -> DataFrame:
    """Assign each company profile a k-means `cluster_id` and write the centroids to `cluster_centres`."""
    profiles = checkpoint(build_company_profiles(balance)).withColumn(
        "features", array_to_vector(array(*PROFILE))
    )
    if profiles.isEmpty():
        clustered_df = profiles.withColumn("cluster_id", lit(0))
    else:
        k_means = KMeans(
            k=n_clusters, predictionCol="cluster_id", maxIter=100, tol=1e-3, seed=1
        )
        clustered_df = k_means.fit(profiles).transform(profiles)
    mean_exprs = (avg(name).alias(name) for name in PROFILE)
    warehouse[CLUSTER_CENTRES].reload(
        clustered_df.groupBy("cluster_id").agg(
            count("*").alias("n_companies"), *mean_exprs
        )
    )
    return clustered_df.drop("features")
