"""Segment users by clustering their view, like and message activity."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, get, lit, log1p

from pulsemart.functions.measures import sum_columns
from pulsemart.operators.audience import user_days
from pulsemart.session import materialize
from pulsemart.sources.logs import Logs

FEATURE_COLUMNS = ("views", "likes", "messages", "active_days")


def activity_clusters(logs: Logs, n_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's lifetime counts and ``cluster``, numbered from least to most active.

    K-means runs on log-transformed counts so that outlier accounts don't each get their own
    cluster. Users with identical counts are aggregated into one weighted training point.
    """
    users_df = materialize(
        user_days(logs)
        .groupBy("user_id")
        .agg(
            *sum_columns("views", "likes", "messages"),
            count("*").cast("int").alias("active_days")
        )
    )
    features = array_to_vector(array(*[log1p(name) for name in FEATURE_COLUMNS]))
    # Range partitioning fixes the row order, which makes results reproducible for a given seed.
    train_df = materialize(
        users_df.groupBy(*FEATURE_COLUMNS).count().orderBy(*FEATURE_COLUMNS)
    )
    if len(train_df.take(2)) < 2:
        return users_df.withColumn("cluster", lit(0))

    model = KMeans(
        k=n_clusters, seed=seed, weightCol="count", maxIter=50, tol=1e-3
    ).fit(train_df.withColumn("features", features))
    activity_ranks = np.argsort(
        np.argsort([centroid.sum() for centroid in model.clusterCenters()])
    )
    cluster = get(lit(activity_ranks.tolist()), col("prediction"))
    return model.transform(users_df.withColumn("features", features)).select(
        *users_df.columns, cluster.alias("cluster")
    )
