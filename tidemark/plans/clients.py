"""Behaviour clusters of client addresses (scanners, crawlers, browsers).

Per-client request features are computed with one grouped aggregation, then
k-means (Spark ML, distributed and iterative) groups them.  Clusters are
named from their centres: the one with the highest 4xx share is 'scanner',
named from their centres (see ``cluster_clients``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.metrics import starts_with
from tidemark.plans.accesslogs import parsed
from tidemark.session import materialize

# Agent text that marks automated clients.
ROBOT_AGENT_PATTERN = r"(?i)bot|crawl|spider|slurp|curl|wget|python-requests|scan"

# Behaviour features used for clustering: shares of a client's requests, so
# that request volume does not decide the cluster.
FEATURES = ["client_error_share", "server_error_share", "distinct_path_share",
            "robot_agent_share", "robots_txt_share", "head_share"]


def client_features(rows: DataFrame) -> DataFrame:
    """One row per client address with request-mix features (all shares in [0, 1])."""
    n = F.count(F.lit(1))
    path = F.substring_index(F.col("request"), "?", 1)
    agg = rows.groupBy("clientip").agg(
        n.alias("requests"),
        F.count_if(starts_with("response", "4")).alias("_c4"),
        F.count_if(starts_with("response", "5")).alias("_c5"),
        F.approx_count_distinct(path).alias("_paths"),
        F.count_if(F.coalesce(F.col("agent").rlike(ROBOT_AGENT_PATTERN), F.lit(False))).alias("_robot"),
        F.count_if(F.coalesce(path == "/robots.txt", F.lit(False))).alias("_robots"),
        F.count_if(F.col("verb").isin("HEAD", "OPTIONS")).alias("_head"),
        F.avg(F.coalesce(F.col("bytes").try_cast("double"), F.lit(0.0))).alias("_bytes"),
    )
    r = F.col("requests").cast("double")
    return agg.select(
        "clientip", "requests",
        F.log1p(r).alias("log_requests"),
        (F.col("_c4") / r).alias("client_error_share"),
        (F.col("_c5") / r).alias("server_error_share"),
        F.least(F.col("_paths") / r, F.lit(1.0)).alias("distinct_path_share"),
        (F.col("_robot") / r).alias("robot_agent_share"),
        (F.col("_robots") / r).alias("robots_txt_share"),
        (F.col("_head") / r).alias("head_share"),
        F.log1p(F.col("_bytes")).alias("log_mean_bytes"),
    )


# A cluster is named from its centre: 'scanner' when its clients' mean 4xx
# share reaches SCANNER_ERROR_SHARE, else 'crawler' when their mean robot-agent
# share reaches CRAWLER_AGENT_SHARE, else 'browser'.
SCANNER_ERROR_SHARE = 0.25
CRAWLER_AGENT_SHARE = 0.5


def cluster_clients(features: DataFrame, k: int = 6, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Request-weighted k-means over standardised features; adds ``cluster`` and a behaviour name."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter,
               weightCol="_weight"),
    ])
    # Clients weigh by their requests, so clusters describe traffic: a client
    # sending a large share of all requests pulls a centre of its own.
    weighted = features.withColumn("_weight", F.col("requests").cast("double"))
    scored = pipeline.fit(weighted).transform(weighted).drop("_raw", "_features", "_weight")
    centres = (scored.groupBy("cluster")
               .agg(F.avg("client_error_share").alias("_c4"), F.avg("robot_agent_share").alias("_robot")))
    name = (F.when(F.col("_c4") >= SCANNER_ERROR_SHARE, F.lit("scanner"))
            .when(F.col("_robot") >= CRAWLER_AGENT_SHARE, F.lit("crawler"))
            .otherwise(F.lit("browser")))
    named = centres.select("cluster", name.alias("behaviour"))
    return scored.join(F.broadcast(named), "cluster")


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client address with its features, k-means cluster and behaviour name."""
    feats = materialize(client_features(parsed(spark, data_dir)), "client-features")
    out = cluster_clients(feats)
    return out.select("clientip", "requests", "client_error_share", "robot_agent_share",
                      "distinct_path_share", F.col("cluster").cast("int").alias("cluster"), "behaviour")
