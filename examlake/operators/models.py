"""Statistical models fitted from distributed sufficient statistics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ols_fit(df: DataFrame, y: str, xs: Sequence[str]) -> tuple[int, list[float]]:
    """Ordinary least squares of ``y`` on ``xs`` with an intercept.

    Spark sums the cross-products X'X and X'y in one pass (combined map-side);
    only that (p+1)x(p+1) matrix reaches the driver, where the normal
    equations are solved. Rows with a null in any column are skipped.
    """
    cols = ["_one", *xs]
    data = df.select(F.lit(1.0).alias("_one"), *[F.col(c).cast("double") for c in xs], F.col(y).cast("double"))
    data = data.dropna()
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    sums += [F.sum(F.col(a) * F.col(y)).alias(f"xy_{i}") for i, a in enumerate(cols)]
    row = data.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    n = int(row["n"])
    p = len(cols)
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
    if n == 0 or np.linalg.matrix_rank(xtx) < p:
        return n, [float("nan")] * p
    beta = np.linalg.solve(xtx, xty)
    return n, [float(b) for b in beta]


def ols_frame(spark: SparkSession, df: DataFrame, y: str, xs: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``ols_fit`` as a one-row table: n_rows and one column per coefficient."""
    n, beta = ols_fit(df, y, xs)
    values = [None if np.isnan(b) else b for b in beta]
    schema = "n_rows bigint, " + ", ".join(f"{c} double" for c in names)
    return spark.createDataFrame([(n, *values)], schema)


def kmeans_clusters(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 7) -> DataFrame:
    """Assign rows to ``k`` clusters of standardised ``features`` with Spark ML k-means.

    Rows with a missing feature are left out of the fit and get a null cluster.
    """
    complete = df.dropna(subset=list(features))
    incomplete = df.where(" OR ".join(f"`{c}` IS NULL" for c in features))
    assembled = VectorAssembler(inputCols=list(features), outputCol="_raw").transform(complete)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).drop("_raw", "_features").withColumn("cluster", F.col("cluster").cast("int"))
    return assigned.unionByName(incomplete.withColumn("cluster", F.lit(None).cast("int")))
