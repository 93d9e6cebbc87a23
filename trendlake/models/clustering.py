"""K-means clustering that handles inputs with fewer than k distinct points."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_cluster(points: DataFrame, output_col: str, k: int, seed: int) -> DataFrame:
    """Add `output_col` with the cluster id of `features`, numbered from 0 by ascending sum of centroid coordinates.

    With fewer than `k` distinct vectors, each gets its own cluster.
    """
    k = points.select("features").distinct().limit(k).count()
    if k < 2:
        return points.withColumn(output_col, F.lit(0))
    model = KMeans(k=k, seed=seed, tol=1e-3, predictionCol=output_col).fit(points)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    sorted_ids = F.lit(sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__))
    return model.transform(points).withColumn(
        output_col, (F.array_position(sorted_ids, F.col(output_col)) - 1).cast("int")
    )
