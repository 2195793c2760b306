"""Cluster records by shape, i.e. the segment tags they contain."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from ordermill.config.rows import collect_config_rows
from ordermill.functions.sql import is_in, case_when
from ordermill.operators.decoding import RECORD_KEY
from ordermill.operators.records import RECORD_ORDER, record_shapes
from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed

KMEANS_PASSES = 10


def cluster_shapes(segments: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Return each record's cluster and squared distance to its centroid, flagging one representative per cluster.

    There are far fewer shapes than records, so k-means runs on the distinct shapes, weighted by their frequency.
    """
    records = checkpointed(
        record_shapes(segments).selectExpr("*", "to_json(tags) AS shape")
    )
    shapes = checkpointed(
        records.groupBy("shape", "tags").agg(
            expr("double(count(*)) AS weight"), expr(f"min({RECORD_ORDER}) AS first")
        )
    )
    assignments = _assign_clusters(shapes, clusters, seed)
    centroids = assignments.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(col("features"), col("weight"))).alias("mean")
    )
    # `centroids` and `representatives` have one row per cluster, so they are safe to broadcast.
    distances = checkpointed(
        assignments.withColumn("point", vector_to_array("features"))
        .join(broadcast(centroids), "cluster_no")
        .selectExpr(
            "shape",
            "first",
            "cluster_no",
            "aggregate(zip_with(point, mean, (x, m) -> pow(x - m, 2)), 0D, (sum, d) -> sum + d) AS squared_distance",
        )
    )
    representatives = distances.groupBy("cluster_no").agg(
        expr("min(struct(squared_distance, first)).first AS typical")
    )
    return (
        lookup_join(records, distances, ["shape"], RECORD_KEY)
        .join(broadcast(representatives), "cluster_no")
        .selectExpr(
            *RECORD_KEY,
            "size(tags) AS tag_count",
            "cluster_no",
            "squared_distance",
            f"{RECORD_ORDER} = typical AS is_typical",
        )
    )


def _assign_clusters(shapes: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add `features` and `cluster_no` columns. No cluster is left empty if there are enough distinct shapes."""
    tags = sorted(
        row.tag
        for row in collect_config_rows(
            shapes.selectExpr("explode(tags) AS tag").distinct(), "the tag list"
        )
    )
    features_df = CountVectorizerModel.from_vocabulary(
        tags or [""], inputCol="tags", outputCol="features"
    ).transform(shapes)
    if not tags:
        return features_df.selectExpr("*", "0 AS cluster_no")
    predictions = (
        KMeans(k=clusters, weightCol="weight", maxIter=KMEANS_PASSES, seed=seed)
        .fit(features_df)
        .transform(features_df)
    )

    # K-means may return fewer than k clusters. Pin one shape to each, and seed the rest with the most frequent other shapes.
    pinned_shapes = (
        predictions.groupBy("prediction")
        .agg(expr("min(shape) AS shape"))
        .orderBy("shape")
        .take(clusters)
    )
    seed_shapes = []
    if empty_cluster_count := clusters - len(pinned_shapes):
        candidates = predictions.filter(
            f"NOT {is_in('shape', (row.shape for row in pinned_shapes))}"
        )
        seed_shapes = (
            candidates.orderBy(desc("weight"), "shape")
            .select("shape")
            .take(empty_cluster_count)
        )
    cluster_no_expr = case_when(
        "prediction",
        {
            row.prediction: str(cluster_no)
            for cluster_no, row in enumerate(pinned_shapes)
        },
    )
    reassignments = {
        row.shape: str(cluster_no)
        for cluster_no, row in enumerate(seed_shapes, start=len(pinned_shapes))
    }
    return predictions.selectExpr(
        "*", f"{case_when('shape', reassignments, cluster_no_expr)} AS cluster_no"
    )
