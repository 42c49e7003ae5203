"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from lakemart.analytics.buyers import PERSON_KEY

FEATURE_COLUMNS = ["recency_days", "orders", "spend"]


def segment_customers(buyers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyer totals with k-means, numbering segments by ascending spend.

    Features are log-transformed so that an outlier such as a reseller does not form its own
    cluster, and standardised so that they carry equal weight.
    """
    log_exprs = {name: f"log1p(greatest({name}, 0))" for name in FEATURE_COLUMNS}
    stats = buyers.selectExpr(
        "count(*) AS persons",
        *(
            f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS spread) AS {name}"
            for name, expr in log_exprs.items()
        ),
    ).first()
    if not stats.persons:
        return buyers.selectExpr(PERSON_KEY, *FEATURE_COLUMNS, "0 AS segment")

    z_score_exprs = {
        f"{name}_z": f"({expr} - {stats[name].mean}D) / {stats[name].spread or 1}D"
        for name, expr in log_exprs.items()
    }
    assembled = VectorAssembler(
        inputCols=list(z_score_exprs), outputCol="features"
    ).transform(
        buyers.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in z_score_exprs.items())
        )
    )
    model = KMeans(k=num_segments, maxIter=20, tol=0.01, seed=7).fit(assembled)
    cluster_spends = [
        (centroid[-1], cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    spend_ranks = ", ".join(
        str(sorted(cluster_spends).index(cluster)) for cluster in cluster_spends
    )
    return model.transform(assembled).selectExpr(
        PERSON_KEY, *FEATURE_COLUMNS, f"array({spend_ranks})[prediction] AS segment"
    )
