"""Cluster SKUs into segments by price, sales and stock."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from stockroom.functions.numbers import is_amount
from stockroom.models.features import warn_unless_converged
from stockroom.operators.frames import derive, summarize
from stockroom.session import checkpoint

MEAN_FEATURES = {
    "avg_price": "price",
    "avg_sold": "number_of_products_sold",
    "avg_stock": "stock_levels",
}


def sku_segments(
    raw: DataFrame, segments: int = 5, seed: int = 1, max_iterations: int = 100
) -> DataFrame:
    """Return each SKU's mean price, sales and stock, and its k-means ``segment``.

    Clusters on ln(1 + mean), so that distances reflect ratios rather than absolute differences.
    Returns fewer than ``segments`` clusters only if there are fewer distinct points. Warns if
    training does not converge within ``max_iterations``.
    """
    valid_df = raw.where(
        " AND ".join(["sku IS NOT NULL", *map(is_amount, MEAN_FEATURES.values())])
    )
    means = summarize(
        valid_df,
        ["sku"],
        **{name: f"avg({column})" for name, column in MEAN_FEATURES.items()},
    )
    skus = checkpoint(means)
    feature_exprs = [f"log1p({name})" for name in MEAN_FEATURES]
    segments = skus.selectExpr(*feature_exprs).distinct().limit(segments).count()
    if segments < 2:
        return derive(skus, segment="0")
    features_df = skus.select(
        array_to_vector(array(*map(F.expr, feature_exprs))).alias("features")
    )
    model = KMeans(k=segments, seed=seed, maxIter=max_iterations, tol=5e-3).fit(
        features_df
    )
    warn_unless_converged("The sku segments", model.summary.numIter, max_iterations)
    # Sort the centroids so that segments are numbered by ascending price.
    distances = [
        " + ".join(
            f"pow({expr} - {coordinate}D, 2)"
            for expr, coordinate in zip(feature_exprs, centroid)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    ]
    candidates = ", ".join(
        f"struct({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distances)
    )
    return derive(skus, segment=f"array_min(array({candidates})).segment")
