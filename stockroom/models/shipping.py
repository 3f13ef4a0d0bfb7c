"""Impute missing or negative shipping costs."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from stockroom.functions.numbers import is_amount
from stockroom.models.features import (
    Features,
    warn_unless_converged,
    weighted_sum,
    with_train_test_split,
)
from stockroom.operators.frames import derive

NUMERIC_FEATURES = ("order_quantities", "shipping_times")
CATEGORICAL_FEATURES = ("transportation_modes", "routes", "shipping_carriers")


def impute_shipping_costs(raw: DataFrame, max_iterations: int = 300) -> DataFrame:
    """Return ``id``, ``row_role``, ``known_cost``, ``predicted_cost`` and ``filled_cost`` for every row.

    The cost is modelled as a charge per mode, route and carrier plus a charge per unit, fitted to
    the known costs before the latest month. Huber loss makes the fit robust to outliers. Warns if
    training does not converge within ``max_iterations``.
    """
    costs_df = derive(
        raw,
        known_cost=f"CASE WHEN {is_amount('shipping_costs')} THEN shipping_costs END",
    )
    df = with_train_test_split(costs_df, labelled="known_cost IS NOT NULL")
    train_df = df.where("row_role = 'train'")
    train_count, min_cost, max_cost, geometric_mean = train_df.selectExpr(
        "count(*)", "min(known_cost)", "max(known_cost)", "exp(avg(ln(known_cost)))"
    ).first()
    if min_cost == max_cost:
        predictions = derive(df, estimate=f"{min_cost or 0}D")
    else:
        features = Features.fit(
            train_df,
            NUMERIC_FEATURES,
            CATEGORICAL_FEATURES,
            linear=["order_quantities"],
        )
        # Scale costs by their geometric mean, so that regularization strength is independent of the currency.
        labelled_df = features.add_to(train_df).selectExpr(
            f"known_cost / {geometric_mean}D AS label", "features"
        )
        estimator = LinearRegression(
            loss="huber",
            regParam=5 / train_count,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-5,
        )
        model = estimator.fit(labelled_df)
        warn_unless_converged(
            "The shipping cost model", model.summary.totalIterations, max_iterations
        )
        scaled_cost = weighted_sum(model.coefficients.toArray(), model.intercept)
        predictions = features.add_to(df).withColumn(
            "estimate", scaled_cost * geometric_mean
        )
    return predictions.selectExpr(
        "id",
        "row_role",
        "known_cost",
        "greatest(estimate, 0) AS predicted_cost",
        "coalesce(known_cost, predicted_cost) AS filled_cost",
    )
