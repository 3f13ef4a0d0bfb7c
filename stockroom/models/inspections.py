"""Predict which records are likely to be rejected at inspection."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp

from stockroom.models.features import (
    Features,
    warn_unless_converged,
    weighted_sum,
    with_train_test_split,
)
from stockroom.operators.frames import derive

NUMERIC_FEATURES = (
    "defect_rates",
    "manufacturing_lead_time",
    "manufacturing_costs",
    "production_volumes",
    "lead_time",
    "price",
)
CATEGORICAL_FEATURES = ("product_type", "location", "transportation_modes")


def rejection_probabilities(raw: DataFrame, max_iterations: int = 300) -> DataFrame:
    """Return ``id``, ``row_role`` and the predicted ``reject_probability`` for every row.

    Trains a logistic regression on completed inspections, holding out the latest month for
    evaluation. Warns if training does not converge within ``max_iterations``.
    """
    df = with_train_test_split(
        raw, labelled="inspection_results IN ('accepted', 'rejected')"
    )
    train_df = derive(
        df.where("row_role = 'train'"),
        label="CAST(inspection_results = 'rejected' AS DOUBLE)",
    )
    train_count, rejected_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if rejected_count in (0, train_count):
        return df.selectExpr(
            "id",
            "row_role",
            f"{(rejected_count + 1) / (train_count + 2)}D AS reject_probability",
        )
    features = Features.fit(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    # With standardization disabled, rare categories are regularized most strongly.
    estimator = LogisticRegression(
        regParam=20 / train_count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-5,
    )
    model = estimator.fit(features.add_to(train_df).select("label", "features"))
    warn_unless_converged(
        "The inspection model", model.summary.totalIterations, max_iterations
    )
    log_odds = weighted_sum(model.coefficients.toArray(), model.intercept)
    return features.add_to(df).select(
        "id", "row_role", (1 / (1 + exp(-log_odds))).alias("reject_probability")
    )
