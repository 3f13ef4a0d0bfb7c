"""Test sketches against exact results and evaluate models on holdout data."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stockroom.functions.cells import NULL_TOKENS
from stockroom.models import anomalies, demand, inspections, segments, shipping
from stockroom.models.features import ConvergenceWarning
from stockroom.operators import reporting, sketches
from stockroom.operators.frames import derive
from stockroom.queries import estimates
from stockroom.schema import RAW_TYPES, RUN_TYPES
from stockroom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_data_folder,
    create_df,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def larger():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def raw(larger):
    return pd.read_parquet(f"{larger}/supply_raw.parquet")


@pytest.fixture(scope="module")
def latest_month(raw):
    return raw.inserted_at.max().normalize().replace(day=1)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_approx_sku_counts_are_within_tolerance(spark, folder):
    _, expected = run_sql(
        """SELECT product_type, date_trunc('month', inserted_at)::DATE AS m, count(*), count(DISTINCT sku)
           FROM supply_raw WHERE sku IS NOT NULL AND product_type IS NOT NULL AND inserted_at IS NOT NULL
           GROUP BY CUBE (product_type, m) HAVING count(*) > 0""",
        folder,
    )
    actual = {
        row[:2]: row[2:] for row in estimates.approx_sku_counts(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for product_type, month, row_count, sku_count in expected:
        assert actual[product_type, month] == (
            row_count,
            pytest.approx(sku_count, rel=0.05, abs=2),
        )


def test_sketches_stay_within_error_bounds_above_capacity(spark):
    df = spark.range(600_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 300 = 1 THEN 'hot' WHEN id % 1200 = 2 THEN 'warm'
                ELSE CAST(id AS STRING) END AS sku""",
        "'lamps' AS product_type",
        "TIMESTAMP_NTZ '2026-01-01' AS inserted_at",
    )
    assert to_sorted_tuples(sketches.find_frequent_skus(df)) == [
        ("flood", pytest.approx(200_000, abs=600), 600_000),
        ("hot", pytest.approx(2000, abs=600), 600_000),
    ]
    assert sketches.estimate_sku_counts(
        sketches.sku_summaries(df)
    ).first().approx_skus == pytest.approx(397_503, rel=0.05)


def test_approx_hot_skus_has_no_false_negatives(spark, folder):
    exact_counts_sql = f"SELECT sku, count(*) FROM supply_feed WHERE sku NOT IN {NULL_TOKENS} GROUP BY 1"
    counts = dict(run_sql(exact_counts_sql, folder)[1])
    total = sum(counts.values())
    actual = estimates.approx_hot_skus(spark, folder).collect()
    assert {sku for sku, row_count in counts.items() if row_count >= 0.002 * total} <= {
        row.sku for row in actual
    }
    for sku, approx_rows, total_rows in actual:
        assert counts[sku] >= 0.001 * total >= abs(approx_rows - counts[sku])
        assert total_rows == total


def test_shipping_quantiles_are_within_rank_error(spark, folder):
    lanes_sql = "SELECT transportation_modes, routes, list(shipping_costs) FROM supply_raw WHERE shipping_costs >= 0"
    costs = {
        row[:2]: np.array(row[2])
        for row in run_sql(f"{lanes_sql} GROUP BY ALL", folder)[1]
    }
    actual = estimates.approx_shipping_quantiles(spark, folder).collect()
    assert {row[:2]: row.value_count for row in actual} == {
        lane: len(values) for lane, values in costs.items()
    }
    for row in actual:
        values = costs[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert (values <= estimate).mean() >= quantile - 0.005 and (
                values < estimate
            ).mean() <= quantile + 0.005


def test_inspection_model_holdout_auc_meets_baseline(spark, larger, raw, latest_month):
    scored = (
        estimates.inspection_outcome_model(spark, larger).toPandas().merge(raw, on="id")
    )
    is_labelled = scored.inspection_results.isin(["accepted", "rejected"])
    holdout = scored[is_labelled & (scored.inserted_at >= latest_month)]
    assert set(holdout.id) == set(scored.id[scored.row_role == "test"])
    is_rejected = holdout.inspection_results == "rejected"
    baseline_auc = area_under_curve(holdout.defect_rates.fillna(0), is_rejected)
    assert (
        area_under_curve(holdout.reject_probability, is_rejected) > baseline_auc - 0.01
    )


def test_shipping_model_beats_per_mode_mean_baseline(spark, larger, raw):
    scored = (
        estimates.shipping_cost_imputation(spark, larger).toPandas().merge(raw, on="id")
    )
    train = scored[scored.row_role == "train"]
    test = scored[scored.row_role == "test"]
    means = train.groupby("transportation_modes").known_cost.mean()
    baseline = test.transportation_modes.map(means).fillna(train.known_cost.mean())
    assert (test.predicted_cost - test.known_cost).abs().mean() < 0.8 * (
        baseline - test.known_cost
    ).abs().mean()


def test_holdout_labels_do_not_leak_into_predictions(spark, larger, latest_month):
    original_df = read_table(spark, larger, "supply_raw")
    is_latest = f"inserted_at >= TIMESTAMP_NTZ '{latest_month}'"
    perturbed_df = derive(
        original_df,
        inspection_results=f"if({is_latest} AND inspection_results = 'accepted', 'rejected', inspection_results)",
        shipping_costs=f"if({is_latest}, 9 * shipping_costs, shipping_costs)",
        costs="0D",
    )
    for model, prediction_col in [
        (inspections.rejection_probabilities, "reject_probability"),
        (shipping.impute_shipping_costs, "predicted_cost"),
    ]:
        before, after = (
            dict(model(df).select("id", prediction_col).collect())
            for df in (original_df, perturbed_df)
        )
        assert after == pytest.approx(before, rel=1e-6)


def test_every_row_gets_a_valid_prediction(spark, folder):
    ((n_records, n_runs),) = run_sql(
        "SELECT count(*), (SELECT count(*) FROM load_runs) FROM supply_raw", folder
    )[1]
    scored_df = estimates.inspection_outcome_model(spark, folder)
    assert scored_df.where("reject_probability BETWEEN 0 AND 1").count() == n_records
    has_valid_cost = "predicted_cost BETWEEN 0 AND 1e300 AND filled_cost = coalesce(known_cost, predicted_cost)"
    assert (
        estimates.shipping_cost_imputation(spark, folder).where(has_valid_cost).count()
        == n_records
    )
    assert (
        estimates.load_anomaly_scores(spark, folder)
        .where("anomaly_score BETWEEN 0 AND 1e300")
        .count()
        == n_runs
    )
    ((n_skus,),) = run_sql("SELECT count(DISTINCT sku) FROM supply_raw", folder)[1]
    assert (
        estimates.demand_forecast(spark, folder)
        .where("forecast_units BETWEEN 0 AND 1e300")
        .count()
        == n_skus
    )


@pytest.mark.parametrize("cost", [0.0, 4.0])
def test_models_handle_single_training_row(spark, cost):
    row = {
        "id": 1,
        "sku": "a",
        "inspection_results": "accepted",
        "shipping_costs": cost,
    }
    df = create_df(
        spark,
        RAW_TYPES,
        [row | {"price": 1.0, "number_of_products_sold": 2, "stock_levels": 3}],
    )
    assert_same_rows(inspections.rejection_probabilities(df), [(1, "train", 1 / 3)])
    assert_same_rows(
        shipping.impute_shipping_costs(df), [(1, "train", cost, cost, cost)]
    )
    assert_same_rows(segments.sku_segments(df), [("a", 1.0, 2.0, 3.0, 0)])
    assert segments.sku_segments(df.where("false")).isEmpty()


@pytest.fixture
def with_rare_mode(spark):
    """Return rows where 0.1% use a costlier, always-rejected transport mode and some others have outlier costs."""
    df = spark.range(20_000).selectExpr(
        "id",
        "CASE WHEN id % 1000 = 0 THEN 'drone' WHEN id % 2 = 0 THEN 'road' ELSE 'rail' END AS transportation_modes",
        "if(id % 1000 = 0 OR id % 11 = 0, 'rejected', 'accepted') AS inspection_results",
        "CASE WHEN id % 1000 = 0 THEN 30D WHEN id % 97 = 0 THEN 1e6 ELSE 7D + id % 7 END AS shipping_costs",
    )
    return df.unionByName(create_df(spark, RAW_TYPES, []), allowMissingColumns=True)


def test_models_learn_rare_category_and_are_robust_to_cost_outliers(with_rare_mode):
    (_, drone_probability), (_, road_probability) = to_sorted_tuples(
        inspections.rejection_probabilities(with_rare_mode).where("id IN (0, 2)"),
        "id",
        "reject_probability",
    )
    assert drone_probability > 1.5 * road_probability
    costs = to_sorted_tuples(
        shipping.impute_shipping_costs(with_rare_mode).where("id IN (0, 2)"),
        "id",
        "predicted_cost",
    )
    assert dict(costs) == pytest.approx({0: 30, 2: 10}, rel=0.1)


def test_models_warn_when_fit_does_not_converge(spark, larger):
    for model in (
        inspections.rejection_probabilities,
        shipping.impute_shipping_costs,
        segments.sku_segments,
    ):
        with pytest.warns(ConvergenceWarning):
            model(read_table(spark, larger, "supply_raw"), max_iterations=2)


@pytest.mark.parametrize("year", [1970, 2036])
@pytest.mark.parametrize("report", [demand.demand_forecast, reporting.reorder_points])
def test_outlier_date_does_not_affect_other_skus(spark, folders, report, year):
    df = read_table(spark, folders["sample"], "supply_raw")
    outlier_row = {
        "id": 0,
        "sku": "stray",
        "inserted_at": datetime(year, 5, 1),
        "number_of_products_sold": 9,
    }
    actual_df = report(df.union(create_df(spark, RAW_TYPES, [outlier_row])))
    assert_same_rows(actual_df.where("sku != 'stray'"), report(df).collect())


def test_forecast_ignores_sales_after_as_of_date(spark):
    rows = [
        {
            "id": n,
            "sku": "a",
            "inserted_at": datetime(2026, n, 5),
            "number_of_products_sold": n,
        }
        for n in (1, 2)
    ]
    forecast_df = demand.demand_forecast(
        create_df(spark, RAW_TYPES, rows), as_of=date(2026, 1, 31)
    )
    assert to_sorted_tuples(forecast_df, "forecast_month", "forecast_units") == [
        (date(2026, 2, 1), 1)
    ]


def test_segment_clusters_are_compact_and_converged(spark, larger):
    skus = estimates.sku_segments(spark, larger).toPandas()
    points = np.log1p(skus[list(segments.MEAN_FEATURES)].to_numpy())
    assert sorted(skus.segment.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array([points[skus.segment == n].mean(axis=0) for n in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == skus.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(skus)), skus.segment].sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_forecast_beats_naive_last_month_baseline(spark, larger, raw, latest_month):
    history_df = read_table(spark, larger, "supply_raw").where(
        f"inserted_at < TIMESTAMP_NTZ '{latest_month}'"
    )
    forecast = demand.demand_forecast(history_df).toPandas().set_index("sku")
    sales = raw[raw.number_of_products_sold > 0]
    monthly = (
        sales.groupby(["sku", sales.inserted_at.dt.to_period("M")])
        .number_of_products_sold.sum()
        .unstack()
    )
    *_, baseline, actual = (
        units for _, units in monthly.reindex(forecast.index).fillna(0).items()
    )
    assert set(forecast.forecast_month) == {latest_month.date()}
    assert (forecast.forecast_units - actual).abs().mean() < 0.9 * (
        baseline - actual
    ).abs().mean()


def test_forecast_extrapolates_steady_sales_from_partial_month(spark):
    monthly_sales = {
        datetime(2026, 2, 1): 30,
        datetime(2026, 3, 9): 30,
        datetime(2026, 4, 10): 10,
    }
    rows = [
        {
            "id": n,
            "sku": sku,
            "inserted_at": timestamp,
            "number_of_products_sold": units,
            "stock_levels": stock,
        }
        for sku, stock in [("short", 20), ("covered", 31)]
        for n, (timestamp, units) in enumerate(monthly_sales.items())
    ]
    may = date(2026, 5, 1)
    assert_same_rows(
        demand.demand_forecast(create_df(spark, RAW_TYPES, rows)),
        [
            ("short", may, 3, 30.0, 20, 10.0, True),
            ("covered", may, 3, 30.0, 31, 0.0, False),
        ],
    )


@pytest.mark.usefixtures("many_slices")
def test_anomalies_are_scored_against_per_job_baseline(spark):
    rng, rows = random.Random(8), []
    injected = {
        10: {"seconds": 40},
        20: {"rows": 3},
        30: {"rows": 90_000},
        40: {"seconds": 0},
    }
    injected |= dict.fromkeys([50, 60, 61, 62, 63], {"status": "FAILED"})
    for id_ in range(400):
        job, seconds, volume = ("quick", 5, 1000) if id_ < 200 else ("slow", 40, 3)
        run = {
            "seconds": seconds * rng.uniform(0.9, 1.1),
            "rows": volume,
            "status": "SUCCESS",
        } | injected.get(id_, {})
        start = datetime(2026, 1, 1) + timedelta(hours=id_)
        rows.append(
            {
                "id": id_,
                "job_name": job,
                "load_mode": "incremental",
                "status": run["status"],
                "start_time": start,
            }
            | {
                "end_time": start + timedelta(seconds=run["seconds"]),
                "rows_processed": run["rows"],
            }
        )
    flagged_df = anomalies.score_anomalies(create_df(spark, RUN_TYPES, rows)).where(
        "is_anomaly AND NOT over_fixed_limit"
    )
    assert dict(to_sorted_tuples(flagged_df, "run_id", "reason")) == {
        **{10: "slow", 20: "few_rows", 30: "many_rows", 40: "fast"},
        **dict.fromkeys([61, 62, 63], "failures"),
    }
