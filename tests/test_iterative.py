"""Test operators that iterate to convergence against exact-arithmetic and union-find reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq

from stockroom.operators.profiling import summarize_defect_rate_outliers
from stockroom.operators.suppliers import group_connected_suppliers
from stockroom.queries import quality
from stockroom.schema import RAW_TYPES
from tests.support import assert_same_rows, create_df


def compute_sigma_clipping(rows):
    groups = defaultdict(list)
    for row in rows:
        if row["defect_rates"] is not None and math.isfinite(row["defect_rates"]):
            groups[row["product_type"]].append(Fraction(row["defect_rates"]))
    for product_type, values in groups.items():
        inliers, iterations = values, 0
        while True:
            mean = sum(inliers) / len(inliers)
            variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
            next_inliers = [
                value for value in inliers if (value - mean) ** 2 <= 25 * variance
            ]
            if len(next_inliers) == len(inliers):
                break
            inliers, iterations = next_inliers, iterations + 1
        yield product_type, iterations, len(inliers), len(values) - len(inliers), float(
            mean
        ), float(max(inliers))


def test_outliers_match_reference_on_raw_table(spark, folder):
    rows = pq.read_table(f"{folder}/supply_raw.parquet").to_pylist()
    assert_same_rows(
        quality.defect_rate_outliers(spark, folder), compute_sigma_clipping(rows)
    )


def test_outliers_match_reference_on_edge_cases(spark):
    groups = {
        "equal": [0.1] * 99,
        "exactly five deviations": [0.1] * 25 + [0.7],
        "just beyond": [0.1] * 26 + [0.7],
        "one hides the next": [1.0, 2.0] * 30 + [1e2, 1e4, -1e6, 1e100],
        "far from zero": [1e9 + n / 64 for n in range(60)] + [1e9 + 30],
        "too large to square": [1.0, 2.0] * 30 + [1e200],
        "mostly one value": [1.0] * 3000 + [1.5] + [1e12 + n for n in range(9)],
        None: [3.0, math.inf, None],
    }
    rows = [
        {"product_type": name, "defect_rates": value}
        for name, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        summarize_defect_rate_outliers(create_df(spark, RAW_TYPES, rows)),
        compute_sigma_clipping(rows),
    )


def test_supplier_connected_components_span_long_chains(spark):
    rng = random.Random(6)
    names = [f"supplier {n}" for n in rng.sample(range(1000), 260)]
    edges = list(zip(names[:150], names[1:151])) + [
        tuple(rng.sample(names[151:], 2)) for _ in range(50)
    ]
    rows = [
        {"supplier_name": name, "sku": str(n)}
        for n, edge in enumerate(edges)
        for name in edge * 2
    ]
    rows += [{"supplier_name": name, "sku": "one stray row each"} for name in names]

    components = {name: {name} for name in names}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (name, min(component), len(component)) for name, component in components.items()
    ]
    assert_same_rows(
        group_connected_suppliers(create_df(spark, RAW_TYPES, rows)), expected
    )
