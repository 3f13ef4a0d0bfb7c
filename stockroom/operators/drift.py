"""Distribution drift detection between new and stored records.

An upstream change of unit, currency or code list passes every value-level check. It is only
visible in the distribution of the column.
"""

from pyspark.sql import DataFrame

from stockroom.functions.numbers import is_finite
from stockroom.operators.frames import derive, summarize
from stockroom.schema import NUMERIC_COLUMNS, TEXT_COLUMNS

# SKUs and suppliers churn naturally, so a shift in their distribution does not indicate an upstream change.
_CATEGORICAL_COLUMNS = tuple(
    name for name in TEXT_COLUMNS if name not in ("sku", "supplier_name")
)
MONITORED_COLUMNS = NUMERIC_COLUMNS + _CATEGORICAL_COLUMNS

# Standard population stability index (PSI) thresholds for moderate and major drift.
PSI_WARN_THRESHOLD = 0.1
PSI_ALERT_THRESHOLD = 0.25


def compute_column_drift(baseline_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the PSI (``stability_index``) and a ``verdict`` per column between two sets of typed records.

    Numeric values are binned by sign and magnitude on a fixed log scale, so each input is scanned once.
    Each categorical value, and null, has its own bin. ``unseen_rows`` counts the new rows in bins with
    no baseline rows. The index is null if either input is empty.
    """
    bin_counts_df = summarize(
        _unpivot_and_bin(baseline_df, is_new=False).union(
            _unpivot_and_bin(new_df, is_new=True)
        ),
        ["column_no", "text", "magnitude"],
        stored="count_if(NOT is_new)",
        new="count_if(is_new)",
    )
    # Additive smoothing: adding 0.5 to every bin keeps the logarithm finite for empty bins.
    smoothed_df = derive(bin_counts_df, a="stored + 0.5D", b="new + 0.5D")
    psi_df = summarize(
        smoothed_df,
        [f"array{MONITORED_COLUMNS}[column_no] AS column_name"],
        stored_rows="sum(stored)",
        new_rows="sum(new)",
        unseen_rows="sum(if(stored = 0, new, 0))",
        stability_index="""CASE
            WHEN least(sum(stored), sum(new)) > 0 THEN sum(a * ln(a / b)) / sum(a) - sum(b * ln(a / b)) / sum(b)
        END""",
    )
    return derive(
        psi_df,
        verdict=f"""CASE
            WHEN stability_index >= {PSI_ALERT_THRESHOLD} THEN 'alert'
            WHEN stability_index >= {PSI_WARN_THRESHOLD} THEN 'warn'
            WHEN stability_index IS NOT NULL THEN 'ok'
        END""",
    )


def _unpivot_and_bin(records_df: DataFrame, is_new: bool) -> DataFrame:
    """Unpivot to one row per value, then assign bins. This order keeps the generated code small enough to compile."""
    numeric_sql = ", ".join(f"CAST({name} AS DOUBLE)" for name in NUMERIC_COLUMNS)
    categorical_sql = ", ".join(
        ["NULL"] * len(NUMERIC_COLUMNS) + list(_CATEGORICAL_COLUMNS)
    )
    arrays_df = records_df.selectExpr(
        f"array({numeric_sql}) AS numbers", f"array({categorical_sql}) AS texts"
    )
    return arrays_df.selectExpr(
        "numbers", "posexplode(texts) AS (column_no, code)"
    ).selectExpr(
        "column_no",
        "get(numbers, column_no) AS number",
        "CASE WHEN number < 0 THEN '-' WHEN number > 0 THEN '+' WHEN number = 0 THEN '0' ELSE code END AS text",
        f"CASE WHEN {is_finite('number')} THEN floor(2 * ln(abs(number))) END AS magnitude",
        f"{is_new} AS is_new",
    )
