"""Staging, dimension, fact and metric views over the raw layer.

Each view is defined once. ``View.of`` computes it from a DataFrame of raw rows, and ``View.sql``
returns the SQL that is published in the catalog.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from stockroom.functions.numbers import null_if_negative
from stockroom.operators.frames import summarize

NON_NEGATIVE_COLUMNS = ("price", "shipping_costs", "manufacturing_costs")


@dataclass(frozen=True)
class View:
    """A view selecting ``keys`` and ``measures`` from the raw layer or another view, aggregated if ``grouped``."""

    layer: str
    name: str
    keys: tuple[str, ...]
    measures: Mapping[str, str] = field(default_factory=dict)
    grouped: bool = True
    source: "View | None" = None

    def of(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Compute the view from ``raw_df``. Ungrouped views also pass through the raw columns in ``keep``."""
        df = self.source.of(raw_df, keep) if self.source else raw_df
        if not self.grouped:
            return df.selectExpr(*keep, *self._columns())
        return (
            summarize(df, self.keys, **self.measures)
            if self.measures
            else df.select(*self.keys).distinct()
        )

    def sql(self, relation: str) -> str:
        """Return the view's SQL query over ``relation``, which is the raw table or the source view."""
        group_by_clause = f" GROUP BY {', '.join(self.keys)}" if self.grouped else ""
        return f"SELECT {', '.join(self._columns())} FROM {relation}{group_by_clause}"

    def _columns(self) -> list[str]:
        return [
            *self.keys,
            *(f"{sql} AS {name}" for name, sql in self.measures.items()),
        ]


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


STAGING = View(
    "staging",
    "supply_chain_clean",
    (
        "sku",
        "product_type",
        "supplier_name",
        "location",
        "transportation_modes",
        "routes",
    ),
    {
        **{name: null_if_negative(name) for name in NON_NEGATIVE_COLUMNS},
        "number_products_sold": "number_of_products_sold",
        **_passthrough_columns("revenue_generated", "defect_rates", "stock_levels"),
    },
    grouped=False,
)
FACT = View(
    "analytics",
    "fact_supply_chain",
    ("sku", "supplier_name", "location", "transportation_modes", "routes"),
    _passthrough_columns(
        "number_products_sold",
        "revenue_generated",
        *NON_NEGATIVE_COLUMNS,
        "defect_rates",
        "stock_levels",
    ),
    grouped=False,
    source=STAGING,
)
UNCLEANED_FACT = replace(
    FACT,
    source=None,
    measures={**FACT.measures, "number_products_sold": "number_of_products_sold"},
)

DIM_PRODUCT = View("analytics", "dim_product", ("sku", "product_type"))
DIM_SUPPLIER = View("analytics", "dim_supplier", ("supplier_name", "location"))
DIM_LOCATION = View("analytics", "dim_location", ("location",))

# Metric views read the raw layer, so they include negative prices and costs.
PRODUCT_METRICS = View(
    "analytics",
    "product_metrics",
    ("product_type",),
    {
        "total_orders": "count(*)",
        "total_products_sold": "sum(number_of_products_sold)",
        "total_revenue": "sum(revenue_generated)",
        "avg_price": "avg(price)",
        "avg_defect_rate": "avg(defect_rates)",
    },
)
SUPPLIER_METRICS = View(
    "analytics",
    "supplier_metrics",
    ("supplier_name", "location"),
    {
        "total_orders": "count(*)",
        "total_revenue": "sum(revenue_generated)",
        "avg_shipping_cost": "avg(shipping_costs)",
        "avg_defect_rate": "avg(defect_rates)",
    },
)
LOGISTICS_METRICS = View(
    "analytics",
    "logistics_metrics",
    ("transportation_modes", "routes"),
    {
        "avg_shipping_time": "avg(shipping_times)",
        "avg_shipping_cost": "avg(shipping_costs)",
    },
)

DIMENSIONS = (DIM_PRODUCT, DIM_SUPPLIER, DIM_LOCATION)
METRICS = (PRODUCT_METRICS, SUPPLIER_METRICS, LOGISTICS_METRICS)
VIEWS = (STAGING, FACT, *DIMENSIONS, *METRICS)


def staged_without_price(raw_df: DataFrame) -> DataFrame:
    """Return staging rows with a null price. Filtering on the raw price enables predicate pushdown."""
    return STAGING.of(raw_df.where("price IS NULL OR price < 0"))
