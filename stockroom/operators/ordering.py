"""Skew-tolerant running totals and lag/lead values over ordered groups.

A plain window sorts each group in one task, which fails when one source, SKU or job holds a
large share of the rows. This module samples the data to find skewed groups and range-partitions them
into slices. Windows run within each slice, and the results are combined with carry values from the
group's other slices. The rows are shuffled once, and the result doesn't depend on the sample.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockroom.functions.text import text_literal
from stockroom.operators.frames import broadcast_if_small, derive, summarize
from stockroom.session import checkpoint_and_measure

# Target rows per slice. Slices grow beyond this if their number would otherwise exceed MAX_SLICES.
SLICE_ROWS_SETTING = "spark.stockroom.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
MAX_SLICES = 30_000

_SAMPLES_PER_SLICE = 20
_SLICE = "_slice"
_GLOBAL_GROUP = "_only_group"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
# JSON serialization truncates timestamps to milliseconds by default.
_MICROSECOND_FORMAT_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row. Create it with the factory functions below.

    Three SQL templates define it: the window expression, the per-slice aggregate, and the expression that
    merges the ``local`` result from a row's slice with the ``carried`` result from the other slices.
    """

    value: str
    over_window: str
    of_slice: str
    combined: str


def sum_before(expr: str) -> RunningAggregate:
    """Sum ``expr`` over the group's preceding rows; 0 for the first row."""
    return RunningAggregate(
        expr,
        over_window="sum({value}) OVER ({window} " + _PRECEDING_ROWS_FRAME + ")",
        of_slice="sum({value})",
        combined="coalesce({local}, 0) + coalesce({carried}, 0)",
    )


def sum_after(expr: str) -> RunningAggregate:
    """Sum the integer expression ``expr`` over the group's following rows; 0 for the last row."""
    running_sum = "coalesce(sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING), 0)"
    return replace(
        sum_before(expr),
        over_window="sum({value}) OVER ({window} "
        + _UNBOUNDED_FRAME
        + ") - "
        + running_sum,
    )


def min_before(expr: str) -> RunningAggregate:
    """Take the minimum of ``expr`` over the group's preceding rows."""
    return RunningAggregate(
        expr,
        over_window="min({value}) OVER ({window} " + _PRECEDING_ROWS_FRAME + ")",
        of_slice="min({value})",
        combined="least({local}, {carried})",
    )


def last_before(expr: str) -> RunningAggregate:
    """Take the last non-null ``expr`` from the group's preceding rows."""
    return RunningAggregate(
        expr,
        over_window="last({value}, true) OVER ({window} " + _PRECEDING_ROWS_FRAME + ")",
        of_slice="max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
        combined="coalesce({local}, {carried})",
    )


def first_after(expr: str) -> RunningAggregate:
    """Take the first non-null ``expr`` from the group's following rows."""
    return RunningAggregate(
        expr,
        over_window="lead({value}) IGNORE NULLS OVER ({window})",
        of_slice="min_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
        combined="coalesce({local}, {carried})",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared by ``group_ordered``. Steps can be chained, and their result needs only one shuffle.

    ``is_cut`` is the predicate for rows in groups split into multiple slices, or None if no group is split.
    When it is set, each step makes an extra pass over those rows to checkpoint the carry values.
    """

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: str | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far, excluding internal helper columns."""
        return self.sliced.drop(_SLICE, _GLOBAL_GROUP)

    def where(self, condition: str) -> "OrderedGroups":
        """Filter by ``condition``; subsequent steps see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def add(self, **aggs: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate."""
        partition_cols = (*self.by, _SLICE)
        window = _window_spec_sql(partition_cols, self.order)
        local_exprs = {
            f"_local_{name}": agg.over_window.format(value=agg.value, window=window)
            for name, agg in aggs.items()
        }
        df = derive(self.sliced, **local_exprs)
        if self.is_cut:
            join_condition = F.expr(
                " AND ".join(f"{key} <=> _carry_{key}" for key in partition_cols)
            )
            carry_df, metrics = checkpoint_and_measure(
                self._carries(aggs), rows="count(*)"
            )
            df = df.join(
                broadcast_if_small(carry_df, metrics["rows"]), join_condition, "left"
            )
        result_exprs = (
            f"{agg.combined.format(local=f'_local_{name}', carried=f'_carry_{name}' if self.is_cut else 'NULL')} AS {name}"
            for name, agg in aggs.items()
        )
        return replace(
            self,
            sliced=df.selectExpr(
                *(f"`{name}`" for name in self.sliced.columns), *result_exprs
            ),
        )

    def _carries(self, aggs: Mapping[str, RunningAggregate]) -> DataFrame:
        """Compute each slice's carry values from the other slices of its split group (at most 2 * MAX_SLICES rows)."""
        partition_cols = (*self.by, _SLICE)
        order_sql = ", ".join(self.order)
        window = _window_spec_sql(self.by, [_SLICE])
        per_slice_df = summarize(
            self.sliced.where(self.is_cut),
            partition_cols,
            **{
                f"_all_{name}": agg.of_slice.format(value=agg.value, order=order_sql)
                for name, agg in aggs.items()
            },
        )
        carry_exprs = {
            name: agg.over_window.format(value=f"_all_{name}", window=window)
            for name, agg in aggs.items()
        }
        return derive(per_slice_df, **carry_exprs).selectExpr(
            *(f"{name} AS _carry_{name}" for name in (*partition_cols, *aggs))
        )


def group_ordered(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rescan: bool = False,
) -> OrderedGroups:
    """Group ``df`` by ``group_cols`` (one global group if empty), ordering each group by ``order_cols`` ascending.

    ``order_cols`` should be unique within a group, as tied rows always share a slice. The input is read
    several times, so it is checkpointed. Set ``rescan`` to skip the checkpoint for input read from files
    without a shuffle, where rescanning a few columns is cheaper.
    """
    if not group_cols:
        df = derive(df, **{_GLOBAL_GROUP: "true"})
        group_cols = [_GLOBAL_GROUP]
    if rescan:
        row_count = df.count()
    else:
        df, metrics = checkpoint_and_measure(df, rows="count(*)")
        row_count = metrics["rows"]
    group_hash = f"xxhash64({', '.join(group_cols)})"
    key_exprs = [f"{group_hash} AS _group", *order_cols]
    boundaries = _find_range_boundaries(df.selectExpr(*key_exprs), row_count)
    if not boundaries:
        return OrderedGroups(
            derive(df, **{_SLICE: "CAST(NULL AS INT)"}),
            tuple(group_cols),
            tuple(order_cols),
        )
    is_split = f"{group_hash} IN ({', '.join(sorted({str(bound.group) for bound in boundaries}))})"
    sliced_df = _assign_range_buckets(
        df,
        f"struct({', '.join(key_exprs)})",
        is_split,
        [bound.json for bound in boundaries],
    )
    return OrderedGroups(sliced_df, tuple(group_cols), tuple(order_cols), is_split)


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col``, a global 1-based row number ordered by ``order_cols``."""
    indexed_df = (
        group_ordered(df, [], order_cols).add(**{output_col: sum_before("1")}).rows
    )
    return derive(indexed_df, **{output_col: f"{output_col} + 1"})


def rank_values(
    histogram_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Rank each distinct histogram value within its group, for exact quantiles.

    ``histogram_df`` has one row per group and value, with the value's ``frequency``. The result adds
    ``below`` and ``above``: the number of smaller and larger values in the group.
    """
    return (
        group_ordered(histogram_df, group_cols, order_cols)
        .add(below=sum_before("frequency"), above=sum_after("frequency"))
        .rows
    )


def median_of(expr: str) -> str:
    """Return the SQL aggregate for the exact median over the output of ``rank_values``."""
    return f"avg({expr}) FILTER (WHERE abs(below - above) <= frequency)"


def percentile_sql(expr: str, percent: int) -> str:
    """Return the SQL aggregate for the nearest-rank percentile over the output of ``rank_values``."""
    return f"min({expr}) FILTER (WHERE 100 * (below + frequency) >= {percent} * (below + frequency + above))"


def _window_spec_sql(partition_cols: Sequence[str], order_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)}"


def _find_range_boundaries(keys_df: DataFrame, row_count: int) -> list[Row]:
    """Return ascending slice boundaries for large groups, each with its ``group`` hash and its key as ``json``."""
    rows_per_slice = int(
        keys_df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    num_slices = min(row_count // rows_per_slice, MAX_SLICES)
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    if num_slices < 2:
        return []
    sample_df = keys_df.sample(step * num_slices / row_count, seed=0).selectExpr(
        "sort_array(collect_list(struct(*))) AS keys"
    )
    # A sampled key is a boundary only if the key one full slice earlier belongs to the same group.
    boundaries_expr = f"filter(keys, (key, n) -> n % {step} = 0 AND get(keys, n - {step})._group = key._group)"
    boundaries_df = sample_df.selectExpr(
        f"explode(slice({boundaries_expr}, 1, {MAX_SLICES})) AS cut"
    )
    return boundaries_df.selectExpr(
        "cut._group AS group", f"to_json(cut, {_MICROSECOND_FORMAT_OPTIONS}) AS json"
    ).collect()


def _assign_range_buckets(
    df: DataFrame, key_expr: str, is_split: str, boundaries: Sequence[str]
) -> DataFrame:
    """Assign slice numbers in split groups by binary search over ``boundaries``, using one projection per step."""
    ((_, key_type),) = df.selectExpr(key_expr).dtypes
    sliced_df = derive(
        df,
        _key=f"CAST({key_expr} AS {key_type})",
        **{_SLICE: f"CASE WHEN {is_split} THEN 0 END"},
    )
    for level in reversed(range(len(boundaries).bit_length())):
        pivots_json = f"[{','.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"
        pivot = f"get(from_json({text_literal(pivots_json)}, 'array<{key_type}>', {_MICROSECOND_FORMAT_OPTIONS}), {_SLICE})"
        sliced_df = derive(
            sliced_df, **{_SLICE: f"2 * {_SLICE} + if({pivot} <= _key, 1, 0)"}
        )
    return sliced_df.drop("_key")
