"""Skew-tolerant ranks, running totals and exact medians.

A window sorts each group in one task, which fails when a class, category or order line holds a
third of the table. Each operator here counts its groups first. Normal-sized groups use a plain
window. Oversized groups are range-partitioned and processed in parallel, and one summary row per
range propagates results across range boundaries. Both paths return the same rows.

Counting the groups eagerly checkpoints the input when an operator is called.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import Expression, column, aliased_columns
from spendloom.operators.common.joins import KeySet, lookup
from spendloom.session import get_shuffle_partitions
from spendloom.sources.scratch import materialize, materialize_with_count

MAX_GROUP_ROWS_SETTING = "spark.spendloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
RANGES_PER_SHUFFLE_PARTITION = 4

_RANGE_ID_COL = "_slice"
_Transform = Callable[[DataFrame], DataFrame]


def with_running_totals(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    max_group_size: int | None = None,
    **measures: Expression,
) -> DataFrame:
    """Add each measure's inclusive running total, and its group total as `<name>_total`.

    `order` must be unique within a group, and measures must not be null. `max_group_size` is an
    upper bound on the rows per group, if known.
    """

    def build_running_totals(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {
            name: F.sum(column(value)).over(window) for name, value in measures.items()
        }

    def build_group_totals(exprs: dict[str, Expression]) -> dict[str, Column]:
        window = Window.partitionBy(*key)
        return {
            f"{name}_total": F.sum(column(value)).over(window)
            for name, value in exprs.items()
        }

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        return small_df.withColumns(
            build_running_totals(*key) | build_group_totals(measures)
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        partitioned_df = _with_range_id(large_df, key, order)
        preceding_window = Window.partitionBy(*key).orderBy(_RANGE_ID_COL)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        range_offsets = (
            partitioned_df.groupBy(*key, _RANGE_ID_COL)
            .agg(
                *(F.sum(column(value)).alias(name) for name, value in measures.items())
            )
            .withColumns(
                {
                    f"_before_{name}": F.sum(name).over(preceding_window)
                    for name in measures
                }
            )
            .withColumns(build_group_totals({name: name for name in measures}))
            .drop(*measures)
        )
        return partitioned_df.join(range_offsets, [*key, _RANGE_ID_COL]).withColumns(
            {
                name: local_total + F.expr(f"coalesce(_before_{name}, 0)")
                for name, local_total in build_running_totals(
                    *key, _RANGE_ID_COL
                ).items()
            }
        )

    if max_group_size is not None and max_group_size <= _get_max_group_rows(rows):
        return process_small_groups(rows)
    return _apply_by_group_size(rows, key, process_small_groups, process_large_groups)


def with_descending_rank(
    rows: DataFrame, key: Sequence[str], value: str, rank: str, size: str
) -> DataFrame:
    """Add the descending `rank` of each value within its group, and the `size` of the group.

    Ties share a rank and leave gaps; nulls rank last.
    """

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key)
        return small_df.withColumns(
            {
                rank: F.rank().over(window.orderBy(F.desc(value))),
                size: F.count("*").over(window),
            }
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        # Wrap the value in a struct to make the join null-safe.
        large_df = large_df.withColumn("_level", F.struct(value))
        value_counts = large_df.groupBy(*key, "_level").agg(
            *aliased_columns(_tied="count(*)")
        )
        ranks = with_running_totals(
            value_counts, key, [F.desc("_level")], _reached="_tied"
        ).select(
            *key,
            "_level",
            *aliased_columns(**{rank: "_reached - _tied + 1", size: "_reached_total"}),
        )
        return large_df.join(ranks, [*key, "_level"])

    return _apply_by_group_size(rows, key, process_small_groups, process_large_groups)


def with_adjacent_values(rows: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Add each value's ascending `position` in its group, and the `previous` and `next` values.

    Values must be non-null and distinct within a group.
    """

    def with_lag_lead(rows: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(value)
        return rows.withColumns(
            {
                "position": F.row_number().over(window),
                "previous": F.lag(value).over(window),
                "next": F.lead(value).over(window),
            }
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        partitioned_df = _with_range_id(large_df, key, [value])
        range_window = Window.partitionBy(*key).orderBy(_RANGE_ID_COL)
        range_bounds = (
            partitioned_df.groupBy(*key, _RANGE_ID_COL)
            .agg(
                *aliased_columns(
                    _rows="count(*)", _least=F.min(value), _greatest=F.max(value)
                )
            )
            .select(
                *key,
                _RANGE_ID_COL,
                *aliased_columns(
                    _rows_before=F.sum("_rows").over(range_window) - F.col("_rows"),
                    _last_before=F.lag("_greatest").over(range_window),
                    _first_after=F.lead("_least").over(range_window),
                ),
            )
        )
        return with_lag_lead(
            partitioned_df.join(range_bounds, [*key, _RANGE_ID_COL]),
            *key,
            _RANGE_ID_COL,
        ).withColumns(
            {
                "position": F.expr("position + _rows_before"),
                "previous": F.coalesce("previous", "_last_before"),
                "next": F.coalesce("next", "_first_after"),
            }
        )

    return _apply_by_group_size(
        rows, key, lambda small_df: with_lag_lead(small_df, *key), process_large_groups
    )


def float_total_in_order(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Return each group's `float_total`: its finite values summed sequentially as doubles.

    Floating-point addition rounds at every step, so a range's sum depends on the exact total
    before it. Ranges are summed in parallel from estimated start values, which are corrected until
    each range starts where the previous one ends. The result then equals the sequential sum. Each
    iteration resolves at least one more range, and usually most of them, because a small change
    in the start value barely affects a range's contribution.
    """

    def sum_sequentially(
        rows: DataFrame, partition_cols: Sequence[str], start: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        term = F.expr(f"double({value})") + F.when(
            F.expr("_place = 1"), start
        ).otherwise(0.0)
        return (
            rows.withColumn("_place", F.row_number().over(window))
            .withColumn("_so_far", F.sum(term).over(running_window))
            .groupBy(*partition_cols)
            .agg(*aliased_columns(float_total="max_by(_so_far, _place)"))
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        partitioned_df = _with_range_id(large_df, key, order)
        range_window = Window.partitionBy(*key).orderBy(_RANGE_ID_COL)
        seeded_df = partitioned_df.withColumn("_start", F.lit(0.0))
        while True:
            range_totals = materialize(
                sum_sequentially(
                    seeded_df, [*key, _RANGE_ID_COL, "_start"], F.col("_start")
                )
                .withColumn(
                    "_reached", F.lag("float_total", default=0.0).over(range_window)
                )
                .withColumn("_error", F.expr("_reached - _start"))
            )
            if range_totals.filter("_error != 0").isEmpty():
                return range_totals.groupBy(*key).agg(
                    *aliased_columns(
                        float_total=f"max_by(float_total, {_RANGE_ID_COL})"
                    )
                )
            prior_error = F.sum("_error").over(range_window) - F.col("_error")
            start_estimates = range_totals.select(
                *key,
                _RANGE_ID_COL,
                *aliased_columns(_start=F.col("_reached") + prior_error),
            )
            seeded_df = partitioned_df.join(start_estimates, [*key, _RANGE_ID_COL])

    return _apply_by_group_size(
        rows,
        key,
        lambda small_df: sum_sequentially(small_df, key, F.lit(0.0)),
        process_large_groups,
    )


def compute_exact_median(
    rows: DataFrame,
    key: Sequence[str],
    value: str,
    weight: str = "1",
    max_group_size: int | None = None,
) -> DataFrame:
    """Return one row per group with the `row_count` and exact `median` of its non-null values.

    Spark's built-in `median` holds all distinct values of a group in the memory of one task.
    `weight` is the frequency weight of each row. Pass `max_group_size`, a known upper bound on the
    rows per group, to let the operator skip counting them.
    """
    middle_values = _compute_middle_values(
        rows.filter(f"{value} IS NOT NULL"), key, value, weight, max_group_size
    )
    median = _mean(F.expr("if(_size & 1 = 1, _middle, _below)"), F.col("_middle"))
    return middle_values.select(
        *key, *aliased_columns(row_count="_size", median=median)
    )


def with_leave_one_out_median(
    rows: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Add the count (`others`) and exact median (`median_of_others`) of the group's other rows.

    Excluding a row shifts the middle of its group by at most one position, so the three middle
    values are enough for every row and no self-join is needed. Values must not be null.
    """

    def process_small_groups(small_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key)
        position = F.row_number().over(window.orderBy(value))
        return (
            small_df.withColumns(
                {
                    "_first": position,
                    "_last": position,
                    "_size": F.count("*").over(window),
                }
            )
            .withColumns(
                {
                    name: agg.over(window)
                    for name, agg in _build_middle_value_aggs(value).items()
                }
            )
            .drop("_first", "_last")
        )

    def process_large_groups(large_df: DataFrame) -> DataFrame:
        return lookup(large_df, _compute_middle_values(large_df, key, value), key)

    lower = F.expr(f"if(_below < {value}, _below, _middle)")
    upper = F.when(
        F.expr("_size & 1 = 1"), F.expr(f"if(_middle < {value}, _middle, _above)")
    )
    median = F.when(F.expr("_size > 1"), _mean(lower, upper.otherwise(lower)))
    return _apply_by_group_size(
        rows, key, process_small_groups, process_large_groups
    ).select(
        *rows.columns, *aliased_columns(others="_size - 1", median_of_others=median)
    )


def _mean(first: Column, second: Column) -> Column:
    # Multiplying by 0.5 increases the decimal scale by one; division would lose precision.
    return (first + second) * Decimal("0.5")


def _build_middle_value_aggs(value: str) -> dict[str, Column]:
    """Build aggregates for the values at 1-based position n div 2 and the next two positions."""
    return {
        name: F.max(
            F.expr(
                f"if(_size DIV 2 + {offset} BETWEEN _first AND _last, {value}, NULL)"
            )
        )
        for offset, name in enumerate(["_below", "_middle", "_above"])
    }


def _compute_middle_values(
    rows: DataFrame,
    key: Sequence[str],
    value: str,
    weight: str = "1",
    max_group_size: int | None = None,
) -> DataFrame:
    value_counts = rows.groupBy(*key, value).agg(
        *aliased_columns(_tied=f"sum({weight})")
    )
    return (
        with_running_totals(value_counts, key, [value], max_group_size, _last="_tied")
        .select("*", *aliased_columns(_first="_last - _tied + 1", _size="_last_total"))
        .groupBy(*key, "_size")
        .agg(*aliased_columns(**_build_middle_value_aggs(value)))
    )


def _get_max_group_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _apply_by_group_size(
    rows: DataFrame, key: Sequence[str], small_fn: _Transform, large_fn: _Transform
) -> DataFrame:
    """Apply `small_fn` to groups that fit in one task and `large_fn` to oversized groups."""
    (rows, n_rows), limit = materialize_with_count(rows), _get_max_group_rows(rows)
    oversized_groups = rows.groupBy(*key).count().filter(f"count > {limit}")
    if n_rows <= limit or oversized_groups.isEmpty():
        return small_fn(rows)
    hot_keys = KeySet(oversized_groups, key)
    small_result = small_fn(hot_keys.drop(rows))
    aligned_cols = [
        F.col(field.name).cast(field.dataType.simpleString())
        for field in small_result.schema
    ]
    return small_result.union(large_fn(hot_keys.keep(rows)).select(*aligned_cols))


def _with_range_id(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows by `key` and `order`, and add the partition ID as a column.

    Enough ranges are created to keep each within the row limit. A limit below the default is
    honoured only up to a few ranges per shuffle partition, since more would only add overhead.
    Range boundaries are sampled, so the result is checkpointed to give all consumers the same ones.
    """
    n_rows = rows.count()
    limit = _get_max_group_rows(rows)
    rows_per_range = n_rows / (
        RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    n_ranges = max(
        1, math.ceil(n_rows / max(limit, min(rows_per_range, DEFAULT_MAX_GROUP_ROWS)))
    )
    partitioned_df = rows.repartitionByRange(n_ranges, *key, *order)
    return materialize(partitioned_df.withColumn(_RANGE_ID_COL, F.spark_partition_id()))
