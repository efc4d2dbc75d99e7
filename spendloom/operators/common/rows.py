"""Deduplication by key and other row-level helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spendloom.functions.columns import Expression, aliased_columns


def keep_last(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **totals: Expression
) -> DataFrame:
    """Return the last row per key by `order`, with optional per-key aggregates.

    Nulls sort first, and the remaining columns break ties. This uses an aggregate rather than a
    window, so partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return _select_row_per_key(F.max, rows, key, order, totals)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **totals: Expression
) -> DataFrame:
    """Like `keep_last`, but return the first row per key."""
    return _select_row_per_key(F.min, rows, key, order, totals)


def _select_row_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Expression],
) -> DataFrame:
    columns = rows.columns
    fields = [*order, *(name for name in columns if name not in (*key, *order))]
    selected_row = agg_fn(F.expr(f"struct({', '.join(fields)})"))
    return (
        rows.groupBy(*key)
        .agg(*aliased_columns(_kept=selected_row, **totals))
        .selectExpr(
            *(name if name in key else f"_kept.{name}" for name in columns), *totals
        )
    )


@dataclass(frozen=True)
class DedupRule:
    """Deduplication rule: keep the last row per `key` by `order`, or the first if not `last_wins`."""

    key: list[str]
    order: list[str]
    last_wins: bool = True

    @property
    def rank(self) -> str:
        """SQL expression for the sort key that determines precedence."""
        return f"struct({', '.join(self.order)})"

    def beats(self, other_rank: str) -> str:
        """Return a SQL predicate for a row taking precedence over one ranked `other_rank`."""
        return f"{self.rank} {'>' if self.last_wins else '<'} {other_rank}"

    def winners(self, rows: DataFrame) -> DataFrame:
        """Deduplicate to one row per key according to this rule."""
        return (keep_last if self.last_wins else keep_first)(rows, self.key, self.order)


def deduplicate_with_count(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in `copies`."""
    return rows.groupBy(*rows.columns).agg(*aliased_columns(copies="count(*)"))


def computed_once(rows: DataFrame) -> DataFrame:
    """Return the same rows behind an optimization barrier that blocks pushdown.

    Catalyst pushes a filter down by inlining the expressions it references, so text would be
    parsed twice. It also optimizes a shared input separately for each consumer, which prevents
    shuffle reuse.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined_df = union_by_name(summaries)
    return combined_df.agg(
        *aliased_columns(**{name: f"max({name})" for name in combined_df.columns})
    )


def create_df_from_array(spark: SparkSession, name: str, values: Column) -> DataFrame:
    """Create a single-column DataFrame from a constant array, such as the months of a report."""
    return spark.range(0, 1, numPartitions=1).select(F.explode(values).alias(name))


def create_df_from_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as run metadata."""
    string_structs = [
        F.struct(*(F.lit(None if x is None else str(x)) for x in row)) for row in rows
    ]
    struct_type = StructType.fromDDL(schema)
    typed_rows = F.array(*(row.cast(struct_type) for row in string_structs)).cast(
        ArrayType(struct_type)
    )
    return create_df_from_array(spark, "row", typed_rows).select("row.*")
