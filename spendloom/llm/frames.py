"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import Expression
from spendloom.operators.common.ordered import with_running_totals


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **measures: Expression
) -> DataFrame:
    """Apply `with_running_totals` to the whole table, splitting it if too large for one task."""
    single_group_df = df.withColumn("_all", F.lit(0))
    return with_running_totals(single_group_df, ["_all"], order_by, **measures).drop(
        "_all"
    )


def row_identity(id_col: str, *content_cols: Column | str) -> Column:
    """Build a struct of `id` and content `digest` to identify rows with null or duplicate ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("digest")
    )


def replicate_rows(
    docs: DataFrame, identity: Column, copy_counts: DataFrame
) -> DataFrame:
    """Repeat rows of `docs` according to `copy_counts` (identity, copies), dropping unlisted rows.

    Rows are deduplicated by identity before the only shuffle of the texts.
    """
    total_copies = copy_counts.groupBy("identity").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    return (
        docs.select(identity.alias("identity"), F.struct("*").alias("row"))
        .dropDuplicates(["identity"])
        .join(total_copies, "identity")
        .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        .select("row.*")
    )
