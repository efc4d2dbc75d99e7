"""Skew-tolerant joins.

A side is broadcast only when Spark's estimate or a measurement shows that it is small enough.
Otherwise both sides are shuffled and skewed partitions are split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import Expression, aliased_columns, total
from spendloom.functions.dates import Period
from spendloom.session import MAX_LISTED_KEYS, get_shuffle_partitions
from spendloom.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# Assumed upper bound on the ratio of in-memory size to Spark's file-based size estimate.
_MAX_UNDERESTIMATE_FACTOR = 16
# A key with more rows than this is too large for one task. A small sample is enough to detect it.
MAX_ROWS_PER_KEY = 500_000
_SAMPLES_PER_HOT_KEY = 100
_DEFAULT_ROW_BYTES = 128
# Number of 64-bit words in the Bloom filter, and the in-memory size of each as a broadcast row.
_FILTER_WORDS, _FILTER_ROW_BYTES = 2**20, 40
# SQL that renders a value of each type as a literal. Strings are hex-encoded to avoid escaping.
_SQL_LITERAL_TEMPLATES = {
    "string": """'string(X"' || hex({}) || '")'""",
    "date": """'DATE "' || {} || '"'""",
    "int": "string({})",
    "bigint": "string({})",
}


def _hash_table_size_expr(rows: DataFrame) -> Column:
    """Build an aggregate for hash table size: row header, 8 bytes per value, and string bytes."""
    string_cols_sql = "".join(
        f", `{name}`" for name, dtype in rows.dtypes if dtype == "string"
    )
    return total(
        f"{24 + 8 * len(rows.columns)} + octet_length(concat_ws(''{string_cols_sql}))"
    )


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _broadcast_if_within_limit(rows: DataFrame, size: int) -> DataFrame:
    return (
        F.broadcast(rows)
        if _is_broadcast_enabled(rows) and size <= MAX_BROADCAST_BYTES
        else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without scanning it."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(rows: DataFrame, no_larger_than: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` fits within `MAX_BROADCAST_BYTES`.

    Spark overestimates the size of join results, and would shuffle the other side before learning
    the actual size. `no_larger_than` is a stored table with a row for each input row, so its size
    estimate serves as an upper bound. If that estimate is inconclusive, `rows` is measured.
    """
    size = estimate_size_bytes(no_larger_than)
    if size <= MAX_BROADCAST_BYTES < size * _MAX_UNDERESTIMATE_FACTOR:
        [(size,)] = rows.agg(_hash_table_size_expr(rows)).collect()
    return _broadcast_if_within_limit(rows, size)


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has too many rows for one task.

    The check is approximate, so use it only to choose between plans that give the same result.
    The threshold is `MAX_ROWS_PER_KEY`, or the session's skew join threshold if that is lower.
    """
    spark = rows.sparkSession
    keys_df = rows.select(*key)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    skew_threshold = parse_bytes(
        spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    )
    row_limit = min(MAX_ROWS_PER_KEY, skew_threshold // _DEFAULT_ROW_BYTES + 1)
    if estimate_size_bytes(keys_df) <= 8 * row_limit:
        return False
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / row_limit)
    counts = keys_df.sample(fraction, seed=0).groupBy(*key).count()
    return not counts.filter(F.col("count") >= fraction * row_limit).isEmpty()


def _get_bloom_word_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and two-bit mask for a key."""
    digest = f"xxhash64({', '.join(key)})"
    bits = (
        f"shiftleft(1L, int(shiftright({digest}, {shift}) & 63))" for shift in (32, 40)
    )
    return F.expr(f"pmod({digest}, {_FILTER_WORDS})"), F.expr(" | ".join(bits))


class KeySet:
    """The distinct keys of a DataFrame, used to semi-join or anti-join large tables.

    The keys are checkpointed and measured. Up to `MAX_BROADCAST_BYTES` they are broadcast to avoid
    shuffling the large table. They are also pushed down to its scan, which then skips most of a
    clustered table: the lowest `MAX_LISTED_KEYS` as an IN list, and the rest as a single range.
    IDs tend to increase over time, so the list covers a load's few old keys and the range covers
    its many new ones.

    For larger sets a Bloom filter is broadcast instead, and only the rows that pass it are
    shuffled for the exact join.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self.key = list(key)
        self.rows = materialize(rows.selectExpr(*key).distinct())
        dtypes = dict(self.rows.dtypes)
        literals = {
            name: _SQL_LITERAL_TEMPLATES.get(dtypes[name], "NULL").format(name)
            for name in key
        }
        non_null_df = self.rows.dropna()
        lowest_keys = (
            non_null_df.orderBy(*key)
            .selectExpr(*literals.values())
            .take(MAX_LISTED_KEYS)
        )
        in_clauses = [
            f"{name} IN ({', '.join(dict.fromkeys(values))})"
            for name, values in zip(key, zip(*lowest_keys))
            if values[0]
        ]
        fits_in_list = len(lowest_keys) < MAX_LISTED_KEYS
        self._filter_suffices = fits_in_list and (
            not lowest_keys or len(in_clauses) == len(key) == 1
        )
        if fits_in_list:
            size = 0
            predicate = " AND ".join([str(bool(lowest_keys)), *in_clauses])
        else:
            max_key_expr = F.expr(f"max_by({literals[key[0]]}, {key[0]})")
            [(size, max_key)] = non_null_df.agg(
                _hash_table_size_expr(non_null_df), max_key_expr
            ).collect()
            range_clause = f"{key[0]} BETWEEN {lowest_keys[-1][0]} AND {max_key}"
            predicate = f"{in_clauses[0]} OR {range_clause}" if max_key else "true"
        self._pushed = F.expr(predicate)
        self._side = _broadcast_if_within_limit(non_null_df, size)
        bloom_fits = _FILTER_WORDS * _FILTER_ROW_BYTES <= MAX_BROADCAST_BYTES
        self._needs_filter = (
            size > MAX_BROADCAST_BYTES
            and bloom_fits
            and _is_broadcast_enabled(non_null_df)
        )

    @cached_property
    def _filter(self) -> DataFrame:
        word, mask = _get_bloom_word_and_mask(self.key)
        bloom_df = self._side.groupBy(word.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return F.broadcast(materialize(bloom_df))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        filtered_df = rows.filter(self._pushed)
        if self._filter_suffices:
            return filtered_df
        # The Bloom filter needs matching key types: equal values of different types hash differently.
        if self._needs_filter and set(self.rows.dtypes) <= set(rows.dtypes):
            word, mask = _get_bloom_word_and_mask(self.key)
            might_contain = (word == F.col("_word")) & (
                mask.bitwiseAND(F.col("_bits")) == mask
            )
            filtered_df = filtered_df.join(self._filter, might_contain, "left_semi")
        return filtered_df.join(self._side, self.key, "left_semi").selectExpr(
            *rows.columns
        )

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti-join)."""
        return rows.join(self._side, self.key, "left_anti").selectExpr(*rows.columns)


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join against a table that was aggregated to one row per key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, but it would
    reuse the partitioning of an aggregate on the same key. Wrapping the join key in a no-op
    expression hides that partitioning from the planner, at no cost when the table is broadcast.
    """
    lookup_df = table.withColumns(
        {name: F.expr(f"greatest({name}, {name})") for name in key}
    )
    return rows.join(lookup_df, list(key), how)


def with_match_flag(
    rows: DataFrame, other: DataFrame, key: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column indicating whether the key exists in `other`. Null keys never match."""
    other_keys_df = other.select(*key).distinct().withColumn(flag, F.lit(True))
    return lookup(rows, other_keys_df, key).withColumn(
        flag, F.expr(f"{flag} IS NOT NULL")
    )


def join_effective_version(
    rows: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    day: str,
    calendar: Period | None = None,
    **aggregations: Expression,
) -> DataFrame:
    """Point-in-time join: add aggregates over the versions of each row's key valid on its `day`.

    Versions run from `valid_from` to `valid_to` inclusive and may overlap; the aggregates are null
    where no version applies. The range join runs once per distinct key and day, so its input per
    key is bounded by the number of calendar days. The results are then equi-joined back, so
    overlapping versions never duplicate rows.

    If the number of versions per key is unbounded, pass a `calendar` that covers all days. The
    range join is then binned by month, which spreads a hot key across many tasks.
    """
    key_dates = rows.select(*key, day).distinct()
    join_keys = list(key)
    if calendar:
        join_keys.append("_month")
        start = f"greatest(valid_from, DATE '{calendar.first}')"
        end = f"least(valid_to, DATE '{calendar.last}')"
        months = F.expr(
            f"explode(sequence(trunc({start}, 'MONTH'), {end}, INTERVAL 1 MONTH))"
        )
        # Small inputs can fan out into many pairs, so Spark must not coalesce these partitions by size.
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        versions = versions.filter(f"{start} <= {end}").withColumn("_month", months)
        versions = versions.repartition(num_partitions, *join_keys).hint("merge")
        key_dates = key_dates.withColumn("_month", F.trunc(day, "MONTH")).repartition(
            num_partitions, *join_keys
        )
    effective_df = (
        key_dates.join(versions, join_keys)
        .filter(f"{day} BETWEEN valid_from AND valid_to")
        .groupBy(*key, day)
        .agg(*aliased_columns(**aggregations))
    )
    return lookup(rows, effective_df, [*key, day])


def unseen(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `stored`, using a null-safe anti-join."""
    key_struct = F.expr(f"struct({', '.join(key)}) AS _identity")
    return (
        rows.select("*", key_struct)
        .join(stored.select(key_struct), "_identity", "left_anti")
        .drop("_identity")
    )
