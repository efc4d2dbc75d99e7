"""Model for the risk that an order line will not arrive on time and in full.

A logistic regression combines target-encoded supplier and category history with order features:
urgency, lead time, size, seasonality and late quantity increases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.decimals import safe_ratio
from spendloom.operators.common.joins import lookup
from spendloom.operators.model.line_fact import ORDER_TYPE_EMERGENCY, ORDER_TYPE_URGENT
from spendloom.operators.model.lines import LINE_KEY
from spendloom.operators.model.rates import BASE_CURRENCY
from spendloom.operators.model.suppliers import MASTER_ID_COL
from spendloom.sources.scratch import materialize

# Line features that are available before any delivery.
LINE_FEATURES = {
    "is_urgent": f"order_type <=> '{ORDER_TYPE_URGENT}'",
    "is_emergency": f"order_type <=> '{ORDER_TYPE_EMERGENCY}'",
    "is_import": f"currency != '{BASE_CURRENCY}'",
    "qty_was_raised": "qty > first_qty",
    "log_qty": "log1p(qty)",
    "log_notice_days": "log1p(greatest(datediff(planned_delivery_date, order_date), 0))",
    "season_cos": "cos(2 * pi() * dayofyear(planned_delivery_date) / 365.25)",
    "season_sin": "sin(2 * pi() * dayofyear(planned_delivery_date) / 365.25)",
}
TARGET_ENCODING_KEYS = {"supplier": MASTER_ID_COL, "category": "category"}
FEATURES = [*LINE_FEATURES, *(f"{name}_log_odds" for name in TARGET_ENCODING_KEYS)]
NUM_FOLDS = 5

# Prior weight, in lines, that shrinks encodings with little history toward the global miss rate.
SMOOTHING_PRIOR_LINES = 20


def with_line_features(lines: DataFrame) -> DataFrame:
    """Add `LINE_FEATURES` to priced lines that have a `first_qty` column."""
    return lines.select(
        "*",
        *aliased_columns(
            **{name: f"CAST({sql} AS DOUBLE)" for name, sql in LINE_FEATURES.items()}
        ),
    )


def _with_log_odds(
    df: DataFrame,
    name: str,
    stats_df: DataFrame,
    key: list[str],
    global_miss_rate: float,
) -> DataFrame:
    """Add the miss rate from `stats_df` as `<name>_share`, and the smoothed `<name>_log_odds`."""
    misses = f"coalesce(misses, 0) + {0.5 + SMOOTHING_PRIOR_LINES * global_miss_rate}D"
    hits = f"coalesce(lines - misses, 0) + {0.5 + SMOOTHING_PRIOR_LINES * (1 - global_miss_rate)}D"
    return lookup(df, stats_df, key).selectExpr(
        *df.columns,
        f"try_divide(misses, lines) AS {name}_share",
        f"ln(({misses}) / ({hits})) AS {name}_log_odds",
    )


def _compute_out_of_fold_stats(fold_stats: DataFrame, key: str) -> DataFrame:
    """For each key and fold, sum the line and miss counts over all other folds."""
    out_of_fold_sums = [
        f"sum({col}) OVER (PARTITION BY {key}) - {col} AS {col}"
        for col in ("lines", "misses")
    ]
    return fold_stats.selectExpr(key, "fold", *out_of_fold_sums)


@dataclass(frozen=True)
class RiskModel:
    """A trained risk model. Input rows need a supplier master ID, a category and the line features.

    Attributes:
        miss_share: Miss rate over all training lines, or None if there were no training lines.
        records: For each of `TARGET_ENCODING_KEYS`, the training `lines` and `misses` per value.
        weights: The `intercept` and the coefficient of each feature.
    """

    miss_share: float | None
    records: dict[str, DataFrame]
    weights: dict[str, float]

    @classmethod
    def train(cls, train_df: DataFrame) -> RiskModel:
        """Fit the model on order lines labelled with `missed`. The input is read several times.

        Target encoding would leak the labels of the lines it is computed from. To prevent this,
        lines are split into folds and each is encoded with statistics from the other folds.
        """
        fold = F.pmod(F.xxhash64(*LINE_KEY), F.lit(NUM_FOLDS))
        train_df = train_df.withColumn("fold", fold)
        count_aggs = aliased_columns(lines="count(*)", misses="count_if(missed)")
        sum_aggs = aliased_columns(lines="sum(lines)", misses="sum(misses)")
        fold_stats, encoding_stats = {}, {}
        for name, key in TARGET_ENCODING_KEYS.items():
            fold_stats[name] = materialize(
                train_df.groupBy(key, "fold").agg(*count_aggs)
            )
            encoding_stats[name] = fold_stats[name].groupBy(key).agg(*sum_aggs)
        [(global_miss_rate,)] = (
            fold_stats["category"]
            .agg(safe_ratio("sum(misses)", "sum(lines)"))
            .collect()
        )
        if global_miss_rate is None:
            return cls(None, encoding_stats, {})

        for name, key in TARGET_ENCODING_KEYS.items():
            out_of_fold_stats = _compute_out_of_fold_stats(fold_stats[name], key)
            train_df = _with_log_odds(
                train_df, name, out_of_fold_stats, [key, "fold"], global_miss_rate
            )
        feature_vector = array_to_vector(F.array(*FEATURES))
        model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50).fit(
            train_df.select(
                *aliased_columns(features=feature_vector, label="double(missed)")
            )
        )
        weights = dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        return cls(
            global_miss_rate, encoding_stats, weights | {"intercept": model.intercept}
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted `risk`, and a `baseline_risk` based only on the supplier's miss rate."""
        if self.miss_share is None:
            null_risk = "CAST(NULL AS DOUBLE)"
            return df.select(
                "*", *aliased_columns(baseline_risk=null_risk, risk=null_risk)
            )
        encoded_df = df
        for name, key in TARGET_ENCODING_KEYS.items():
            encoded_df = _with_log_odds(
                encoded_df, name, self.records[name], [key], self.miss_share
            )
        log_odds = self.weights["intercept"] + sum(
            F.col(f) * self.weights[f] for f in FEATURES
        )
        baseline = F.coalesce("supplier_share", F.lit(self.miss_share))
        return encoded_df.select(
            *df.columns,
            *aliased_columns(baseline_risk=baseline, risk=1 / (1 + F.exp(-log_odds))),
        )


def evaluate_predictions(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for `risk` and `baseline_risk`.

    For the AUC, predictions are binned to four decimal places, which bounds the window size.
    """
    bin_window = Window.partitionBy("predictor").orderBy("bin")
    return (
        scored_df.unpivot(
            ["missed"], ["risk", "baseline_risk"], "predictor", "predicted"
        )
        .filter("predicted IS NOT NULL")
        .groupBy("predictor", *aliased_columns(bin="round(predicted, 4)"))
        .agg(
            *aliased_columns(
                misses="double(count_if(missed))",
                hits="double(count_if(NOT missed))",
                squared_error="sum(pow(predicted - int(missed), 2))",
            )
        )
        .withColumn("hits_below", F.sum("hits").over(bin_window) - F.col("hits") / 2)
        .groupBy("predictor")
        .agg(
            *aliased_columns(
                line_count="bigint(sum(misses + hits))",
                roc_auc=safe_ratio(
                    "sum(misses * hits_below)", "sum(misses) * sum(hits)"
                ),
                mean_squared_error="sum(squared_error) / sum(misses + hits)",
            )
        )
    )
