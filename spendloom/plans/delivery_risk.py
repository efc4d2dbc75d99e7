"""Training, backtesting and scoring for the delivery risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import named_struct
from spendloom.functions.dates import Period
from spendloom.operators.common.rows import create_df_from_array
from spendloom.operators.delivery.otif import STRICT_OTIF_RULE, filter_receipts_as_of
from spendloom.operators.delivery.risk import (
    LINE_FEATURES,
    TARGET_ENCODING_KEYS,
    RiskModel,
    evaluate_predictions,
    with_line_features,
)
from spendloom.operators.model.items import with_item_labels
from spendloom.operators.model.lines import (
    IS_ACTIVE,
    LINE_KEY,
    get_latest_with_first_qty,
)
from spendloom.operators.model.receipts import with_receipt_totals
from spendloom.operators.model.suppliers import MASTER_ID_COL
from spendloom.plans.model import Model
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import DraftRelease, Release, Warehouse


def save_model(draft: DraftRelease, risk_model: RiskModel) -> None:
    """Save a risk model as tables, so that it is published together with its scores."""
    for name, counts in risk_model.records.items():
        draft.replace(f"risk_{name}_record", counts)
    parameters = named_struct(
        miss_share=F.lit(risk_model.miss_share).cast("double"),
        **{name: F.lit(weight) for name, weight in risk_model.weights.items()},
    )
    parameters_df = create_df_from_array(
        draft.folder.spark, "parameters", F.array(parameters)
    )
    draft.replace("risk_parameters", parameters_df.select("parameters.*"))


def load_model(release: Release) -> RiskModel:
    """Load a risk model written by `save_model`."""
    weights = release["risk_parameters"].first().asDict()
    encoding_tables = {
        name: release[f"risk_{name}_record"] for name in TARGET_ENCODING_KEYS
    }
    return RiskModel(weights.pop("miss_share"), encoding_tables, weights)


def _build_examples(model: Model) -> DataFrame:
    """Build features for every active line, labelled with its delivery outcome at the as-of date."""
    active_lines = model.priced(
        get_latest_with_first_qty(model.valid_line_rows)
    ).filter(IS_ACTIVE)
    base_cols = [
        *LINE_KEY,
        MASTER_ID_COL,
        "category",
        "planned_delivery_date",
        "amount_rub",
    ]
    features = with_line_features(with_item_labels(active_lines, model.catalogue))
    return materialize(
        with_receipt_totals(
            features.select(*base_cols, "qty", *LINE_FEATURES),
            filter_receipts_as_of(model.receipts, model.settings.as_of),
            missed=f"{STRICT_OTIF_RULE.timely_qty()} < qty",
            is_short=f"{STRICT_OTIF_RULE.accepted_qty()} < qty",
        )
    )


def run_backtest(warehouse: Warehouse, model: Model, holdout_period: Period) -> Release:
    """Train on lines due before the holdout period and score the lines due within it.

    Publishes the risk model, `held_out_scores` and the evaluation metrics in `held_out_quality`.
    """
    examples = _build_examples(model)
    risk_model = RiskModel.train(
        examples.filter(f"planned_delivery_date < DATE '{holdout_period.first}'")
    )
    predictions = risk_model.score(
        examples.filter(holdout_period.contains("planned_delivery_date"))
    )
    with warehouse.draft() as draft:
        save_model(draft, risk_model)
        draft.replace(
            "held_out_scores",
            predictions.select(
                *LINE_KEY, MASTER_ID_COL, "missed", "baseline_risk", "risk"
            ),
        )
        draft.replace(
            "held_out_quality", evaluate_predictions(draft["held_out_scores"])
        )
        return draft.publish()


def score_open_lines(warehouse: Warehouse, model: Model) -> Release:
    """Train on all due lines and score the open lines that are not yet due.

    Publishes the risk model and `open_line_risk`.
    """
    examples = _build_examples(model)
    is_due = f"planned_delivery_date <= DATE '{model.settings.as_of}'"
    risk_model = RiskModel.train(examples.filter(is_due))
    predictions = risk_model.score(
        examples.filter(f"is_short AND NOT {is_due}")
    ).selectExpr(
        *LINE_KEY,
        MASTER_ID_COL,
        "planned_delivery_date",
        "amount_rub",
        "baseline_risk",
        "risk",
        "risk * amount_rub AS amount_at_risk_rub",
    )
    with warehouse.draft() as draft:
        save_model(draft, risk_model)
        draft.replace("open_line_risk", predictions)
        return draft.publish(as_of=str(model.settings.as_of))
