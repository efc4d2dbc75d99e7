"""Parse, validate and deduplicate receipt events in both formats, and derive receipt state.

These are pure transformations that work on both micro-batches and the full history.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.functions.columns import aliased_columns
from spendloom.functions.parsing import UTC_INSTANT, TextFormat
from spendloom.functions.payloads import (
    integer_field,
    parse_json_object,
    quantity_field,
    string_field,
)
from spendloom.operators.common.rows import (
    DedupRule,
    computed_once,
    keep_first,
    keep_last,
)
from spendloom.operators.model.receipts import QUALITY_STATUSES
from spendloom.session import get_shuffle_partitions

LEGACY_TOPIC = "wms.receipts.v1"
CURRENT_TOPIC = "wms.receipts.v2"

CREATED = "receipt.created"
CORRECTED = "receipt.corrected"
CANCELLED = "receipt.cancelled"

MESSAGE_KEY = ["topic", "partition_no", "offset_no"]
ARRIVAL_ORDER = ["arrived_at", "partition_no", "offset_no"]
EVENT_KEY = ["identity", "topic"]
EVENT_VALUES = "order_id line_no received_at_utc qty_received quality_status warehouse_code".split()

# Keep the duplicate that reached the broker first, regardless of processing order.
FIRST_ARRIVAL_PRECEDENCE = DedupRule(EVENT_KEY, ARRIVAL_ORDER, last_wins=False)


def _enum_format(*allowed_values: str) -> TextFormat:
    return TextFormat("|".join(map(re.escape, allowed_values)))


# String formats required by the event contract.
_UUID_FORMAT = TextFormat("[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_WAREHOUSE_CODE_FORMAT = TextFormat("WH-[0-9]{2}")
_ORDER_ID_FORMAT = TextFormat("PO[0-9]+")
_EVENT_TYPE_FORMAT = _enum_format(CREATED, CORRECTED, CANCELLED)
_QUALITY_STATUS_FORMAT = _enum_format(*QUALITY_STATUSES)
_NON_EMPTY_FORMAT = TextFormat("(?s).+")


def _parse_and_validate(
    messages: DataFrame, topic: str, fields: dict[str, Column], rules: dict[str, str]
) -> DataFrame:
    """Extract `fields` from the payloads of a topic and validate them against `rules`.

    `errors` lists the failed rules in ascending order, or just 'json' if the payload is not a JSON
    object. A rule that evaluates to null fails. Parsing costs far more than a shuffle and a topic
    has few partitions, so messages are repartitioned first. In batch mode, that shuffle also
    drops duplicate rows.
    """
    error_exprs = ", ".join(
        f"if({rule}, NULL, '{name}')" for name, rule in sorted(rules.items())
    )
    topic_messages = messages.filter(f"topic = '{topic}'")
    num_partitions = get_shuffle_partitions(messages.sparkSession)
    return (
        (
            topic_messages.repartition(num_partitions)
            if topic_messages.isStreaming
            else topic_messages.distinct()
        )
        .withColumn("body", parse_json_object("payload"))
        .transform(computed_once)
        .select(
            *MESSAGE_KEY,
            "arrived_at",
            "payload",
            *aliased_columns(is_json="body IS NOT NULL", **fields),
        )
        .transform(computed_once)
        .withColumn(
            "errors", F.expr(f"if(is_json, concat_ws(',', {error_exprs}), 'json')")
        )
        .drop("is_json")
    )


def parse_legacy_messages(messages: DataFrame) -> DataFrame:
    """Parse legacy messages into the receipt schema, adding `errors`. `event_id` is optional."""
    fields = {
        "event_id": string_field("body", "event_id", _NON_EMPTY_FORMAT),
        "order_id": string_field("body", "order", _NON_EMPTY_FORMAT),
        "line_no": integer_field("body", "line"),
        "received_at_utc": string_field("body", "ts", UTC_INSTANT),
        "qty_received": quantity_field("body", "qty"),
        "quality_status": string_field("body", "status", _QUALITY_STATUS_FORMAT),
        "warehouse_code": string_field("body", "warehouse", _NON_EMPTY_FORMAT),
    }
    rules = {name: f"{name} IS NOT NULL" for name in EVENT_VALUES}
    rules |= {"line_no": "line_no >= 1", "qty_received": "qty_received > 0"}
    return _parse_and_validate(messages, LEGACY_TOPIC, fields, rules)


def parse_current_messages(messages: DataFrame) -> DataFrame:
    """Parse current-format messages, listing event contract violations in `errors`."""
    string_formats = {
        "event_id": _UUID_FORMAT,
        "event_type": _EVENT_TYPE_FORMAT,
        "occurred_at": UTC_INSTANT,
        "produced_at": UTC_INSTANT,
        "receipt_id": "STRING",
        "warehouse_code": _WAREHOUSE_CODE_FORMAT,
        "order_id": _ORDER_ID_FORMAT,
        "item_id": "STRING",
        "uom_code": "STRING",
        "quality_status": _QUALITY_STATUS_FORMAT,
    }
    integer_bounds = {
        "schema_version": "= 2",
        "receipt_version": ">= 1",
        "line_no": ">= 1",
    }
    quantity_bounds = {
        "qty_received": "> 0",
        "qty_accepted": ">= 0",
        "qty_rejected": ">= 0",
    }

    fields = {
        name: string_field("body", name, fmt) for name, fmt in string_formats.items()
    }
    fields |= {name: integer_field("body", name) for name in integer_bounds}
    fields |= {name: quantity_field("body", name) for name in quantity_bounds}
    rules = {name: f"{name} IS NOT NULL" for name in string_formats}
    rules |= {
        name: f"{name} {bound}"
        for name, bound in (integer_bounds | quantity_bounds).items()
    }
    all_quantities_valid = " AND ".join(rules[name] for name in quantity_bounds)
    rules["qty_sum"] = (
        f"if({all_quantities_valid}, qty_accepted + qty_rejected = qty_received, true)"
    )
    return (
        _parse_and_validate(messages, CURRENT_TOPIC, fields, rules)
        .withColumnRenamed("occurred_at", "received_at_utc")
        .drop("schema_version")
    )


def get_valid_events(parsed_messages: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return parsed_messages.filter("errors = ''").drop("payload", "errors")


def get_invalid_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw payloads and errors."""
    return parsed_messages.filter("errors != ''").select(
        *MESSAGE_KEY, "arrived_at", "payload", "errors"
    )


def with_dedup_key(events: DataFrame) -> DataFrame:
    """Add the deduplication key `identity`: the event id if present, otherwise all its values."""
    value_exprs = ", ".join(EVENT_VALUES).replace(
        "received_at_utc", "unix_micros(received_at_utc)"
    )
    return events.withColumn(
        "identity",
        F.expr(f"coalesce('id:' || event_id, to_json(struct({value_exprs})))"),
    )


def get_latest_receipt_state(events: DataFrame) -> DataFrame:
    """Return the latest version of each receipt from deduplicated current-format events.

    Warehouse terminal clocks are unreliable, so events are ordered by version only. Cancelled
    receipts are kept, with their quantities set to 0.
    """
    versions = keep_first(events, ["receipt_id", "receipt_version"], ARRIVAL_ORDER)
    is_cancelled = f"event_type = '{CANCELLED}'"
    return keep_last(
        versions, ["receipt_id"], ["receipt_version"], versions_seen="count(*)"
    ).selectExpr(
        *"receipt_id receipt_version event_id order_id line_no item_id uom_code".split(),
        "warehouse_code",
        "received_at_utc",
        *(
            f"if({is_cancelled}, 0, {name}) AS {name}"
            for name in ("qty_received", "qty_accepted", "qty_rejected")
        ),
        "quality_status",
        f"{is_cancelled} AS is_cancelled",
        "versions_seen",
    )


def get_deduplicated_current_events(messages: DataFrame) -> DataFrame:
    """Return valid, deduplicated current-format events from the full history, in batch mode."""
    return FIRST_ARRIVAL_PRECEDENCE.winners(
        with_dedup_key(get_valid_events(parse_current_messages(messages)))
    )
