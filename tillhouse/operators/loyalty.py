"""Loyalty cards, gift cards and bonus counters. Keys can be skewed: one shop card may be on a large share of receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    struct,
    substring,
    when,
)

from tillhouse import record_types as rt
from tillhouse.functions.expressions import first_matching_label
from tillhouse.functions.retail import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    amount_or_zero,
    distinct_card_numbers,
    has_type,
    transaction_timestamp,
)
from tillhouse.layouts import ID
from tillhouse.operators.documents import get_sales
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.operators.ordered import with_running_sum
from tillhouse.scratch import materialize

#: Prefixes that mark a card list entry as a phone sign-in.
PHONE_PREFIXES = ["@", "#", "$"]
#: Card status codes used by the tills.
CARD_STATUSES = {"inactive": 0, "active": 1, "redeemed": 2}
GIFT_CARD_TYPE = 1
COUNTER_KEY = ["counter_type_code", "counter_code"]
#: Sort key for the records of a counter or card across all shops.
HISTORY_ORDER = ["moment", "source_folder", ID, "transaction_type"]


def explode_card_uses(documents: DataFrame) -> DataFrame:
    """Return one row per sale and distinct ``card`` used in it."""
    return (
        get_sales(documents)
        .where(col("customer_card_numbers").isNotNull())
        .withColumn("card", explode(distinct_card_numbers()))
    )


def aggregate_card_activity(documents: DataFrame) -> DataFrame:
    """Aggregate visits and spending per card. Each card on a receipt is credited with the full total."""
    return (
        explode_card_uses(documents)
        .groupBy("card")
        .agg(
            substring("card", 1, 1).isin(PHONE_PREFIXES).alias("is_phone"),
            count("*").alias("sale_count"),
            F.sum("total").alias("revenue"),
            count_distinct("source_folder").alias("sources"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def get_bonus_changes(other_records: DataFrame) -> DataFrame:
    """Return the records that update a bonus counter, adding the signed ``change`` and the ``moment`` timestamp.

    Sign conventions vary between tills, so the sign is derived from the record type alone.
    """
    is_accrual_or_refund = has_type(rt.BONUS_ACCRUAL, rt.BONUS_REFUND)
    abs_amount = F.abs(
        when(is_accrual_or_refund, amount_or_zero("bonus_amount")).otherwise(
            amount_or_zero("payment_amount")
        )
    )
    change = when(
        has_type(rt.BONUS_ACCRUAL, rt.BONUS_PAYMENT_REVERSAL), abs_amount
    ).otherwise(-abs_amount)
    return other_records.where(
        has_type(
            rt.BONUS_ACCRUAL,
            rt.BONUS_REFUND,
            rt.BONUS_PAYMENT,
            rt.BONUS_PAYMENT_REVERSAL,
        )
        & col("counter_code").isNotNull()
    ).withColumns({"change": change, "moment": transaction_timestamp()})


def build_bonus_statements(other_records: DataFrame) -> DataFrame:
    """Return every bonus counter change with the counter's running balance across all shops."""
    expired = (
        when(has_type(rt.BONUS_REFUND), amount_or_zero("reserved_20"))
        .otherwise(0)
        .cast(AMOUNT_TYPE)
        .alias("expired")
    )
    output_columns = [
        "source_folder",
        ID,
        "transaction_type",
        *COUNTER_KEY,
        "change",
        expired,
    ]
    bonus_changes = materialize(
        get_bonus_changes(other_records).select(*output_columns, "moment")
    )
    with_balance = with_running_sum(
        bonus_changes, COUNTER_KEY, HISTORY_ORDER, "balance", col("change")
    )
    return with_balance.withColumn("balance", col("balance").cast(TOTAL_TYPE)).drop(
        "moment"
    )


def get_card_states(other_records: DataFrame) -> DataFrame:
    """Return each card's current status and expiry date and, for gift cards, the latest balance reported since issue."""
    is_status = has_type(rt.CARD_STATUS)
    sort_key = struct(*HISTORY_ORDER)
    status_sort_key = when(is_status, sort_key)
    counter_sort_key = when(~is_status, sort_key)
    per_card = (
        other_records.where(has_type(rt.CARD_STATUS, rt.COUNTER_CHANGE))
        .withColumn("moment", transaction_timestamp())
        .withColumn(
            "card_number",
            when(is_status, col("card_number")).otherwise(col("card_or_client_code")),
        )
        .where(col("card_number").isNotNull())
        .groupBy("card_number")
        .agg(
            max_by(struct("new_card_status", "card_type"), status_sort_key).alias(
                "last"
            ),
            max_by(
                "new_valid_to", when(col("new_valid_to").isNotNull(), status_sort_key)
            ).alias("valid_to"),
            count_if(is_status).alias("status_changes"),
            max_by(amount_or_zero("value_after_changes"), counter_sort_key).alias(
                "last_value"
            ),
            (F.max(counter_sort_key) > F.min(status_sort_key)).alias(
                "counted_since_issue"
            ),
        )
    )
    is_gift = col("last.card_type").eqNullSafe(GIFT_CARD_TYPE)
    status_conditions = {
        name: col("last.new_card_status") == code
        for name, code in CARD_STATUSES.items()
    }
    return per_card.where(col("status_changes") > 0).select(
        "card_number",
        first_matching_label(status_conditions, otherwise="unknown").alias("status"),
        is_gift.alias("is_gift"),
        "valid_to",
        "status_changes",
        when(is_gift & col("counted_since_issue"), col("last_value")).alias("balance"),
    )


def group_linked_cards(documents: DataFrame) -> DataFrame:
    """Group cards into customers, defined as the connected components of cards that share a receipt.

    Each receipt adds edges from its lowest card number to all its cards, which gives the same components as all pairs.
    """
    card_lists = (
        documents.where(has_type(rt.CLOSING))
        .select("customer_card_numbers")
        .dropna()
        .distinct()
    )
    edges = materialize(
        card_lists.select(distinct_card_numbers().alias("cards"))
        .withColumn("a", array_min("cards"))
        .select("a", explode("cards").alias("b"))
    )
    card_components = materialize(
        edges.select(col("b").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            col("node").alias("card"), coalesce("component", "node").alias("component")
        )
    )
    groups = card_components.groupBy("component").agg(
        F.min("card").alias("group_card"), count("*").alias("group_size")
    )
    return join_skewed_lookup(card_components, groups, ["component"]).drop("component")
