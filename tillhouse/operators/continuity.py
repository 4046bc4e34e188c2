"""Checks across consecutive records: balance discontinuities and periods with unsent fiscal documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, struct, when

from tillhouse import record_types as rt
from tillhouse.functions.retail import (
    DOCUMENT_KEY,
    TOTAL_TYPE,
    amount_or_zero,
    has_type,
    transaction_timestamp,
)
from tillhouse.layouts import ID
from tillhouse.operators.joins import join_skewed_lookup
from tillhouse.operators.loyalty import CARD_STATUSES, COUNTER_KEY, GIFT_CARD_TYPE
from tillhouse.operators.ordered import (
    with_preceding_max,
    with_row_number,
    with_running_sum,
)
from tillhouse.scratch import stash

_REGISTER_KEY = ["source_folder", "cash_register_code"]


def find_balance_discontinuities(other_records: DataFrame) -> DataFrame:
    """Find counter changes whose balance differs from the previous balance, across all shops, plus the change amount.

    Gift card activations are excluded because they set the balance directly.
    """
    order_by = ["moment", "source_folder", ID]
    card_key = [*DOCUMENT_KEY, "card_or_client_code"]
    derived_columns = {
        "moment": transaction_timestamp(),
        "reported_value": amount_or_zero("value_after_changes"),
        "change": amount_or_zero("change_amount"),
    }
    changes = other_records.where(
        has_type(rt.COUNTER_CHANGE) & col("counter_code").isNotNull()
    ).withColumns(derived_columns)
    changes = stash(changes.select(*card_key, ID, *COUNTER_KEY, *derived_columns))
    expected = col("previous.reported_value") + col("change")
    lagged = with_preceding_max(
        changes, COUNTER_KEY, order_by, "previous", struct(*order_by, "reported_value")
    )

    activates_gift_card = (col("card_type") == GIFT_CARD_TYPE) & (
        col("new_card_status") == CARD_STATUSES["active"]
    )
    activations = (
        other_records.where(has_type(rt.CARD_STATUS) & activates_gift_card)
        .groupBy(*DOCUMENT_KEY, "card_number")
        .min(ID)
    )
    is_activation = ((col("change") == 0) & (col("activated_at") < col(ID))).eqNullSafe(
        True
    )
    return (
        join_skewed_lookup(
            lagged.where(expected != col("reported_value")),
            activations.toDF(*card_key, "activated_at"),
            card_key,
            "left",
        )
        .where(~is_activation)
        .select(
            "source_folder",
            ID,
            *COUNTER_KEY,
            col("previous.source_folder").alias("previous_source"),
            col("previous")[ID].alias("previous_id"),
            expected.cast(TOTAL_TYPE).alias("expected_value"),
            "reported_value",
            (col("reported_value") - expected).cast(TOTAL_TYPE).alias("difference"),
        )
    )


def find_unsent_periods(other_records: DataFrame) -> DataFrame:
    """Find each register's runs of consecutive reports in which its fiscal device had unsent documents.

    This is a gaps-and-islands grouping: a new group starts after each report with a zero count, so each period
    includes the report that clears it.
    """
    raw_count = col("unreported_docs_count")
    unsent = col("unsent")
    derived_columns = {
        "moment": transaction_timestamp(),
        "unsent": when(raw_count.rlike(r"^[0-9]{1,18}\z"), raw_count.try_cast("long")),
        "age": datediff("transaction_date", "earliest_unreported_doc_datetime").cast(
            "long"
        ),
    }
    reports = other_records.where(has_type(*rt.DEVICE_REPORTS)).withColumns(
        derived_columns
    )
    reports = reports.select(
        *_REGISTER_KEY, ID, "transaction_type", "exchange_error_codes", *derived_columns
    )
    reports = stash(reports.dropna(subset=["cash_register_code", "moment", "unsent"]))
    order_by = ["moment", ID, "transaction_type"]
    cleared_flag = (unsent == 0).cast("long")
    last_report = F.max(when(unsent > 0, struct(*order_by, "exchange_error_codes")))
    aggregates = {
        "started_at": F.min("moment"),
        "cleared_at": F.max(when(unsent == 0, col("moment"))),
        "reports": count_if(unsent > 0),
        "peak_documents": F.max(unsent),
        "oldest_days": F.max(when(unsent > 0, col("age"))),
        "last_error_codes": last_report["exchange_error_codes"],
    }
    periods = (
        with_running_sum(reports, _REGISTER_KEY, order_by, "cleared", cleared_flag)
        .groupBy(*_REGISTER_KEY, (col("cleared") - cleared_flag).alias("piece"))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .where(col("reports") > 0)
    )
    return with_row_number(stash(periods), _REGISTER_KEY, ["piece"], "spell_no").select(
        *_REGISTER_KEY, "spell_no", *aggregates
    )
