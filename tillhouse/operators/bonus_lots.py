"""Used, expired and outstanding amounts per bonus counter.

Every credit is a *lot* with a validity window in days, and every debit consumes the valid lots in FIFO order. If the
windows never restrict a debit, the counter's balances follow from running sums. Other counters must be replayed
sequentially, but the data is skewed: one shop card may have a large share of all records. Spark therefore
pre-aggregates the history first:

- The same lots are valid all day, so a day's debits reduce to two amounts: their peak deficit against that day's valid
  credits, which older lots must cover, and the remainder, which is always covered.
- In a long history, consecutive lots are summed into blocks, per validity window. This is exact unless a debit ends
  inside a block with several valid windows. Only those ambiguous blocks are then split, and the counter is replayed.
"""

from __future__ import annotations

import sys
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    greatest,
    least,
    length,
    lit,
    posexplode,
    size,
    struct,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import record_types as rt
from tillhouse.functions.expressions import zero_if_null
from tillhouse.functions.fields import parse_sql
from tillhouse.functions.retail import TOTAL_TYPE, has_type
from tillhouse.layouts import Kind
from tillhouse.operators.joins import join_skewed_lookup, filter_by_keys
from tillhouse.operators.loyalty import COUNTER_KEY, HISTORY_ORDER, get_bonus_changes
from tillhouse.operators.ordered import with_row_number, with_running_sum
from tillhouse.scratch import stash

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A history starts with at most ``2**BLOCK_BITS`` blocks, and a block is split into at most that many sub-blocks.
BLOCK_BITS = 14

_AMOUNT_COLUMNS = ["credited", "used", "uncovered", "expired", "outstanding"]
_COUNTERS_PER_BATCH = 5000


def compute_bonus_balances(
    other_records: DataFrame, today: date, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Compute each counter's credited, used, uncovered, expired and outstanding amounts from records before ``today``.

    A shortfall is reported as ``uncovered`` and never carried forward. ``block_bits`` does not affect the result.
    """
    history = _build_history(other_records, today)
    bits = length(F.bin(F.max("position"))).alias("bits")
    history = stash(
        join_skewed_lookup(
            history,
            history.groupBy("counter").agg(
                bits, _has_validity_constraints().alias("bound")
            ),
            ["counter"],
        )
    )
    balances = _summed(history.where("NOT bound"), today), _replay_history(
        history.where("bound"), today, block_bits
    )
    return DataFrame.unionByName(*balances).select(
        "counter.*", *[col(name).cast(TOTAL_TYPE) for name in _AMOUNT_COLUMNS]
    )


def _has_validity_constraints() -> Column:
    """Return an aggregate that checks whether any of a counter's debits may encounter an inactive or expired lot."""
    is_lot = col("change") > 0
    debit_day = when(col("change") < 0, col("day"))
    # A lot with a timestamp can only be followed by debits from the same day or later.
    may_be_inactive = is_lot & ~(col("spell.timed") & (col("begins") <= col("day")))
    debit_before_activation = F.max(when(may_be_inactive, col("begins"))) > F.min(
        debit_day
    )
    debit_after_expiry = F.min(when(is_lot, col("ends"))) <= F.max(debit_day)
    return (debit_before_activation | debit_after_expiry).eqNullSafe(True)


def _summed(history: DataFrame, today: date) -> DataFrame:
    """Compute balances from running sums: the peak deficit is uncovered, and the other debits consume lots FIFO."""
    change = col("change")
    credit = greatest(change, lit(0))
    uncovered = greatest(F.max("lead"), lit(0)).cast(TOTAL_TYPE)
    used = F.sum(credit - change).cast(TOTAL_TYPE) - uncovered
    deficits = with_running_sum(
        history, ["counter"], ["position"], "lead", -change
    ).groupBy("counter")
    totals = stash(
        deficits.agg(
            F.sum(credit).alias("credited"),
            used.alias("used"),
            uncovered.alias("uncovered"),
        )
    )

    lots = with_running_sum(
        history.where(change > 0), ["counter"], ["position"], "so_far", change
    )
    remaining = least(greatest(col("so_far") - col("used"), lit(0)), change).cast(
        TOTAL_TYPE
    )
    expired_lots = join_skewed_lookup(
        lots.where(col("ends") <= _to_epoch_day(today)), totals, ["counter"]
    )
    return (
        totals.join(
            expired_lots.groupBy("counter").agg(F.sum(remaining).alias("expired")),
            "counter",
            "left",
        )
        .withColumns(zero_if_null("expired"))
        .withColumn("outstanding", col("credited") - col("used") - col("expired"))
    )


def _replay_history(history: DataFrame, today: date, block_bits: int) -> DataFrame:
    change = col("change")
    lots = history.where(change >= 0).withColumn("bits", _refine_block_bits(block_bits))
    block = expr("shiftleft(shiftright(position, bits), bits)")
    columns = [
        f"counter {history.schema['counter'].dataType.simpleString()}",
        "unclear ARRAY<BIGINT>",
    ]
    schema = StructType.fromDDL(
        ", ".join([*columns, *(f"{name} {TOTAL_TYPE}" for name in _AMOUNT_COLUMNS)])
    )
    replay = partial(
        _replay_counters, today=_to_epoch_day(today), schema=to_arrow_schema(schema)
    )

    debits, resolved = _aggregate_debits(history), []
    while True:
        blocks = lots.groupBy(
            "counter",
            "spell",
            lit(1).alias("phase"),
            block.alias("block"),
            "begins",
            "ends",
        )
        events = blocks.agg(F.sum(change).alias("amount")).unionByName(
            debits, allowMissingColumns=True
        )
        sorted_events = events.repartition("counter").sortWithinPartitions(
            "counter", "spell", "phase", "block"
        )
        replayed = stash(
            sorted_events.drop("spell", "phase").mapInArrow(replay, schema)
        )
        resolved.append(replayed.where(size("unclear") == 0))
        unresolved = replayed.where(size("unclear") > 0).select("counter", "unclear")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved).drop("unclear")
        bits = when(
            array_contains("unclear", block), _refine_block_bits(block_bits)
        ).otherwise(col("bits"))
        lots = stash(
            join_skewed_lookup(lots, unresolved, ["counter"])
            .withColumn("bits", bits)
            .drop("unclear")
        )
        debits = stash(filter_by_keys(debits, unresolved, "counter"))


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def _refine_block_bits(block_bits: int) -> Column:
    return greatest(col("bits") - block_bits, lit(0))


def _build_history(other_records: DataFrame, today: date) -> DataFrame:
    """Return each ``change`` with its ``position``, validity window and ``spell`` (a run of same-day records).

    Records without a timestamp sort first regardless of their day, so each one forms its own spell.
    """

    def parse_validity_day(column: str) -> Column:
        return unix_date(
            when(has_type(rt.BONUS_ACCRUAL), expr(parse_sql(column, Kind.DATE)))
        )

    # Clamp the bounds: all dates after today are equivalent to each other and to a missing end date.
    min_day = lit(_to_epoch_day(date.min))
    max_day = lit(_to_epoch_day(today))
    day_columns = {
        "day": unix_date("transaction_date"),
        "begins": least(
            coalesce(parse_validity_day("activation_date"), min_day), max_day
        ),
        "ends": least(parse_validity_day("expiration_date"), max_day + 1),
    }
    changes = (
        get_bonus_changes(other_records)
        .where(col("transaction_date") < today)
        .withColumns(day_columns)
    )
    changes = stash(
        changes.select(
            struct(*COUNTER_KEY).alias("counter"),
            *HISTORY_ORDER,
            "change",
            *day_columns,
        )
    )
    has_timestamp = col("moment").isNotNull()
    spell = struct(
        has_timestamp.alias("timed"),
        when(has_timestamp, col("day")).otherwise(col("position")).alias("at"),
    )
    return stash(
        with_row_number(changes, ["counter"], HISTORY_ORDER)
        .withColumn("spell", spell)
        .drop(*HISTORY_ORDER)
    )


def _aggregate_debits(history: DataFrame) -> DataFrame:
    """Aggregate each spell's debits into two amounts: one applied before its lots (``phase`` 0) and one after."""
    change, day = col("change"), col("day")
    effective_changes = history.where(
        (change < 0) | (col("begins") <= day) & (day < col("ends"))
    )
    peak_deficit = greatest(F.max("lead"), lit(0))
    debited = -F.sum(least(change, lit(0)))
    return (
        with_running_sum(
            effective_changes, ["counter", "spell"], ["position"], "lead", -change
        )
        .groupBy("counter", "spell", "day")
        .agg(
            array(
                peak_deficit.cast(TOTAL_TYPE),
                lit(None),
                (debited - peak_deficit).cast(TOTAL_TYPE),
            ).alias("amounts")
        )
        .select(
            "counter", "spell", "day", posexplode("amounts").alias("phase", "amount")
        )
        .where(col("amount") > 0)
    )


def _replay_counters(
    batches: Iterator[pa.RecordBatch], today: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    events = (event for batch in batches for event in batch.to_pylist())
    results = []
    for counter, counter_events in groupby(events, itemgetter("counter")):
        results.append({"counter": counter, **_play(counter_events, today)})
        if len(results) == _COUNTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(results, schema)
            results = []
    yield pa.RecordBatch.from_pylist(results, schema)


def _play(events: Iterable[dict], today: int) -> dict:
    """Replay one counter's events and return its amounts, plus any blocks too coarse to give an exact result."""
    totals = dict.fromkeys(_AMOUNT_COLUMNS, Decimal(0))
    ambiguous_blocks = set()
    lots_by_window = defaultdict(deque)
    for event in events:
        if event["block"] is None:
            valid_queues = [
                lots
                for (begins, ends), lots in lots_by_window.items()
                if begins <= event["day"] < ends
            ]
            shortfall = _consume_lots(event["amount"], valid_queues, ambiguous_blocks)
            totals["used"] += event["amount"] - shortfall
            totals["uncovered"] += shortfall
        elif event["amount"]:
            totals["credited"] += event["amount"]
            lots = lots_by_window[event["begins"], event["ends"]]
            if lots and lots[-1]["block"] == event["block"]:
                lots[-1]["amount"] += event["amount"]
            else:
                lots.append(event)
    for (_, ends), lots in lots_by_window.items():
        totals["expired" if ends <= today else "outstanding"] += sum(
            lot["amount"] for lot in lots
        )
    return {**totals, "unclear": sorted(ambiguous_blocks)}


def _consume_lots(
    amount: Decimal, queues: list[deque], ambiguous_blocks: set[int]
) -> Decimal:
    """Deduct ``amount`` from the lot queues, oldest block first, and return the uncovered remainder."""
    while amount and (queues := [lots for lots in queues if lots]):
        block = min(lots[0]["block"] for lots in queues)
        oldest_queues = [lots for lots in queues if lots[0]["block"] == block]
        if len(oldest_queues) > 1 and amount < sum(
            lots[0]["amount"] for lots in oldest_queues
        ):
            ambiguous_blocks.add(block)
        for lots in oldest_queues:
            consumed = min(amount, lots[0]["amount"])
            amount, lots[0]["amount"] = amount - consumed, lots[0]["amount"] - consumed
            if not lots[0]["amount"]:
                lots.popleft()
    return amount
