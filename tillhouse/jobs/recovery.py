"""Close operations left open by a crashed process."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tillhouse.operators.operations import (
    STALE_TIMEOUT,
    mark_stale_abandoned,
    aggregate_events,
)
from tillhouse.operators.ordered import with_row_number
from tillhouse.scratch import materialize
from tillhouse.sources.operation_log import OperationLog, utc_now


def recover_operations(
    log: OperationLog, now: datetime | None = None, timeout: timedelta = STALE_TIMEOUT
) -> int:
    """Append an "abandoned" event for each open operation inactive past ``timeout``, and return the count."""
    operations = mark_stale_abandoned(
        aggregate_events(log.events()), now or utc_now(), timeout
    )
    abandoned = materialize(operations.where("recovered").drop("recovered"))
    if count := abandoned.count():
        numbered = with_row_number(abandoned, [], ["operation_id"], "event_seq")
        log.append(numbered.withColumn("event_seq", col("event_seq") + time.time_ns()))
    return count
