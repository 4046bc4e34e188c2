"""Status event logging for loads and downloads.

Events are written to a plain append-only table outside any transaction, so failed jobs are still recorded.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse import outcomes as oc
from tillhouse.frames import create_literal_df
from tillhouse.sources.hadoop import HadoopFolder
from tillhouse.sources.schemas import OPERATION_EVENTS


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the control tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Operation:
    """A running load or download. The job sets ``status``, ``error_message`` and ``failed_stage`` before it ends."""

    operation_type: str
    request_id: str | None = None
    requested_date: str | None = None
    source_folder: str | None = None
    operation_id: str = field(default_factory=lambda: f"op-{uuid.uuid4().hex}")
    started_at: datetime = field(default_factory=utc_now)
    status: str = oc.COMPLETED
    error_message: str | None = None
    failed_stage: str | None = None


class OperationLog:
    """Reads and appends to the ``operation_events`` table under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def events(self) -> DataFrame:
        if not HadoopFolder(self._spark, self._root).has(OPERATION_EVENTS.name):
            return create_literal_df(self._spark, OPERATION_EVENTS.schema)
        reader = self._spark.read.schema(OPERATION_EVENTS.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self._root}/{OPERATION_EVENTS.name}")

    @contextmanager
    def track(self, operations: Sequence[Operation]) -> Iterator[None]:
        """Log the start and final status of ``operations``. An exception marks them all as failed and is re-raised."""
        self._record(operations, {"status": oc.STARTED})
        try:
            yield
        except Exception as error:
            failure_fields = {
                "status": oc.FAILED,
                "error_message": str(error),
                "failed_stage": "job",
            }
            self._record(operations, {**failure_fields, "finished_at": utc_now()})
            raise
        self._record(operations, {"finished_at": utc_now()})

    def append(self, events_df: DataFrame) -> None:
        """Append events. Each write uses its own directory, because concurrent appends to a shared one conflict."""
        events_df.write.parquet(
            f"{self._root}/{OPERATION_EVENTS.name}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        )

    def _record(
        self, operations: Sequence[Operation], overrides: Mapping[str, object]
    ) -> None:
        common_fields = {
            "component": "tillhouse",
            "instance_id": self._spark.sparkContext.applicationId,
            "updated_at": utc_now(),
            "timeout_report_sent": False,
            "crash_suspected": False,
        }
        first_seq = time.time_ns()
        events = [
            {
                "event_seq": first_seq + offset,
                **vars(operation),
                **common_fields,
                **overrides,
            }
            for offset, operation in enumerate(operations)
        ]
        self.append(
            create_literal_df(self._spark, OPERATION_EVENTS.schema, events).coalesce(1)
        )
