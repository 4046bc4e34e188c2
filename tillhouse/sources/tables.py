"""The interface to the tables that reports read, and a basic implementation backed by a Parquet folder."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import schemas
from tillhouse.store import (
    ANALYSIS_TABLES,
    TX_DOCUMENT,
    TX_ITEM,
    TX_OTHER,
    TX_PAYMENT,
    PhysicalTable,
    FactStore,
)


class Tables(ABC):
    """Read access to the control tables and the fact store. See :mod:`tillhouse.sources.schemas` for definitions."""

    @abstractmethod
    def control_table(self, table: schemas.Table) -> DataFrame:
        """Read a non-fact table."""

    @abstractmethod
    def stacked(self, physical_table: PhysicalTable) -> DataFrame:
        """Read one of the four wide fact tables."""

    @property
    @abstractmethod
    def store(self) -> FactStore:
        """All fact tables."""

    @property
    def export_files(self) -> DataFrame:
        return self.control_table(schemas.EXPORT_FILES)

    @property
    def load_runs(self) -> DataFrame:
        return self.control_table(schemas.LOAD_RUNS)

    @property
    def source_roster(self) -> DataFrame:
        return self.control_table(schemas.SOURCE_ROSTER)

    @property
    def load_ledger(self) -> DataFrame:
        return self.control_table(schemas.LOAD_LEDGER)

    @property
    def lifecycle_events(self) -> DataFrame:
        return self.control_table(schemas.LIFECYCLE_EVENTS)

    @property
    def operation_events(self) -> DataFrame:
        return self.control_table(schemas.OPERATION_EVENTS)

    @property
    def export_requests(self) -> DataFrame:
        return self.control_table(schemas.EXPORT_REQUESTS)

    @property
    def audit_probes(self) -> DataFrame:
        return self.control_table(schemas.AUDIT_PROBES)

    @property
    def tx_item(self) -> DataFrame:
        return self.stacked(TX_ITEM)

    @property
    def tx_document(self) -> DataFrame:
        return self.stacked(TX_DOCUMENT)

    @property
    def tx_payment(self) -> DataFrame:
        return self.stacked(TX_PAYMENT)

    @property
    def tx_other(self) -> DataFrame:
        return self.stacked(TX_OTHER)


class TableFolder(Tables):
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder. Unused tables need not exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def control_table(self, table: schemas.Table) -> DataFrame:
        return self._spark.read.schema(table.schema).parquet(
            f"{self._folder}/{table.name}.parquet"
        )

    def stacked(self, physical_table: PhysicalTable) -> DataFrame:
        return self.control_table(
            schemas.Table(physical_table.name, physical_table.schema)
        )

    @property
    def store(self) -> FactStore:
        return FactStore(ANALYSIS_TABLES, self.stacked)
