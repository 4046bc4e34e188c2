"""A classified batch of deliveries and the datasets derived from its outcomes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col

from tillhouse import outcomes as oc
from tillhouse.file_format import TILL_FORMAT, FileFormat
from tillhouse.functions.keys import logical_key, version_key
from tillhouse.operators.changes import build_edits
from tillhouse.operators.classification import classify, is_commit, with_saved_state
from tillhouse.operators.decoding import extract_records
from tillhouse.operators.files import parse_files, get_quarantined_versions, verdicts
from tillhouse.operators.inventory import Listing
from tillhouse.operators.joins import broadcast_within, total_bytes
from tillhouse.operators.ledger import build_ledger_entries, diff_manifests
from tillhouse.scratch import materialize, persist_with_metrics
from tillhouse.store import Transform

_COMMIT_COLUMNS = [
    "delivery_seq",
    "run_id",
    "source_folder",
    "requested_date",
    "file_name",
    "received_at",
    "logical_key",
    "content_hash",
    "replaced_at",
]


class FileContents(Protocol):
    """Access to the contents of delivered files. Both methods take rows that identify files by ``delivery_seq``."""

    def hashed(self, selection: DataFrame) -> DataFrame:
        """Add ``content_hash``, ``size_bytes``, and ``parts``, which is opaque to everything but :meth:`fetch`."""

    def fetch(self, selection: DataFrame, line: str | None = None) -> DataFrame:
        """Resolve ``parts`` into ``content``.

        A file may be split into several rows, each with the header and a chunk of its lines; all rows then have
        ``lines_before``. If ``line`` names a line number column, only the chunk containing that line is returned.
        """


@dataclass(frozen=True)
class Batch:
    """A batch of classified deliveries.

    Attributes:
        outcomes: One row per queued file: its identifiers, validation result, ``outcome``, ``records_loaded`` and
            ``replaced_at``.
        verdicts: Validation results, one row per ``content_hash`` that required validation.
        ledger: The ledger entries of the batch's logical files, as they were before the batch.
        per_file: Adds a broadcast hint to a DataFrame of per-file metadata, if the batch is small enough.
    """

    outcomes: DataFrame
    verdicts: DataFrame
    ledger: DataFrame
    contents: FileContents
    per_file: Transform
    file_format: FileFormat = TILL_FORMAT

    @classmethod
    def classify(
        cls,
        listing: Listing,
        contents: FileContents,
        ledger: DataFrame,
        events: DataFrame,
        file_format: FileFormat = TILL_FORMAT,
        manifests: bool = True,
    ) -> Batch:
        """Classify the queued files. If ``manifests`` is false, the batch provides only the outcomes.

        Files are hashed first, so identical content is validated once regardless of file name, and content already in
        the ledger is not validated again. The ledger and events are filtered to the batch's keys at the scan.
        """
        per_file = listing.per_file
        queued = listing.queued().withColumn("logical_key", logical_key())
        keys = per_file(queued.select("logical_key"))
        ledger, events = (
            table.join(keys, "logical_key", "left_semi") for table in (ledger, events)
        )
        versions = contents.hashed(per_file(queued)).withColumn(
            "version_key", version_key()
        )
        files = materialize(with_saved_state(versions, ledger, events))

        unknown_by_hash = files.where(~col("is_known")).groupBy("content_hash")
        unique_files = unknown_by_hash.agg(
            F.min("delivery_seq").alias("delivery_seq"),
            any_value("parts").alias("parts"),
        )
        validated = verdicts(
            contents.fetch(per_file(unique_files)),
            "content_hash",
            file_format,
            manifests,
        )
        validated, summary = persist_with_metrics(
            materialize,
            validated,
            size=total_bytes(validated.drop("transaction_manifest")),
        )
        summary = broadcast_within(validated.drop("transaction_manifest"), summary.size)
        file_summaries = files.join(summary, "content_hash", "left")
        return cls(
            materialize(classify(file_summaries)),
            validated,
            ledger,
            contents,
            per_file,
            file_format,
        )

    def most_commits_of_a_source(self) -> int:
        """Return the maximum number of committed files per source."""
        return (
            self.outcomes.where(is_commit())
            .groupBy("source_folder")
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )

    def records(self) -> DataFrame:
        """Return all records of the committed files."""
        commits = self.outcomes.where(is_commit()).select(
            "delivery_seq", "source_folder", "replaced_at", "parts"
        )
        return extract_records(
            parse_files(self.contents.fetch(self.per_file(commits)), self.file_format),
            self.file_format,
        )

    def entries(self) -> DataFrame:
        """Return each committed file's ledger entry, with its ``run_id``, ``delivery_seq`` and ``replaced_at``."""
        commits = self.per_file(
            self.outcomes.where(is_commit()).select(_COMMIT_COLUMNS)
        )
        manifests = self.verdicts.select("content_hash", "transaction_manifest")
        return build_ledger_entries(
            manifests.join(commits, "content_hash"),
            keep=["run_id", "delivery_seq", "replaced_at"],
        )

    def replaced_entries(self) -> DataFrame:
        """Return the existing manifests that this batch replaces, each with the replacing delivery and its source."""
        first_commits = self.outcomes.where("replaces_saved").select(
            "logical_key", "source_folder", "delivery_seq"
        )
        manifests = self.ledger.select("logical_key", "transaction_manifest")
        return manifests.join(self.per_file(first_commits), "logical_key")

    def edits(self) -> DataFrame:
        """Return all writes and deletes that the batch applies to the store."""
        return build_edits(self.records(), self.replaced_entries())

    def corrections(self) -> DataFrame:
        """Return the ids kept, added and withdrawn per corrected file and table, relative to the replaced version."""
        entries = self.entries()
        replaced = (
            entries.where(col("replaced_at").isNotNull())
            .select("replaced_at", "transaction_manifest")
            .union(
                self.replaced_entries().select("delivery_seq", "transaction_manifest")
            )
            .toDF("delivery_seq", "replaced_manifest")
        )
        return diff_manifests(entries.join(replaced, "delivery_seq"))

    def quarantined(self) -> DataFrame:
        """Return the versions that failed to parse in this batch, with the first error and the bytes containing it."""
        failed = self.outcomes.where(col("outcome") == oc.PARSE_ERROR).drop(
            "db_id", "report_num", "table_counts"
        )
        return get_quarantined_versions(
            self.contents.fetch(self.per_file(failed), line="fault_line")
        )


def get_latest_ledger_entries(entries: DataFrame) -> DataFrame:
    """Return a batch's latest ledger entry for each logical file, with only the ledger's columns."""
    return entries.where(col("replaced_at").isNull()).drop(
        "run_id", "delivery_seq", "replaced_at"
    )
