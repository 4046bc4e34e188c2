"""Roll back files that were loaded before their skip marker arrived.

Later files may have corrected or duplicated such a file, so its source is rolled back to the version before it, using
the history of replaced rows, and the source's other files are reprocessed. This takes one additional commit. Other
sources are unaffected, and manual loads and repairs are preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from tillhouse.concurrency import run_concurrently
from tillhouse.file_format import FileFormat
from tillhouse.frames import create_literal_df
from tillhouse.functions.keys import logical_key
from tillhouse.jobs.loading import stage_listing
from tillhouse.layouts import RECORD_KEY_ID_FIRST
from tillhouse.operators.inventory import (
    RUN_FILE_KEY,
    Listing,
    is_queued,
    get_marked_file_names,
)
from tillhouse.operators.joins import broadcast_if_small, null_safe_join
from tillhouse.scratch import materialize, persist_with_metrics, stash
from tillhouse.sources.deliveries import Deliveries
from tillhouse.sources.fact_tables import LINEAGE_COLUMNS
from tillhouse.sources.landing import Run
from tillhouse.sources.schemas import DELIVERY_LOG, LEDGER, QUARANTINE, STAGES, Table
from tillhouse.sources.warehouse import (
    MANUAL_LOAD_COLUMN,
    FACTS,
    WarehouseUpdate,
    WarehouseSnapshot,
)


def find_prematurely_loaded_sources(
    snapshot: WarehouseSnapshot, new_listing: Listing
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(version, sources)`` for sources that already processed a file whose marker is in ``new_listing``.

    Sources are grouped by rollback version, which is the last commit before they processed such a file.
    """
    if not (new_listing.marked_runs and snapshot.commit.has(DELIVERY_LOG)):
        return
    delivery_log = snapshot.read(
        DELIVERY_LOG, [(run_id,) for run_id in new_listing.marked_runs]
    )
    processed_files = delivery_log.where(is_queued()).join(
        get_marked_file_names(new_listing.files), RUN_FILE_KEY
    )
    sources = processed_files.groupBy("source_folder").agg(
        F.min("base_version").alias("base_version")
    )
    sources, metrics = persist_with_metrics(
        materialize, sources, versions=collect_set("base_version")
    )
    for version in sorted(metrics.versions):
        yield version, broadcast_if_small(
            sources.where(col("base_version") == version).select("source_folder")
        )


def stage_reload(
    update: WarehouseUpdate,
    version: int,
    sources: DataFrame,
    new_listing: Listing,
    get_deliveries: Callable[[Sequence[Run]], Deliveries],
    file_format: FileFormat,
) -> None:
    """Roll ``sources`` back to ``version`` and reprocess their later files, applying the markers in ``new_listing``."""
    snapshot = update.before

    def filter_to_sources(df: DataFrame) -> DataFrame:
        return df.join(sources, "source_folder", "left_semi")

    runs_agg = collect_set(struct("run_id", "requested_date"))
    files, metrics = persist_with_metrics(
        materialize,
        filter_to_sources(snapshot.written_since(DELIVERY_LOG, version)),
        runs=runs_agg,
    )
    current_facts = stash(filter_to_sources(snapshot.written_since(FACTS, version)))
    restore_facts = partial(
        update.put,
        filter_to_sources(snapshot.replaced_since(FACTS, version)),
        deleted=current_facts,
    )
    run_concurrently(
        update.warehouse.spark,
        [restore_facts, *_build_rollback_jobs(update, files, version)],
    )

    deliveries = get_deliveries([Run(*run) for run in metrics.runs])
    logged_files = snapshot.read(
        DELIVERY_LOG, [(run_id,) for run_id, _ in metrics.runs]
    ).select(RUN_FILE_KEY)
    listing = Listing.of(
        files.select(deliveries.listing.columns),
        logged_files.union(new_listing.files.select(RUN_FILE_KEY)),
    )
    stage_listing(update, deliveries, listing, version, file_format)

    # Preserve repairs to records whose lineage is unchanged, and records that were last loaded manually.
    reloaded = filter_to_sources(update.after.written_since(FACTS, version)).select(
        *RECORD_KEY_ID_FIRST, *LINEAGE_COLUMNS
    )
    same_lineage_facts = null_safe_join(
        current_facts.where(~col(MANUAL_LOAD_COLUMN)), reloaded, "left_semi"
    )
    update.put(same_lineage_facts.union(current_facts.where(MANUAL_LOAD_COLUMN)))


def _build_rollback_jobs(
    update: WarehouseUpdate, files: DataFrame, version: int
) -> list[Callable[[], None]]:
    """Return jobs that roll the loader's control tables back to ``version`` for the ``files`` logged after it."""
    snapshot = update.before
    version_keys = files.select(logical_key().alias("logical_key"), "version")

    def restore_ledger() -> None:
        update.keep_replaced(
            LEDGER,
            null_safe_join(
                snapshot.written_since(LEDGER, version), version_keys, "left_semi"
            ),
        )
        update.merge(
            LEDGER,
            snapshot.replaced_since(LEDGER, version).join(
                version_keys, "logical_key", "left_semi"
            ),
            version_keys,
        )

    def build_delete_job(table: Table, keys: DataFrame) -> Callable[[], None]:
        return partial(
            update.merge,
            table,
            create_literal_df(files.sparkSession, table.schema),
            keys,
        )

    log_keys = files.select("run_id", "delivery_seq", "file_name")
    return [
        restore_ledger,
        build_delete_job(STAGES, version_keys),
        build_delete_job(QUARANTINE, version_keys),
        build_delete_job(DELIVERY_LOG, log_keys),
    ]
