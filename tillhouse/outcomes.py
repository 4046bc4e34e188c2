"""Constants for file outcomes, file version stages and operation statuses."""

# Outcomes of a queued file.
EMPTY = "empty_response"
RECOVERED = "recovered"
QUARANTINED = "file_quarantined"
DUPLICATE = "duplicate"
PARSE_ERROR = "file_parse_error"
ALREADY_PROCESSED = "already_processed"
NO_TRANSACTIONS = "no_transactions"
LOAD_ERROR = "file_load_error"
CORRECTED = "corrected"
NEW = "new"

#: Outcomes that update the store and the ledger.
COMMIT_OUTCOMES = [NEW, CORRECTED]
#: Outcomes that count as errors.
FAILURE_OUTCOMES = [EMPTY, QUARANTINED, PARSE_ERROR, LOAD_ERROR]
#: Outcomes of files whose records were already ingested by an earlier load.
NO_OP_OUTCOMES = [RECOVERED, DUPLICATE, ALREADY_PROCESSED]

#: Error reported for a source that had no queued file in a run.
NO_RESPONSE = "no_response"

# Stages of a file version. A pending version was committed by a load that stopped before recording its completion.
STAGE_PENDING = "pending_finalize"
STAGE_PARSE_FAILED = "parse_failed"
STAGE_COMPLETED = "completed"

# Statuses of a load or download.
STARTED = "started"
COMPLETED = "completed"
PARTIAL = "partial"
FAILED = "failed"
ABANDONED = "abandoned"
RUNNING_STATUSES = [STARTED, "queued", "processing", "timeout_reported"]
UNSUCCESSFUL_STATUSES = [FAILED, PARTIAL, ABANDONED]
