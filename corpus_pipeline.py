"""Turn raw documents into training token ids: quality filtering, deduplication, source mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but the last
preserve the input columns, whatever their names; the last overwrites any that share a name with its output columns.
Every stage handles texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.line_dedup import without_repeated_lines
from tillhouse.llm.mixing import mix
from tillhouse.llm.pieces import encode_training_pieces
from tillhouse.llm.quality_rules import (
    Thresholds,
    fit_quality_model,
    keep_good_documents,
)
from tillhouse.llm.queries import (
    PIECE_MODEL_FILE,
    mixing_rates,
    read_table,
    tokenizer_path,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tasks import shuffle_cleanup
from tillhouse.scratch import new_scratch_path, releasing_stashes
from tillhouse.session import build_session
from tillhouse.sources.hadoop import HadoopFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good_documents(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, then drop documents that this leaves too short for the quality rules.

    Recomputes ``n_chars``. Null texts, empty texts and duplicate rows pass through unchanged.
    """
    deduplicated_df = without_repeated_lines(
        docs, min_words_left=Thresholds().min_words
    )
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Null and empty texts form one group, as do duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Copies keep their ``doc_id``."""
    return mix(docs, mixing_rates(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Losslessly encode each text as piece ids, preserving nulls. Each copy of a row is sampled independently."""
    return encode_training_pieces(docs, tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mix", mix_sources),
    ("sampled_pieces", encode_pieces),
]


class StageReport(NamedTuple):
    """Summary of a stage run. Written last, as ``<stage>.json``, so it also serves as the completion marker."""

    stage: str
    #: The input table directory.
    corpus: str
    #: The path of the stage's output table.
    table: str
    rows_in: int
    rows_out: int


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` via :func:`run_stages`. ``out`` defaults to a new shared scratch directory."""
    *_, final_report = run_stages(
        spark, sf_dir, out or new_scratch_path(spark, "corpus")
    )
    return spark.read.parquet(final_report.table)


def run_stages(spark: SparkSession, sf_dir: str, out: str) -> Iterator[StageReport]:
    """Write each stage's output as a Parquet table under ``out``, and yield its report.

    Stages already completed in ``out`` are skipped, so use a new directory whenever the corpus changes. Raises
    ``FileExistsError`` if ``out`` holds results for a different input directory. A partially written table is left in
    place, and the stage writes to a new path next to it.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = HadoopFolder(spark, out)
    corpus_uri = HadoopFolder(spark, sf_dir).uri
    for name, stage in STAGES:
        if not output_dir.has(f"{name}.json"):
            table_path = f"{output_dir.uri}/{name}" + (
                f"-{uuid.uuid4().hex[:8]}" if output_dir.has(name) else ""
            )
            with releasing_stashes(spark):
                result_df = stage(spark, docs, sf_dir)
                with shuffle_cleanup(spark):
                    result_df.write.parquet(table_path)
            report = StageReport(
                name,
                corpus_uri,
                table_path,
                docs.count(),
                spark.read.parquet(table_path).count(),
            )
            output_dir.publish(f"{name}.json", json.dumps(report._asdict()))
        report = StageReport(**json.loads(output_dir.read(f"{name}.json")))
        if report.corpus != corpus_uri:
            raise FileExistsError(f"{out} holds the results for {report.corpus}")
        docs = spark.read.parquet(report.table)
        yield report


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="where Spark runs, such as local[8]")
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for all results; name it again to resume",
    )
    args = parser.parse_args()
    for report in run_stages(build_session(args.master), args.data, args.out):
        print(json.dumps(report._asdict()), flush=True)


if __name__ == "__main__":
    main()
