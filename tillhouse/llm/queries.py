"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    floor,
    get,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from tillhouse.llm.fingerprints import with_fingerprint, with_text_difference
from tillhouse.llm.language_model import fit_language_model, with_language_scores
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.manifest import build_manifest, verify_documents
from tillhouse.llm.mixing import (
    compute_repetition_rates,
    compute_source_sizes,
    with_copy_counts,
    with_round_robin_weights,
)
from tillhouse.llm.neighbours import with_next_text
from tillhouse.llm.pieces import with_sampled_pieces
from tillhouse.llm.quality_classifier import fit_quality_classifier, with_quality_scores
from tillhouse.llm.quality_rules import fit_quality_model, with_quality_verdicts
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_counts import with_token_counts
from tillhouse.llm.token_files import read_token_documents, write_token_files
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    match_listed_rule,
    mine_url_rules,
    with_url_verdicts,
)
from tillhouse.llm.whitening import (
    Whitening,
    fit_whitening,
    identity_error,
    with_whitened,
)
from tillhouse.scratch import new_scratch_path

LISTED_URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_REPETITION = 2
CONTEXT_TOKENS = 512
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"
END_ID = 1
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FIXED_POINT_SCALE = 1024
FIXED_POINT_OFFSET = 100_000
WHITENED_COMPONENTS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def mixing_rates(docs: DataFrame) -> DataFrame:
    """Return the repetition rate of each source of ``docs`` in the production data mix."""
    return compute_repetition_rates(
        with_round_robin_weights(compute_source_sizes(docs), SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_REPETITION,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = _read_texts(spark, data_dir)
    return with_quality_verdicts(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, using the listed rules' results as labels to mine additional rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = pages.withColumn(
        "verdict", match_listed_rule(col("url"), LISTED_URL_RULES)["verdict"]
    )
    return with_url_verdicts(pages, LISTED_URL_RULES, mine_url_rules(labelled)).drop(
        "url"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one code point or, for long lines, one word."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the data mix."""
    docs = read_table(spark, data_dir, "documents")
    mixed = with_copy_counts(docs, mixing_rates(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram language model trained on six of seven folds."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    model = fit_language_model(docs.where(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = with_language_scores(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on two of three folds, using only positive labels."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    trusted_ids = read_table(spark, data_dir, "labels").where(
        (col("quality") == 1) & ~_in_fold(1, of=3)
    )
    return with_quality_scores(
        docs, fit_quality_classifier(docs.where(~col("held_out")), trusted_ids)
    ).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and whether it exceeds the context length."""
    counts = with_token_counts(
        _read_texts(spark, data_dir), tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def neighbouring_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document's ``text`` with the ``next_text`` in descending id order. Null text is treated as empty."""
    return with_next_text(_read_texts(spark, data_dir).fillna({"text": ""}))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited``, and compute the similarity of ``text`` to ``edited`` and ``next_text``."""
    docs = with_fingerprint(with_fingerprint(docs), "edited_fingerprint", "edited")
    docs = with_text_difference(
        with_text_difference(docs, "text", "edited", "edit"),
        "text",
        "next_text",
        "to_next",
    )
    return docs.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        col("edit.likeness").alias("near_edited"),
        col("to_next.likeness").alias("near_next"),
        size("edit.removed").alias("paragraphs_removed"),
        size("edit.added").alias("paragraphs_added"),
        col("edit.cells").alias("cells_needed"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and verify it with a round-trip decode."""
    return with_sampled_pieces(
        _read_texts(spark, data_dir), tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    ).drop("text")


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    out = out or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir),
        tokenizer_path(WORD_BPE_FILE, tokenizer_dir),
        out,
        END_ID,
    )
    documents = read_token_documents(spark, out, as_bytes=True)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def audit_copy(
    docs: DataFrame, copied_docs: DataFrame, out: str | None = None
) -> DataFrame:
    """Build a manifest of ``docs`` and verify each row of ``copied_docs`` against it."""
    results = verify_documents(
        build_manifest(docs, MANIFEST_COLUMNS, out=out), copied_docs
    )
    siblings = array_join(
        transform("proof", lambda step: concat(step["left"], step["right"])), ""
    )
    proof_hash = sha2(siblings, 256).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert embeddings to fixed point, whiten them, and return one row per leading component of each valid vector.

    A vector is invalid if any element is too large for 64 bits. ``deviation`` is null if it overflows.
    """

    def to_fixed_point(value: Column) -> Column:
        scaled = value.cast("double") * FIXED_POINT_SCALE
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + FIXED_POINT_OFFSET)

    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", to_fixed_point)
    )
    model = fit_whitening(embeddings, n_components=WHITENED_COMPONENTS)
    whitened = with_whitened(
        embeddings.withColumn("deviation", _scaled_squared_distance(model)), model
    )
    # With a non-outer explode, Spark would infer a filter and whiten every vector a second time to evaluate it.
    exploded = whitened.select(
        "vec_id", "deviation", posexplode_outer("whitened").alias("place", "whitened")
    )
    return exploded.dropna(subset="place").select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), col("place")).alias(
            "explained"
        ),
        lit(identity_error(embeddings, model)).alias("identity_error"),
    )


def _scaled_squared_distance(model: Whitening) -> Column:
    """Return an integer vector's squared distance from the mean, scaled by the squared count to stay an exact integer."""
    count = lit(model.count)
    sums = lit([str(total) for total in model.sums]).try_cast("array<bigint>")
    diffs = zip_with(
        "embedding",
        sums,
        lambda value, total: try_subtract(try_multiply(value, count), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
