"""SentencePiece encoding with sampled segmentations (subword regularization) and lossless decoding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat_ws,
    lit,
    raise_error,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import as_strings, list_array
from tillhouse.llm.columns import (
    temp_column_name,
    with_copy_numbers,
    with_struct_fields,
)
from tillhouse.llm.piece_lattice import PieceVocabulary
from tillhouse.llm.tasks import Fields, make_text_udf

ENCODING_SCHEMA = "piece_ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN"


def with_sampled_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.5,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text in full and add ``piece_ids``, ``n_pieces`` and ``lossless`` (whether the ids round-trip).

    A segmentation is sampled in proportion to its probability raised to the power ``alpha``: 0 samples uniformly, and
    large values approach the most likely segmentation. Sampling depends only on ``seed``, the ``key`` columns and the
    text, so reruns and duplicate rows get the same result. Use a different seed for each epoch.

    Texts are not normalized, and out-of-vocabulary characters fall back to bytes. Null text gives null ids and zero
    pieces, and empty text gives an empty array. An empty input returns an empty result. The model file is read once on
    the driver and shipped with the tasks.
    """
    model = Path(model_file).read_bytes()

    def encode(texts: pa.Array, seeds: pa.Array) -> Fields:
        vocabulary = _load_vocabulary(model)
        sizes, ids = vocabulary.sample(texts, seeds.to_numpy().view(np.uint64), alpha)
        lossless = pc.equal(
            vocabulary.spell(sizes, ids), texts.cast(pa.large_binary())
        ).fill_null(True)
        return {
            "piece_ids": list_array(sizes, ids, texts.is_null()),
            "n_pieces": sizes,
            "lossless": lossless,
        }

    encode_udf = make_text_udf(
        docs.sparkSession, encode, ENCODING_SCHEMA, streamed=True
    )
    return with_struct_fields(
        docs, encode_udf("text", xxhash64(lit(seed), *key)), ENCODING_SCHEMA
    )


def encode_training_pieces(
    docs: DataFrame, model_file: str, seed: int = 0
) -> DataFrame:
    """Replace the text with piece ids from :func:`with_sampled_pieces`, sampling each duplicate row independently.

    Because the text is dropped, the job fails if any row's ids do not decode back to it.
    """
    copy_col = temp_column_name("copy")
    encoded = with_sampled_pieces(
        with_copy_numbers(docs, copy_col),
        model_file,
        seed=seed,
        key=("doc_id", copy_col),
    )
    round_trip_error = raise_error(
        concat_ws(" ", lit("the pieces do not spell document"), "doc_id")
    )
    validated_ids = when(col("lossless"), col("piece_ids")).otherwise(round_trip_error)
    return encoded.withColumn("piece_ids", validated_ids).drop(
        "text", "lossless", copy_col
    )


def with_decoded_text(
    df: DataFrame, model_file: str, output_col: str = "text"
) -> DataFrame:
    """Decode ``piece_ids`` into ``output_col``. A null array decodes to null.

    Null elements and control pieces are skipped, and invalid UTF-8 is replaced with U+FFFD. An id outside the
    vocabulary raises an error.
    """
    model = Path(model_file).read_bytes()

    def decode(id_lists: pa.Array) -> Fields:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = as_strings(
            _load_vocabulary(model).spell(sizes, id_lists.flatten().to_numpy())
        )
        return {"text": pa.array(texts, pa.string(), mask=id_lists.is_null())}

    decode_udf = make_text_udf(df.sparkSession, decode, "text STRING")
    return df.withColumn(output_col, decode_udf(array_compact("piece_ids"))["text"])


@lru_cache(2)
def _load_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)
