"""SentencePiece encoding that tracks each piece's byte offsets in the original text.

Encoding and decoding each take a single pass with no shuffle. The model is a fixed-size file, so it is broadcast.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from incident_atlas.llm.batches import to_list_array, slice_batches
from incident_atlas.llm.pieces.tokenizer import Tokenizer
from incident_atlas.llm.texts import TEXT_BYTES

DEFAULT_MODEL = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a model, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(docs: DataFrame, model: bytes, *, round_trip: bool = False) -> DataFrame:
    """Tokenize each row into ``doc_id, ids, offsets``. With ``round_trip``, also return the ``decoded`` text.

    Token IDs match the sentencepiece library's output for the full text, without sampling or BOS/EOS tokens.
    Piece ``i`` covers the UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. When several pieces share a source
    character, the last gets its span and the others get empty spans. Null or empty text has no IDs and offsets ``[0]``.
    There is no length limit. Duplicate rows and rows with a null ``doc_id`` are encoded normally, other columns are
    ignored, and empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(broadcast_model.value)
        for batch in slice_batches(batches):
            ids, offsets = zip(*map(tokenizer.encode, batch["data"].to_pylist()))
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids),
                "offsets": to_list_array(offsets),
            }
            if round_trip:
                columns["decoded"] = pa.array(map(tokenizer.decode, ids), pa.string())
            yield pa.record_batch(columns)

    schema = (
        f"{docs.select('doc_id').schema.toDDL()}, ids ARRAY<INT>, offsets ARRAY<INT>"
    )
    texts = docs.selectExpr("doc_id", f"{TEXT_BYTES} AS data")
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded STRING" if round_trip else schema
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, text``, skipping null token IDs and treating a null array as empty."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(broadcast_model.value)
        for batch in slice_batches(batches):
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            texts = map(
                tokenizer.decode,
                np.split(batch["ids"].flatten().to_numpy(), end_offsets[:-1]),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    token_ids = encoded.selectExpr(
        "doc_id", "CAST(array_compact(coalesce(ids, array())) AS ARRAY<INT>) AS ids"
    )
    return token_ids.mapInArrow(
        decode_batches, f"{encoded.select('doc_id').schema.toDDL()}, text STRING"
    )
