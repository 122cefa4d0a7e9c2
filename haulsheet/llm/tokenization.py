"""Encode documents to SentencePiece token ids and decode them back, without a shuffle."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulsheet.llm.batches import slice_batches, text_bytes
from haulsheet.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_model(path: str | None = None) -> Transducer:
    """Load and compile a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The compiled model is serialized with the job, so executors need no access to the file.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return Transducer(model_path.read_bytes())


def _encode(
    model: Transducer, kept: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    # Workers reuse broadcast values across tasks, so storing the encoder there keeps its caches.
    encode = kept.value.get("encoder") or kept.value.setdefault(
        "encoder", model.encoder()
    )
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        encoded = encode([text.decode(errors="replace") for text in texts])
        round_trip_ok = [
            model.decode(ids).encode() == text for ids, text in zip(encoded, texts)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": pa.array(encoded, pa.list_(pa.int32())),
                "n_tokens": pa.array(map(len, encoded), pa.int64()),
                "round_trip": round_trip_ok,
            }
        )


def encode_documents(documents: DataFrame, model: Transducer) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens, round_trip`` for every row, without a shuffle.

    Null and empty texts have no token ids. ``round_trip`` is true if decoding the ids reproduces
    the text. It is false if the model's normalization changes the text, if the text contains the
    model's whitespace marker, or if invalid UTF-8 bytes were replaced with U+FFFD.
    """
    texts = documents.select(
        col("doc_id").cast("long"), text_bytes(col("text")).alias("text")
    )
    return texts.mapInArrow(
        partial(_encode, model, documents.sparkSession.sparkContext.broadcast({})),
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def _decode(
    model: Transducer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = [
            model.decode(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else ""
            for ids in batch["token_ids"]
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})


def decode_documents(encoded: DataFrame, model: Transducer) -> DataFrame:
    """Decode each ``doc_id, token_ids`` row to ``doc_id, text``.

    A null array decodes to an empty string, a null or unknown id to the model's unknown-token
    marker, and each invalid UTF-8 byte to U+FFFD.
    """
    ids = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<long>")
    )
    return ids.mapInArrow(partial(_decode, model), "doc_id long, text string")
