"""Byte-pair encoding of documents to token ids, and decoding back to text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load
from paylake.llm.wordbpe import WordMemo, text_groups, word_bpe


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (columns doc_id and text).

    ``decoded`` is the text that the ids stand for: the tokens with a space
    between them, as for files that name no decoder. A null or empty text has no
    ids and decodes to an empty text. Repeated rows give repeated results.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        if bpe.library.decoder is not None:
            raise ValueError(f"{tokenizer} names a decoder; only plain token sequences are supported")
        memo = WordMemo(bpe, lambda ids: ids.astype(np.int32).tobytes())
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in text_groups(texts):
                ids = [np.frombuffer(b"".join(each), np.int32) for each in memo.look_up([bpe.split(texts[n]) for n in part])]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                decoded = [" ".join(map(bpe.tokens.__getitem__, i.tolist())) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.slice(part.start, len(part)), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(coded, "doc_id long, ids array<int>, decoded string")


def run_encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document and report lengths and digests of both forms."""
    return coded_digests(load(spark, tables_dir, "documents"), tokenizer)


def coded_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_and_decode(docs, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
