"""Token counts of whole documents without producing their token ids.

Every distinct pre-token of the corpus is encoded once. Documents then only
contribute how often they use each pre-token, and a join adds up the pieces.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load, stored
from paylake.llm.wordbpe import word_bpe

# Entries that a worker holds before it passes them on.
FLUSH = 200_000


def vocabulary(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Each distinct pre-token with its number of occurrences and its number of pieces."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = word_bpe(tokenizer).split, Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "uses"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(split(value.as_py()))
                if len(seen) >= FLUSH:
                    yield rows()
                    seen.clear()
        yield rows()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_bpe(tokenizer).encode
        for batch in batches:
            pieces = pa.array(map(len, encode(batch.column(0).to_pylist())), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], ["word", "uses", "pieces"])

    words = docs.select(text).mapInArrow(used, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    return stored(words.mapInArrow(counted, "word string, uses long, pieces int"), "token_vocabulary")


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = 100_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (columns doc_id and text).

    The ``frequent`` most used pre-tokens, a table of fixed size, are looked up
    where the documents are read; only rare pre-tokens travel to the join, so no
    join key is common. A null text counts as empty and has no tokens; repeated
    rows are counted one by one.
    """
    spark = docs.sparkSession
    words = vocabulary(docs, tokenizer)
    top = spark.sparkContext.broadcast({r.word: r.pieces for r in words.orderBy(F.desc("uses"), "word").limit(frequent).collect()})

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = word_bpe(tokenizer).split, top.value
        names = ["row", "doc_id", "n_bytes", "word", "n"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            held: list[tuple] = []
            for row, doc_id, text in zip(*(batch.column(k) for k in range(3))):
                row, text = row.as_py(), text.as_py() or ""
                pieces = [known.get(w, w) for w in split(text)]
                rare = Counter(p for p in pieces if p.__class__ is str)
                held.append((row, doc_id.as_py(), len(text.encode()), None, sum(p for p in pieces if p.__class__ is int)))
                held += [(row, None, None, word, n) for word, n in rare.items()]
                if len(held) >= FLUSH:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                    held = []
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    uses = (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
            .mapInArrow(used, "row long, doc_id long, n_bytes long, word string, n long"))
    # The row of a document itself has no word and carries the pieces of its frequent pre-tokens.
    return (uses.join(words.select("word", "pieces"), "word", "left")
            .groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"))
            .drop("row"))


def run_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length ``limit``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(load(spark, tables_dir, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
