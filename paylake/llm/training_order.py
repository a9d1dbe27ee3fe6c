"""Token sequences of fixed length, written as binary shards in a shuffled training order.

A keyed permutation gives every sequence its place in the order without sorting
by random numbers and without a table of places: a reader can compute where any
sequence lies, and a training run that stops at place p resumes at byte
``p % per_shard * stride`` of shard ``p // per_shard``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.common import load, stored
from paylake.llm.wordbpe import WordMemo, text_groups, word_bpe
from paylake.session import run_dir


def permute(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """The places of ``index`` in a keyed permutation of ``range(size)``.

    A Feistel network permutes the next power of four; values that fall outside
    ``size`` go through it again until they land inside (cycle-walking).
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.SeedSequence(key).generate_state(rounds, np.uint64)
    place, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        left, right = place[open_] >> np.uint64(half), place[open_] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        place[open_] = left << np.uint64(half) | right
        open_ = open_[place[open_] >= size]
    return place.astype(np.int64)


def pack(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """``part, n, n_tokens, doc_ids, tokens``: documents one after another, cut into sequences of ``length`` tokens.

    An end token follows every document and fills the last sequence of each
    partition. ``tokens`` holds little-endian 16-bit ids. A null or empty text
    contributes its end token only.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        if len(bpe.tokens) > 1 << 16:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        end = np.uint16(len(bpe.tokens) - 1).tobytes()
        memo = WordMemo(bpe, lambda ids: ids.astype("<u2").tobytes())
        part, n, stride = TaskContext.get().partitionId(), 0, 2 * length
        held, owners = b"", []  # tokens not written yet; each document in them with the byte where it ends

        def rows(data: bytes, real: int) -> pa.RecordBatch:
            nonlocal n, owners
            cuts, ids, first = range(0, len(data), stride), [], 0
            for a in cuts:
                while owners[first][1] <= a:
                    first += 1
                last = first
                while last + 1 < len(owners) and owners[last][1] < a + stride:
                    last += 1
                ids.append([d for d, _ in owners[first:last + 1]])
            out = pa.RecordBatch.from_arrays([
                pa.array([part] * len(cuts), pa.int32()), pa.array(range(n, n + len(cuts)), pa.int64()),
                pa.array([min(length, (real - a) // 2) for a in cuts], pa.int32()), pa.array(ids, pa.list_(pa.int64())),
                pa.array([data[a:a + stride] for a in cuts], pa.binary())], ["part", "n", "n_tokens", "doc_ids", "tokens"])
            n += len(cuts)
            owners = [(d, at - len(data)) for d, at in owners if at > len(data)]
            return out

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group in text_groups(texts):
                pieces, at = [held], len(held)
                for k, each in zip(group, memo.look_up([bpe.split(texts[k]) for k in group])):
                    pieces.append(b"".join(each) + end)
                    at += len(pieces[-1])
                    owners.append((doc_ids[k], at))
                data = b"".join(pieces)
                whole = len(data) // stride * stride
                held = data[whole:]
                if whole:
                    yield rows(data[:whole], whole)
        if held:
            yield rows(held + end * ((stride - len(held)) // 2), len(held))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        packed, "part int, n long, n_tokens int, doc_ids array<long>, tokens binary")


def write_shards(sequences: DataFrame, path: str, key: int, per_shard: int = 4096) -> DataFrame:
    """Write packed sequences below ``path`` in the order of ``key``; returns where each one lies.

    One row per sequence: ``slot`` (its place), ``shard`` (file name),
    ``byte_offset``, ``n_tokens``, ``doc_ids`` and ``crc32`` of its bytes. Every
    shard is written by one task under a temporary name and then renamed, so a
    repeated task replaces it by the same bytes. No documents give no shards.
    """
    spark = sequences.sparkSession
    parts = sequences.groupBy("part").agg(F.count("*").alias("size"))
    # A few numbers for each input partition.
    starts = stored(parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"), "size"), "packed_parts")
    total = starts.agg(F.sum("size")).first()[0] or 0

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permute(batch.column(0).to_numpy(zero_copy_only=False), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot // per_shard), pa.array(slot), *batch.columns[1:]], ["shard", "slot", "n_tokens", "doc_ids", "tokens"])

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        attempt, file, current = TaskContext.get().taskAttemptId(), None, None
        names = lambda shard: (f"{folder}/.{shard:08d}.{attempt}", f"{folder}/{shard:08d}.bin")

        def close() -> None:
            if file is not None:
                file.close()
                store.move(*names(current))

        for batch in batches:
            shards, tokens = batch.column(0).to_pylist(), batch.column(4).to_pylist()
            for shard, data in zip(shards, tokens):
                if shard != current:
                    close()
                    current, file = shard, store.open_output_stream(names(shard)[0])
                file.write(data)
            slots = batch.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.array(f"{s:08d}.bin" for s in shards), pa.array(slots % per_shard * len(tokens[0]) if tokens else slots),
                batch.column(2), batch.column(3), pa.array(map(zlib.crc32, tokens), pa.int64())],
                ["slot", "shard", "byte_offset", "n_tokens", "doc_ids", "crc32"])
        close()

    if total:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
    ordered = (sequences.join(starts.select("part", "start"), "part")
               .select((F.col("start") + F.col("n")).alias("at"), "n_tokens", "doc_ids", "tokens")
               .mapInArrow(placed, "shard long, slot long, n_tokens int, doc_ids array<long>, tokens binary")
               .repartitionByRange("shard").sortWithinPartitions("slot"))
    return stored(ordered.mapInArrow(written, "slot long, shard string, byte_offset long, n_tokens int, doc_ids array<long>, crc32 long"), "shard_index")


def run_training_shards(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, length: int = 2048, key: int = 20250101) -> DataFrame:
    """Tokenise every document and write all sequences in training order below a new folder."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = stored(pack(load(spark, tables_dir, "documents"), tokenizer, length), "packed_sequences")
    path = run_dir(spark, "training_shards")
    return write_shards(sequences, path if "://" in path or path.startswith("file:") else f"file://{path}", key).withColumn("folder", F.lit(path))
