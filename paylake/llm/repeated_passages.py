"""Remove passages that an earlier document already holds, word for word.

Equal windows of words must meet in one index without comparing all documents
with each other. Each window names its shard by the least hash among its runs of
sixteen words: equal windows agree on it, and neighbours mostly share it, so
the text is cut into overlapping pieces. Pieces whose run occurs in one text only are
left out. Every shard gets an FM-index, through which its own pieces are
streamed by backward search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load, stored, text_key
from paylake.llm.fm_index import FMIndex
from paylake.llm.wordhash import EXACT, mixed, word_hashes

# Words in a run that names a shard, and in one that tells whether the edge of a piece is shared.
RUN, EDGE = 16, 32
# Windows in a piece. Only texts that repeat themselves reach it.
PIECE = 48
# Words in one index.
SHARD = 400_000
# A run in more pieces than this has them trimmed to what other texts hold too.
CROWD = 2_000
# Bytes of text that a worker hashes at once, if a single text is not longer.
CHUNK = 4_000_000
# Stands for a missing doc_id, which comes last.
LAST = (1 << 63) - 1
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def hashed_texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of the first text, number of each word's text from there on, and the words' hashes, chunk by chunk."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or b"")
        size += len(held[-1]) + 1
        if size >= CHUNK or i + 1 == len(texts):
            begins, _, words = word_hashes(np.frombuffer(b" ".join(held) + b" ", np.uint8), SPACE, EXACT)
            ends = np.cumsum([len(t) + 1 for t in held])
            yield start, np.searchsorted(ends, begins, "right"), words
            start, held, size = i + 1, [], 0


def pieces(text: np.ndarray, words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the naming run, first word and number of windows of every piece.

    ``text`` tells which text each word belongs to.
    """
    if len(words) < window:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2
    least, length = words, 1
    while length < RUN:
        least = mixed(least[:-length] * np.uint64(0x9E3779B97F4A7C15) + least[length:])
        length *= 2
    runs, width = window - RUN + 1, 1
    while 2 * width <= runs:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (runs - width)], least[runs - width:])
    windows = np.flatnonzero(text[:len(least)] == text[window - 1:])
    if not len(windows):
        return np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2
    names, owner = least[windows], text[windows]
    new = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])))
    size = np.diff(np.append(new, len(windows)))
    parts = -(-size // PIECE)
    skipped = PIECE * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    new = np.repeat(new, parts)
    return names[new], windows[new] + skipped, np.minimum(np.repeat(size, parts) - skipped, PIECE)


def shared_pieces(docs: DataFrame, window: int) -> DataFrame:
    """``a, b, order_id, pieces``: the pieces of each text whose run another text has too, and the text's smallest doc_id."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, text, words in hashed_texts(b["text"]):
                name, first, windows = pieces(text, words, window)
                rows = text[first]
                begin = np.searchsorted(text, rows)
                yield pa.RecordBatch.from_arrays(
                    [*(b[c].take(pa.array(rows + at)) for c in ("a", "b", "order_id")), pa.array(name.view(np.int64)), pa.array((first - begin).astype(np.int32)),
                     pa.array(windows.astype(np.int32))], ["a", "b", "order_id", "name", "first", "windows"])

    cut = stored(docs.mapInArrow(found, "a long, b long, order_id long, name long, first int, windows int"), "text_pieces")
    names = (cut.groupBy("name").agg(F.min("a").alias("low"), F.max("a").alias("high"), F.count("*").alias("uses"))
             .filter("low <> high").select("name", (F.col("uses") > CROWD).alias("crowded")))
    return (cut.join(stored(names, "shared_runs"), "name").groupBy("a", "b")
            .agg(F.min("order_id").alias("order_id"), F.collect_set(F.struct("first", "windows", "name", "crowded")).alias("pieces")))


def with_words(docs: DataFrame, chosen: DataFrame, window: int) -> DataFrame:
    """``a, b, order_id, first, name, crowded, words``: the pieces with the hashes of their words, once for every text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, text, words in hashed_texts(b["text"]):
                count = int(text[-1]) + 1 if len(text) else 0
                lists = b["pieces"].slice(at, count)
                rows, inner = np.repeat(np.arange(count), lists.value_lengths().to_numpy()), lists.flatten()
                first = inner.field("first").to_numpy().astype(np.int64)
                size = inner.field("windows").to_numpy() + window - 1
                begin = np.searchsorted(text, rows) + first
                for low in range(0, len(rows), 5_000):
                    high = min(low + 5_000, len(rows))
                    own = slice(low, high)
                    offsets = np.concatenate([[0], np.cumsum(size[own])])
                    inside = np.arange(offsets[-1]) + np.repeat(begin[own] - offsets[:-1], size[own])
                    yield pa.RecordBatch.from_arrays(
                        [*(b[c].take(pa.array(rows[own] + at)) for c in ("a", "b", "order_id")), *(inner.field(c).slice(low, high - low) for c in ("first", "name", "crowded")),
                         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words[inside].view(np.int64)))],
                        ["a", "b", "order_id", "first", "name", "crowded", "words"])

    mine = docs.join(chosen, ["a", "b", "order_id"]).select("a", "b", "order_id", "text", "pieces")
    return mine.mapInArrow(cut, "a long, b long, order_id long, first int, name long, crowded boolean, words array<long>")


def trimmed(cut: DataFrame, window: int) -> DataFrame:
    """Crowded pieces without the windows at their edges that no other text can have.

    A passage in very many texts makes as many pieces that differ in what surrounds it.
    Without those surroundings they are equal, and only one of them is indexed.
    """
    crowd = cut.filter("crowded").withColumn("piece", F.struct("a", "b", "first"))
    edges = F.transform(F.sequence(F.lit(1), F.size("words") - EDGE + 1), lambda i: F.xxhash64(F.slice("words", i, EDGE)))
    spread = stored(crowd.select("piece", F.posexplode(edges).alias("at", "edge")), "piece_edges")
    common = spread.groupBy("edge").agg(F.min("piece.a").alias("low"), F.max("piece.a").alias("high")).filter("low <> high").select("edge")
    held = spread.join(common, "edge").groupBy("piece").agg(F.collect_set("at").alias("held"))
    # Two runs cover a window: one from its first word, one up to its last.
    whole = F.expr(f"array_sort(filter(held, i -> array_contains(held, i + {window - EDGE})))")
    left = (crowd.join(held.select("piece", whole.alias("held")).filter("size(held) > 0"), "piece")
            .withColumn("words", F.expr(f"slice(words, held[0] + 1, held[size(held) - 1] - held[0] + {window})"))
            .withColumn("first", F.expr("first + held[0]")))
    return cut.filter("NOT crowded").unionByName(left.select(*cut.columns))


def searched(spans: DataFrame, window: int) -> DataFrame:
    """``span, hits``: the stretches of each span (columns span, name, order_id, words) that a smaller doc_id has too."""
    total = spans.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    shards = max(1, -(-total // SHARD))

    def search(table: pa.Table) -> pa.Table:
        lists = table["words"].combine_chunks()
        _, owners = np.unique(table["order_id"].to_numpy(), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())[:-1]]).astype(np.int64)
        passage, low, high = FMIndex(lists.flatten().to_numpy(), starts, owners.astype(np.int32), window).matches()
        return pa.table([table["span"].take(pa.array(passage)), pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["span", "low", "high"])

    # A set number of partitions, since the work is large for the size of its input.
    dealt = spans.withColumn("shard", F.pmod(F.xxhash64("name"), F.lit(shards))).repartition(shards, "shard")
    hits = dealt.groupBy("shard").applyInArrow(search, "span long, low int, high int")
    return hits.groupBy("span").agg(F.collect_list(F.struct("low", "high")).alias("hits"))


def repeated_stretches(docs: DataFrame, window: int) -> DataFrame:
    """``a, b, first_id, hits``: for a text, the smallest doc_id with it, and which stretches of words still smaller ones have.

    Texts without such stretches are only listed if several rows have them.
    """
    cut = stored(with_words(docs, stored(shared_pieces(docs, window), "texts_with_shared_runs"), window), "shared_pieces")
    same = F.xxhash64("name", "words").alias("span")
    occurrences = stored(trimmed(cut, window).withColumn("span", same), "passages")
    spans = stored(occurrences.groupBy("span").agg(F.min("order_id").alias("order_id"), F.first("name").alias("name"), F.first("words").alias("words")), "distinct_passages")
    hits = stored(searched(spans, window), "passage_hits")
    # What the first document with a passage repeats, later ones repeat as well, and the rest they repeat from it.
    known = spans.select("span", F.col("order_id").alias("smallest")).join(hits, "span", "left")
    own = F.when(F.col("order_id") > F.col("smallest"), F.array(F.struct(F.lit(0).alias("low"), F.size("words").alias("high")))).otherwise(F.col("hits"))
    found = (occurrences.join(known, "span").select("a", "b", "first", F.inline(own))
             .groupBy("a", "b").agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("hits")))
    copies = docs.groupBy("a", "b").agg(F.min("order_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return stored(copies.join(found, ["a", "b"], "full"), "repeated_stretches")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every document without the words that earlier documents already hold.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller doc_id. Passages are compared as the documents came,
    not as others leave them. Words are separated by white space and compared
    exactly; ``kept`` joins the remaining ones by single spaces. A missing text
    counts as empty, a missing doc_id as larger than all; rows that share a doc_id
    take nothing from each other. ``window`` may be from 32 to 64.
    """
    if not EDGE <= window <= 2 * EDGE:
        raise ValueError(f"a window has {EDGE} to {2 * EDGE} words")
    key = text_key(F.col("text"))
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("order_id"), F.col("text").cast("binary").alias("text"), key.alias("key"))
    rows = rows.select("doc_id", "order_id", "text", "key.a", "key.b")
    found = repeated_stretches(rows.drop("doc_id"), window)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, gone, kept = [], [], []
            for text, copied, hits in zip(b["text"], b["copied"].to_pylist(), b["hits"]):
                words = (text.as_py() or b"").split()
                left = np.ones(len(words), bool)
                for hit in hits.as_py() or ():
                    left[hit["low"]:hit["high"]] = False
                if copied and len(words) >= window:
                    left[:] = False
                counts.append(len(words))
                gone.append(int(len(words) - left.sum()))
                kept.append(b" ".join(w for w, stays in zip(words, left.tolist()) if stays) if gone[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    marked = rows.join(found, ["a", "b"], "left").select("doc_id", "text", F.coalesce(F.col("order_id") > F.col("first_id"), F.lit(False)).alias("copied"), "hits")
    return marked.mapInArrow(clean, f"doc_id {kind}, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words, of those removed, and a digest of the rest."""
    return without_repeats(load(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
