"""Find documents that contain benchmark items, also slightly edited ones.

Where a document shares a run of words with an item, a window of the item's
size is laid over it. Windows and items get SimHash fingerprints; an index on
fingerprint bytes finds every pair within a fixed Hamming radius, and the exact
weighted similarity of the word shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load, own_name, small_side, stored, text_key

# Words in a shingle.
SHINGLE = 5
# Index entries take bytes up to this Hamming distance. Fingerprints within the
# radius have at least one byte pair this close, since 8 * (BYTE_RADIUS + 1) > RADIUS.
BYTE_RADIUS = 2
RADIUS = 8 * (BYTE_RADIUS + 1) - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; of the whole text if it has fewer.

    Words are letters and digits in lower case. Null for a text without words.
    """
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))
    return let(words_of(text), lambda w: F.when(F.size(w) > 0, runs(w)))


def fingerprint(hashes: str) -> Column:
    """64-bit SimHash of an array column; a repeated shingle weighs as often as it occurs."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (f, b) -> f | if(
        2 * aggregate({hashes}, 0, (n, h) -> n + cast(shiftright(h, b) & 1 AS INT)) > size({hashes}), shiftleft(1L, b), 0L))""")


def find_short_items(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Where items too short for a shingle stand word for word; None if there are no such items."""
    short = stored(items.select("item_id", words_of(F.col("text")).alias("w")).filter(F.size("w").between(1, SHINGLE - 1))
                   .select("item_id", F.size("w").alias("size"), F.xxhash64("w").alias("run")).distinct(), "short_items")
    sizes = [r[0] for r in short.select("size").distinct().collect()]
    if not sizes:
        return None
    runs = lambda w, n: F.transform(F.filter(F.sequence(F.lit(1), F.greatest(F.size(w), F.lit(1))), lambda i: i <= F.size(w) - n + 1),
                                    lambda i: F.struct(F.lit(n).alias("size"), F.xxhash64(F.slice(w, i, n)).alias("run"), (i - 1).alias("position")))
    spots = texts.select("a", "b", F.inline(let(words_of(F.col("text")), lambda w: F.flatten(F.array(*(runs(w, n) for n in sorted(sizes)))))))
    return (spots.join(small_side(short), ["size", "run"]).groupBy("a", "b", "item_id")
            .agg(F.lit(1.0).alias("similarity"), F.min("position").alias("position")))


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``a, b, item_id, similarity, position``: texts (by their 128-bit key) with an item in them.

    ``docs`` has text, ``items`` has item_id and text. One row for each text and
    item, for the best window; ``position`` counts its first shingle from 0.
    Texts and items that are null or without words match nothing. Items with
    equal texts are all reported. An item of fewer than five words is found where a
    text has just these words in a row.
    """
    long_items = items.filter(F.size(words_of(F.col("text"))) >= SHINGLE)
    bench = stored(long_items.select("item_id", shingles(F.col("text")).alias("item")).distinct()
                   .withColumn("print", fingerprint("item")), "benchmark_items")
    anchors = small_side(stored(bench.select(F.size("item").alias("size"), F.posexplode("item").alias("offset", "shingle")).distinct(), "benchmark_shingles"))

    texts = docs.select(text_key(F.col("text")).alias("key"), "text").select("key.a", "key.b", "text")
    # A window can only be similar to an item if they share a shingle, which also says where it starts.
    starts = (texts.select("a", "b", F.posexplode(shingles(F.col("text"))).alias("at", "shingle")).join(anchors, "shingle")
              .select("a", "b", "size", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("position")).distinct())
    found = stored(starts, "item_starts")
    touched = found.groupBy("a", "b").agg(F.collect_set(F.struct("position", "size")).alias("spots"))
    windows = stored(
        texts.join(stored(touched, "item_texts"), ["a", "b"]).select("a", "b", "spots", shingles(F.col("text")).alias("all"))
        .select("a", "b", F.explode(F.transform("spots", lambda s: F.struct(
            s["position"].alias("position"), s["size"].alias("size"), F.slice("all", s["position"] + 1, s["size"]).alias("window")))).alias("w"))
        .select("a", "b", "w.*").dropDuplicates(["a", "b", "position", "size"])
        .withColumn("print", fingerprint("window")), "item_windows")

    byte = lambda k: F.shiftrightunsigned("print", 8 * k).bitwiseAND(F.lit(255)).cast("int")
    blocks = F.posexplode(F.array(*(byte(k) for k in range(8))))
    near = F.expr(f"filter(sequence(0, 255), x -> bit_count(x ^ byte) <= {BYTE_RADIUS})")
    index = (bench.select("item_id", F.size("item").alias("size"), F.col("print").alias("item_print"), blocks.alias("block", "byte"))
             .select("item_id", "size", "item_print", "block", F.explode(near).alias("byte")))
    pairs = (windows.select("a", "b", "position", "size", "print", blocks.alias("block", "byte")).join(index, ["size", "block", "byte"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("a", "b", "position", "size", "item_id").distinct())

    weights = lambda df, keys, column: df.select(*keys, F.explode(column).alias("shingle")).groupBy(*keys, "shingle").agg(F.count("*").alias(column))
    spot = ["a", "b", "position", "size"]
    shared = (pairs.join(weights(windows, spot, "window"), spot)
              .join(weights(bench, ["item_id"], "item"), ["item_id", "shingle"])
              .groupBy(*spot, "item_id").agg(F.sum(F.least("window", "item")).alias("both")))
    short = find_short_items(texts, items)
    held = shared.join(windows.select(*spot, F.size("window").alias("held")), spot)
    long = (held.withColumn("similarity", F.col("both") / (F.col("held") + F.col("size") - F.col("both")))
            .filter(F.col("similarity") >= similarity)
            .groupBy("a", "b", "item_id").agg(F.max("similarity").alias("similarity"), F.min_by("position", F.struct(-F.col("similarity"), "position")).alias("position")))
    return long if short is None else long.unionByName(short)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, position`` for every document that contains an item."""
    found = stored(find_items(docs, items), "items_found")
    keys = docs.select("doc_id", text_key(F.col("text")).alias("key")).select("doc_id", "key.a", "key.b")
    return keys.join(found, ["a", "b"]).select("doc_id", "item_id", "similarity", "position")


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    found = stored(find_items(docs.select("text"), items).select("a", "b").distinct(), "items_found")
    key = own_name(docs, "text_key")
    keyed = docs.withColumn(key, text_key(F.col("text")))
    return keyed.join(found.select(F.struct("a", "b").alias(key)), key, "left_anti").select(*docs.columns)


def run_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items."""
    return contaminated(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
