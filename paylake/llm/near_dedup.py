"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function orders all shingles, and a document keeps its smallest ones
(a bottom-k sketch). Runs of three neighbouring values in a sketch key inverted
lists. Documents in a list are compared by parity bits of their sets, which
never rule a similar pair out, then by their sketches, and what still looks
similar by the full sets. Equal sets take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import load, own_name, small_side, stored, text_key
from paylake.llm.components import components
from paylake.llm.wordhash import mixed, word_hashes

# Values in a sketch. Two documents at similarity 0.8 share no run of three among
# so many values with a probability of 0.7 ** 46, less than one in ten million.
# Smaller sets are kept whole, and there such a run must exist.
SKETCH = 48
# Bits that tell whether an even or odd number of a set's shingles falls on each.
PARITY_BITS = 1024
# The longest list whose documents are compared in one go; longer ones are cut into blocks.
BLOCK = 2048

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``length`` words; of the whole text if it has fewer.

    Words lie between ASCII white space; A-Z count as lower case.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    _, _, words = word_hashes(data, _SPACE)
    if not len(words):
        return np.empty(0, np.int64)
    length = min(length, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(3) + words[k:k + len(runs)]
    return np.unique(mixed(runs).view(np.int64))


def parity(shingles: np.ndarray) -> bytes:
    return np.packbits(np.bincount(shingles & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1).tobytes()


def parities(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)


def may_be_similar(percent: int, x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether pairs with the parity bits ``x, y`` and these sizes together can have the similarity.

    Two sets differ in at least as many shingles as parity bits, so this errs on one side only.
    """
    return (100 + percent) * np.bitwise_count(x ^ y).sum(1, dtype=np.int64) <= (100 - percent) * sizes


def _batch(names: str, *columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def sketched(length: int):
    """Add the size, a digest, the sketch and the parity bits of the shingle set to rows that end with the text."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, bits = [], [], [], []
            for text in batch.column(3):
                s = shingle_set(text.as_py(), length)
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s, digest_size=16).digest() if len(s) else None)
                sketches.append(s[:SKETCH].tobytes())
                bits.append(parity(s) if len(s) else None)
            yield _batch("doc_id a b n digest sketch parity", *batch.columns[:3], pa.array(sizes, pa.int64()), *(pa.array(c, pa.binary()) for c in (digests, sketches, bits)))

    return added


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The list keys of each sketch: ``key, near, node, n``; ``near`` sorts documents that share more values next to each other."""
    for batch in batches:
        keys, nears, nodes, sizes = [], [], [], []
        for node, n, sketch in zip(*(batch.column(k).to_pylist() for k in range(3))):
            s = np.frombuffer(sketch, np.uint64)
            after = np.concatenate([s, np.zeros(3, np.uint64)])
            # Sets of four and five shingles can be similar with a run of two only.
            for run in (3, 2) if n <= 5 else (3,):
                m = len(s) - run + 1
                key = s[:m] * np.uint64(5) + s[1:m + 1] * np.uint64(3)
                keys.append(mixed(key + s[2:m + 2] if run == 3 else key))
                nears.append(after[run:run + m] & np.uint64(0xFFFFFFFF << 32) | after[run + 1:run + 1 + m] >> np.uint64(32) if run == 3 else np.zeros(m, np.uint64))
                nodes.append(np.full(m, node))
                sizes.append(np.full(m, n))
        if keys:
            yield _batch("key near node n", np.concatenate(keys).view(np.int64), np.concatenate(nears).view(np.int64), np.concatenate(nodes), np.concatenate(sizes))


def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key another row has; at the ends of a partition also single ones."""
    last, known = None, True  # the row before the batch, and whether it stays whatever follows
    for batch in batches:
        rows = batch if last is None else pa.concat_batches([last, batch])
        key = rows.column(0).to_numpy()
        same = key[1:] == key[:-1]
        stays = np.append(known, same)
        stays[:-1] |= same
        last, known = rows.slice(len(key) - 1), stays[-1]
        yield rows.slice(0, len(key) - 1).filter(pa.array(stays[:-1]))
    if last is not None:
        yield last


def candidates(window: int, percent: int):
    """Pairs from rows ``key, near, node, n, root, parity`` sorted by key and near.

    Each row is paired with so many rows before it and with the first one of its
    list, unless the similarity is ruled out or they are connected.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail: tuple[np.ndarray, np.ndarray] | None = None
        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy() for k in (0, 2, 3, 4)])
            bits = parities(batch.column(5))
            if tail is not None:
                rows, bits = np.concatenate([tail[0], rows], 1), np.concatenate([tail[1], bits])
            key = rows[0]
            head = np.maximum.accumulate(np.where(np.concatenate([[True], key[1:] != key[:-1]]), np.arange(len(key)), 0))
            at = np.arange(len(key))
            left = np.concatenate([head, *(np.maximum(at - k, head) for k in range(1, window + 1))])
            right = np.tile(at, window + 1)
            (a, n, r), (b, m, s) = rows[1:, left], rows[1:, right]
            fits = np.flatnonzero((r != s) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m)))
            fits = fits[may_be_similar(percent, bits[left[fits]], bits[right[fits]], (n + m)[fits])]
            pairs = np.unique(np.stack([np.minimum(a, b)[fits], np.maximum(a, b)[fits]]), axis=1)
            yield _batch("a b", pairs[0], pairs[1])
            # The next batch may go on with the last list: keep its first row and the nearest ones.
            last = head[-1]
            rest = np.unique(np.concatenate([[last], np.arange(max(last, len(key) - window), len(key))]))
            tail = rows[:, rest], bits[rest]

    return paired


def block_pairs(percent: int):
    """Pairs from rows ``node, n, root, side, parity`` of one block, or of two blocks of a list, which are then only compared with each other."""

    def paired(rows: pa.Table) -> pa.Table:
        node, n, root, side = (rows.column(name).to_numpy() for name in ("node", "n", "root", "side"))
        bits, one_block = parities(rows.column("parity")), side.min() == side.max()
        found = [np.empty((2, 0), np.int64)]
        for k in range(0, len(node), 256):
            part = slice(k, k + 256)
            m = n[part, None]
            fits = (root[part, None] != root) & (100 * np.minimum(n, m) >= percent * np.maximum(n, m))
            fits &= node[part, None] < node if one_block else side[part, None] < side
            a, b = np.nonzero(fits)
            a += k
            for at in range(0, len(a), 50_000):
                x, y = a[at:at + 50_000], b[at:at + 50_000]
                similar = may_be_similar(percent, bits[x], bits[y], n[x] + n[y])
                found.append(np.sort(np.stack([node[x[similar]], node[y[similar]]]), axis=0))
        return pa.table(dict(zip("ab", np.concatenate(found, 1))))

    return paired


def whole_lists(members: DataFrame, percent: int, short: int = 9) -> DataFrame:
    """Every pair ``a, b`` of a list, of rows ``key, near, node, n, root, parity``, that is not connected and may be similar.

    Of lists with the same documents one is compared. Lists of more than
    ``short`` documents are compared apart, in blocks of a bounded size.
    """
    lists = (members.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("least"), F.max("root").alias("most"),
                                        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("documents"))
             .filter("least < most").groupBy("size", "documents").agg(F.min("key").alias("key")).select("key", "size"))
    open_lists = stored(members.join(lists, "key"), "near_open_lists")
    few = (open_lists.filter(F.col("size") <= short).select(*members.columns).repartition("key").sortWithinPartitions("key", "near", "node")
           .mapInArrow(candidates(short - 1, percent), "a long, b long"))
    blocks = F.ceil(F.col("size") / BLOCK)
    many = (open_lists.filter(F.col("size") > short).withColumn("side", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .groupBy("key", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    return few.unionByName(many.applyInArrow(block_pairs(percent), "a long, b long"))


def promising(similarity: float):
    """Keep pairs ``a, b, sketch_a, sketch_b`` whose joint sketch allows the similarity, six standard errors off at most.

    At similarity 0.8 that loses about three pairs in 100 million; the full sets decide on the rest.
    """

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                values = np.sort(np.frombuffer(x + y, np.int64))
                twice = np.flatnonzero(values[1:] == values[:-1])
                size = min(SKETCH, len(values) - len(twice))
                both = np.count_nonzero(twice - np.arange(len(twice)) < size)
                fits.append(both / size >= similarity - 6 * (similarity * (1 - similarity) / size) ** 0.5)
            yield _batch("a b", *(c.filter(pa.array(fits, pa.bool_())) for c in batch.columns[:2]))

    return kept


def confirmed(percent: int):
    """Keep pairs ``a, b, set_a, set_b`` whose full sets have the similarity."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for x, y in zip(batch.column(2), batch.column(3)):
                values = np.sort(np.frombuffer(x.as_py() + y.as_py(), np.int64))
                both = np.count_nonzero(values[1:] == values[:-1])
                fits.append(100 * both >= percent * (len(values) - both))
            yield _batch("a b", *(c.filter(pa.array(fits, pa.bool_())) for c in batch.columns[:2]))

    return kept


def full_sets(length: int):
    """The whole shingle sets of rows ``node, text``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield _batch("node set", part.column(0), pa.array((shingle_set(t.as_py(), length).tobytes() for t in part.column(1)), pa.binary()))

    return read


def near_duplicates(docs: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """``doc_id, a, b, n_shingles, component, component_id`` for every row of ``docs`` (columns doc_id and text).

    ``a, b`` are the text's 128-bit key. ``component`` numbers the groups that
    chains of similar documents form, and ``component_id`` is the smallest
    doc_id in one. Documents are similar if they share ``percent`` of their
    shingles of ``length`` words. A text that is null or without
    words has no shingles and no component, not even with its like. A null
    doc_id takes part in links and gets its component's id, null if there is no
    other.

    Lists are compared twice. The first time links most of a group of copies by
    neighbours; the second compares all documents of a list that are not
    connected yet, so the pairs do not grow with the square of a group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("key"), "text").select("doc_id", "key.a", "key.b", "text")
    read = stored(texts.mapInArrow(sketched(length), "doc_id long, a long, b long, n long, digest binary, sketch binary, parity binary"), "near_sketches")
    sets = stored(read.filter("n > 0").groupBy("digest")
                  .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("a", "b")).alias("key"), F.max("n").alias("n"), F.max("sketch").alias("sketch"), F.max("parity").alias("parity"))
                  .select(F.monotonically_increasing_id().alias("node"), "digest", "doc_id", "key", "n", "sketch", "parity"), "near_sets")
    rows = "key long, near long, node long, n long"
    order = ["key", "near", "node"]
    lists = stored(sets.filter("n > 3").select("node", "n", "sketch").mapInArrow(listed, rows)
                   .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shared, rows), "near_lists")

    # Full sets of the documents that share a list, one for each distinct set.
    wanted = small_side(stored(lists.select("node").distinct().join(sets, "node").select("node", "key.a", "key.b"), "near_wanted"))
    full = stored(texts.join(wanted, ["a", "b"]).select("node", "text").mapInArrow(full_sets(length), "node long, set binary")
                  .groupBy("node").agg(F.max("set").alias("set")), "near_full_sets")

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        side = lambda end: table.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", f"{column}_a", f"{column}_b")

    def linked(pairs: DataFrame) -> DataFrame:
        similar = stored(with_both(pairs, sets, "sketch").mapInArrow(promising(percent / 100), "a long, b long"), "near_similar")
        return stored(with_both(similar, full, "set").mapInArrow(confirmed(percent), "a long, b long"), "near_links")

    bits = sets.select("node", "parity")
    neighbours = stored(lists.join(bits, "node").select("key", "near", "node", "n", F.col("node").alias("root"), "parity")
                        .repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(candidates(1, percent), "a long, b long").distinct(), "near_pairs")
    links = linked(neighbours)
    members = lists.join(bits.join(components(links), "node", "left"), "node").select("key", "near", "node", "n", F.coalesce("root", "node").alias("root"), "parity")
    others = stored(whole_lists(members, percent).distinct().join(neighbours, ["a", "b"], "left_anti"), "near_pairs")
    roots = components(links.unionByName(linked(others)))

    named = sets.join(roots, "node", "left").select("digest", "doc_id", F.coalesce("root", "node").alias("root"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = stored(named.join(least, "root").select("digest", F.col("root").alias("component"), "component_id"), "near_components")
    return (read.join(labels, "digest", "left")
            .select("doc_id", "a", "b", F.col("n").alias("n_shingles"), "component", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, length: int = 5) -> DataFrame:
    """The documents with one row left of every group of near duplicates, with all their columns.

    Rows whose text has no words stay. The row with the smallest doc_id is kept,
    one without a doc_id only if its group has no other; of repeated rows one stays.
    """
    found = stored(near_duplicates(docs.select("doc_id", "text"), length=length), "near_documents")
    rows = found.groupBy("component", "doc_id", "a", "b").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "a", "b", "rows")).alias("first")
    stays = (rows.filter("component IS NOT NULL").groupBy("component").agg(first).select("first.doc_id", "first.a", "first.b", (F.col("first.rows") > 1).alias("repeated"))
             .unionByName(rows.filter("component IS NULL").select("doc_id", "a", "b", F.lit(False).alias("repeated"))))
    key, repeated = own_name(docs, "text_key"), own_name(docs, "repeated_row")
    chosen = small_side(stored(stays.select(F.struct(F.col("doc_id").alias("id"), "a", "b").alias(key), F.col("repeated").alias(repeated)), "near_kept"))
    of_row = F.struct(F.col("doc_id").cast("long").alias("id"), text_key(F.col("text"))["a"].alias("a"), text_key(F.col("text"))["b"].alias("b"))
    kept = docs.withColumn(key, of_row).join(chosen, key)
    return kept.filter(~F.col(repeated)).unionByName(kept.filter(repeated).dropDuplicates([key])).select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the group of near duplicates by word pairs it belongs to, and whether it is the one to keep."""
    return near_duplicates(load(spark, tables_dir, "documents"), length=2).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
