"""Ranked lexical search over a length-stratified index.

A document's score depends on its length only through the normaliser m, so
documents with equal m form a stratum, in which the impact of a term is a
function of its frequency tf alone. Postings are sorted by term and tf within a
stratum: an impact is computed once for each tf, and the largest one bounds what the
stratum can add to a query. A query visits the strata with the highest bounds
first and leaves out those that cannot reach its best documents so far.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.common import load, small_side, stored

# Letters and digits of ASCII, and every byte of other characters.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
# Postings that one task holds, and query terms that are broadcast at once.
SHELF = 1_500_000
QUERY_TERMS = 500_000
# Terms that a worker holds before it passes them on.
FLUSH = 200_000
# Stands for a missing doc_id, which comes last.
LAST = (1 << 63) - 1


@dataclass
class Index:
    """The terms of every text: ``lists`` (row, doc_id, n, terms, tfs), the number of texts that have any, and of all terms."""

    lists: DataFrame
    documents: int
    length: int

    def normaliser(self) -> Column:
        return F.lit(25) + F.expr(f"(75 * n * {self.documents}L) DIV {max(self.length, 1)}L")


def term_lists(texts: DataFrame) -> DataFrame:
    """Each row with its text (column ``text``) replaced by ``n, terms, tfs``: how many terms it has, and how often each one."""
    keys = [c for c in texts.columns if c != "text"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            start, n, ends, terms, tfs = 0, [], [0], [], []

            def rows(end: int) -> pa.RecordBatch:
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, kind)) for x, kind in ((terms, pa.binary()), (tfs, pa.int64()))]
                return pa.RecordBatch.from_arrays([*(b[c].slice(start, end - start) for c in keys), pa.array(n, pa.int64()), *lists], [*keys, "n", "terms", "tfs"])

            for i, text in enumerate(b["text"]):
                # Lower-casing bytes changes A-Z only.
                found = Counter(TERM.findall((text.as_py() or b"").lower()))
                terms += found
                tfs += found.values()
                ends.append(len(terms))
                n.append(found.total())
                if len(terms) >= FLUSH:
                    yield rows(i + 1)
                    start, n, ends, terms, tfs = i + 1, [], [0], [], []
            yield rows(b.num_rows)

    kinds = "".join(f"{c} {texts.schema[c].dataType.simpleString()}, " for c in keys)
    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(counted, f"{kinds}n long, terms array<binary>, tfs array<long>")


def build_index(docs: DataFrame) -> Index:
    """Index all rows of ``docs`` (doc_id and text); every row is a document of its own, also if it repeats another one."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    lists = stored(term_lists(rows), "term_lists")
    documents, length = lists.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return Index(lists, documents, length)


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def of_shelf(queries: list[tuple[int, np.ndarray, np.ndarray]], words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The queries with only those terms that occur in ``words`` (ascending), each given by its position there."""
    for query, terms, weights in queries:
        at = np.searchsorted(words, terms)
        found = words[np.minimum(at, len(words) - 1)] == terms
        yield query, at[found], weights[found]


def best_of_shelf(doc: np.ndarray, term: np.ndarray, stratum: np.ndarray, impact: np.ndarray, order_id: np.ndarray,
                  queries: Iterable[tuple[int, np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query, documents and scores: the ``k`` best of a shelf for each query; of equal scores the smaller ``order_id`` comes first.

    Postings are sorted by term, stratum and tf. ``queries`` gives the numbers of a
    query's terms, ascending, and their weights.
    """
    strata = int(stratum.max()) + 1
    first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])))
    last = np.append(first[1:], len(term))
    # The last posting of a list has its largest impact.
    list_term, list_stratum, bound = term[first], stratum[first], impact[last - 1]
    scores = np.zeros(len(order_id), np.int64)
    for query, terms, weights in queries:
        low, high = np.searchsorted(list_term, terms), np.searchsorted(list_term, terms, "right")
        mine, weight = spans(low, high), np.repeat(weights, high - low)
        reach = np.zeros(strata, np.int64)
        np.add.at(reach, list_stratum[mine], weight * bound[mine])
        order = np.argsort(-reach, kind="stable")
        docs, found = np.empty(0, np.int64), np.empty(0, np.int64)
        at, wave, least = 0, 8, 1
        while at < strata and reach[order[at]] >= least:
            visited = np.zeros(strata, bool)
            visited[order[at:at + wave]] = reach[order[at:at + wave]] >= least
            chosen = visited[list_stratum[mine]]
            begin, end = first[mine[chosen]], last[mine[chosen]]
            hits = spans(begin, end)
            np.add.at(scores, doc[hits], impact[hits] * np.repeat(weight[chosen], end - begin))
            touched = np.flatnonzero(scores)
            docs, found = np.append(docs, touched), np.append(found, scores[touched])
            scores[touched] = 0
            best = np.lexsort((order_id[docs], -found))[:k]
            docs, found = docs[best], found[best]
            if len(best) == k:
                least = found[-1]
            at, wave = at + wave, 4 * wave
        yield query, docs, found


def search(index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item (item_id and text).

    Only documents with a score above 0 are returned; of equal scores the smaller
    doc_id comes first, a missing one last. Items without terms find nothing, a
    repeated item counts once, and different texts under one item_id are searched
    one by one.
    """
    spark = items.sparkSession
    listed = term_lists(items.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id()))
    asked = stored(listed.select("query", "item_id", F.explode(F.arrays_zip("terms", "tfs")).alias("x")).select("query", "item_id", "x.*"), "query_terms")
    words = stored(asked.select("terms").distinct().withColumn("number", F.monotonically_increasing_id()), "query_words")
    used = (index.lists.select("row", "doc_id", index.normaliser().alias("m"), F.explode(F.arrays_zip("terms", "tfs")).alias("x"))
            .select("row", F.coalesce("doc_id", F.lit(LAST)).alias("order_id"), "m", "x.*").join(small_side(words), "terms").drop("terms"))
    postings = stored(used, "postings")
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.count("*") + 1)))
    weights = postings.groupBy("number").agg(weight.alias("weight"))
    weighted = stored(asked.join(words, "terms").join(weights, "number").select("query", "number", (F.col("tfs") * F.col("weight")).alias("weight")), "query_weights")
    shelves = max(1, -(-postings.count() // SHELF))
    blocks = -(-weighted.count() // QUERY_TERMS)
    results = spark.createDataFrame([], "query long, order_id long, score long")
    for block in range(blocks):
        mine = np.array(weighted.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).orderBy("query", "number")
                        .select("query", "number", "weight").toArrow().to_pandas(), np.int64)
        groups = np.split(mine, np.flatnonzero(np.diff(mine[:, 0])) + 1)
        queries = spark.sparkContext.broadcast([(int(q[0, 0]), q[:, 1], q[:, 2]) for q in groups if len(q)])

        def best(table: pa.Table) -> pa.Table:
            # Columns are taken one by one and kept as small numbers, since a shelf has many postings.
            _, one, doc = np.unique(table["row"].to_numpy(), return_index=True, return_inverse=True)
            order_id, height = (table[c].take(pa.array(one)).to_numpy() for c in ("order_id", "m"))
            heights, level = np.unique(height, return_inverse=True)
            doc, level = doc.astype(np.int32), level.astype(np.int32)
            words, term = np.unique(table["number"].to_numpy(), return_inverse=True)
            term, tf = term.astype(np.int32), table["tfs"].to_numpy().astype(np.int32)
            sort = np.lexsort((tf, level[doc], term)).astype(np.int32)
            doc, term, tf = doc[sort], term[sort], tf[sort]
            del sort
            stratum = level[doc]
            # One impact for each tf of a stratum.
            highest = int(tf.max()) + 1
            kinds, same = np.unique(stratum * np.int64(highest) + tf, return_inverse=True)
            del tf
            impact = 1_000_000_000 * (kinds % highest) // (1000 * (kinds % highest) + 8 * heights[kinds // highest])
            impact = impact[same].astype(np.int32)
            del same
            out = [(np.full(len(d), q), order_id[d], s) for q, d, s in best_of_shelf(doc, term, stratum, impact, order_id, of_shelf(queries.value, words), k)]
            return pa.table([np.concatenate(c) for c in zip(*out)], ["query", "order_id", "score"])

        shelf = F.pmod(F.xxhash64("row"), F.lit(shelves)).alias("shelf")
        found = postings.groupBy(shelf).applyInArrow(best, "query long, order_id long, score long")
        results = results.unionByName(stored(found, "shelf_results"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "order_id")
    ranked = results.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
    return (ranked.join(asked.select("query", "item_id").distinct(), "query")
            .select("item_id", "rank", F.nullif("order_id", F.lit(LAST)).alias("doc_id"), "score"))


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(build_index(load(spark, tables_dir, "documents")), load(spark, tables_dir, "benchmark"))
