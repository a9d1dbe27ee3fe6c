"""Toxicity scores of whole documents.

A small recurrent network reads overlapping windows of words; the worst window
gives the document's score. It is trained here, on a bounded sample of labelled
documents: a document's label says that some window is toxic, not which one, so
each pass learns from the window that currently looks worst.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import gru
from paylake.llm.common import load, own_name
from paylake.llm.wordbpe import text_groups
from paylake.llm.wordhash import mixed, word_hashes

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_GAP = np.array([not (b >= 0x80 or chr(b).isalnum()) for b in range(256)])
_LOWER = np.array([0 if _GAP[b] else ord(chr(b).lower()) if b < 0x80 else b for b in range(256)], np.uint64)
# Characters in an n-gram, which may begin or end with the edge of the word.
GRAM, GRAM_BUCKETS = 5, 1 << 16
WINDOW, STRIDE = 32, 24


def words_and_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of several texts.

    Returns how many words each text has, the distinct words' hashes, which of
    them each word is, and the n-gram buckets of the distinct words one after
    another with the place where each word's begin.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([b"", *raw, b"\n" * GRAM]), np.uint8)
    starts, ends, hashes = word_hashes(data, _GAP)
    edges = np.cumsum([1, *(len(r) + 1 for r in raw)])
    counts = np.diff(np.searchsorted(starts, edges))
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    begin, end = starts[first] - 1, ends[first]
    sizes = np.maximum(end - begin + 2 - GRAM, 1)
    offsets = np.cumsum(sizes) - sizes
    at = np.repeat(begin - offsets, sizes) + np.arange(sizes.sum())
    stop, code, low = np.repeat(end, sizes), np.zeros(len(at), np.uint64), _LOWER[data]
    for k in range(GRAM):
        code = code << np.uint64(8) | np.where(at + k < stop, low[at + k], 0)
    return counts, distinct, which, (mixed(code) % np.uint64(GRAM_BUCKETS)).astype(np.int64), offsets


def label_scores(uses: np.ndarray, documents: np.ndarray, prior: float = 8) -> np.ndarray:
    """How much more often than usual a feature's documents are toxic, as log odds, drawn to 0 for few documents.

    ``uses`` counts documents by label (clean, toxic) for each feature.
    """
    share = (documents[1] + 1) / (documents.sum() + 2)
    return (np.log((uses[1] + prior * share) / (uses[0] + prior * (1 - share))) - np.log(share / (1 - share))).astype(np.float32)


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes of known words; embedding 0 is for all others
    gram_scores: np.ndarray  # decides which n-gram of a word is read
    params: gru.Params

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words per text, and for every word the numbers of its two embeddings."""
        counts, distinct, which, grams, offsets = words_and_grams(texts)
        if not len(distinct):
            return counts, which, which
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1) if len(self.words) else np.zeros(len(distinct), np.int64)
        known = np.where(self.words[at] == distinct, at + 1, 0) if len(self.words) else at
        score = self.gram_scores[grams]
        best = np.repeat(np.maximum.reduceat(score, offsets), np.diff(np.append(offsets, len(grams)))) == score
        chosen = np.minimum.reduceat(np.where(best, np.arange(len(grams)), len(grams)), offsets)
        return counts, known[which], grams[chosen][which]

    def windows(self, counts: np.ndarray, words: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows over every text, the last one up to its end: text numbers, and (steps, windows) arrays of words, n-grams and mask."""
        number = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
        text = np.repeat(np.arange(len(counts)), number)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        start = np.minimum(nth * STRIDE, np.maximum(counts[text] - WINDOW, 0))
        step = np.arange(WINDOW)[:, None]
        mask = start + step < counts[text]
        at = np.where(mask, (np.cumsum(counts) - counts)[text] + start + step, 0)
        take = lambda ids: ids[at] if len(ids) else np.zeros(at.shape, np.int64)
        return text, take(words), take(grams), mask.astype(np.float32)

    def logits(self, words: np.ndarray, grams: np.ndarray, mask: np.ndarray) -> np.ndarray:
        p, size = self.params, self.params["words"].shape[1]
        sides = []
        for d in "fb":
            # What an embedding adds to the gates is the same wherever it occurs.
            seen, which = np.unique(grams, return_inverse=True)
            by_word, by_gram = p["words"] @ p[f"{d}_in"][:size] + p[f"{d}_bias"], p["grams"][seen] @ p[f"{d}_in"][size:]
            sides.append(gru.run_direction(p, d, by_word[words] + by_gram[which.reshape(grams.shape)], mask))
        return gru.pool(p, np.concatenate(sides, 2), mask)[2]

    def score(self, texts: list[str | None], windows: int = 4000) -> np.ndarray:
        """The probability of each text's worst window."""
        text, *arrays = self.windows(*self.encode(texts))
        worst = np.full(len(texts), -np.inf)
        for k in range(0, len(text), windows):
            np.maximum.at(worst, text[k:k + windows], self.logits(*(a[:, k:k + windows] for a in arrays)))
        return gru.sigmoid(worst)


def train(texts: list[str | None], toxic: np.ndarray, steps: int = 600, batch: int = 64, seed: int = 5) -> ToxicityModel:
    """Fit a model on texts labelled 0 or 1, in at least so many steps and five passes."""
    documents = np.bincount(toxic, minlength=2)[:2]
    gram_uses, word_uses = np.zeros((2, GRAM_BUCKETS)), [[np.empty(0, np.uint64)], [np.empty(0, np.uint64)]]
    for text, label in zip(texts, toxic):
        _, distinct, _, grams, _ = words_and_grams([text])
        gram_uses[label, np.unique(grams)] += 1
        word_uses[label].append(distinct)
    words, which = np.unique(np.concatenate([*word_uses[0], *word_uses[1]]), return_inverse=True)
    clean = sum(map(len, word_uses[0]))
    uses = np.stack([np.bincount(part, minlength=len(words)) for part in (which[:clean], which[clean:])])
    often = uses.sum(0) >= 3
    gram_scores = label_scores(gram_uses, documents)
    model = ToxicityModel(words[often], gram_scores, gru.new_params(np.append(np.float32(0), label_scores(uses[:, often], documents)), gram_scores))

    text, words, grams, mask = model.windows(*model.encode(texts))
    rng, adam = np.random.default_rng(seed), gru.Adam(model.params, 0.01)
    p = model.params
    looks = np.where(mask > 0, p["words"][words, 0] + p["grams"][grams, 0], -9).max(0)
    for _ in range(max(5, -(-steps * batch // (2 * len(texts))))):
        order = np.lexsort((looks, text))
        worst = order[np.append(text[order][1:] != text[order][:-1], True)]
        # Ordinary windows of clean documents keep the rest of the scale in place.
        clean = rng.permutation(np.flatnonzero(toxic[text] == 0))[:len(worst)]
        rows = rng.permutation(np.concatenate([worst, clean]))
        for k in range(0, len(rows), batch):
            r = rows[k:k + batch]
            adam.step(gru.gradients(p, words[:, r], grams[:, r], mask[:, r], toxic[text[r]]))
        looks = np.concatenate([model.logits(words[:, k:k + 4000], grams[:, k:k + 4000], mask[:, k:k + 4000]) for k in range(0, len(text), 4000)])
    return model


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by the checksum of their id; none without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 1000, characters: int = 30_000) -> ToxicityModel | None:
    """Fit on at most ``per_label`` documents of each label that are not held out, chosen by a hash of their id.

    Longer texts than ``characters`` are not learned from, which bounds what
    reaches the driver. A document with several labels counts as toxic if one
    says so. None without documents of both labels.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(F.length("text") <= characters)
    ids = usable.select("doc_id").distinct().join(known, "doc_id")
    some = [ids.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for y in (0, 1)]
    rows = usable.join(F.broadcast(some[0].union(some[1])), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("doc_id").collect()
    toxic = np.array([r.toxic for r in rows], np.int64)
    return train([r.text for r in rows], toxic) if 0 < toxic.sum() < len(toxic) else None


def score_documents(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (1: toxic) for its text, in a column of that name or with underscores added.

    A null or empty text is scored as a window without words. Without a model
    every score is 0.
    """
    name = own_name(docs, "score")
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            scores = [shared.value.score(texts[r.start:r.stop]) for r in text_groups(texts, 1_000_000)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores).astype(float))], [*batch.schema.names, name])

    return docs.mapInArrow(scored, docs.withColumn(name, F.lit(0.0)).schema)


def run_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model trained on the labelled ones that are not held out."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, train_on(docs, load(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    scored = score_documents(docs, train_on(docs, labels))
    return scored.filter(F.col(scored.columns[-1]) < threshold).select(*docs.columns)
