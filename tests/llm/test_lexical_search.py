"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from paylake.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(TERM, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")))


def expected(docs: list[tuple], items: list[tuple], k: int = 10) -> set[tuple]:
    counted = [(d, c) for d, c in ((d, terms(t)) for d, t in docs) if c]
    n, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n // length
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, times in terms(text).items() if t in c)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        out |= {(item, rank + 1, None if last else doc_id, -score) for rank, (score, last, doc_id) in enumerate(sorted(scores)[:k])}
    return out


def made_up(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(20_000)] + ["É", "é", "naïve", "ΣΑΣ", "x²"] * 40
    text = lambda most: " ".join(rng.choice(words).upper() if rng.random() < 0.1 else rng.choice(words) for _ in range(rng.randint(1, most)))
    docs = [(n, text(rng.choice([5, 60, 400]))) for n in range(500)] + [(1000 + n, "the same w3 text.") for n in range(40)]
    docs += [(None, "the same w3 text."), (3, text(30)), (2000, None), (2001, ""), (2002, " -- "), (2003, "w1_w2 w3"), (2004, text(20_000))]
    items = [(n, text(40)) for n in range(20)] + [(50, None), (51, "--"), (52, "unheard"), (53, "same same SAME text"), (0, text(10)), (None, "w7 w9")]
    return docs, items + items[:3]


@pytest.mark.parametrize("shelf,terms_at_once", [(1_000_000, 500_000), (3_000, 100)])
def test_best_documents(spark, monkeypatch, shelf, terms_at_once):
    monkeypatch.setattr(lexical_search, "SHELF", shelf)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms_at_once)
    docs, items = made_up(5)
    docs = [(*row, 1, "x") for row in docs]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string, n long, terms string"))
    got = lexical_search.search(index, spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, query int")).collect()
    want = expected([d[:2] for d in docs], items)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])])
def test_nothing_to_find(spark, docs, items):
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    assert lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string")).collect() == []


def test_ranking_a_shelf_needs_little_more_than_its_postings():
    import tracemalloc

    import numpy as np

    n = 1_000_000
    term, stratum, impact = (a.astype(np.int32) for a in (np.arange(n) // 10_000, np.arange(n) % 10_000 // 200, np.full(n, 7)))
    doc = (np.arange(n) % 10_000).astype(np.int32)
    tracemalloc.start()
    best = list(lexical_search.best_of_shelf(doc, term, stratum, impact, np.arange(10_000), [(1, np.array([3, 5]), np.array([2, 1]))], 2))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(q, d.tolist(), s.tolist()) for q, d, s in best] == [(1, [0, 1], [21, 21])]
    assert peak < 8 * n
