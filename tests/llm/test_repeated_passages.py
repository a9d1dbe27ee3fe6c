"""Removal of repeated passages against looking up every window. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from paylake.llm import repeated_passages
from paylake.llm.fm_index import FMIndex


def expected(docs: list[tuple], window: int = 50) -> list[tuple]:
    split = [(float("inf") if d is None else d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in docs]
    least: dict = {}
    for d, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            least[key] = min(d, least.get(key, d))
    out = []
    for (doc_id, _), (d, words) in zip(docs, split):
        gone = {j for i in range(len(words) - window + 1) if least[tuple(words[i:i + window])] < d for j in range(i, i + window)}
        out.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return out


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("Ab aB ab éa . x1 lorem ipsum dolor sit amet".split()) + str(rng.randint(0, 40)) for _ in range(n)]
    shared = [prose(n) for n in (49, 50, 51, 60, 120, 400)]
    docs = []
    for n in range(150):
        parts = [prose(rng.randint(0, 60)) for _ in range(rng.randint(1, 3))]
        parts.insert(rng.randint(0, len(parts)), rng.choice(shared)[rng.choice([0, 0, 5]):])
        docs.append((rng.randint(0, 400), rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p)))
    # One passage in many texts, copies, an edited copy, repetition inside a text, and odd rows.
    docs += [(1000 + n, " ".join(prose(rng.randint(1, 9)) + shared[3] + prose(rng.randint(1, 9)))) for n in range(60)]
    docs += [(n, docs[3][1]) for n in (2, 700, 701)] + [docs[7], (None, docs[8][1]), (None, " ".join(shared[4])), (800, " ".join(shared[5][:200] + ["new"] + shared[5][200:]))]
    docs += [(900, "ha " * 700), (901, "ha " * 300), (902, "HA " * 300), (903, " ".join(shared[4] * 3)), (904, None), (905, ""), (906, " \n"), (907, " ".join(prose(30_000)))]
    return docs


@pytest.mark.parametrize("crowd,shard", [(2_000, 400_000), (3, 2_000)])
def test_repeats_go(spark, monkeypatch, crowd, shard):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    docs = made_up(3)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, a long, hits string").repartition(3)
    got = [tuple(r) for r in repeated_passages.without_repeats(table).collect()]
    order = lambda row: tuple(map(str, row))
    assert sorted(got, key=order) == sorted(expected(docs), key=order)


def test_no_documents(spark):
    assert repeated_passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("seed", range(12))
def test_matching_statistics(seed):
    """Few kinds of words, so that passages match in many ways."""
    rng = random.Random(seed)
    window, base = rng.choice([1, 2, 3, 40]), [rng.randint(0, rng.choice([1, 3, 1000])) for _ in range(300)]
    passages = [base[s:s + rng.randint(1, 200)] + base[:rng.randint(0, 60)] for s in (rng.randint(0, 250) for _ in range(9))]
    owners = [rng.randint(0, 5) for _ in passages]
    starts = np.cumsum([0, *map(len, passages)])[:-1]
    found = [set() for _ in passages]
    for n, low, high in zip(*FMIndex(np.concatenate(passages), starts, np.array(owners), window).matches()):
        found[n] |= set(range(low, high))
    texts = [(o, " ".join(map(str, p))) for o, p in zip(owners, passages)]
    assert [len(f) for f in found] == [gone for _, _, gone, _ in expected(texts, window)]
