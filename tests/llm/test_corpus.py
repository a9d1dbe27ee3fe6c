"""Corpus operators on small rows made up for the tests, with nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylake.llm import chat_snapshots, decontamination, exact_index, gru, line_templates, near_dedup, token_counts, toxicity, training_order, url_filter
from paylake.llm.bpe_codec import coded_digests
from paylake.session import run_dir

ODD = [None, "", " \n", "Word", "Don't STOP 12½ times", "<|endoftext|>a<|endoftext|", "ΣΑΣ İstanbul 日本語 😀", "ha" * 3000, "x y " * 50]
DOCS = "doc_id long, text string, score string, text_key string, n_chars long"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(words)]


def documents(spark, texts):
    return spark.createDataFrame([(n, t, "x", None, len(t or "")) for n, t in enumerate(texts)], DOCS)


def test_tokens_are_those_of_the_library(spark, tokenizer):
    library, texts = Tokenizer.from_file(tokenizer), [*ODD, *ODD, " ".join(prose(1, 500))]
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.doc_id: r for r in coded_digests(documents(spark, texts), tokenizer).collect()}
    for n, i in enumerate(ids):
        assert got[n][1:] == (len(i), digest(" ".join(map(str, i))), digest(library.decode(i, skip_special_tokens=False)))
    for frequent in (3, 100_000):
        counts = token_counts.count_tokens(documents(spark, texts), tokenizer, frequent).collect()
        assert sorted(tuple(r) for r in counts) == [(n, len((t or "").encode()), len(i)) for n, (t, i) in enumerate(zip(texts, ids))]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_visits_every_place(size):
    places = training_order.permute(np.arange(size), size, key=5)
    assert sorted(places) == list(range(size))
    assert size < 10 or list(places) != list(training_order.permute(np.arange(size), size, key=6))


def test_shards_hold_every_token_in_order(spark, tokenizer):
    texts = [*ODD, *(" ".join(prose(n, 80)) for n in range(30))]
    packed = training_order.pack(documents(spark, texts).coalesce(1), tokenizer, 16).cache()
    path = run_dir(spark, "test_shards").removeprefix("file:")
    index = sorted(training_order.write_shards(packed, f"file://{path}", key=9, per_shard=50).collect())
    assert [r.slot for r in index] == list(range(packed.count()))
    library = Tokenizer.from_file(tokenizer)
    want = [i for t in texts for i in [*library.encode(t or "", add_special_tokens=False).ids, 49407]]
    written = []
    for r in index:
        with open(f"{path}/{r.shard}", "rb") as file:
            file.seek(r.byte_offset)
            written.append(file.read(32))
        assert zlib.crc32(written[-1]) == r.crc32
    order = training_order.permute(np.arange(len(index)), len(index), key=9)
    assert np.frombuffer(b"".join(written[k] for k in order), "<u2")[:len(want)].tolist() == want
    assert {d for r in index for d in r.doc_ids} == set(range(len(texts)))


def test_shards_of_no_documents(spark, tokenizer):
    packed = training_order.pack(documents(spark, []), tokenizer, 16)
    assert training_order.write_shards(packed, f"file://{run_dir(spark, 'none').removeprefix('file:')}", key=1).count() == 0


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 2 continues 1, 3 repeats 2, 4 differs in its first turn.
    talk = ["hi", "hello", "more <|im_end|>", None]
    rows = [(c, n, "user" if n % 2 == 0 else "assistant", t) for c, k in ((1, 2), (2, 4), (3, 4)) for n, t in enumerate(talk[:k])]
    rows += [(4, 0, "user", "hi!"), (4, 0, "user", "hi!"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_snapshots.render(turns, chat_snapshots.maximal_conversations(turns)).collect()}
    assert {c: (r.n_turns, r.snapshots) for c, r in got.items()} == {2: (4, 2), 4: (1, 1), None: (1, 1)}
    assert got[2].text.startswith("<|im_start|>user\nhi<|im_end|>\n") and got[2].text.count("<|im_end|>") == 4


def test_long_conversations_are_one_row(spark):
    # Made-up chat turns; the second conversation stops before the end of the first.
    rows = [(c, n, "user" if n % 2 == 0 else "assistant", f"turn {n}") for c, turns in ((1, 1200), (2, 1100)) for n in range(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_snapshots.render(turns, chat_snapshots.maximal_conversations(turns)).collect()
    assert [(r.conv_id, r.n_turns) for r in got] == [(1, 1200)]
    assert got[0].text == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for c, _, role, text in rows if c == 1)


def test_short_benchmark_items_are_found_word_for_word(spark):
    texts = [*ODD, " ".join([*prose(1, 300), "What is LOVE?", *prose(2, 50)]), "what is", "what is love", " ".join(["love", "is", "what"] * 9)]
    bench = spark.createDataFrame([(1, "What is love"), (2, "love"), (3, "unheard of"), (4, " ".join(prose(9, 50)))], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.similarity, r.position) for r in decontamination.contaminated(documents(spark, texts), bench).collect()}
    assert got == {(9, 1, 1.0, 300), (9, 2, 1.0, 302), (11, 1, 1.0, 0), (11, 2, 1.0, 2), (12, 2, 1.0, 0)}


def test_benchmark_items_are_found_also_edited(spark):
    items = [prose(100 + n, 60) for n in range(3)]
    edited = [*items[1][:30], "other", *items[1][31:]]
    texts = [*ODD, " ".join([*prose(1, 200), *items[0], *prose(2, 50)]), " ".join(edited).upper(), " ".join(prose(3, 400)), " ".join(items[2][:30])]
    bench = spark.createDataFrame([*((n, " ".join(w)) for n, w in enumerate(items)), (7, None), (8, "")], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()} == {(9, 0), (10, 1)}
    clean = decontamination.without_items(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 2


def test_url_rules_and_model(spark):
    urls = [None, "no address", "HTTP://WWW.Shop.Example.COM/en/a?b#c", "https://casino-pills.example.org/free/x", "https://reading-room.example.org/books", "x://a.net/es/1", "x://a.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_filter.judge(pages, url_filter.train(url_filter.labelled_urls(spark)), url_filter.RULES).orderBy("page_id").collect()]
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("www.shop.example.com", "/en/a", "example.com/en/", "block")
    assert [g[3] for g in got[3:6]] == ["block", "allow", "block"] and got[6][:3] == ("a.net", "", None)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(float) for k, v in gru.new_params(rng.normal(size=7), rng.normal(size=9)).items()}
    words, grams, mask, label = rng.integers(0, 7, (5, 4)), rng.integers(0, 9, (5, 4)), np.ones((5, 4)), np.array([0, 1, 1, 0])
    mask[3:, 1] = mask[1:, 2] = 0

    def loss() -> float:
        x = np.concatenate([p["words"][words], p["grams"][grams]], 2)
        sides = [gru.run_direction(p, d, x @ p[f"{d}_in"] + p[f"{d}_bias"], mask) for d in "fb"]
        q = gru.sigmoid(gru.pool(p, np.concatenate(sides, 2), mask)[2])
        return -(label * np.log(q) + (1 - label) * np.log(1 - q)).mean()

    for name, g in gru.gradients(p, words, grams, mask, label).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value, ends = p[name][at], []
        for step in (1e-2, -1e-2):
            p[name][at] = value + step
            ends.append(loss())
        p[name][at] = value
        assert (ends[0] - ends[1]) / 2e-2 == pytest.approx(g[at], rel=2e-2, abs=1e-5)


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults stand in for toxic words.
    texts = [" ".join([*prose(n, 60), *(["grumblefoot", "snarkwit"] if n % 4 == 0 else []), *prose(n + 999, 60)]) for n in range(400)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(400)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    docs = documents(spark, [*texts, *ODD])
    model = toxicity.train_on(docs, labels)
    rows = toxicity.score_documents(docs, model).select("doc_id", "score_", toxicity.held_out(F.col("doc_id"))).collect()
    assert len(rows) == 409 and all(0 <= r[1] <= 1 for r in rows)
    assert np.mean([(r[1] >= 0.7) == (r[0] % 4 == 0) for r in rows if r[2] and r[0] < 400]) > 0.95
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == 409


@pytest.mark.parametrize("block, length", [(2048, 2), (7, 2), (2048, 5)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, length):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng, texts = random.Random(4), [*ODD, *ODD, "a b c d e", "a b c d e f"]
    for n in range(12):
        base = prose(n, 40 + 30 * n)
        for k in range(12):
            copy = [w if rng.random() > 0.012 * k else "edit" + str(rng.random()) for w in base]
            texts.append(" ".join(copy))
    # A long passage that many texts share, a few of which are similar as a whole.
    passage = prose(500, 60)
    for n in range(60):
        texts.append(" ".join([*passage, *prose(600 + n % 45, 25), *prose(700 + n, 3)]))
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + length]) for k in range(max(len(w) - length + 1, min(len(w), 1)))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(documents(spark, texts), length=length).collect())
    assert got == [(n, len(s), root[n]) for n, s in enumerate(sets)]
    docs = documents(spark, texts)
    once = near_dedup.one_of_each(docs.union(docs), length=length)
    assert once.columns == docs.columns
    assert once.filter("trim(text) > '!'").count() == len({r for r, s in zip(root, sets) if s})


def test_unrelated_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(prose(n, 40)) for n in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1] + " end"), (7, texts[2]), (7, texts[3]), (None, texts[4]), (9, texts[4]), (9, texts[5]), (7, ""), (7, " "), (None, None)]
    kept = near_dedup.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 9 and {(r.text or "")[:20] for r in kept} == {(t or "")[:20] for _, t in rows}
    assert [r.doc_id for r in kept if r.text == texts[4]] == [9]


def test_texts_similar_by_word_pairs_only_both_stay(spark):
    words = prose(1, 400)
    edited = [f"edit{n}" if n % 25 == 12 else w for n, w in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(edited)])
    assert near_dedup.one_of_each(docs).count() == 2 and near_dedup.one_of_each(docs, length=2).count() == 1


def test_sketches_rule_out_only_what_is_far_off():
    sketch = lambda *parts: np.concatenate([np.arange(*p) for p in parts]).astype(np.int64).tobytes()
    half = sketch((0, 36), (100, 112)), sketch((0, 24), (36, 48), (200, 212))
    none = sketch((0, 48)), sketch((48, 96))
    pairs = pa.RecordBatch.from_arrays([pa.array(c) for c in ([1, 2], [3, 4], [half[0], none[0]], [half[1], none[1]])], ["a", "b", "x", "y"])
    assert [b.to_pylist() for b in near_dedup.promising(0.8)([pairs])] == [[{"a": 1, "b": 3}]]


def test_digest_index_keeps_earlier_texts(spark):
    index = exact_index.DigestIndex(spark, run_dir(spark, "test_index"), buckets=4)
    first = index.add(documents(spark, ["a", "b", "a", None, ""])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in first) == [(0, 2, 2), (1, 1, 1), (2, 2, 2), (3, 4, 2), (4, 4, 2)]
    again = exact_index.DigestIndex(spark, index.path, buckets=4).add(documents(spark, ["c", "a"])).collect()
    assert sorted((r.doc_id, r.keep_id) for r in again) == [(0, 0), (1, 2)]


def test_digest_index_over_many_batches(spark):
    """Equal to a dictionary of texts; every batch adds one file to a bucket at most, however many tasks there are."""
    rng, kept, path = random.Random(8), {}, run_dir(spark, "test_index")
    for batch in range(3):
        index = exact_index.DigestIndex(spark, path, buckets=4)
        rows = [(rng.choice([None, *range(50)]), rng.choice([None, "", "a ", " a", *(f"text {k}" for k in range(30 * batch + 30))])) for _ in range(60)]
        got = index.add(spark.createDataFrame(rows, "doc_id long, text string").repartition(9)).collect()
        index.close()
        for text in {t or "" for _, t in rows} - kept.keys():
            kept[text] = max((d for d, t in rows if (t or "") == text and d is not None), default=None)
        sizes = [sum((t or "") == (text or "") for _, t in rows) for _, text in rows]
        want = [(d, kept[t or ""], n, hashlib.sha256((t or "").encode()).digest()) for (d, t), n in zip(rows, sizes)]
        order = lambda row: tuple(map(str, row))
        assert sorted(((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in got), key=order) == sorted(want, key=order)
        assert len(spark.read.parquet(path).inputFiles()) <= 4 * (batch + 1)


def test_boilerplate_lines_go_and_copies_stay(spark):
    own = lambda n: [" ".join(prose(50 * n + k, 9)) for k in range(4)]
    texts = ["\n".join([*own(n), f"Page {n} of the annual report"]) for n in range(9)] + ["\n".join(own(77))] * 9 + ODD
    cleaned, count = line_templates.drop_recurring_lines(documents(spark, texts))
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert len(rows) == len(texts) and rows[0].n_chars == len(rows[0].text)
    for n, t in enumerate(texts):
        assert rows[n].text == ("\n".join(own(n)) if n < 9 else t), n
        assert rows[n][count] == int(n < 9)


def without_boilerplate(spark, texts):
    cleaned, _ = line_templates.drop_recurring_lines(documents(spark, texts))
    return [r.text for r in cleaned.orderBy("doc_id").collect()]


@pytest.mark.parametrize("common, own", [(2, 2), (10, 4)])
def test_lines_that_recur_together_all_go(spark, common, own):
    passage = [" ".join(prose(9000 + k, 9)) for k in range(common)]
    rest = ["\n".join(" ".join(prose(50 * n + k, 9)) for k in range(own)) for n in range(30)]
    assert without_boilerplate(spark, ["\n".join([*passage, r]) for r in rest]) == rest


def test_copies_do_not_keep_a_line_in_unrelated_documents(spark):
    rng, line = random.Random(3), "Subscribe to our weekly letter"
    rest = ["\n".join(" ".join(prose(50 * n + k, 20)) for k in range(6)) for n in range(12)]
    # Copies of the first text, equal ones and ones with a changed word here and there.
    words = rest[0].split(" ")
    edited = [" ".join(w if "\n" in w or rng.random() > 0.02 else f"edit{chr(97 + n % 26)}" for w in words) for n in range(200)]
    rest += [rest[0]] * 50 + edited
    assert without_boilerplate(spark, [f"{line}\n{r}\n{line}" for r in rest]) == rest


def test_short_lines_go_and_blank_ones_stay(spark):
    rest = ["\n \n\n\r\n".join(" ".join(prose(50 * n + k, 9)) for k in range(3)) for n in range(9)]
    assert without_boilerplate(spark, [f"Share\n{r}\nRead more" for r in rest]) == rest
