"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from ordertide.llm import exact_dedup, near_dup
from ordertide.llm.components import connected_components

ODD = [(1, "a b"), (2, "a b"), (2, "a b"), (3, None), (4, ""), (None, "a b"), (5, " a b"), (6, "x" * 300_000), (7, "x" * 300_000)]


def test_copy_groups(docs):
    got = exact_dedup.copy_groups(docs(ODD)).collect()
    assert len(got) == len(ODD)
    by_text = {}
    for r in got:
        by_text.setdefault(r.text_sha256, []).append(r)
    for text, keep, size in (("a b", 2, 4), ("", 4, 2), (" a b", 5, 1), ("x" * 300_000, 7, 2)):
        rows = by_text[hashlib.sha256(text.encode()).hexdigest()]
        assert [(r.keep_id, r.group_size) for r in rows] == [(keep, size)] * size
        assert [r.doc_id for r in rows if r.kept] == [keep]


def test_distinct_texts_keeps_whole_rows(docs):
    table = docs(ODD)
    got = exact_dedup.distinct_texts(table)
    assert got.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(2, "a b"), (4, ""), (5, " a b"), (7, "x" * 300_000)]
    assert exact_dedup.copy_groups(docs([])).count() == 0


@pytest.mark.parametrize("budget", [1 << 30, 20_000, 500])
def test_spilling_does_not_change_the_result(budget, tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    rng = random.Random(3)
    texts = [str(rng.randrange(400)).encode() * 9 for _ in range(3000)]

    def batches():
        for at in range(0, 3000, 100):
            part = texts[at : at + 100]
            columns = [[hashlib.sha256(t).digest() for t in part], part, list(range(at, at + 100)), [1] * 100]
            yield pa.record_batch(columns, [exact_dedup.DIGEST, exact_dedup.CONTENT, exact_dedup.RANK, exact_dedup.COPIES])

    got = [r for b in exact_dedup.fold_copies(batches(), budget) for r in b.to_pylist()]
    want = {t: (i, texts.count(t)) for i, t in enumerate(texts)}
    assert {r["_content"]: (r["_rank"], r["_copies"]) for r in got} == want
    assert len(got) == len(want)
    assert not list(tmp_path.iterdir())


def grams(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: grams(t) for i, t in rows}
    near = {i: {j for j in sets if j != i and sets[i] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])} for i in sets}
    group = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in group:
                group[x] = i
                todo += near[x]
    return {i: (group[i], len(near[i])) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_near_copies_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_DOCS", 16)  # so that the large group is cut into blocks
    rng = random.Random(1)
    base = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(12)]
    rows = [(i, edited(rng, base[i % 12], rng.randrange(6))) for i in range(96)]
    rows += [(100 + i, edited(rng, base[0], rng.randrange(3))) for i in range(60)]
    rows += [(200, None), (201, ""), (202, "one two"), (203, "one  two"), (204, " \n"), (205, "w " * 30_000)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_dup.near_copies(docs(rows)).collect()}
    want = brute_force(rows)
    assert got == want


def test_drop_near_copies(docs):
    text = " ".join(f"w{i}" for i in range(100))
    table = docs([(3, text), (4, text + " end"), (9, text), (5, "other words"), (None, "no id"), (6, None)])
    got = near_dup.drop_near_copies(table)
    assert got.columns == table.columns
    assert {r.doc_id for r in got.collect()} == {3, 5, 6, None}
    assert near_dup.drop_near_copies(docs([])).count() == 0


def test_bands_reach_the_recall():
    bands = near_dup.choose_bands(0.8, 0.9995)
    assert 1 - (1 - 0.8**5) ** bands >= 0.9995 > 1 - (1 - 0.8**5) ** (bands - 1)


def test_components_of_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
