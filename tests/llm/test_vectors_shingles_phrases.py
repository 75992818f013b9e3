"""Hard negatives, HyperMinHash groups and collocations against brute force."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import collocations, hard_negatives, hyper_minhash

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_hard_negatives(rows, positives=5, negatives=5):
    rows = {i: (label, np.floor(256 * np.array(vector, dtype=float)).astype(object)) for i, vector, label in rows}
    out = set()
    for anchor in (i for i in rows if i % 10 == 0):
        label, vector = rows[anchor]
        scores = sorted((-(vector @ v), i) for i, (_, v) in rows.items() if i != anchor)
        near = [(-s, i) for s, i in scores if rows[i][0] == label][:positives]
        for best, positive in near:
            hard = [(-s, i) for s, i in scores if rows[i][0] != label and 80 * best <= -100 * s <= 100 * best]
            out |= {(anchor, positive, n + 1, i, best, s) for n, (s, i) in enumerate(hard[:negatives])}
    return out


@pytest.mark.parametrize("scale", [1.0, 40_000.0])  # large components need numbers wider than 53 bits
def test_hard_negatives(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SLICE_CELLS", 600)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", 32)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (scale * (centres[i % 6] + 0.4 * rng.normal(size=8))).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(i, rows[7][1], i % 3) for i in range(300, 340)]  # ties
    odd = [(400, None, 1), (410, [1.0] * 8, None), (420, [None, *[1.0] * 7], 1), (430, [float("nan")] * 8, 1), (440, [float("inf")] * 8, 1), (None, [1.0] * 8, 1)]
    schema = "vec_id long, embedding array<double>, label int"
    table = spark.createDataFrame(rows + odd + rows[:20], schema).withColumn("id", F.lit("x")).withColumn("slice", F.lit(1))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == all_hard_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("largest", [3, 300, 10**7])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(1)
    left, right = (rng.integers(-largest, largest + 1, (n, 20)) for n in (7, 11))
    assert (hard_negatives.Packed(right, largest).scores(left) == left @ right.T).all()


def groups_by_brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in group:
                group[x] = i
                todo += [j for j in sets if sets[j] and 100 * len(sets[j] & sets[x]) >= 85 * len(sets[j] | sets[x])]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_copy_groups(docs, monkeypatch):
    monkeypatch.setattr(hyper_minhash, "BLOCK_ROWS", 8)  # so that large groups are cut into blocks
    rng = random.Random(2)
    base = [[f"W{rng.randrange(5000)}" for _ in range(size)] for size in (4, 7, 20, 60, 200, 200)]

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        return " ".join(words).lower() if edits % 2 else " ".join(words)

    rows = [(i, edited(base[i % 6], rng.randrange(1 + len(base[i % 6]) // 20))) for i in range(200)]
    # Variants of one text, each too far from most others, so that groups grow by chains.
    rows += [(300 + i, edited(base[5], 8 + i % 5)) for i in range(80)]
    rows += [(500, None), (501, ""), (502, "one Two"), (503, "one  two"), (504, " \n"), (505, "w " * 30_000), (506, "x" * 200_000)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in hyper_minhash.near_copy_groups(docs(rows)).collect()}
    assert got == groups_by_brute_force(rows)


def test_rows_without_ids_and_repeated_rows(docs):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "no other text"), (None, None)]
    got = [(r.doc_id, r.component_id, r.kept) for r in hyper_minhash.near_copy_groups(docs(rows)).collect()]
    assert collections.Counter(got) == {(4, 4, True): 2, (None, 4, False): 1, (None, None, True): 2}
    assert hyper_minhash.near_copy_groups(docs([])).count() == 0


def test_estimates_from_registers():
    rng = np.random.default_rng(3)
    for size in (5, 50, 2000):
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        other = rng.integers(0, 2**63, size, dtype=np.uint64)
        near = np.unique(np.concatenate([one[: round(0.95 * size)], other[: size - round(0.95 * size)]]))
        own = hyper_minhash.registers(np.unique(one))
        found = np.stack([hyper_minhash.registers(np.unique(s)) for s in (one, near, other)])
        fits = hyper_minhash.may_be_near(found, np.array([size] * 3), own, size)
        assert fits[0] and (fits[1] or size == 5) and not (fits[2] and size > 5)


def best_phrases(rows, top):
    found, words = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(ASCII_LOWER)):
            part = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(part)
            for size in (1, 2, 3):
                found.update((lang or "und", *p) for p in zip(*(part[k:] for k in range(size))))
    phrases = {p: a for p, a in found.items() if len(p) > 2 and a >= 10}
    ranked = collections.defaultdict(list)
    for (lang, *phrase), a in phrases.items():
        longer = [b for (other, *p), b in phrases.items() if other == lang and len(p) == 3 > len(phrase) and phrase in (p[:2], p[1:])]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(found[(lang, *phrase[:k])], found[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        ranked[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    return {
        (lang, n + 1, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, rows in ranked.items()
        for n, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])
    }


@pytest.mark.parametrize("shards", [1, 3, 20])
def test_collocations(docs, monkeypatch, shards):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 500)
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "Ärger", "été", "c/o", " ", "東京", "x" * 50]
    ends = [" ", " ", " ", "\t", ", ", "\n", ".", "  "]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(60)) for _ in range(60)]
    rows = [(i, text, rng.choice(["en", "de", None]), "a") for i, text in enumerate(texts)]
    rows += [(90, None, "en", "a"), (91, "", "en", "a"), (92, "...", "en", "a"), (93, "the of " * 20_000, "fr", "a"), *rows[:5]]
    got = collocations.mine_collocations(docs(rows), top=40, shards=shards).collect()
    want = best_phrases([(r[1], r[2]) for r in rows], 40)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert collocations.mine_collocations(docs([])).count() == 0
