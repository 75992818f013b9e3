"""All stages of the pipeline on odd rows, against a plain version. All documents are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline

WORDS = [f"w{i}" for i in range(5000)]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _ngrams(text):
    words = _words(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def _kept(rows):
    """(doc_id, text) that should be packed: readable ones, one per text, one per group of near copies."""
    good = []
    for doc_id, text in rows:
        words = _words(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        if len(words) >= 10 and 100 * len(repeated) <= 20 * len(words):
            good.append((doc_id, text))
    last = {}
    for doc_id, text in good:
        last[text] = max(doc_id, last.get(text, doc_id), key=lambda x: (x is not None, x or 0))
    left = [(doc_id, text, _ngrams(text)) for text, doc_id in last.items()]
    group = list(range(len(left)))
    for i, (_, _, a) in enumerate(left):
        for j, (_, _, b) in enumerate(left[:i]):
            if 10 * len(a & b) >= 8 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for g, (doc_id, text, _) in zip(group, left):
        if doc_id is not None:
            first[g] = min(first.get(g, doc_id), doc_id)
    return {doc_id for g, (doc_id, _, _) in zip(group, left) if doc_id is None or first[g] == doc_id}


def test_all_stages_on_odd_rows(spark, docs, tmp_path):
    rng = random.Random(12)
    texts = [rng.choices(WORDS, k=rng.randrange(60, 400)) for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(100 + i, " ".join(t)) for i, t in enumerate(texts[:8])]
    rows += [(200 + i, " ".join([*t, "one", "more"])) for i, t in enumerate(texts[4:12])]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "too few words"), (304, "the same words again and " * 40)]
    rows += [(305, " ".join(rng.choices(WORDS, k=60_000))), (None, " ".join(rng.choices(WORDS, k=50))), rows[20], rows[20]]
    table = docs([(*r, None, [None, "a", "b", ""][i % 4]) for i, r in enumerate(rows)])
    table.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    names = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        names.append(stage(spark, table, str(tmp_path)).columns)
    assert names == [table.columns] * 4

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == _kept(rows)
    covered = Counter()
    for r in pieces:
        covered[r.doc_id, r.doc_tokens] += r.length
    assert all(total == tokens for (_, tokens), total in covered.items())


def test_no_documents(spark, docs, tmp_path):
    docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
