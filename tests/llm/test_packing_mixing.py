"""Packing as a round trip, and deviation of the mix."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordertide.llm import mixing, packing

TEXTS = [(1, "Hello  world's end.\n\nNext 12 lines"), (2, None), (3, ""), (3, "twice"), (4, "çà et là " * 900), (None, "no id"), (5, "<|endoftext|>")]


@pytest.mark.parametrize("size", [16, 1024])
def test_pieces_give_back_all_tokens(docs, size):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = Counter()
    for doc_id, text in TEXTS:
        ids[doc_id, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])] += 1
    rows = packing.pack_documents(docs(TEXTS).repartition(5), size=size, open_windows=3).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        assert any(
            doc == r.doc_id
            and len(x) == r.doc_tokens
            and zlib.crc32(np.array(x[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
            for doc, x in ids
        )
    assert sum(r.length for r in rows) == sum(len(x) * n for (_, x), n in ids.items())
    filled = []
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        filled.append(end)
    assert sorted(filled)[1:] == [size] * (len(filled) - 1) and min(filled) <= size


def test_very_long_runs_of_white_space(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [(1, "a" + " " * 1_100_000 + "b"), (2, "\n" * 1_100_000), (3, "a" + " " * 99_999 + "b")]
    want = {i: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for i, text in texts}
    rows = packing.pack_documents(docs(texts)).collect()
    assert {r.doc_id: r.doc_tokens for r in rows} == want
    assert sum(r.length for r in rows) == sum(want.values())


def test_pipeline_packs_in_the_order_of_the_mix(spark, docs, tmp_path):
    rows = [(i, f"{i} " + "a b " * 5000, "en", "small" if i % 8 == 0 else "big") for i in range(64)]
    docs(rows).repartition(6).write.parquet(f"{tmp_path}/docs")
    table = spark.read.parquet(f"{tmp_path}/docs")
    packed = corpus_pipeline.pack(spark, table, str(tmp_path)).where("start = 0").orderBy("sequence_id").collect()
    mixed = mixing.mix_schedule(table).orderBy("mix_slot", "mix_start").collect()
    assert [r.doc_id for r in packed] == [r.doc_id for r in mixed]


def test_packing_nothing(docs):
    assert packing.pack_documents(docs([])).count() == 0


@pytest.mark.parametrize(
    "weights, blocks",
    [
        ([5, 3, 1.5, 0.001, 0.5], [900, 2000, 700, 3, 60]),
        ([1, 2], [4000, 8000]),
        ([1 + i % 7 for i in range(1500)], [1 + i % 11 for i in range(1500)]),
    ],
)
def test_schedule_stays_within_one_block(weights, blocks):
    shares = np.array(weights) / sum(weights)
    slots = mixing.block_slots(shares, blocks)
    assert [len(s) for s in slots] == blocks and all((np.diff(s) > 0).all() for s in slots)
    used = np.sort(np.concatenate(slots))
    assert (np.diff(used) > 0).all()
    full = int(min(np.array(blocks) / shares))  # until then no source has run out
    assert (used[:full] == np.arange(full)).all()
    for share, own in zip(shares, slots):
        taken = np.searchsorted(own, np.arange(full), side="right")
        assert np.abs(taken - np.arange(1, full + 1) * share).max(initial=0) < 1 + 1e-5


def test_mix_reports_exact_weights_of_many_sources(docs):
    table = docs([(i, "x", "en", f"s{i}") for i in range(1200)])
    placed = mixing.mix_schedule(table, {f"s{i}": 1 + i % 2 for i in range(1200)}).collect()
    assert all(r.mix_weight == pytest.approx((1 + r.doc_id % 2) / 1800) for r in placed)
    assert sorted(r.mix_slot for r in placed)[:600] == list(range(600))


def test_large_mixes_have_larger_blocks(docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BLOCKS", 40)
    table = docs([(i, "x" * 10, "en", "ab"[i % 4 == 0]) for i in range(800)])
    placed = mixing.mix_schedule(table, {"a": 1, "b": 1}, block_chars=10).collect()
    assert len({(r.source, r.mix_block) for r in placed}) == 40
    taken = Counter(r.source for r in placed if r.mix_slot < 20)
    assert taken["a"] == taken["b"] == 200


def test_mix_keeps_rows_and_follows_weights(docs, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 50)  # several buckets to a source
    rows = [(i, f"{i:09d} ", "en", "big" if i % 3 else "small") for i in range(900)] + [(1, None), (1, None), (None, "x", "en", None)]
    table = docs(rows)
    placed = mixing.mix_schedule(table, {"big": 1, "small": 3}, block_chars=100).where("source in ('big', 'small')").collect()
    head = Counter(r.source for r in placed if int(r.mix_slot) < 80)
    assert 2.3 < head["small"] / head["big"] < 3.9
    starts = sorted(r.mix_start for r in placed if r.source == "small")
    assert starts == list(range(0, 3000, 10))
    mixed = mixing.mix_sources(table)
    assert mixed.columns == table.columns
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.text or "")
    assert sorted(mixed.collect(), key=key) == sorted(table.collect(), key=key)
    assert mixing.mix_sources(docs([])).count() == 0
