"""Write semantics: replacing the partitions a batch touches, and keyed upsert."""

from __future__ import annotations

import pytest

from helpers import messages_df, order, triples
from ordertide.functions.codec import decode_messages
from ordertide.operators.merge import merge_replace_partitions, merge_upsert
from ordertide.schema import ORDER_SCHEMA


def _apply(spark, batches, how):
    state = spark.createDataFrame([], ORDER_SCHEMA)
    offset = 0
    for batch in batches:
        dec = decode_messages(messages_df(spark, [order(*t) for t in batch], start_offset=offset))
        offset += len(batch)
        state = merge_upsert(state, dec) if how == "upsert" else merge_replace_partitions(state, dec)
        state = spark.createDataFrame(state.collect(), ORDER_SCHEMA)
    return triples(state.collect())


# (key, category, hour) per message; a list per batch; then the expected tables.
CASES = {
    "neighbour_lost": ([[("a", "X", 1), ("b", "X", 1)], [("a", "X", 2)]], [("a", "X", 2)], [("a", "X", 2), ("b", "X", 1)]),
    "untouched_partition": ([[("a", "X", 1), ("b", "Y", 1)], [("a", "X", 2)]], [("a", "X", 2), ("b", "Y", 1)], [("a", "X", 2), ("b", "Y", 1)]),
    "late_version": ([[("a", "X", 2)], [("a", "X", 1)]], [("a", "X", 1)], [("a", "X", 2)]),
    "move_empties_partition": ([[("a", "X", 1)], [("a", "Y", 2)]], [("a", "X", 1), ("a", "Y", 2)], [("a", "Y", 2)]),
    "tie": ([[("a", "X", 1), ("a", "Y", 1)]], [("a", "Y", 1)], [("a", "Y", 1)]),
    "null_keys": ([[(None, "X", 1), (None, "X", 2)]], [(None, "X", 2)], []),
    "null_time": ([[("a", "X", 1), ("a", "X", None), ("b", "X", None)]], [("a", "X", 1), ("b", "X", None)], [("a", "X", 1), ("b", "X", None)]),
    "null_category": ([[("a", None, 1)], [("b", None, 1)]], [("b", None, 1)], [("a", None, 1), ("b", None, 1)]),
    "empty_batch": ([[("a", "X", 1)], []], [("a", "X", 1)], [("a", "X", 1)]),
    "replay": ([[("a", "X", 1)], [("a", "X", 1)]], [("a", "X", 1)], [("a", "X", 1)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_replace_partitions(spark, name):
    batches, replaced, _ = CASES[name]
    assert _apply(spark, batches, "replace") == sorted(replaced, key=lambda x: tuple((v is None, v) for v in x))


@pytest.mark.parametrize("name", sorted(CASES))
def test_upsert(spark, name):
    batches, _, upserted = CASES[name]
    assert _apply(spark, batches, "upsert") == sorted(upserted, key=lambda x: tuple((v is None, v) for v in x))


def test_upsert_ignores_batch_cuts(spark):
    msgs = [("a", "X", 3), ("b", "Y", 1), ("a", "Y", 2), ("c", "Z", None), ("b", "X", 1), ("a", "Z", 3), ("c", "Z", 4)]
    whole = _apply(spark, [msgs], "upsert")
    for cut in range(1, len(msgs)):
        assert _apply(spark, [msgs[:cut], msgs[cut:]], "upsert") == whole
    assert whole == [("a", "Z", 3), ("b", "X", 1), ("c", "Z", 4)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_upsert_laws_on_random_feeds(spark, seed):
    import random

    rng = random.Random(seed)
    # Made-up feed: a few orders moving between categories, with ties and missing times.
    msgs = [
        (rng.choice(["a", "b", "c", "d"]), rng.choice(["X", "Y", None]), rng.choice([None, 1, 2, 2, 3, 4]))
        for _ in range(12)
    ]
    whole = _apply(spark, [msgs], "upsert")
    cuts = sorted(rng.sample(range(1, len(msgs)), 2))
    parts = [msgs[: cuts[0]], msgs[cuts[0] : cuts[1]], msgs[cuts[1] :]]
    assert _apply(spark, parts, "upsert") == whole
    assert _apply(spark, parts + [parts[-1]], "upsert") == whole
    keys = [k for k, _, _ in whole]
    assert len(keys) == len(set(keys))
