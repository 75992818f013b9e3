"""Hard negatives of embedded items, by exact inner products of packed vectors.

A hard negative has another label than its anchor, yet scores nearly as high as one of the anchor's
positives. Vectors are rounded to whole numbers, so that scores are exact. Several candidates share the
fields of one wide number (Kronecker substitution): their components, made positive by a bias, lie side by
side, far enough apart that sums of products never run over. One product for each component of an anchor then
gives the scores of all candidates in the pack, which are cut out again and freed of the bias.

Candidates are dealt to slices of bounded size. A task packs its slice once, and all anchors stream past it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordertide.session import materialize

POSITIVES = 5
NEGATIVES = 5
#: Least score of a hard negative, in hundredths of the positive's.
NEAR_PERCENT = 80
#: Vector components are multiplied by this and rounded down.
SCALE = 256
#: Components in one slice of candidates (32 MB), and rows compared at a time.
SLICE_CELLS = 2**22
ANCHOR_ROWS = 256
CANDIDATE_ROWS = 4_096
#: Whole numbers up to 2**53 are exact in floating point, where products are fastest.
EXACT_BITS = 53
LIMIT = 2**63 - 1


def _as_kind(values: np.ndarray, kind: type) -> np.ndarray:
    """Whole numbers in floating point, or as Python numbers of any size."""
    return np.frompyfunc(int, 1, 1)(values) if kind is object else values.astype(kind)


class Packed:
    """Whole-number vectors, several to each number."""

    def __init__(self, vectors: np.ndarray, largest: int) -> None:
        self.rows, self.size = vectors.shape
        self.bias = largest + 1
        self.width = (4 * max(1, self.size) * self.bias**2).bit_length()
        self.fields = max(1, EXACT_BITS // self.width)
        self.kind = np.float64 if self.width <= EXACT_BITS else object
        lead = -(-self.rows // self.fields)
        biased = np.zeros((lead * self.fields, self.size), dtype=self.kind)
        vectors = _as_kind(vectors, self.kind)
        biased[: self.rows] = vectors + self.bias
        shifts = np.array([2 ** (self.width * f) for f in range(self.fields)], dtype=self.kind)
        self.packs = (biased.reshape(self.fields, lead, self.size) * shifts[:, None, None]).sum(axis=0).T
        self.sums = vectors.sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner products of all anchors (rows) and vectors (columns)."""
        anchors = _as_kind(anchors, self.kind)
        products = (anchors + self.bias) @ self.packs
        if self.kind is not object:
            products = products.astype(np.int64)
        fields = [(products >> (self.width * f)) & ((1 << self.width) - 1) for f in range(self.fields)]
        whole = np.concatenate(fields, axis=1)[:, : self.rows]
        extra = self.bias * (anchors.sum(axis=1)[:, None] + self.size * self.bias)
        if self.kind is object:
            return np.clip(whole - extra - self.bias * self.sums, -LIMIT, LIMIT).astype(np.int64)
        whole -= extra.astype(np.int64)
        whole -= (self.bias * self.sums).astype(np.int64)
        return whole


def _vectors(column: pa.ListArray, size: int) -> np.ndarray:
    """Scaled whole-number vectors; shorter ones end in zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    whole = np.floor(SCALE * flat)
    if (lengths == size).all():
        return whole.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = whole
    return out


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The rows of each slice as they come: candidates first, then anchors."""
    for batch in batches:
        keys = batch.column("slice").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield int(keys[start]) // 2, bool(keys[start] % 2), batch.slice(start, end - start)


class Slice:
    """Candidates of one slice: ids without repeats, sorted by label and packed in blocks of one label."""

    def __init__(self, parts: list[pa.RecordBatch], size: int, largest: int) -> None:
        ids, labels = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("id", "label"))
        vectors = np.concatenate([_vectors(p.column("vector"), size) for p in parts])
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.unique(ids[order], return_index=True)[1]]  # a repeated id comes once
        order = order[np.argsort(labels[order], kind="stable")]
        self.ids, self.labels = ids[order], labels[order]
        cuts = np.flatnonzero(np.diff(self.labels)) + 1
        self.of_label = {int(self.labels[part[0]]): part for part in np.split(np.arange(len(order)), cuts) if len(part)}
        self.by_label = {label: Packed(vectors[order[part]], largest) for label, part in self.of_label.items()}
        self.blocks = [
            (at, Packed(vectors[order[at : at + CANDIDATE_ROWS]], largest)) for at in range(0, len(order), CANDIDATE_ROWS)
        ]


def _best_first(anchors: list, scores: list, ids: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    a, s, i = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (anchors, scores, ids))
    order = np.lexsort((i, -s, a))
    return a[order], s[order], i[order]


def _positives(held: Slice, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
    """Places among the anchors, scores and ids of each anchor's best ``wanted`` candidates of its own label."""
    found: tuple[list, list, list] = ([], [], [])
    for label in np.unique(labels):
        rows = held.of_label.get(int(label))
        if rows is None:
            continue
        own = np.flatnonzero(labels == label)
        scores = held.by_label[int(label)].scores(vectors[own])
        scores[ids[own][:, None] == held.ids[rows]] = -LIMIT - 1
        least = np.partition(scores, max(0, len(rows) - wanted), axis=1)[:, max(0, len(rows) - wanted)]
        a, c = np.nonzero((scores >= least[:, None]) & (scores > -LIMIT - 1))
        for column, values in zip(found, (own[a], scores[a, c], held.ids[rows[c]])):
            column.append(values)
    a, s, i = _best_first(*found)
    nth = np.arange(len(a)) - np.searchsorted(a, a)
    return a[nth < wanted], s[nth < wanted], i[nth < wanted]


def _negatives(held: Slice, labels: np.ndarray, vectors: np.ndarray, goals: list[np.ndarray], floors: list[np.ndarray], wanted: int) -> tuple[np.ndarray, ...]:
    """Anchor, positive's place, score and id of the best ``wanted`` candidates of other labels for each goal.

    ``goals`` holds the scores of an anchor's positives, ``floors`` the least that a negative needs for each.
    """
    low = np.array([min(f, default=LIMIT) for f in floors])
    high = np.array([max(g, default=-LIMIT) for g in goals])
    found: tuple[list, list, list] = ([], [], [])

    def first_ones() -> list[tuple[int, int, int, int]]:
        a, s, i = _best_first(*found)
        starts = np.searchsorted(a, np.arange(len(goals) + 1))
        out = []
        for anchor in np.flatnonzero(np.diff(starts)):
            own = slice(starts[anchor], starts[anchor + 1])
            for nth, at in enumerate(np.searchsorted(-s[own], -goals[anchor])):
                for k in range(starts[anchor] + at, min(starts[anchor] + at + wanted, starts[anchor + 1])):
                    if s[k] < floors[anchor][nth]:
                        break
                    out.append((anchor, nth, s[k], i[k]))
        return out

    for at, block in held.blocks:
        scores = block.scores(vectors)
        near = (scores >= low[:, None]) & (scores <= high[:, None])
        near &= labels[:, None] != held.labels[at : at + block.rows]
        a, c = np.nonzero(near)
        for column, values in zip(found, (a, scores[a, c], held.ids[at + c])):
            column.append(values)
        if sum(map(len, found[0])) > 2**21:  # keep what can still be returned
            kept = np.unique(np.array([(a, s, i) for a, _, s, i in first_ones()], dtype=np.int64).reshape(-1, 3), axis=0)
            found = tuple([column] for column in kept.T)
    return tuple(np.array(first_ones(), dtype=np.int64).reshape(-1, 4).T)


def _dealt(rows: DataFrame, anchors: DataFrame, slices: int) -> DataFrame:
    """Candidates in their slices, each followed by a copy of every anchor."""
    candidates = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), F.lit(False).alias("is_anchor"), "id", "label", "vector",
        F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives"),
    )
    copies = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(True).alias("is_anchor"), "id", "label", "vector", "positives")
    return candidates.unionByName(copies).repartition(slices, "slice").sortWithinPartitions("slice", "is_anchor")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, near_percent: int = NEAR_PERCENT
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label (both whole numbers but for the embedding); ``is_anchor`` selects the
    anchors by these. A score is the inner product of two vectors whose components were multiplied by 256 and rounded down.
    An anchor's positives are the ``positives`` best other rows of its label. For each, the best ``negatives`` rows of other
    labels come back that score no higher than the positive and no lower than ``near_percent`` hundredths of it. Ties go to the
    smaller id. Every anchor is compared with every row.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Repeated ids count once,
    vectors shorter than the longest end in zeros, scores past 64 bits count as the last number within, other columns are not
    read, and an empty table gives an empty table.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(whole).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("asks")
    )
    extent = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    count, size, largest = rows.agg(F.count("id"), F.max(F.size("vector")), F.max(extent)).first()
    size, largest = max(1, size or 0), int(np.ceil(SCALE * float(largest or 0))) + 1
    # Small tables are spread over the cluster, large ones cut so that a slice fits a task.
    spread = min(2 * vectors.sparkSession.sparkContext.defaultParallelism, count // 256)
    slices = max(1, spread, -(-count * size // SLICE_CELLS))
    anchors = rows.where("asks").dropDuplicates(["id"])

    def each_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Slice, pa.RecordBatch]]:
        held, parts, current = None, [], None
        for place, asks, batch in _runs(batches):
            if place != current:
                held, parts, current = None, [], place
            if not asks:
                parts.append(batch)
            elif parts or held:
                if held is None:
                    held, parts = Slice(parts, size, largest), []
                for at in range(0, len(batch), ANCHOR_ROWS):
                    yield held, batch.slice(at, ANCHOR_ROWS)

    def find_positives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, part in each_part(batches):
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            a, score, other = _positives(held, ids, labels, _vectors(part.column("vector"), size), positives)
            yield pa.record_batch([ids[a], other, score], ["anchor_id", "id", "score"])

    def find_negatives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, part in each_part(batches):
            near = [[(p["id"], p["score"]) for p in own] for own in part.column("positives").to_pylist()]
            goals = [np.array([score for _, score in own], dtype=np.int64) for own in near]
            floors = [np.array([-(-near_percent * int(g) // 100) for g in own], dtype=np.int64) for own in goals]
            a, nth, score, other = _negatives(held, part.column("label").to_numpy(), _vectors(part.column("vector"), size), goals, floors, negatives)
            pairs = np.array([near[x][y] for x, y in zip(a, nth)], dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [part.column("id").to_numpy()[a], pairs[:, 0], other, pairs[:, 1], score],
                ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
            )

    nothing = F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives")
    own = _dealt(rows, anchors.select("id", "label", "vector", nothing), slices).mapInArrow(find_positives, "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = own.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    best = materialize(best.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")

    asking = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id").select("id", "label", "vector", "positives")
    found = _dealt(rows, asking, slices).mapInArrow(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
