"""Language identification by a sparse linear model on character n-grams.

Whole texts become TF-IDF vectors of hashed character n-grams. A multinomial logistic regression
is trained on them by follow-the-regularised-leader with L1 and L2 penalties, which leaves
most weights at zero. A temperature fitted on examples set aside turns its scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Hash buckets of n-grams, and the longest n-gram.
BUCKETS = 1 << 15
LONGEST = 3
#: Labelled documents that the model is trained on, at most; one in five of them sets the temperature.
TRAINING_ROWS = 4_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
UNKNOWN = "und"

Vector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str | None) -> Vector:
    """Buckets and counts of a text's character n-grams; both empty if it has no letter.

    Letter case is ignored, and everything that is no letter counts as a space.
    """
    text = (text or "").lower()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    used, where = np.unique(points, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in used], dtype=bool)
    if not letters.any():
        return np.empty(0, np.int32), np.empty(0, np.float32)
    points = np.where(letters, used, 32).astype(np.uint32)[where]
    points = np.concatenate([[np.uint32(32)], points, [np.uint32(32)]]).astype(np.uint32)
    total = np.zeros(BUCKETS, dtype=np.int64)
    hashes = np.zeros(len(points), dtype=np.uint32)
    for n in range(1, LONGEST + 1):
        hashes = (hashes[: len(points) - n + 1] + np.uint32(n)) * np.uint32(0x9E3779B1) ^ points[n - 1 :] * np.uint32(0x85EBCA6B)
        total += np.bincount((hashes ^ (hashes >> np.uint32(15))) % BUCKETS, minlength=BUCKETS)
    at = np.flatnonzero(total)
    return at.astype(np.int32), total[at].astype(np.float32)


def weigh(vector: Vector, idf: np.ndarray) -> Vector:
    """TF-IDF weights of unit length, with damped term counts."""
    at, counts = vector
    values = np.log1p(counts) * idf[at]
    return at, values / max(float(np.sqrt((values**2).sum())), 1e-9)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(vectors: Sequence[Vector], labels: np.ndarray, classes: int, seed: int = 5) -> np.ndarray:
    """Weights (buckets x classes) by follow-the-regularised-leader."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))
    rng = np.random.default_rng(seed)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i in rng.permutation(len(vectors)):
            at, x = vectors[i]
            own_z, own_n = z[at], n[at]
            w = weights(own_z, own_n)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            step = x[:, None] * error
            more = own_n + step**2
            z[at] = own_z + step - (np.sqrt(more) - np.sqrt(own_n)) / ALPHA * w
            n[at] = more
    return weights(z, n).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the right labels are likeliest."""

    def loss(t: float) -> float:
        return -float(np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean())

    return min(np.geomspace(0.02, 5, 120).tolist(), key=loss) if len(labels) else 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model; without languages it predicts none."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        vector = count_ngrams(text)
        if not len(vector[0]) or not self.languages:
            return UNKNOWN, 0.0
        at, x = weigh(vector, self.idf)
        chances = softmax((x @ self.weights[at]) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _document_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each bucket occurs; bucket -1 counts documents."""
    counts, docs = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            at, _ = count_ngrams(text.as_py())
            counts[at] += 1
            docs += len(at) > 0
    at = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(counts[at], docs))], ["bucket", "docs"])


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [count_ngrams(text.as_py()) for text in batch.column("text")]
        yield pa.record_batch(
            [batch.column("lang"), pa.array([a.tobytes() for a, _ in vectors]), pa.array([c.tobytes() for _, c in vectors])],
            ["lang", "at", "counts"],
        )


def fit_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of ``docs``; rows without either are left out.

    Document frequencies are counted over all rows. The weights are learned from ``training_rows`` distinct texts, dealt out
    evenly to the languages as far as these have any, so that a rare language is learned too.
    """
    known = docs.where("lang is not null and text is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counted = known.select("text").mapInArrow(_document_counts, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    frequency = np.zeros(BUCKETS + 1)
    frequency[counted["bucket"]] = counted["docs"]  # the last place holds the number of documents
    idf = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1).astype(np.float32)

    # Places are shared out on hashes alone, so that no task gathers the texts of all others.
    known = known.withColumn("turn", F.xxhash64("text", "lang"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("turn"))
    turns = known.select("lang", "turn").distinct().withColumn("rank", rank).where(F.col("rank") <= training_rows)
    turns = turns.orderBy("rank", "turn").limit(training_rows).select("turn")
    chosen = known.join(F.broadcast(turns), "turn").select("text", "lang").distinct()
    rows = chosen.select("text", "lang").mapInArrow(_vectors, "lang string, at binary, counts binary").toPandas()
    rows = rows[rows["at"].str.len() > 0].sort_values(["lang", "at", "counts"], ignore_index=True)
    languages = tuple(sorted(rows["lang"].unique()))
    if not languages:
        return LanguageModel((), idf, np.zeros((BUCKETS, 0), np.float32), 1.0)
    vectors = [weigh((np.frombuffer(a, np.int32), np.frombuffer(c, np.float32)), idf) for a, c in zip(rows["at"], rows["counts"])]
    labels = rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    aside = np.arange(len(vectors)) % 5 == 4
    weights = train([v for v, a in zip(vectors, aside) if not a], labels[~aside], len(languages))
    scores = np.array([x @ weights[at] for (at, x), a in zip(vectors, aside) if a]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[aside]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows stay, an empty table
    gives an empty table, and columns of these two names are replaced.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)), predict.asNondeterministic()(F.col("text").cast("string")).alias("found"))
    kept = [F.col(n).alias(c) for c, n in zip(docs.columns, names) if c not in ("lang_pred", "score")]
    return rows.select(*kept, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def held_out() -> Column:
    """A fixed quarter of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model trained on three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()).where("doc_id is not null"))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
