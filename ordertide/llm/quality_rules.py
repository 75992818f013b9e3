"""Quality rules learned as a decision list.

Text statistics of every document are worked out in Spark. From labelled ones, sequential
covering learns rules one by one: each grows a conjunction of thresholds on part of the
examples, is pruned on the rest, and takes the examples that it covers out of the set. The
ordered rules become one Spark conditional expression that any reader can check.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the rules are learned from, at most.
TRAINING_ROWS = 20_000
#: A rule may reject this share of good documents among those that it covers, at most.
MAX_ERROR = 0.05
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\r\x0b\x0c"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_lines", "n_upper", "n_letters", "n_stops")
STATISTICS = ", ".join(f"{c} long" for c in COUNTS + MORE_COUNTS)


def repeated_words(words: list[bytes], n: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``n`` words found twice or more in the text."""
    if len(words) <= n:
        return 0
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    windows = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for k in range(n):
        windows = (windows ^ hashes[k : len(windows) + k]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(32)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges[starts] += 1
    edges[starts + n] -= 1
    return int((np.cumsum(edges) > 0).sum())


@lru_cache(maxsize=1)
def letter_kinds() -> np.ndarray:
    """For each code point, 0: no letter, 1: letter, 2: upper-case letter."""
    return np.array([0] + [chr(c).isalpha() + chr(c).isupper() for c in range(1, sys.maxunicode + 1)], dtype=np.uint8)


def letters(text: str) -> tuple[int, int]:
    """Upper-case letters and all letters."""
    kinds = letter_kinds()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    upper = np.count_nonzero(kinds == 2)
    return upper, upper + np.count_nonzero(kinds == 1)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` and ``MORE_COUNTS``; words are runs without ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    seen: set[str] = set()
    lines = repeats = 0
    for line in text.split("\n"):
        if line.strip(ASCII_SPACE):
            lines += 1
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, ASCII_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        repeated_words(words),
        lines,
        *letters(text),
        sum(map(text.count, ".?!")),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``stats`` of the counts of its whole ``text``."""

    @F.pandas_udf(STATISTICS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=[*COUNTS, *MORE_COUNTS])

    # Not deterministic, so that filters on the counts are not moved below and worked out twice.
    counts = counts.asNondeterministic()
    return docs.select(*(f"`{c}`" for c in docs.columns if c != "stats"), counts(F.col("text").cast("string")).alias("stats"))


def base_failed() -> Column:
    """Whether a text has under 10 words, or over a fifth of them in repeated windows."""
    return (F.col("stats.n_words") < 10) | (100 * F.col("stats.n_repeat_words") > 20 * F.col("stats.n_words"))


def features() -> dict[str, Column]:
    """The measures that rules put thresholds on; none depends on a text's language or source."""

    def per(a: str, b: str) -> Column:
        return F.col(f"stats.{a}") / F.greatest(F.col(f"stats.{b}"), F.lit(1))

    return {
        "words": F.col("stats.n_words").cast("double"),
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "upper_case": per("n_upper", "n_letters"),
        "stops_per_word": per("n_stops", "n_words"),
    }


@dataclass(frozen=True)
class Test:
    """One threshold on a feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.threshold if self.above else x[self.feature] <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Test, ...]


def covers(rule: Iterable[Test], x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), dtype=bool)
    for test in rule:
        out &= test.holds(x)
    return out


def grow(x: dict[str, np.ndarray], bad: np.ndarray, most_tests: int = 4) -> Rule:
    """Add the test of the greatest information gain until only bad examples are covered."""
    rule: list[Test] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < most_tests and (~bad & inside).any():
        p, n = (bad & inside).sum(), inside.sum()
        best, gain = None, 1e-9
        for name, values in x.items():
            order = np.argsort(values[inside], kind="stable")
            v, hits = values[inside][order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                hit = hits[-1] - hits[cuts] if above else hits[cuts]
                size = n - cuts - 1 if above else cuts + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(hit > 0, hit * (np.log2(hit / size) - np.log2(p / n)), 0)
                if len(gains) and gains.max() > gain:
                    at = int(gains.argmax())
                    gain = float(gains[at])
                    best = Test(name, above, float((v[cuts[at]] + v[cuts[at] + 1]) / 2))
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(x)
    return tuple(rule)


def prune(rule: Rule, x: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The head of the rule that tells bad from good best on examples it has not seen."""

    def worth(head: Rule) -> float:
        inside = covers(head, x)
        return ((bad & inside).sum() - (~bad & inside).sum()) / max(inside.sum(), 1)

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, max_error: float = MAX_ERROR, seed: int = 7) -> list[Rule]:
    """Rules that each reject documents, in the order in which they were found.

    Stops when a pruned rule covers no bad example of the pruning part, or too many good ones.
    """
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    while bad.sum() >= 4:
        part = rng.random(len(bad)) < 2 / 3
        rule = grow({k: v[part] for k, v in x.items()}, bad[part])
        rule = prune(rule, {k: v[~part] for k, v in x.items()}, bad[~part])
        inside = covers(rule, x)
        held = inside & ~part
        if not rule or not (bad & held).any() or (~bad & inside).sum() > max_error * inside.sum():
            break
        rules.append(rule)
        x, bad = {k: v[~inside] for k, v in x.items()}, bad[~inside]
    return rules


def as_expression(rules: Iterable[Rule]) -> Column:
    """The ordered rules as one conditional: the number of the first rule that rejects a document, or 0."""
    measures, out = features(), None
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for test in rule:
            value = measures[test.feature]
            holds &= value > test.threshold if test.above else value <= test.threshold
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(0) if out is None else out.otherwise(0)


def fit_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from documents with a ``quality`` label (0 bad, 1 good).

    Uses the ``training_rows`` labels of the smallest hashes, and only documents that pass the base
    rules. Documents whose labels disagree are left out, as are null labels.
    """
    agreed = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
        .select("doc_id", F.col("low").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(training_rows)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(agreed), "doc_id")  # at most training_rows small rows
    table = (
        with_statistics(known)
        .where(~base_failed())
        .select("quality", *(v.alias(k) for k, v in features().items()))
        .orderBy("quality", *features())
        .toPandas()
    )
    bad = (table["quality"] == 0).to_numpy()
    return learn_rules({k: table[k].to_numpy(dtype=float) for k in features()}, bad)


def judge_documents(docs: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """``docs`` with ``stats``, ``base_failed``, ``failed_rule`` (0: none) and ``kept``; columns of these names are replaced.

    A null or empty text has no words and fails the base rules. An empty table gives an empty table.
    """
    judged = with_statistics(docs).withColumn("base_failed", base_failed()).withColumn("failed_rule", as_expression(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("failed_rule") == 0))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and those learned from ``labels``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)), "text")
    kept = judge_documents(rows, fit_rules(docs, labels)).where("kept")
    return kept.select(*(F.col(n).alias(c) for c, n in zip(docs.columns, names)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rules = fit_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_documents(docs, rules).select("doc_id", *(f"stats.{c}" for c in COUNTS), "base_failed", "kept", "failed_rule")
