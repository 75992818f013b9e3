"""The order table: a log of commits over category-partitioned Parquet.

Layout under the table root::

    data/commit=000000000003-1f0c9a52/category_key=v_Books/part-....parquet
    data/commit=000000000003-1f0c9a52/category_key=__HIVE_DEFAULT_PARTITION__/...   (NULL category)
    _commits/000000000003.upsert.<writer>.1f0c9a52                                  (marker)

Nothing is ever changed in place. Each write goes to a folder of its own and counts once its marker
exists, so readers see whole commits only, also while a stream writes, and a write that dies half-way is never
seen. There are three kinds of commits:

* ``all``: the folder holds the whole table (seeding, compaction);
* ``upsert``: it holds the newest versions of some orders, of all categories together (``category_key=all``). Readers
  merge them with what came before, so that a batch costs as much as its own rows;
* ``replace``: it holds whole categories, which take the place of earlier ones.

``compact`` folds everything into one ``all`` commit, after which reads are plain scans. Older folders stay
readable with ``read(version=...)`` until someone deletes them. A table has one writer at a time.

``category`` stays a data column, so values come back exactly as written: the empty string stays
empty and digit-only text stays text. The folder column ``category_key`` is ``'v_' || category`` (NULL for
NULL), which keeps NULL and the empty string apart.
"""

from __future__ import annotations

import uuid
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.versions import newest_per_key
from ..schema import ORDER_FIELDS, ORDER_KEY, ORDER_SCHEMA, PARTITION_COL, VERSION_COL
from . import fs

LAYOUT_COL = "category_key"
COMMIT_COL = "commit"
_PREFIX = "v_"
#: Folder of an upsert's rows.
ALL_CATEGORIES = "all"
#: Hidden column that decides between versions of equal time; NULL for seeded rows, which lose.
TIE_COL = "_tie"

# Rows per file aimed at when a partition is rewritten whole (about 128 MB of orders).
TARGET_ROWS_PER_FILE = 1_000_000


def layout_key(category: str = PARTITION_COL):
    """Folder value of a category: ``'v_' || category``; NULL stays NULL."""
    return F.concat(F.lit(_PREFIX), F.col(category))


def tie_key(rows: DataFrame, ties: tuple[str, ...], origin: str = "1") -> Column:
    """Text that sorts like the columns ``ties``; a greater ``origin`` goes before them all."""
    kinds = dict(rows.dtypes)
    parts = [F.lit(origin)]
    for c in ties:
        if kinds[c] == "string":
            parts.append(F.concat(F.coalesce(F.col(c), F.lit("")), F.lit("\x00")))
        else:
            number = F.unix_micros(c) + F.lit(2**61) if kinds[c] == "timestamp" else F.col(c).cast("long")
            parts.append(F.lpad(F.coalesce(number, F.lit(0)).cast("string"), 20, "0"))
    return F.concat(*parts)


def message_place(tie: str = TIE_COL) -> list[Column]:
    """Topic partition and offset of a message's row, from its tie-break text."""
    return [F.substring(tie, 2, 20).cast("int").alias("partition"), F.substring(tie, 22, 20).cast("long").alias("offset")]


def newest_version() -> list[Column]:
    """Newest time first; at equal times messages before seeded rows, then the later message, then the greater category."""
    return [F.col(VERSION_COL).desc_nulls_last(), F.col(TIE_COL).desc_nulls_last(), F.col(PARTITION_COL).desc_nulls_last()]


class Commit(NamedTuple):
    """One committed write."""

    version: int
    kind: str
    writer: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.version:012d}-{self.attempt}"


class OrderTable:
    """A category-partitioned order table at ``root``.

    ``buckets`` is the least number of files that a category gets when the table is rewritten; orders are
    spread over them by a hash of ``order_id``.

    ``added`` names columns beyond the order schema. An existing table takes them at once: rows written without them
    read as NULL, and rows given without them are stored as NULL. From then on give them to every writer, since
    ``compact`` keeps only the columns that it knows.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, added: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or 1
        self._known: list[Commit] = []
        self.schema = T.StructType([*ORDER_SCHEMA.fields, *(added or [])])
        self.file_fields = [*self.schema.names, TIE_COL]
        hidden = (T.StructField(c, T.StringType()) for c in (TIE_COL, COMMIT_COL, LAYOUT_COL))
        self.file_schema = T.StructType([*self.schema.fields, *hidden])

    # -- commits --------------------------------------------------------------
    def commits(self) -> list[Commit]:
        """All commits, oldest first."""
        # Commits stay as they are, so only those after the last one known are looked for.
        found = self._listed("*") if not self._known else self._listed(f"{self._known[-1].version + 1:012d}.*")
        while found:
            self._known += found
            found = self._listed(f"{found[-1].version + 1:012d}.*")
        return list(self._known)

    def _listed(self, pattern: str) -> list[Commit]:
        names = (name.split(".") for name in fs.list_files(self.spark, f"{self.root}/_commits", pattern))
        return sorted(Commit(int(version), *rest) for version, *rest in names)

    def current_version(self) -> int | None:
        """Number of the newest commit, or None."""
        return max((c.version for c in self.commits()), default=None)

    def exists(self) -> bool:
        return bool(self.commits())

    def data_path(self, version: int | None = None) -> str:
        """Folder that a commit wrote, the newest one's unless told otherwise."""
        found = [c for c in self.commits() if version in (None, c.version)]
        if not found:
            raise FileNotFoundError(f"no order table at {self.root}")
        return f"{self.root}/data/{COMMIT_COL}={found[-1].name}"

    def _commit(self, rows: DataFrame, kind: str, writer: str = "", reads: DataFrame | None = None) -> int | None:
        """Write ``rows`` and publish them; None if there were none to write or ``writer`` committed before."""
        before = self.commits()
        if kind != "all" and not before:
            self.ensure()  # readers start from a commit of the whole table
            before = self.commits()
        if writer and any(c.writer == writer for c in before):
            return None
        commit = Commit(before[-1].version + 1 if before else 1, kind, writer, uuid.uuid4().hex[:8])
        path = f"{self.root}/data/{COMMIT_COL}={commit.name}"
        # Readers merge upserts by order, so a micro-batch need not write a small file for each category.
        folder = F.lit(ALL_CATEGORIES) if kind == "upsert" else layout_key()
        keyed = rows.select(*self.file_fields, folder.alias(LAYOUT_COL))
        # Adaptive filters fit the rows of a file; fixed ones take 1 MB each, also in the small files of a micro-batch.
        filters = {"parquet.bloom.filter.enabled#order_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
        keyed.write.options(**filters).partitionBy(LAYOUT_COL).parquet(path)
        if reads is not None:
            reads.write.parquet(f"{self.root}/reads/{COMMIT_COL}={commit.name}")
        elif kind != "all" and not fs.list_dirs(self.spark, path):
            return None
        fs.touch(self.spark, f"{self.root}/_commits/{commit.version:012d}.{kind}.{writer}.{commit.attempt}")
        return commit.version

    # -- create and read ------------------------------------------------------
    def ensure(self) -> bool:
        """Create an empty table with the declared schema if none exists.

        Returns True when it created the table; an existing table is left alone.
        """
        if self.exists():
            return False
        self._commit(self._untied(self.spark.createDataFrame([], self.schema)), "all")
        return True

    def _scan(self, commits: list[Commit], folder: str = "data", schema: T.StructType | None = None) -> DataFrame:
        base = f"{self.root}/{folder}"
        paths = [f"{base}/{COMMIT_COL}={c.name}" for c in commits]
        return self.spark.read.schema(schema or self.file_schema).option("basePath", base).parquet(*paths)

    def read(self, version: int | None = None, keys: DataFrame | None = None, hidden: bool = False) -> DataFrame:
        """Contents as of the newest commit, or as of ``version``, with the declared schema.

        With ``keys`` (a column ``order_id``) only those orders are read, before versions are merged. ``hidden``
        adds the tie-break column.
        """
        commits = [c for c in self.commits() if version is None or c.version <= version]
        if not commits:
            raise FileNotFoundError(f"no order table at {self.root}")
        start = max(i for i, c in enumerate(commits) if c.kind == "all")

        def scan(part: list[Commit]) -> DataFrame:
            rows = self._scan(part)
            return rows if keys is None else rows.join(keys.select(ORDER_KEY).distinct(), ORDER_KEY, "left_semi")

        rows = scan(commits[start : start + 1])
        for kind, group in groupby(commits[start + 1 :], key=lambda c: c.kind):
            part = list(group)
            if kind == "upsert":
                # A message read again, say for columns added since, takes the place of its earlier row.
                old = rows.select(*self.file_fields, F.lit("").alias("_written"))
                both = old.unionByName(scan(part).select(*self.file_fields, F.col(COMMIT_COL).alias("_written")))
                order = [*newest_version(), F.col("_written").desc()]
                rows = newest_per_key(both.where(F.col(ORDER_KEY).isNotNull()), [ORDER_KEY], order)
            else:
                # One row per category and commit decides, also for categories whose orders are not asked for.
                last = self._scan(part).groupBy(F.col(PARTITION_COL).alias("_in")).agg(F.max(COMMIT_COL).alias("_last"))
                new = scan(part)
                kept = rows.select(*self.file_fields).join(last, F.col(PARTITION_COL).eqNullSafe(F.col("_in")), "left_anti")
                same = F.col(PARTITION_COL).eqNullSafe(F.col("_in")) & (F.col(COMMIT_COL) == F.col("_last"))
                rows = kept.unionByName(new.join(last, same).select(*self.file_fields))
        return rows.select(*(self.file_fields if hidden else self.schema.names))

    def upserts(self) -> DataFrame:
        """The rows of all upserts with their tie-break and ``commit``, whatever became of them later."""
        found = [c for c in self.commits() if c.kind == "upsert"]
        rows = self._scan(found) if found else self.spark.createDataFrame([], self.file_schema)
        return rows.select(*self.file_fields, COMMIT_COL)

    def reads(self) -> DataFrame:
        """The messages that recorded batches read: topic, partition, offset and how often in the batch (``rows``)."""
        schema = T.StructType.fromDDL("topic string, partition int, offset long, rows long")
        names = set(fs.list_dirs(self.spark, f"{self.root}/reads"))
        found = [c for c in self.commits() if f"{COMMIT_COL}={c.name}" in names]
        with_commit = T.StructType([*schema.fields, T.StructField(COMMIT_COL, T.StringType())])
        rows = self._scan(found, "reads", with_commit) if found else self.spark.createDataFrame([], schema)
        return rows.select(*schema.names)

    # -- writes ---------------------------------------------------------------
    def replace_all(self, rows: DataFrame, target_rows_per_file: int = TARGET_ROWS_PER_FILE) -> int:
        """Make ``rows`` the whole table."""
        return self._commit(self._sized(self._untied(rows), target_rows_per_file), "all")

    def compact(self, target_rows_per_file: int = TARGET_ROWS_PER_FILE) -> int:
        """Fold all commits into few large files for each category, same contents."""
        return self._commit(self._sized(self.read(hidden=True), target_rows_per_file), "all")

    def upsert(self, rows: DataFrame, ties: tuple[str, ...], origin: str = "1", writer: str = "", reads: DataFrame | None = None) -> int | None:
        """Insert or update one row per ``order_id`` of ``rows``; rows without one are left out.

        The newest version wins wherever batches are cut and however often they are replayed: at equal times
        rows win over seeded ones, then by ``origin`` and ``ties``. A ``writer`` commits once. ``reads`` is kept beside the rows.
        """
        tied = self._filled(rows).where(F.col(ORDER_KEY).isNotNull()).withColumn(TIE_COL, tie_key(rows, ties, origin))
        return self._commit(newest_per_key(tied, [ORDER_KEY], newest_version()), "upsert", writer, reads)

    def overwrite_partitions(self, rows: DataFrame, writer: str = "") -> int | None:
        """Replace every category present in ``rows``; keep the others."""
        return self._commit(self._untied(rows), "replace", writer)

    def replace_categories(self, rows: DataFrame, writer: str = "") -> int | None:
        """The same, with the rows of each category written together, large categories by several tasks."""
        return self._commit(self._untied(rows).hint("rebalance", PARTITION_COL), "replace", writer)

    def _untied(self, rows: DataFrame) -> DataFrame:
        return self._filled(rows).select(*self.schema.names, F.lit(None).cast("string").alias(TIE_COL))

    def _filled(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the columns of the table that they lack, as NULL."""
        missing = {f.name: F.lit(None).cast(f.dataType) for f in self.schema if f.name not in rows.columns}
        return rows.withColumns(missing) if missing else rows

    def _sized(self, rows: DataFrame, target_rows_per_file: int) -> DataFrame:
        """Spread each category over ceil(rows / target) write tasks, no more."""
        counts = rows.groupBy(F.col(PARTITION_COL).alias("_in")).agg(
            F.greatest(F.lit(self.buckets), F.ceil(F.count("*") / F.lit(target_rows_per_file))).alias("_files")
        )
        chunk = F.pmod(F.xxhash64(ORDER_KEY), F.col("_files"))
        return (
            rows.join(counts, F.col(PARTITION_COL).eqNullSafe(F.col("_in")))
            .select(*self.file_fields, chunk.alias("_chunk"))
            .repartition(PARTITION_COL, "_chunk")
            .drop("_chunk")
        )


def merge_into_sql(table: str, source_view: str) -> str:
    """``MERGE INTO`` for table formats that support it (Iceberg, Delta).

    ``source_view`` must hold one newest row per order_id; a stored row is
    replaced only by a strictly newer version, or an equal one.
    """
    sets = ", ".join(f"t.{c} = s.{c}" for c in ORDER_FIELDS)
    cols = ", ".join(ORDER_FIELDS)
    vals = ", ".join(f"s.{c}" for c in ORDER_FIELDS)
    return (
        f"MERGE INTO {table} t USING {source_view} s ON t.order_id = s.order_id "
        f"WHEN MATCHED AND (t.updated_time IS NULL OR s.updated_time >= t.updated_time) "
        f"THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED AND s.order_id IS NOT NULL THEN INSERT ({cols}) VALUES ({vals})"
    )


def create_table_sql(table: str, using: str = "iceberg") -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a catalog table partitioned by category."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in ORDER_SCHEMA.fields)
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {using} PARTITIONED BY ({PARTITION_COL})"
