"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that go on; the
last returns the pieces of packed sequences. Between stages the rows are written to the
shared folder, so that each stage starts from a finished table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm.exact_dedup import distinct_texts
from ordertide.llm.mixing import mix_sources
from ordertide.llm.near_dup import drop_near_copies
from ordertide.llm.packing import pack_documents
from ordertide.llm.quality_rules import keep_good
from ordertide.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from the labels."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return distinct_texts(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all documents in the order of a mix of their sources."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, numbered in the order of the mix.

    A stored table has no order, so the places in the mix are worked out again from its rows.
    """
    return pack_documents(mix_sources(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
