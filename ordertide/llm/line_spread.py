"""Removal of lines that many sites share.

How widely a line spreads is the number of distinct sites that hold it. HyperLogLog sketches per
line hash estimate it and merge in partial aggregates, so that a line on billions of pages costs
one small sketch per task. Only lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sites from which a line counts as boilerplate, and the words that it must have.
MIN_SITES = 5
MIN_WORDS = 1
#: Sketches have 2**10 registers. Their estimates are within 10 % (three standard errors).
SKETCH_BITS = 10
MARGIN = 0.1

_SPACES = "[ \\t\\n\\r\\x0B\\f]+"
_NOT_BLANK = "[^ \\t\\n\\r\\x0B\\f]"


def line_sites(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes (h1, h2) of lines on ``min_sites`` sites or more, each with its first place.

    ``lines`` has h1, h2, site and place; a null site counts as a site of its own.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col("site")), F.lit("null"))
    spread = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, SKETCH_BITS)).alias("sites"), F.min("place").alias("first")
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN) + 1)
    near = spread.where(F.col("sites").between(min_sites * (1 - MARGIN) - 1, min_sites * (1 + MARGIN) + 1))
    counted = (
        lines.select("h1", "h2", site.alias("site"))
        .join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
        .select("h1", "h2")
    )
    return sure.select("h1", "h2", "first").unionByName(near.join(counted, ["h1", "h2"]).select("h1", "h2", "first"))


def drop_shared_lines(
    docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES, min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` sites or more share, but for their first place.

    Lines end at a line feed and are compared character by character. Blank lines and
    those of fewer than ``min_words`` words always stay. The first place of a shared line, in the document with the smallest doc_id, stays
    too, so that no text is lost from the corpus. Adds ``n_lines`` and ``n_dropped``; columns of
    these names are replaced. A null text stays null, a null doc_id comes first, repeated rows lose the same
    lines, and an empty table gives an empty table.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    text = F.col("text").cast("string")
    rows = docs.select(
        *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)),
        text.alias("text"),
        F.col(f"`{site}`").cast("string").alias("site"),
        # Rows that share a doc_id are told apart by their texts.
        F.struct(F.col("doc_id").cast("string").alias("id"), F.length(text).alias("size"), F.xxhash64(text).alias("hash")).alias("key"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )
    lines = (
        rows.select("site", "key", "doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(_NOT_BLANK))
        .where(F.size(F.split(F.trim(F.regexp_replace("line", _SPACES, " ")), " ")) >= min_words)
        .select(
            "site",
            F.xxhash64("line").alias("h1"),
            F.xxhash64(F.lit(1), "line").alias("h2"),
            F.struct("doc_id", "key", "at").alias("place"),
        )
    )
    dropped = (
        lines.join(line_sites(lines, min_sites), ["h1", "h2"])
        .where(F.col("place") != F.col("first"))
        .groupBy("place.key")
        .agg(F.collect_set("place.at").alias("gone"))
        .select(F.to_json("key").alias("row_key"), "gone")
    )
    split = rows.withColumn("row_key", F.to_json("key")).withColumn("parts", F.split("text", "\n")).drop("text")
    joined = split.join(dropped, "row_key", "left")
    parts = F.col("parts")
    # The places that stay come from a hash set, so that the work grows with the lines.
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone")
    lines_left = F.when(F.col("gone").isNull(), parts).otherwise(F.transform(stay, lambda at: F.get(parts, at)))
    kept = F.array_join(lines_left, "\n")
    return joined.select(
        *((kept if c == "text" else F.col(f"c{i}")).alias(c) for i, c in enumerate(names)),
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share, however short they are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_shared_lines(docs).select("doc_id", "source", "text", "n_lines", "n_dropped")
