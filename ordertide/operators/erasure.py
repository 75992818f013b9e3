"""Erasing customers from the order table, the landed topic and the exported files.

A text names a customer when the id occurs in it with no letter or digit directly before or after. Both are cut into runs of
letters and digits: texts are joined with the ids on the longest run of an id, so no text is searched for every id. Texts are
known by their digest, so equal ones are searched once and only digests are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codec import payload_text, trim_blank
from ..schema import MESSAGE_ID, ORDER_KEY, ORDER_TOPIC
from ..session import materialize
from ..sources.order_files import parse_files
from ..sources.order_table import OrderTable

_ALNUM = r"\p{L}\p{Nd}"
USER = "user_id"


def _runs(text: Column | str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"([{_ALNUM}]+)"), F.lit(1)))


def _digest(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def requested_users(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """The customers behind a list of order ids, those without a usable id left out."""
    named = stored.join(orders.select(ORDER_KEY).distinct(), ORDER_KEY, "left_semi")
    return named.where(trim_blank(USER).isNotNull()).select(USER).distinct()


def naming(texts: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs of ``digest`` and ``user_id`` for each text of the column ``text`` that names a customer."""
    sized = F.transform(_runs(USER), lambda run: F.struct(F.length(run).alias("n"), run.alias("run")))
    # An id without any letter or digit has the empty run, which every text is given too.
    keyed = users.select(USER, F.coalesce(F.array_max(sized)["run"], F.lit("")).alias("run"))
    texts = texts.where(F.col("text").isNotNull()).select(_digest("text").alias("digest"), "text")
    runs = texts.select("digest", F.explode(F.array_append(_runs("text"), F.lit(""))).alias("run"))
    found = runs.join(keyed, "run").select("digest", USER, (F.col("run") == F.col(USER)).alias("whole")).distinct()
    found = materialize(found, "named-runs")
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col(USER), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(f"(?<![{_ALNUM}])"), quoted, F.lit(f"(?![{_ALNUM}])"))
    # Ids of several runs must also occur in one piece. These are written apart: where there are few, no text has to move.
    pieces = materialize(found.where("not whole"), "named-pieces")
    pieced = pieces.join(texts, "digest").where(F.regexp_like("text", alone))
    return found.where("whole").select("digest", USER).unionByName(pieced.select("digest", USER)).distinct()


def _message_text() -> Column:
    return F.when(F.col("topic") == ORDER_TOPIC, payload_text("value"))


def _message_digest() -> Column:
    """As bytes, since one moves with every message."""
    return F.unhex(_digest(_message_text())).alias("digest")


def _matches(stored: DataFrame, messages: DataFrame, files: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts for each customer (``table_rows``, ``messages``, ``files``) and what names them: messages and files by digest."""
    named = naming(messages.select(_message_text().alias("text")), users)
    in_messages = materialize(named.withColumn("digest", F.unhex("digest")), "erasure-messages")
    in_files = materialize(naming(files.select(F.col("content").alias("text")), users), "erasure-files")
    ids = messages.select(*MESSAGE_ID, _message_digest())
    paths = files.select("file_path", _digest("content").alias("digest"))
    counts = [
        stored.join(users, USER, "left_semi").groupBy(USER).agg(F.count("*").alias("table_rows")),
        ids.join(in_messages, "digest").select(USER, *MESSAGE_ID).distinct().groupBy(USER).agg(F.count("*").alias("messages")),
        paths.join(in_files, "digest").select(USER, "file_path").distinct().groupBy(USER).agg(F.count("*").alias("files")),
    ]
    joined = reduce(lambda left, right: left.join(right, USER, "left"), counts, users)
    return joined.na.fill(0, ["table_rows", "messages", "files"]), in_messages, in_files


def _without_orders(files: DataFrame, in_files: DataFrame, users: DataFrame) -> DataFrame:
    """Files without the orders that name a customer; files that cannot be read and name one are left out."""
    digests = in_files.select("digest").distinct()
    keyed = files.withColumn("digest", _digest("content"))
    clean = keyed.join(digests, "digest", "left_anti")
    hit = materialize(parse_files(keyed.join(digests, "digest", "left_semi")), "erasure-orders").where(F.col("_elements").isNotNull())
    orders = hit.select("digest", F.posexplode("_elements").alias("at", "text"))
    named = naming(orders, users).select(F.col("digest").alias("order_digest")).distinct()
    erased = orders.select("digest", "at", _digest("text").alias("order_digest")).join(named, "order_digest", "left_semi")
    erased = erased.groupBy("digest").agg(F.collect_set("at").alias("_erased"))  # positions within one file
    kept = F.filter("_elements", lambda order, at: ~F.array_contains(F.coalesce("_erased", F.array().cast("array<int>")), at))
    content = F.concat(F.lit("["), F.array_join(kept, ",\n"), F.lit("]"))
    rewritten = hit.join(erased, "digest", "left").withColumn("content", content)
    return clean.select(*files.columns).unionByName(rewritten.select(*files.columns))


def erase_users(stored: DataFrame, messages: DataFrame, files: DataFrame, users: DataFrame, root: str) -> DataFrame:
    """Write the three data sets under ``root`` without the customers in ``users``, and return a receipt for each of them.

    The receipt counts the table rows, messages and files that named the customer, and under ``remaining`` those that
    still do when the written data are read back. All else is kept as it was. A second run over the written data changes
    nothing. The caller then drops the old data sets; nothing is deleted here.
    """
    spark = stored.sparkSession
    users = materialize(users.select(USER).distinct(), "erasure-requests")
    before, in_messages, in_files = _matches(stored, messages, files, users)

    table = OrderTable(spark, f"{root}/orders")
    table.replace_all(stored.join(users, USER, "left_anti"))
    named = in_messages.select("digest").distinct()
    kept = messages.withColumn("digest", _message_digest()).join(named, "digest", "left_anti")
    kept.select(*messages.columns).write.parquet(f"{root}/topic")
    _without_orders(files, in_files, users).write.parquet(f"{root}/files")

    topic, landing = (spark.read.schema(old.schema).parquet(f"{root}/{name}") for old, name in ((messages, "topic"), (files, "files")))
    after, _, _ = _matches(table.read(), topic, landing, users)
    left = after.select(USER, (F.col("table_rows") + F.col("messages") + F.col("files")).alias("remaining"))
    return before.join(left, USER)
