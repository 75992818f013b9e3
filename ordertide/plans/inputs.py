"""Loading the order-feed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codec import decode_messages
from ..operators.merge import merge_upsert
from ..schema import (
    BATCH_COMMITS_SCHEMA,
    ENVELOPE_SCHEMA,
    OFFSET_LOG_SCHEMA,
    ORDER_FILES_SCHEMA,
    ORDER_KEY,
    ORDER_PROBES_SCHEMA,
    ORDER_SCHEMA,
    ORDER_TOPIC,
    START_OFFSETS_SCHEMA,
)
from ..sources.topic import distinct_messages


class Inputs:
    """Typed readers of the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def messages(self) -> DataFrame:
        """All landed rows of every topic."""
        return self._read("order_messages", ENVELOPE_SCHEMA)

    def order_messages(self) -> DataFrame:
        """Distinct messages of the order topic."""
        return distinct_messages(self.messages(), (ORDER_TOPIC,))

    def decoded(self, keep=("topic", "partition", "offset"), with_status: bool = False) -> DataFrame:
        """Distinct order messages decoded against the order schema."""
        return decode_messages(self.order_messages(), keep=keep, with_status=with_status)

    def stored(self) -> DataFrame:
        return self._read("stored_orders", ORDER_SCHEMA)

    def files(self) -> DataFrame:
        return self._read("order_files", ORDER_FILES_SCHEMA)

    def offset_log(self) -> DataFrame:
        return self._read("offset_log", OFFSET_LOG_SCHEMA)

    def batch_commits(self) -> DataFrame:
        return self._read("batch_commits", BATCH_COMMITS_SCHEMA)

    def start_offsets(self) -> DataFrame:
        return self._read("start_offsets", START_OFFSETS_SCHEMA)

    def probes(self) -> DataFrame:
        return self._read("order_probes", ORDER_PROBES_SCHEMA)

    def current_table(self, keys: DataFrame | None = None) -> DataFrame:
        """The order table after upserting every order message into the stored table.

        With ``keys`` (a column ``order_id``) only those orders are merged.
        """
        stored, decoded = self.stored(), self.decoded()
        if keys is not None:
            wanted = keys.select(ORDER_KEY).distinct()
            stored, decoded = (rows.join(wanted, ORDER_KEY, "left_semi") for rows in (stored, decoded))
        return merge_upsert(stored, decoded)
