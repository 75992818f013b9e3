"""Loading exported order files from a landing folder into the order table.

The folder is read as a stream of whole files (``binaryFile``), so the
stream's checkpoint remembers which files were loaded and a rerun only picks
up new ones. Each micro-batch sets unparseable files aside in a quarantine
table (with their path) and upserts the orders of the others; ties between
equal update times go to the later file (modification time, then path) and
the later position in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.order_files import FILE_TIES, file_orders, rejected_files, stream_landing_folder
from ..sources.order_table import OrderTable
from .ingest import batch_writer


class FileLoadJob:
    """Stream a landing folder of order files into an :class:`OrderTable`."""

    def __init__(self, table: OrderTable, quarantine_path: str):
        self.table = table
        self.quarantine_path = quarantine_path

    def handle_batch(self, files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        try:
            rejects = rejected_files(files).withColumn("stream_batch", F.lit(batch_id))
            (
                rejects.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("stream_batch")
                .parquet(self.quarantine_path)
            )
            # At equal times a file's row wins over a message's.
            self.table.upsert(file_orders(files), FILE_TIES, origin="2", writer=batch_writer(files, batch_id))
        finally:
            files.unpersist()

    def start(self, spark: SparkSession, landing_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return self.run(stream_landing_folder(spark, landing_path), checkpoint, trigger)

    def run(self, source: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Load a stream of whole files (file_path, modified_at, content)."""
        self.table.ensure()
        writer = source.writeStream.foreachBatch(self.handle_batch).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
