"""Jobs over the order table: writes, streams, lookups and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import decode_messages, encode_order
from ..operators import baskets, batches, erasure, lookups, merge, reports, sketches, trace
from ..schema import ENVELOPE_FIELDS, ORDER_FIELDS, ORDER_FILES_SCHEMA, ORDER_KEY, ORDER_TOPIC, PARTITION_COL
from ..session import materialize, new_work_dir
from ..sources import fs, order_files, versioned
from ..sources.order_table import OrderTable, message_place
from ..sources.publish import keyed_order_messages, order_messages, publish_to_folder
from ..sources.topic import stream_topic
from ..streaming import landing, repair, replay
from ..streaming.alerts import OverdueAlerts
from ..streaming.file_load import FileLoadJob
from ..streaming.ingest import OrderStreamJob, replay_added_fields, run_stages, run_to_end, upsert_into_table
from ..streaming.windows import hourly_updates_in_batches
from ..sources.export import export_json_arrays
from .feed import reject_orders
from .inputs import Inputs

#: Files of a landed topic that a micro-batch takes at most.
FILES_PER_BATCH = 32
#: Files, and so micro-batches, that a topic is spread over to test restarts.
RESTART_FILES = 6

def _message_stream(spark: SparkSession, inp: Inputs, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """The landed order topic of the data folder, read as a stream from the earliest message."""
    # The pattern matches the table as one file and as a folder of part files.
    return stream_topic(spark, f"{inp.data_dir}/order_messages.parque[t]", max_files_per_trigger=files_per_batch)


# -- single batch writes ----------------------------------------------------------
def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order messages written as one upsert batch into the order table, read back."""
    inp = Inputs(spark, data_dir)
    target = OrderTable(spark, new_work_dir(spark, "merge-upsert"))
    target.replace_all(merge.one_row_per_order(inp.stored()))
    upsert_into_table(target, inp.decoded())
    return target.read()


def merge_replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order messages written as one partition-replacing batch onto the stored table, read back."""
    inp = Inputs(spark, data_dir)
    target = OrderTable(spark, new_work_dir(spark, "merge-replace"))
    target.replace_all(inp.stored())
    target.replace_categories(merge.replace_partitions_rows(inp.decoded()))
    return target.read()


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with every category of the landed files' orders replaced, read back."""
    inp = Inputs(spark, data_dir)
    target = OrderTable(spark, new_work_dir(spark, "overwrite"))
    target.replace_all(inp.stored())
    target.replace_categories(order_files.file_orders(inp.files()).select(*ORDER_FIELDS))
    return target.read()


# -- table lifecycle ----------------------------------------------------------------
def _seeded_table(spark: SparkSession, data_dir: str, name: str, rows: DataFrame | None = None) -> OrderTable:
    table = OrderTable(spark, new_work_dir(spark, name))
    table.replace_all(Inputs(spark, data_dir).stored() if rows is None else rows)
    return table


def ensure_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-if-missing on an existing table leaves it as it is."""
    table = _seeded_table(spark, data_dir, "ensure")
    table.ensure()
    table.ensure()
    return table.read()


def read_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's committed contents with the declared schema."""
    return _seeded_table(spark, data_dir, "read").read()


def compact_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table's partitions into few files and publish them atomically."""
    table = OrderTable(spark, new_work_dir(spark, "compact"))
    table.ensure()
    table.overwrite_partitions(Inputs(spark, data_dir).stored())
    table.compact()
    return table.read()


# -- streams ------------------------------------------------------------------------
def _run_ingest(spark: SparkSession, data_dir: str, name: str, seed: DataFrame, **job_args) -> OrderTable:
    work = new_work_dir(spark, name)
    table = OrderTable(spark, f"{work}/table")
    table.replace_all(seed)
    inp = Inputs(spark, data_dir)
    job = OrderStreamJob(table, **job_args)
    # Recorded batches that replace categories must not be cut.
    source = _message_stream(spark, inp, None if job.offset_log is not None else FILES_PER_BATCH)
    run_to_end(job.start(source, f"{work}/checkpoint", name=None))
    return table


def order_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every order message into the table as a keyed upsert."""
    inp = Inputs(spark, data_dir)
    seed = merge.one_row_per_order(inp.stored())
    return _run_ingest(spark, data_dir, "stream-upsert", seed, mode="upsert").read()


def order_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed table extended by the sales channel and the coupon, filled by replaying the topic."""
    inp = Inputs(spark, data_dir)
    table = _run_ingest(spark, data_dir, "schema-migration", merge.one_row_per_order(inp.stored()), mode="upsert")
    return replay_added_fields(table, _message_stream(spark, inp), f"{table.root}-replay").read()


def order_stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upsert stream with cleaning and a quarantine for unusable messages."""
    inp = Inputs(spark, data_dir)
    seed = merge.one_row_per_order(inp.stored())
    quarantine = new_work_dir(spark, "quarantine")
    return _run_ingest(
        spark, data_dir, "stream-clean-upsert", seed, mode="upsert", clean=True, quarantine_path=quarantine
    ).read()


def order_stream_replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages in their recorded batches, replacing touched partitions."""
    inp = Inputs(spark, data_dir)
    return _run_ingest(
        spark, data_dir, "stream-replace", inp.stored(), mode="replace", offset_log=inp.offset_log()
    ).read()


def order_stream_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ingest that keeps running while recorded slices arrive, and what readers saw after each slice.

    Every slice lands as files of at most 3,000 messages, and a micro-batch takes one file.
    """
    inp = Inputs(spark, data_dir)
    work = new_work_dir(spark, "stream-continuous")
    table = OrderTable(spark, f"{work}/table")
    table.replace_all(merge.one_row_per_order(inp.stored()))
    messages = inp.messages().where(F.col("topic") == ORDER_TOPIC)
    log = inp.offset_log().where(F.col("topic") == ORDER_TOPIC)
    files = replay.stage_slices(messages, log, f"{work}/staged")
    fs.make_dir(spark, f"{work}/arriving")
    source = stream_topic(spark, f"{work}/arriving", max_files_per_trigger=1)
    query = OrderStreamJob(table).start(source, f"{work}/checkpoint", trigger={"processingTime": "0 seconds"})
    try:
        replay.deliver(spark, files, f"{work}/arriving")
        query.processAllAvailable()  # raises what ended the stream, if anything did
    finally:
        query.stop()

    versions = table.upserts().select("*", F.lit(ORDER_TOPIC).alias("topic"), *message_place())
    seen = merge.table_growth(table.read(version=1), batches.assign_batches(versions, log), log)
    sizes = batches.batch_sizes(inp.order_messages(), log, inp.batch_commits())
    return seen.join(sizes.select("batch_id", "messages"), "batch_id").select("batch_id", "messages", "orders", "units", "completed")


def stream_restart_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs of the upsert stream over one topic, one of them stopped and restarted, and how they differ."""
    inp = Inputs(spark, data_dir)
    work = new_work_dir(spark, "restarts")
    topic = f"{work}/topic"
    inp.messages().repartitionByRange(RESTART_FILES, "offset").write.option("maxRecordsPerFile", 1_000_000).parquet(topic)
    per_batch = max(1, len([f for f in fs.list_files(spark, topic) if f.endswith(".parquet")]) // RESTART_FILES)
    seed = materialize(merge.one_row_per_order(inp.stored()), "restart-seed")
    tables = []
    for name, before, after in (("whole", (), ()), ("restarted", (1, 4), (2, 4))):
        table = OrderTable(spark, f"{work}/{name}")
        table.replace_all(seed)
        job = replay.InterruptedJob(table, record_reads=True, before=before, after=after)
        replay.run_with_restarts(job, stream_topic(spark, topic, max_files_per_trigger=per_batch), f"{work}/{name}-checkpoint")
        tables.append(table)
    return replay.compare_runs(*tables)


def order_table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added, deleted and left by each recorded batch of the partition-replacing job."""
    inp = Inputs(spark, data_dir)
    return merge.replace_snapshots(inp.stored(), batches.assign_batches(inp.decoded(), inp.offset_log())).select(
        "batch_id", "added_records", "deleted_records", "changed_partitions", "total_records"
    )


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order topic once per message into an append-only table."""
    work = new_work_dir(spark, "landing")
    inp = Inputs(spark, data_dir)
    source = _message_stream(spark, inp)
    run_to_end(landing.land_raw(source, f"{work}/raw", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/raw").select(*ENVELOPE_FIELDS)


def live_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message counts per order status, kept by a stream."""
    work = new_work_dir(spark, "status-counts")
    inp = Inputs(spark, data_dir)
    source = _message_stream(spark, inp)
    run_to_end(landing.status_counts(source, f"{work}/counts", f"{work}/checkpoint"))
    return landing.read_status_counts(spark, f"{work}/counts")


def hourly_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly update counts with a two-hour watermark over the recorded batches."""
    inp = Inputs(spark, data_dir)
    return hourly_updates_in_batches(batches.assign_batches(inp.decoded(), inp.offset_log()))


def overdue_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for each order that was ever open after its delivery date, raised by a stream."""
    inp = Inputs(spark, data_dir)
    work = new_work_dir(spark, "overdue-alerts")
    alerts = OverdueAlerts(spark, f"{work}/alerts")
    alerts.seed(inp.stored())
    run_to_end(alerts.start(_message_stream(spark, inp), f"{work}/checkpoint"))
    return alerts.read()


def custom_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stream built from plugged-in stages: topic source, decoding transform, Parquet sink."""
    work = new_work_dir(spark, "custom-stages")
    inp = Inputs(spark, data_dir)
    out = f"{work}/out"

    def transform(df: DataFrame) -> DataFrame:
        return decode_messages(df, keep=("topic", "partition", "offset", "timestamp"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch takes the place of its own rows.
        rows = batch.dropDuplicates(["topic", "partition", "offset"]).withColumn("stream_batch", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stream_batch").parquet(out)

    source = _message_stream(spark, inp)
    run_to_end(run_stages(source, transform, sink, f"{work}/checkpoint"))
    return spark.read.parquet(out).drop("stream_batch")


# -- lookups on the current table ---------------------------------------------------
def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each probe's order in the current table."""
    inp = Inputs(spark, data_dir)
    return lookups.lookup_status(inp.current_table(inp.probes()), inp.probes())


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the orders the probes name."""
    inp = Inputs(spark, data_dir)
    return lookups.filter_in_list(inp.current_table(inp.probes()), inp.probes())


def count_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current rows the probes' order ids match."""
    inp = Inputs(spark, data_dir)
    return lookups.count_orders(inp.current_table(inp.probes()), inp.probes())


def integrity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe, whether the current row carries the expected product name."""
    inp = Inputs(spark, data_dir)
    return lookups.integrity_match(inp.current_table(inp.probes()), inp.probes())


def most_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most recently updated orders of the current table."""
    return lookups.most_recent_orders(Inputs(spark, data_dir).current_table())


def recent_orders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most recently updated orders of each category."""
    return lookups.recent_orders_per_category(Inputs(spark, data_dir).current_table())


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category rollup of the current table, written as a summary table."""
    root = new_work_dir(spark, "category-summary")
    versioned.publish(lookups.category_summary(Inputs(spark, data_dir).current_table()), root)
    return versioned.read_latest(spark, root)


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product in the current table, up to ten others that most of its customers also bought."""
    return baskets.also_bought(Inputs(spark, data_dir).current_table())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of order value per category."""
    return sketches.order_value_quantiles(Inputs(spark, data_dir).current_table())


def duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that occupy several rows of the stored table."""
    return reports.duplicate_order_rows(Inputs(spark, data_dir).stored())


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of inserted, updated, stale-ignored and untouched orders."""
    inp = Inputs(spark, data_dir)
    return merge.upsert_outcomes(inp.stored(), inp.decoded()).groupBy("outcome").agg(F.count("*").alias("orders"))


def committed_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted table as of the last committed micro-batch."""
    inp = Inputs(spark, data_dir)
    last = batches.last_committed_batch(inp.batch_commits())
    assigned = batches.assign_batches(inp.decoded(), inp.offset_log())
    upto = assigned.where(F.col("batch_id") <= F.lit(last)) if last is not None else assigned.limit(0)
    return merge.merge_upsert(inp.stored(), upto)


def table_changes_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders each recorded batch inserted or updated in the upserted table."""
    inp = Inputs(spark, data_dir)
    return merge.table_changes(inp.stored(), batches.assign_batches(inp.decoded(), inp.offset_log()))


def trace_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every order message: in the table, replaced, overtaken, keyless or waiting."""
    inp = Inputs(spark, data_dir)
    assigned = batches.assign_batches(inp.decoded(), inp.offset_log())
    return trace.trace_messages(inp.stored(), assigned, batches.last_committed_batch(inp.batch_commits()))


def replace_vs_upsert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders the partition-replacing job loses, duplicates or leaves stale."""
    inp = Inputs(spark, data_dir)
    # Both tables are built from the same decoded, batch-tagged messages: decode once.
    tagged = materialize(batches.assign_batches(inp.decoded(), inp.offset_log()), "decoded-batches")
    replaced = merge.merge_replace_partitions(inp.stored(), tagged.where(F.col("batch_id").isNotNull()), "batch_id")
    upserted = merge.merge_upsert(inp.stored(), tagged)
    return merge.replace_vs_upsert(replaced, upserted)


# -- encode, publish, export, load ----------------------------------------------------
def encode_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows serialised as JSON messages in the wire format."""
    return Inputs(spark, data_dir).stored().select(ORDER_KEY, encode_order().alias("json"))


def order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored table unkeyed to an offline topic folder and read it back."""
    path = publish_to_folder(order_messages(Inputs(spark, data_dir).stored()), new_work_dir(spark, "publish"), "0")
    return spark.read.parquet(path).select("key", "value", "topic")


def order_publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored table keyed by order id and read it back."""
    msgs = keyed_order_messages(Inputs(spark, data_dir).stored())
    path = publish_to_folder(msgs, new_work_dir(spark, "publish-keyed"), "0")
    return spark.read.parquet(path).select("key", "value", "topic", "partition")


def export_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current table as JSON array files, one folder per category."""
    # Counted, written and returned, but merged once.
    table = materialize(Inputs(spark, data_dir).current_table(), "export-rows")
    export_json_arrays(table, new_work_dir(spark, "export"))
    return table.select(PARTITION_COL, ORDER_KEY, encode_order().alias("json"))


def order_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into the table; those that do not parse go to a quarantine."""
    inp = Inputs(spark, data_dir)
    work = new_work_dir(spark, "file-load")
    table = OrderTable(spark, f"{work}/table")
    table.replace_all(merge.one_row_per_order(inp.stored()))
    # The pattern matches the table as one file and as a folder of part files.
    source = spark.readStream.schema(ORDER_FILES_SCHEMA).parquet(f"{inp.data_dir}/order_files.parque[t]")
    run_to_end(FileLoadJob(table, f"{work}/quarantine").run(source, f"{work}/checkpoint"))
    return table.read()


def repair_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with formal faults only, repaired and upserted; the others stay in the quarantine."""
    inp = Inputs(spark, data_dir)
    work = new_work_dir(spark, "repair")
    table = OrderTable(spark, f"{work}/table")
    table.replace_all(merge.one_row_per_order(inp.stored()))
    versioned.publish(reject_orders(spark, data_dir), f"{work}/quarantine")
    return repair.repair_quarantine(table, f"{work}/quarantine")


def reconcile_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order of the exported files against the table that the stream maintains."""
    inp = Inputs(spark, data_dir)
    exported = materialize(order_files.newest_file_orders(inp.files()), "file-orders")
    return order_files.reconcile(exported, inp.current_table(exported))


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A receipt for each customer behind the probed orders, after erasing them from table, topic and files."""
    inp = Inputs(spark, data_dir)
    users = erasure.requested_users(inp.stored(), inp.probes())
    return erasure.erase_users(inp.stored(), inp.messages(), inp.files(), users, new_work_dir(spark, "erasure"))


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that cannot be loaded."""
    return order_files.rejected_files(Inputs(spark, data_dir).files())
