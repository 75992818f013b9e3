"""Ready-to-run jobs over a folder of order-feed tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the landed topic
(``order_messages``), the stored order table (``stored_orders``), landed order
files (``order_files``), the stream's offset and commit logs (``offset_log``,
``batch_commits``), explicit start positions (``start_offsets``) and lookup
probes (``order_probes``), each as Parquet. Jobs that write keep their output
under the session's shared checkpoint folder and return what they wrote.
"""
