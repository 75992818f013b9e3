"""The command-line runner."""

from __future__ import annotations

from ordertide.cli import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert {"decode_orders", "order_stream_upsert", "most_recent_orders", "partition_skew_report"} <= set(names)
    assert "Inputs" not in names and "materialize" not in names


def test_runs_a_job_and_writes_its_rows(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["most_recent_orders", f"{data_root}/sf0.001", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2]
