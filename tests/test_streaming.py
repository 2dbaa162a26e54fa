"""Streams give the batch result whatever the micro-batch split, and a
restart after a stop resumes from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from statpanel.operators.loads import latest_per_key
from statpanel.parts import merge_parts, part_folders, read_parts
from statpanel.plans.lake import current_quotes, jobs_lake
from statpanel.streaming.ingest import ingest_jobs, ingest_quotes
from statpanel.sources.tables import read_table


def _landed(spark, small_dir, scratch, name, parts):
    """Copy a table as several landed files in shuffled order."""
    src = read_table(spark, small_dir, name)
    src.orderBy(F.rand(11)).repartition(parts).write.parquet(os.path.join(scratch, f"{name}.parquet"))


def test_quotes_stream_restart(spark, small_dir, scratch_dir):
    _landed(spark, small_dir, scratch_dir, "fx_quotes", 4)
    root, ckpt = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "ckpt")
    ingest_quotes(spark, scratch_dir, root, ckpt, stop_after=1, max_files=1)
    assert len(part_folders(spark, root)) >= 1
    final = ingest_quotes(spark, scratch_dir, root, ckpt, max_files=1)
    want = current_quotes(read_table(spark, small_dir, "fx_quotes"))
    assert sorted(final.collect()) == sorted(want.select(*final.columns).collect())
    again = ingest_quotes(spark, scratch_dir, root, ckpt, max_files=1)
    assert sorted(again.collect()) == sorted(final.collect())


def test_jobs_stream_any_split(spark, small_dir, scratch_dir):
    _landed(spark, small_dir, scratch_dir, "dept_jobs", 3)
    root, ckpt = os.path.join(scratch_dir, "j"), os.path.join(scratch_dir, "ckpt_j")
    got = ingest_jobs(spark, scratch_dir, root, ckpt, max_files=1)
    want = jobs_lake(read_table(spark, small_dir, "dept_jobs"))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(got.collect(), key=key) == sorted(want.select(*got.columns).collect(), key=key)


def test_price_stream_restart_gives_batch_bulletin(spark, small_dir, scratch_dir):
    from statpanel.plans.cpi import bulletin_from_panel
    from statpanel.plans.lake import cpi_panel
    from statpanel.streaming.ingest import ingest_prices, price_panel

    _landed(spark, small_dir, scratch_dir, "cpi_values", 3)
    src = read_table(spark, small_dir, "cpi_hierarchy")
    src.write.parquet(os.path.join(scratch_dir, "cpi_hierarchy.parquet"))
    root, ckpt = os.path.join(scratch_dir, "p"), os.path.join(scratch_dir, "ckpt_p")
    ingest_prices(spark, scratch_dir, root, ckpt, stop_after=1, max_files=1)
    got = ingest_prices(spark, scratch_dir, root, ckpt, max_files=1)
    panel = cpi_panel(read_table(spark, small_dir, "cpi_values"), src)
    want = bulletin_from_panel(panel)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    lake = price_panel(spark, root)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(lake.collect(), key=key) == sorted(panel.select(*lake.columns).collect(), key=key)


def test_a_load_rewrites_its_years_only(spark, scratch_dir):
    schema = "day date, k int, v int"
    rows = lambda *r: spark.createDataFrame(list(r), "day string, k int, v int").withColumn("day", F.col("day").cast("date"))
    merge = lambda old, new: latest_per_key(new if old is None else old.select(*new.columns).union(new), ["day", "k"], ["v"])
    year = F.year("day")
    assert merge_parts(spark, scratch_dir, rows(("2020-01-01", 1, 1), ("2021-01-01", 1, 1)), year, merge, 0) == ["2020", "2021"]
    before, first = part_folders(spark, scratch_dir), read_parts(spark, scratch_dir, schema)
    batch = rows(("2021-01-01", 1, 5), ("2021-02-01", 2, 1), (None, 3, 3))
    assert merge_parts(spark, scratch_dir, batch, year, merge, 1) == ["2021", "none"]
    after = part_folders(spark, scratch_dir)
    assert after["2020"] == before["2020"] and after["2021"] != before["2021"]
    # A batch delivered again, even with other rows, changes nothing; the earlier result is still there.
    assert merge_parts(spark, scratch_dir, rows(("2020-01-01", 1, 9)), year, merge, 1) == []
    assert part_folders(spark, scratch_dir) == after
    assert sorted(r.v for r in first.collect()) == [1, 1]
    assert sorted(r.v for r in read_parts(spark, scratch_dir, schema).collect()) == [1, 1, 3, 5]


def test_earlier_results_stay_readable(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "fx_quotes.parquet")
    quotes = read_table(spark, small_dir, "fx_quotes")
    quotes.where("day < '2021-01-01'").write.parquet(table)
    root, ckpt = os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "ckpt")
    first = ingest_quotes(spark, scratch_dir, root, ckpt)
    count = first.count()
    quotes.where("day >= '2020-06-01'").write.mode("append").parquet(table)
    second = ingest_quotes(spark, scratch_dir, root, ckpt)
    assert first.count() == count < second.count() == current_quotes(quotes).count()
