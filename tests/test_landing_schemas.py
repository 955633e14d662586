"""Columns that come, go and change type between landing files, and tables that follow their columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starflow.operators.reconcile import reconcile
from starflow.session import scratch_dir
from starflow.sources import catalog, landing
from starflow.streaming.ingest import ingest, read_bronze


def test_one_batch_with_clashing_types_and_odd_names(spark):
    root = scratch_dir(spark, "t-clash")
    for i, statement in enumerate(["SELECT 1L AS id, 1.5D AS price, 'x' AS `p.q`", "SELECT 2L AS id, 'n/a' AS price",
                                   "SELECT 3L AS id, '2.50' AS price, 'y' AS `p.q`", "SELECT 4L AS id, 4.0D AS price, array(1) AS `new`"]):
        spark.sql(statement).coalesce(1).write.parquet(f"{root}/landing/{i}")
    ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ck")
    rows = read_bronze(spark, f"{root}/bronze", f"{root}/ck/schema").orderBy("id")
    assert [(r.id, r.price, r["p.q"], r.new, r._rescued_data) for r in rows.collect()] == [
        (1, 1.5, "x", None, None), (2, None, None, None, '{"price":"n/a"}'), (3, 2.5, "y", None, None), (4, 4.0, None, [1], None)]


def test_values_that_a_type_would_change_are_rescued(spark):
    source = spark.sql("""SELECT TIMESTAMP '2024-01-05 13:00:00' AS day, 2.5D AS flag, '2024-01-05 13:00' AS text_day, array(1) AS n, 1 AS yes
                          UNION ALL SELECT TIMESTAMP '2024-01-05 00:00:00', 1D, '2024-01-05', NULL, 0""")
    target = spark.createDataFrame([], "day date, flag boolean, text_day date, n int, yes boolean").schema
    changed, kept = landing.conform(source, target).orderBy(F.col("flag").asc_nulls_first()).collect()
    assert tuple(changed)[:5] == (None, None, None, None, True)
    assert changed._rescued_data == '{"day":"2024-01-05 13:00:00","flag":"2.5","text_day":"2024-01-05 13:00","n":"[1]"}'
    assert tuple(kept) == (dt.date(2024, 1, 5), True, dt.date(2024, 1, 5), None, False, None)


def test_a_table_has_the_columns_of_its_published_version(spark):
    root, name = scratch_dir(spark, "t-columns"), "gold.columns_follow"
    catalog.ensure_layers(spark)
    first = catalog.publish(spark.sql("SELECT 1 AS id"), name, root)
    catalog.publish(spark.sql("SELECT 1 AS id, 'basic' AS `tier.name`"), name, root)
    assert spark.table(name).collect() == [(1, "basic")]
    catalog.publish(spark.sql("SELECT 'one' AS id"), name, root)
    assert spark.table(name).collect() == [("one",)]
    catalog.point_table(spark, name, first)
    assert spark.table(name).collect() == [(1,)]
    catalog.publish(spark.sql("SELECT 'basic' AS tier, 1 AS id"), name, root)
    assert spark.table(name).columns == ["tier", "id"]


def test_rows_pair_off_one_to_one(spark):
    schema = "f string, v double"
    landed = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", None), ("b", 2.0)], schema)
    stored = spark.createDataFrame([("a", 1.0), ("a", None), ("a", None), ("c", 3.0)], schema)
    assert sorted(map(tuple, reconcile(landed, stored, ["f"], ["f", "v"]).collect())) == [("a", 3, 3, 1, 1), ("b", 1, 0, 1, 0), ("c", 0, 1, 0, 1)]
