"""Streaming jobs on tiny landing folders built in the test: replay, schema drift, retries,
redelivery and incremental history maintenance."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starflow.session import scoped_conf, scratch_dir
from starflow.sources import catalog, landing
from starflow.streaming import incremental
from starflow.streaming.ingest import ingest_files, batch_folders, ingest, read_bronze


def ts(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_replay_appends_only_new_files(spark):
    root = scratch_dir(spark, "t-replay")
    schema = "id long, price double"
    land(spark, [(i, 1.0) for i in range(100)], schema, f"{root}/landing", "a")
    ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ck")
    assert read_bronze(spark, f"{root}/bronze", f"{root}/ck/schema").count() == 100
    result = ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ck")
    assert result.files == 0
    assert read_bronze(spark, f"{root}/bronze", f"{root}/ck/schema").count() == 100
    land(spark, [(i, 2.0) for i in range(100, 200)], schema, f"{root}/landing", "b")
    ingest(spark.newSession(), f"{root}/landing", f"{root}/bronze", f"{root}/ck")
    bronze = read_bronze(spark, f"{root}/bronze", f"{root}/ck/schema")
    assert bronze.count() == 200 and bronze.select("id").distinct().count() == 200


def test_ingest_widens_schema_and_rescues_type_clashes(spark):
    root = scratch_dir(spark, "t-drift")
    land(spark, [(1, 1.5)], "id long, price double", f"{root}/landing", "a")
    ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ck")
    land(spark, [(2, "n/a", "x"), (3, "2.25", None)], "id long, price string, extra string", f"{root}/landing", "b")
    ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/ck")
    bronze = read_bronze(spark, f"{root}/bronze", f"{root}/ck/schema")
    assert bronze.columns == ["id", "price", "extra", "_rescued_data"]
    assert dict(bronze.dtypes)["price"] == "double"
    rows = sorted(bronze.collect())
    assert rows == [(1, 1.5, None, None), (2, None, "x", '{"price":"n/a"}'), (3, 2.25, None, None)]


def test_retried_ingest_batch_writes_nothing_twice(spark):
    root = scratch_dir(spark, "t-retry")
    land(spark, [(1, "a"), (2, "b")], "id long, v string", f"{root}/landing", "a")
    files = spark.read.format("binaryFile").load(f"{root}/landing/a").select("path", "modificationTime")
    for _ in range(2):
        ingest_files(files, 0, f"{root}/bronze", f"{root}/ck/schema")
    assert len(batch_folders(spark, f"{root}/bronze")) == 1
    assert read_bronze(spark, f"{root}/bronze", f"{root}/ck/schema").count() == 2
    assert landing.load_schema(spark, f"{root}/ck/schema").fieldNames() == ["id", "v"]


def test_table_consumer_ignores_redelivered_rows(spark):
    root = scratch_dir(spark, "t-redelivery")
    catalog.ensure_layers(spark)
    location, name = f"{root}/table", "silver.redelivered_rows"
    first = [(1, "a"), (1, "a"), (2, "b")]
    for rows in (first, first + [(3, "c")]):
        spark.createDataFrame(rows, "k long, v string").write.mode("overwrite").parquet(location)
        catalog.point_table(spark, name, location)
        kept = incremental.keep_table_rows(spark, name, f"{root}/kept", f"{root}/ck")
    assert sorted(kept.collect()) == [(1, "a"), (1, "a"), (2, "b"), (3, "c")]


def test_streamed_history_equals_batch_history_with_late_versions(spark):
    root = scratch_dir(spark, "t-history")
    schema = "product_id long, product_name string, category string, brand string, price double, " \
             "discounted_price double, updated_at timestamp"
    stage = f"{root}/stage"
    batches = [
        [(1, "A", "c", "b", 1.0, 0.9, ts(1)), (1, "A", "c", "b", 1.0, 0.9, ts(3)), (2, "X", "c", "b", 5.0, 4.5, ts(1))],
        [(1, "B", "c", "b", 2.0, 1.8, ts(5))],
        [(1, "C", "c", "b", 1.5, 1.35, ts(2)), (2, "X", "c", "b", 5.0, 4.5, ts(1))],
    ]
    dim_root = f"{root}/dim"
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(stage)
        incremental.maintain_product_history(spark, stage, spark.read.parquet(stage).schema, dim_root,
                                             f"{root}/ck", name="gold.history_test")
    got = sorted((r.product_id, r.product_name, r.valid_from.day, r.valid_to.day if r.valid_to else None)
                 for r in spark.read.parquet(catalog.latest_version(spark, dim_root)).collect())
    assert got == [(1, "A", 1, 2), (1, "A", 3, 5), (1, "B", 5, None), (1, "C", 2, 3), (2, "X", 1, None)]


def test_quality_stage_stream_reports_rule_failures(spark):
    root = scratch_dir(spark, "t-stage")
    catalog.ensure_layers(spark)
    rows = [(1, "a"), (None, "b"), (3, None), (None, None), (5, "")]
    spark.createDataFrame(rows, "product_id long, product_name string").write.parquet(f"{root}/silver")
    catalog.point_table(spark, "silver.stage_source_test", f"{root}/silver")
    failures = incremental.stage_products(spark, "silver.stage_source_test", f"{root}/stage", f"{root}/ck",
                                          name="gold.stage_test")
    assert failures == {"rule1": 2, "rule2": 2, "any": 3, "checked_rows": 5}
    assert sorted(r.product_id for r in spark.table("gold.stage_test").collect()) == [1, 5]
    assert spark.table("gold.stage_test").where(F.col("product_id").isNull()).count() == 0


def test_landing_files_of_any_date_and_name_arrive_once(spark, tmp_path):
    landing_dir, bronze, checkpoint = tmp_path / "landing", str(tmp_path / "bronze"), str(tmp_path / "checkpoint")
    landing_dir.mkdir()
    pq.write_table(pa.table({"id": [1]}), landing_dir / "a.parquet")
    ingest(spark, str(landing_dir), bronze, checkpoint)
    pq.write_table(pa.table({"id": [2]}), landing_dir / "orders_0001")
    month_ago = time.time() - 30 * 86400
    os.utime(landing_dir / "orders_0001", (month_ago, month_ago))
    for _ in range(2):
        ingest(spark, str(landing_dir), bronze, checkpoint)
    assert sorted(r.id for r in read_bronze(spark, bronze, f"{checkpoint}/schema").collect()) == [1, 2]


def test_consumers_pass_over_an_unfinished_batch(spark, tmp_path):
    landing_dir, bronze, checkpoint = tmp_path / "landing", tmp_path / "bronze", str(tmp_path / "checkpoint")
    landing_dir.mkdir()
    pq.write_table(pa.table({"id": [1, 2]}), landing_dir / "a.parquet")
    (bronze / "batch-000000000").mkdir(parents=True)
    pq.write_table(pa.table({"id": [1]}), bronze / "batch-000000000" / "part-0.parquet")
    ingest(spark, str(landing_dir), str(bronze), checkpoint)
    stream = incremental.bronze_stream(spark, str(bronze), f"{checkpoint}/schema")
    incremental.append_transformed(stream, lambda rows: rows, str(tmp_path / "silver"), str(tmp_path / "silver-checkpoint"))
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "silver")).collect()) == [1, 2]


def test_ingestion_lists_files_without_their_block_locations(spark, monkeypatch):
    from starflow.streaming import ingest as module

    root, seen, append = scratch_dir(spark, "t-locality"), [], module.ingest_files

    def ingest_files(batch, *rest):
        seen.append(batch.sparkSession.conf.get("spark.sql.sources.ignoreDataLocality"))
        return append(batch, *rest)

    monkeypatch.setattr(module, "ingest_files", ingest_files)
    spark.range(3).write.parquet(f"{root}/landing/a")
    module.ingest(spark, f"{root}/landing", f"{root}/bronze", f"{root}/checkpoint")
    assert seen == ["true"] and module.read_bronze(spark, f"{root}/bronze", f"{root}/checkpoint/schema").count() == 3


def test_later_rows_of_the_fact_win_and_both_sides_move_once(spark):
    schema = "order_id long, total double, source_file string, landed_at timestamp"
    stored = spark.createDataFrame([(1, 1.0, "b", ts(2)), (2, 2.0, "b", ts(2)), (3, 3.0, "b", ts(2))], schema)
    new = spark.createDataFrame([(1, 9.0, "a", ts(1)), (2, None, "c", ts(2)), (4, 4.0, "a", ts(1))], schema).withColumn("coupon", F.lit("x"))
    root = scratch_dir(spark, "t-later")
    stored.write.parquet(f"{root}/stored")
    new.write.parquet(f"{root}/new")
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = incremental._later_rows(spark.read.parquet(f"{root}/stored"), spark.read.parquet(f"{root}/new"))
        assert sorted((r.order_id, r.total, r.coupon) for r in merged.collect()) == [(1, 1.0, None), (2, None, "x"), (3, 3.0, None), (4, 4.0, "x")]
        assert merged._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2


def test_a_merge_moves_only_orders_on_both_sides(spark, monkeypatch):
    schema, root = "order_id long, total double, source_file string, landed_at timestamp", scratch_dir(spark, "t-merged")
    spark.createDataFrame([(None, 0.0, "b", ts(2)), (1, 1.0, "b", ts(2)), (2, 2.0, "b", ts(2)), (3, 3.0, "b", ts(2))], schema).write.parquet(f"{root}/stored")
    spark.createDataFrame([(None, 5.0, "c", ts(3)), (1, 9.0, "a", ts(1)), (4, 4.0, "a", ts(1))], schema).withColumn("coupon", F.lit("x")).write.parquet(f"{root}/new")
    stored, new, moved = spark.read.parquet(f"{root}/stored"), spark.read.parquet(f"{root}/new"), []
    expected = incremental._later_rows(stored, new)
    monkeypatch.setattr(incremental, "_later_rows", lambda s, n, f=incremental._later_rows: moved.append((s.count(), n.count())) or f(s, n))
    for limit in (10, 1):
        monkeypatch.setattr(incremental, "MAX_BROADCAST_ORDERS", limit)
        merged = incremental._merged_fact(stored, new)
        assert merged.columns == expected.columns
        assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))
    assert moved == [(2, 2), (4, 3)]
