"""Operators on small hand-built rows, including the NULL, tie, copy and late-arrival cases."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starflow import fs, session
from starflow.functions.catalog_functions import register_discount_func, register_upper_func
from starflow.functions.cleaning import email_domain, full_name, parse_timestamp_text
from starflow.operators import arrival, merge
from starflow.operators.arrival import latest_per_key, latest_where_few_repeat
from starflow.operators.history import SequenceConflictError, attribute_changes, scd2_history
from starflow.operators.merge import DuplicateKeyError, merge_into, upsert
from starflow.operators.multiset import expand_counts
from starflow.operators.ordinals import add_value_ranks, dense_keys, global_positions, global_prefix_sums, row_numbers
from starflow.operators.quality import PRODUCT_RULES, expect_all_or_drop, rule_failures
from starflow.plans import dimensions, reports
from starflow.session import scratch_dir
from starflow.sources import catalog
from starflow.sources.files import written_once
from starflow.sources.landing import conform, widen


def ts(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def test_rankings_ties_and_null_amounts(spark):
    rows = [(1, 2024, 100.0), (2, 2024, 100.0), (3, 2024, 50.0), (4, 2024, None)]
    df = spark.createDataFrame(rows, "order_id long, year int, total_amount double") \
        .withColumn("landed_at", F.lit(ts(1))).withColumn("source_file", F.lit("f"))
    out = {r.order_id: (r.flag, r.rank_flag, r.row_flag) for r in reports.orders_rankings(df).collect()}
    assert out == {1: (1, 1, 1), 2: (1, 1, 2), 3: (2, 3, 3), 4: (3, 4, 4)}


def test_rankings_null_year_is_one_partition(spark):
    rows = [(1, None, 5.0), (2, None, 7.0), (3, 2020, 1.0)]
    df = spark.createDataFrame(rows, "order_id long, year int, total_amount double") \
        .withColumn("landed_at", F.lit(ts(1))).withColumn("source_file", F.lit("f"))
    out = {r.order_id: (r.flag, r.row_flag) for r in reports.orders_rankings(df).collect()}
    assert out == {2: (1, 1), 1: (2, 2), 3: (1, 1)}


def test_distributed_ranks_equal_window_functions(spark):
    rnd = random.Random(7)
    # Skewed groups and many tied values, including a value shared by most rows of one group.
    rows = [(rnd.choice([1, 1, 1, 2, 3, None]), rnd.choice([None, 1.0, 2.0, 2.0, 2.0, 3.5, rnd.random()]), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double, id long")
    ranked = add_value_ranks(df, ["g"], "v", rank_name="r", dense_name="d", num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("r", F.rank().over(w)).withColumn("d", F.dense_rank().over(w))
    assert sorted(ranked.select("id", "r", "d").collect()) == sorted(expected.select("id", "r", "d").collect())
    numbered = row_numbers(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()], "n", num_partitions=5)
    w2 = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), F.col("id").asc())
    expected_n = df.withColumn("n", F.row_number().over(w2))
    assert sorted(numbered.select("id", "n").collect()) == sorted(expected_n.select("id", "n").collect())


def test_row_numbers_spread_identical_rows(spark):
    df = spark.createDataFrame([(1, 5.0)] * 500 + [(1, 4.0)] * 3, "g int, v double")
    out = row_numbers(df, ["g"], [F.col("v").desc()], "n", num_partitions=6)
    assert sorted(r.n for r in out.collect()) == list(range(1, 504))


def test_prefix_sums_with_weights(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "k long, w long")
    out = global_prefix_sums(df, [F.col("k")], {"before": F.col("w")}, num_partitions=4)
    got = {r.k: r.before for r in out.collect()}
    running = 0
    for k in range(100):
        assert got[k] == running
        running += k % 3


def test_dense_keys_have_no_gaps_and_follow_id_order(spark):
    ids = [5, 5, None, 3, 9, 3, 100, 7]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id long")
    out = dict(dense_keys(df, "customer_id", "k", num_partitions=3).collect())
    assert out == {3: 1, 5: 2, 7: 3, 9: 4, 100: 5}
    shifted = dict(dense_keys(df, "customer_id", "k", start=10).collect())
    assert shifted == {3: 11, 5: 12, 7: 13, 9: 14, 100: 15}


def test_email_domain_and_full_name(spark):
    # Addresses are made up for the test.
    df = spark.createDataFrame([("a@gmail.com", "Ada", "Lo"), ("a@b@c", "Ada", None), ("a@", None, "x"),
                                ("plain", "", ""), (None, " A ", "B "), (" x@Host.test ", "Ï", "ß")],
                               "email string, first string, last string")
    out = df.select(email_domain("email").alias("d"), full_name("first", "last").alias("n")).collect()
    assert [r.d for r in out] == ["gmail.com", "b", "", None, None, "Host.test "]
    assert [r.n for r in out] == ["Ada Lo", None, None, " ", " A  B ", "Ï ß"]


def test_domain_filter_is_exact(spark):
    df = spark.createDataFrame([("gmail.com",), ("GMAIL.COM",), (None,), ("gmail.com ",)], "domains string")
    out = reports.filter_domains(df, ["gmail.com"]).collect()
    assert [(r.filter_domain, r.domains) for r in out] == [("gmail.com", "gmail.com")]


def test_domain_count_counts_non_null_ids(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (2, None), (None, "y")],
                               "customer_id long, domains string")
    out = {r.domains: r.total_customers for r in reports.customers_by_domain(df).collect()}
    assert out == {"x": 2, None: 1, "y": 0}


@pytest.mark.parametrize("text,expected", [
    ("2024-12-31", datetime(2024, 12, 31)),
    (" 2024-12-31 10:11:12 ", datetime(2024, 12, 31, 10, 11, 12)),
    ("2019-03-17T13:09:17Z", datetime(2019, 3, 17, 13, 9, 17)),
    ("2024-01-02T01:02:03.5+02:00", datetime(2024, 1, 1, 23, 2, 3, 500000)),
    ("2023-02-30 10:00:00", None), ("31/12/2023", None), ("2024-13-45", None), ("junk", None),
    ("", None), ("NULL", None), ("n/a", None), (None, None), ("2024-01", None), ("2024-1-02", None),
])
def test_order_date_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_timestamp_text("t").alias("p"), F.year(parse_timestamp_text("t")).alias("y")).first()
    assert row.p == expected
    assert row.y == (expected.year if expected else None)


def test_order_date_with_other_white_space_and_long_fraction(spark):
    df = spark.createDataFrame([("\t2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00.1234567891",)], "t string")
    got = [r.p for r in df.select(parse_timestamp_text("t").cast("string").alias("p")).collect()]
    assert got == ["2024-01-01 00:00:00", "2024-01-01 00:00:00.123456"]


def test_numbers_that_would_change_are_rescued(spark):
    target = StructType([StructField("quantity", LongType()), StructField("other", StringType())])
    df = spark.createDataFrame([(2.7, '{"x":"1"}'), (3.0, None), (None, '{"x":"2"}')], "Quantity double, _rescued_data string")
    got = [(r.quantity, r._rescued_data) for r in conform(df, target).collect()]
    assert got == [(None, '{"quantity":"2.7","x":"1"}'), (3, None), (None, '{"x":"2"}')]
    assert widen(target, [df.schema]) == target


def test_top_k_reports_cut_before_the_shuffle(spark):
    orders = spark.range(50).selectExpr("id order_id", "id % 7 customer_id", "2024 + id % 2 year", "CAST(id AS DOUBLE) total_amount")
    for report in reports.top_orders_per_year(orders, 3), reports.top_customers_by_revenue(orders, 3):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_discount_and_upper_functions(spark):
    register_discount_func(spark)
    register_upper_func(spark)
    df = spark.createDataFrame([(100.0, "acme"), (0.0, "straße"), (None, None), (10.0, "Ålund")],
                               "price double, brand string")
    out = df.select(F.expr("discount_func(price)").alias("d"), F.expr("upper_func(brand)").alias("u")).collect()
    assert [r.d for r in out] == [90.0, 0.0, None, 9.0]
    assert [r.u for r in out] == ["ACME", "STRASSE", None, "ÅLUND"]


def test_quality_gate_and_rule_counts(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (None, None), (5, "")],
                               "product_id long, product_name string")
    assert sorted(r.product_id for r in expect_all_or_drop(df, PRODUCT_RULES).collect()) == [1, 5]
    counts = {r.rule_name: (r.failed_rows, r.checked_rows) for r in rule_failures(df, PRODUCT_RULES).collect()}
    assert counts == {"rule1": (2, 5), "rule2": (2, 5), "any": (3, 5)}


def test_latest_per_key_ignores_physical_order(spark):
    rows = [(1, "a", ts(1), "f1"), (1, "b", ts(2), "f2"), (1, "c", ts(2), "f1"), (1, "b", ts(2), "f2"),
            (2, None, ts(1), "f1"), (2, "z", ts(1), "f1"), (None, "n", ts(1), "f1")]
    df = spark.createDataFrame(rows, "k long, v string, landed_at timestamp, source_file string")
    for parts in (1, 3):
        out = {r.k: r.v for r in latest_per_key(df.repartition(parts), "k").collect()}
        assert out == {1: "b", 2: "z", None: "n"}


def test_latest_rows_move_only_where_their_key_repeats(spark, monkeypatch):
    rows = [(i, "once", ts(1), "f1") for i in range(10, 40)] + [(1, "a", ts(1), "f1"), (1, "b", ts(2), "f0"), (2, "c", ts(1), "f1"), (2, "c", ts(1), "f1"),
                                                                (None, "n", ts(1), "f1"), (None, "o", ts(2), "f1")]
    df = spark.createDataFrame(rows, "k long, v string, landed_at timestamp, source_file string").repartition(4)
    df = written_once(df.withColumn("part", F.spark_partition_id()))
    expected = sorted(map(str, latest_per_key(df, "k").collect()))
    latest = latest_where_few_repeat(df, "k")
    assert latest.columns == df.columns and sorted(map(str, latest.collect())) == expected
    placed = {r.k: r.p for r in df.select("k", F.spark_partition_id().alias("p")).collect()}
    stayed = [r.p == placed[r.k] for r in latest.select("k", "v", F.spark_partition_id().alias("p")).collect() if r.v == "once"]
    assert len(stayed) == 30 and all(stayed)
    monkeypatch.setattr(arrival, "MAX_REPEATED_KEYS", 1)
    assert sorted(map(str, latest_where_few_repeat(df, "k").collect())) == expected


def test_upsert_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "N")], "k long, v string")
    assert sorted(upsert(target, source, ["k"]).collect(), key=str) == sorted(
        [(1, "a"), (2, "B"), (3, "C"), (None, "N")], key=str)


def test_upsert_adds_columns_of_the_source(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    source = spark.createDataFrame([(2, "new")], "k long, extra string")
    assert sorted(upsert(target, source, ["k"]).collect()) == [(1, "a", None), (2, None, "new")]


def test_small_merge_source_does_not_shuffle_the_target(spark):
    root = scratch_dir(spark, "merge-plan")
    spark.range(1000).withColumnRenamed("id", "k").write.parquet(root)
    plan = upsert(spark.read.parquet(root), spark.range(3).toDF("k"), ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_merge_without_rows_keeps_the_version(spark):
    root, name = scratch_dir(spark, "merge-empty"), f"gold.t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_layers(spark)
    first = merge_into(spark.createDataFrame([(1, "a")], "k long, v string"), name, root, ["k"])
    assert merge_into(spark.createDataFrame([], "k long, v string"), name, root, ["k"]) == first
    assert len(catalog.versions(spark, root)) == 1


def test_merge_refuses_repeated_target_keys_before_writing(spark):
    root, name = scratch_dir(spark, "merge-target"), f"gold.t_{uuid.uuid4().hex[:8]}"
    catalog.write_version(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, v string"), root)
    with pytest.raises(DuplicateKeyError):
        merge_into(spark.createDataFrame([(2, "x")], "k long, v string"), name, root, ["k"])
    assert len(catalog.versions(spark, root)) == 1


def test_customer_changes_ignore_bookkeeping(spark):
    kind = "customer_id long, DimCustomerKey long, email string, update_date int"
    before = spark.createDataFrame([(1, 1, "a", 1), (2, 2, None, 1), (3, 3, "c", 1)], kind)
    after = spark.createDataFrame([(1, 1, "a", 2), (2, 2, None, 2), (3, 3, "C", 2), (4, 4, None, 2)], kind)
    found = dimensions.customer_changes(before, after, ts(2)).select("customer_id", "change").collect()
    assert sorted(found) == [(3, "updated"), (4, "inserted")]
    assert dimensions.customer_changes(None, after, ts(2)).where("change = 'inserted'").count() == 4
    wider = after.withColumn("tier", F.lit(None).cast("string"))
    assert dimensions.customer_changes(after, wider, ts(2)).count() == 0


def test_positions_need_one_shuffle(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit(None).cast("string").alias("n"))
    out = global_positions(df, ["k"], "before", num_partitions=5)
    assert out.where("k != before").count() == 0 and out.count() == 1000
    assert global_positions(df.limit(0), ["k"], "before").collect() == []


def test_text_files_are_written_once(spark):
    path = scratch_dir(spark, "text") + "/schema.json"
    fs.write_text(spark, path, "{}")
    assert fs.read_text(spark, path) == "{}"
    with pytest.raises(FileExistsError):
        fs.write_text(spark, path, "[]")
    assert fs.list_files(spark, path.rsplit("/", 1)[0]) == ["schema.json"]


def test_large_files_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "SCAN_BYTES", 100_000)
    path = scratch_dir(spark, "one-file")
    spark.range(0, 200_000, 1, 1).write.option("parquet.block.size", 100_000).parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    kept = written_once(spark.read.parquet(path))
    assert len(kept.inputFiles()) > spark.sparkContext.defaultParallelism
    assert kept.distinct().count() == 200_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_shuffled_rows_are_written_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "SHUFFLE_BYTES", 1_000_000)
    with session.scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}):
        kept = written_once(spark.range(600_000).select(F.xxhash64("id").alias("h")).groupBy("h").count())
    assert len(kept.inputFiles()) > 2
    assert kept.count() == 600_000


def test_merge_reads_only_keys_of_the_target_to_check_them(spark, monkeypatch):
    checked = []
    monkeypatch.setattr(merge, "duplicate_keys", lambda df, keys, f=merge.duplicate_keys: checked.append(df) or f(df, keys))
    root = scratch_dir(spark, "t-merge-keys")
    catalog.ensure_layers(spark)
    for first in (0, 50):
        merge.merge_into(spark.range(first, first + 100).withColumn("v", F.lit(first)), "gold.merged_keys", root, ["id"])
    assert spark.table("gold.merged_keys").groupBy("v").count().orderBy("v").collect() == [(0, 50), (50, 100)]
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in checked)


def test_merge_rejects_duplicate_source_keys_and_keeps_target(spark):
    root = scratch_dir(spark, "merge-test")
    name = f"gold.t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_layers(spark)
    merge_into(spark.createDataFrame([(1, "a")], "k long, v string"), name, root, ["k"])
    with pytest.raises(DuplicateKeyError):
        merge_into(spark.createDataFrame([(2, "x"), (2, "y")], "k long, v string"), name, root, ["k"])
    assert len(catalog.versions(spark, root)) == 1
    assert spark.read.parquet(catalog.latest_version(spark, root)).collect() == [(1, "a")]
    merge_into(spark.createDataFrame([(1, "b"), (3, "c")], "k long, v string"), name, root, ["k"])
    again = catalog.latest_version(spark, root)
    merge_into(spark.createDataFrame([(1, "b"), (3, "c")], "k long, v string"), name, root, ["k"])
    assert sorted(spark.read.parquet(catalog.latest_version(spark, root)).collect()) == \
        sorted(spark.read.parquet(again).collect()) == [(1, "b"), (3, "c")]


def test_partial_version_is_ignored(spark):
    root = scratch_dir(spark, "versions")
    first = catalog.write_version(spark.createDataFrame([(1,)], "k long"), root)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(2,)], "k long").write.parquet(f"{root}/version-000002")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert catalog.latest_version(spark, root) == first
    third = catalog.write_version(spark.createDataFrame([(3,)], "k long"), root)
    assert third.endswith("version-000003") and catalog.latest_version(spark, root) == third


CUSTOMER_SCHEMA = "customer_id long, email string, first_name string, last_name string, segment string, " \
                  "region_id int, loyalty_tier string, source_file string, landed_at timestamp"


def _customers(spark, ids, day):
    # Contact details are made up for the test.
    return spark.createDataFrame([(i, f"u{i}@mail.test", "F", "L", "s", 1, None, f"f{day}", ts(day)) for i in ids],
                                 CUSTOMER_SCHEMA)


def _keys(spark, root):
    dim = spark.read.parquet(catalog.latest_version(spark, root))
    return {r.customer_id: (r.DimCustomerKey, r.create_date.day, r.update_date.day) for r in dim.collect()}


def test_customer_dimension_keys_never_move(spark):
    catalog.ensure_layers(spark)
    root, name = scratch_dir(spark, "dim"), f"gold.d_{uuid.uuid4().hex[:8]}"
    dimensions.load_dim_customers(_customers(spark, [10, 30], 1), root, ts(1), name)
    dimensions.load_dim_customers(_customers(spark, [10, 20, 30], 2), root, ts(2), name)
    assert _keys(spark, root) == {10: (1, 1, 2), 30: (2, 1, 2), 20: (3, 2, 2)}
    dimensions.load_dim_customers(_customers(spark, [20, 30], 3), root, ts(3), name)
    assert _keys(spark, root) == {10: (1, 1, 2), 30: (2, 1, 3), 20: (3, 2, 3)}
    before = _keys(spark, root)
    dimensions.load_dim_customers(_customers(spark, [20, 30], 3), root, ts(3), name)
    assert _keys(spark, root) == before


def test_empty_dimension_starts_keys_at_one(spark):
    catalog.ensure_layers(spark)
    root, name = scratch_dir(spark, "dim"), f"gold.d_{uuid.uuid4().hex[:8]}"
    empty = dimensions.initial_customer_dimension(
        dimensions.current_customers(_customers(spark, [], 1)), ts(1))
    catalog.publish(empty, name, root)
    dimensions.load_dim_customers(_customers(spark, [10], 2), root, ts(2), name)
    assert _keys(spark, root) == {10: (1, 2, 2)}


def _history(spark, rows):
    df = spark.createDataFrame(rows, "product_id long, name string, seq long")
    return sorted((r.name, r.valid_from, r.valid_to, r.is_current)
                  for r in scd2_history(df, "product_id", "seq", ["name"]).collect())


def test_history_intervals_and_late_change(spark):
    assert _history(spark, [(1, "A", 1), (1, "A", 3), (1, "B", 5)]) == [
        ("A", 1, 5, False), ("B", 5, None, True)]
    assert _history(spark, [(1, "A", 1), (1, "A", 3), (1, "B", 5), (1, "C", 2), (1, "A", 3)]) == sorted([
        ("A", 1, 2, False), ("C", 2, 3, False), ("A", 3, 5, False), ("B", 5, None, True)])
    with pytest.raises(SequenceConflictError):
        _history(spark, [(1, "A", 1), (1, "B", 1)])


def test_attribute_changes_skip_repeated_versions(spark):
    df = spark.createDataFrame([(1, 1, "a", None), (1, 2, "a", None), (1, 3, "b", None), (1, 4, "b", 7)],
                               "k long, t long, x string, y int")
    out = attribute_changes(df, "k", [F.col("t")], ["x", "y"], "t").collect()
    assert sorted((r.changed_at, r.column_name, r.old_value, r.new_value) for r in out) == [
        (3, "x", "a", "b"), (4, "y", None, "7")]


def test_conform_widens_and_rescues(spark):
    remembered = StructType([StructField("id", LongType()), StructField("price", DoubleType())])
    later = spark.createDataFrame([(1, "2.5", "x"), (2, "n/a", None), (3, None, "y")],
                                  "id long, price string, extra string")
    target = widen(remembered, [later.schema])
    assert target.fieldNames() == ["id", "price", "extra"]
    out = conform(later, target).orderBy("id").collect()
    assert [(r.price, r.extra, r._rescued_data) for r in out] == [
        (2.5, "x", None), (None, None, '{"price":"n/a"}'), (None, "y", None)]
    earlier = spark.createDataFrame([(4,)], StructType([StructField("id", LongType())]))
    assert conform(earlier, target).first() == (4, None, None, None)
    assert widen(None, [StructType([StructField("a", StringType())])]).fieldNames() == ["a"]


def test_expand_counts_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1)], "v string, n long")
    out = sorted(r.v for r in expand_counts(df, "n", chunk=3).collect())
    assert out == ["a"] * 7 + ["c"]


def test_hot_key_keeps_exact_results(spark):
    # One key holds a third of the rows; its latest arrival and its totals must stay exact.
    hot = [(7, float(i % 13), ts(1 + i % 20), f"f{i % 50:02d}") for i in range(6000)]
    cold = [(k, 1.0, ts(1), "f00") for k in range(8, 12008)]
    df = spark.createDataFrame(hot + cold, "k long, v double, landed_at timestamp, source_file string")
    latest = {r.k: r.v for r in latest_per_key(df, "k").collect()}
    expected_hot = max(hot, key=lambda r: (r[2], r[3], r[1]))[1]
    assert latest[7] == expected_hot and len(latest) == 12001
    ranks = add_value_ranks(df.where(F.col("k") == 7), [], "v", rank_name="r", dense_name="d", num_partitions=4)
    top = ranks.where(F.col("r") == 1).select("v").distinct().collect()
    assert top == [(12.0,)] and ranks.agg(F.max("d")).first()[0] == 13
