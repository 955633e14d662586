"""Rollbacks, compaction and erasure on a small warehouse of customers and orders that the tests make up."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pytest

from starflow import fs
from starflow.plans import loads
from starflow.plans.warehouse import Warehouse
from starflow.session import scratch_dir
from starflow.sources import catalog
from starflow.streaming.ingest import live_folders

ORDER = "order_id long, customer_id long, product_id long, order_date string, total_amount double, source_file string, landed_at timestamp"
CUSTOMER = "customer_id long, email string, first_name string, last_name string, source_file string, landed_at timestamp"


def land(spark, root: str, day: int, orders: list[tuple], customers: list[tuple] = (), attempt: str = "") -> None:
    at = datetime(2024, 1, day, tzinfo=timezone.utc)
    for name, schema, rows in (("orders", ORDER, [(i, c, 1, "2024-01-01", a) for i, c, a in orders]), ("customers", CUSTOMER, customers)):
        if rows:
            file = f"{name}_{day}{attempt}"
            spark.createDataFrame([(*r, file, at) for r in rows], schema).coalesce(1).write.parquet(f"{root}/landing/{name}/{file}")


def tables(spark) -> tuple:
    fact = sorted((r.order_id, r.DimCustomerKey, r.total_amount) for r in spark.table("gold.FactOrders").collect())
    silver = sorted((r.order_id, r.total_amount) for r in spark.table("silver.orders_silver").collect())
    people = sorted((r.customer_id, r.DimCustomerKey, r.domains) for r in spark.table("gold.DimCustomers").collect())
    return fact, silver, people


@pytest.fixture
def two_loads(spark):
    root = scratch_dir(spark, "t-loads")
    wh = Warehouse(f"{root}/warehouse", spark)
    land(spark, root, 1, [(1, 10, 5.0), (2, 20, 6.0)], [(10, "a@x", "A", "B")])
    wh.load_sales(f"{root}/landing", "2024-01-01")
    first = tables(spark)
    land(spark, root, 2, [(2, 20, 600.0), (3, 10, 700.0)], [(20, "b@y", "C", "D"), (10, "a@z", "A", "B")])
    wh.load_sales(f"{root}/landing", "2024-01-02")
    return root, wh, first


def test_a_rollback_stopped_midway_is_finished_by_the_next_load(spark, two_loads, monkeypatch):
    root, wh, first = two_loads
    assert tables(spark)[0] == [(1, 1, 5.0), (2, 2, 600.0), (3, 1, 700.0)]

    def stop(*args):
        raise InterruptedError

    monkeypatch.setattr(loads.fs, "copy_folder", stop)
    with pytest.raises(InterruptedError):
        wh.roll_back(1)
    monkeypatch.undo()
    wh.reopen()
    assert tables(spark) == first
    wh.roll_back(1)
    assert tables(spark) == first and loads.last_rollback(spark, wh.root) == 1
    wh.load_sales(f"{root}/landing", "2024-01-02")  # the files of the second load count as new again
    again = tables(spark)
    assert again[0] == [(1, 1, 5.0), (2, 2, 600.0), (3, 1, 700.0)]
    assert again[1] == [(1, 5.0), (2, 6.0), (2, 600.0), (3, 700.0)] and again[2] == [(10, 1, "z"), (20, 2, "y")]
    with pytest.raises(ValueError, match="rolled back"):
        wh.roll_back(2)


def test_compaction_keeps_rows_and_leaves_streams_alone(spark, two_loads):
    root, wh, _ = two_loads
    bronze = wh.bronze_root("orders")
    rows = sorted(map(str, wh.bronze("orders").collect()))
    wh.compact_bronze("orders")
    assert len(live_folders(spark, bronze)) == 1 and len(wh.bronze("orders").inputFiles()) == 1
    wh.compact_bronze("orders")
    assert len(fs.list_dirs(spark, f"{bronze}/_compacted")) == 1
    assert sorted(map(str, wh.bronze("orders").collect())) == rows
    land(spark, root, 3, [(4, 10, 1.0)])
    wh.load_sales(f"{root}/landing", "2024-01-03")
    assert len(live_folders(spark, bronze)) == 2
    assert tables(spark)[1] == [(1, 5.0), (2, 6.0), (2, 600.0), (3, 700.0), (4, 1.0)]
    wh.roll_back(1)  # to before the compaction
    assert sorted(r.order_id for r in wh.bronze("orders").collect()) == [1, 2]


def test_erased_values_are_in_no_file_that_stays(spark, two_loads, monkeypatch):
    root, wh, _ = two_loads
    fact = tables(spark)[0]
    requests = spark.createDataFrame([(10,), (None,), (99,)], "customer_id long")
    real, calls = fs.retire, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        real(*args)

    monkeypatch.setattr(fs, "retire", stop_once)
    with pytest.raises(InterruptedError):
        wh.erase_customers(requests)
    for replaced in wh.erase_customers(requests):  # finishes the first attempt, then repeats it
        shutil.rmtree(replaced.removeprefix("file:"))
    expected = [(10, 1, None), (20, 2, "y")]
    assert (tables(spark)[0], tables(spark)[2]) == (fact, expected)
    assert sorted((r.customer_id, r.domains, r.full_name) for r in spark.table("silver.customers_silver").collect()) == [
        (10, None, None), (10, None, None), (20, "y", "C D")]
    wh.load_sales(f"{root}/landing", "2024-01-03")
    assert (tables(spark)[0], tables(spark)[2]) == (fact, expected)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(wh.root.removeprefix("file:")) for name in names if name.endswith(".parquet")]
    assert files
    for path in files:
        assert not {"a@x", "a@z", "x", "z", "A B"} & {v for r in spark.read.parquet(f"file:{path}").collect() for v in r if isinstance(v, str)}, path


def test_pending_orders_get_their_key_without_a_search_of_bronze(spark, two_loads, monkeypatch):
    root, wh, _ = two_loads
    land(spark, root, 3, [(5, 30, 1.0), (6, 40, 2.0), (7, None, 3.0)])
    wh.load_sales(f"{root}/landing", "2024-01-03")
    customers = lambda: {r.order_id: r.DimCustomerKey for r in spark.table("gold.FactOrders").collect()}
    assert customers() == {1: 1, 2: 2, 3: 1, 5: None, 6: None, 7: None}
    land(spark, root, 4, [(6, 10, 2.5)], [(30, "c@x", "E", "F")])
    read = Warehouse.bronze
    monkeypatch.setattr(Warehouse, "bronze", lambda self, dataset: read(self, {"customers": "customers"}[dataset]))
    wh.load_sales(f"{root}/landing", "2024-01-04")
    assert customers() == {1: 1, 2: 2, 3: 1, 5: 3, 6: 1, 7: None}
    # No product has arrived, so all orders go on waiting, but not under the customer of a replaced row.
    waiting = {(r.order_id, r.customer_id) for r in wh.current("gold", "pending_orders").collect()}
    assert waiting == {(1, 10), (2, 20), (3, 10), (5, 30), (6, 10), (7, None)}


def test_late_keys_are_filled_in_the_write_that_adds_new_orders(spark, two_loads):
    root, wh, _ = two_loads
    versions = lambda: len(catalog.versions(spark, wh.table_root("gold", "FactOrders")))
    customers = lambda: {r.order_id: r.DimCustomerKey for r in spark.table("gold.FactOrders").collect()}
    land(spark, root, 3, [(5, 30, 1.0), (6, 40, 2.0)])
    wh.load_sales(f"{root}/landing", "2024-01-03")
    before = versions()
    land(spark, root, 4, [(7, 10, 2.5)], [(30, "c@x", "E", "F")])
    wh.load_sales(f"{root}/landing", "2024-01-04")
    assert customers() == {1: 1, 2: 2, 3: 1, 5: 3, 6: None, 7: 1} and versions() == before + 1
    land(spark, root, 5, [], [(40, "d@x", "G", "H")])  # no new orders
    wh.load_sales(f"{root}/landing", "2024-01-05")
    assert customers() == {1: 1, 2: 2, 3: 1, 5: 3, 6: 4, 7: 1} and versions() == before + 2


def test_ties_over_two_batches_are_settled_by_landed_values(spark):
    root = scratch_dir(spark, "t-ties")
    wh = Warehouse(f"{root}/warehouse", spark)
    for attempt, rows in (("a", [(1, 20, 10.0), (2, 10, 1.0)]), ("b", [(1, 10, 20.0), (2, 10, 2.0)])):  # the greater customer id wins, then the amount
        at = datetime(2024, 1, 1, tzinfo=timezone.utc)
        spark.createDataFrame([(i, c, 1, "2024-01-01", a, "orders_1", at) for i, c, a in rows], ORDER).coalesce(1).write.parquet(f"{root}/landing/orders/{attempt}")
    land(spark, root, 1, [], [(10, "a@x", "A", "B"), (20, "b@y", "C", "D")])
    wh.ingest(f"{root}/landing", ("customers",))
    wh.load_dim_customers(wh.bronze("customers"), "2024-01-01")
    wh.ingest(f"{root}/landing", ("orders",), max_files_per_trigger=1)
    wh.maintain_fact_orders(max_files_per_trigger=1)
    assert sorted((r.order_id, r.DimCustomerKey, r.total_amount) for r in spark.table("gold.FactOrders").collect()) == [(1, 2, 10.0), (2, 1, 2.0)]
