"""Records of warehouse loads, and the way back to one of them.

A finished load writes ``<root>/_loads/load-NNNNNN.json``: the version of every table and the ingested
batches, beside a copy of the streams' checkpoints. A rollback writes down first what it will do, so one
that was stopped midway is finished by the next run:

1. table versions, bronze batches and compactions that are newer than the load are retired; their files stay;
2. the copied checkpoints become the current ones, so files that landed later count as new;
3. silver tables that streams append to are written anew from the bronze rows that are left.
"""

from __future__ import annotations

import json
import re
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from starflow import fs
from starflow.sources import catalog
from starflow.streaming.ingest import COMPACTED

if TYPE_CHECKING:
    from starflow.plans.warehouse import Warehouse

#: Streams whose progress is part of a load. Those into silver start anew after a rollback.
STREAMS = (("bronze", "orders"), ("bronze", "customers"), ("bronze", "products"), ("gold", "FactOrders"))


def _numbers(spark: SparkSession, root: str, kind: str) -> list[int]:
    names = fs.list_files(spark, f"{root.rstrip('/')}/_loads")
    return [int(m.group(1)) for m in (re.match(rf"^{kind}-(\d{{6,}})\.json$", name) for name in names) if m]


def _file(root: str, kind: str, number: int) -> str:
    return f"{root.rstrip('/')}/_loads/{kind}-{number:06d}.json"


def last_rollback(spark: SparkSession, root: str) -> int:
    """Number of the newest rollback, 0 if there was none."""
    return max(_numbers(spark, root, "rollback"), default=0)


def _folders(wh: Warehouse) -> dict[str, list[str]]:
    """Names of all version and batch folders that are in use, by the folder that holds them."""
    from starflow.plans.warehouse import DATASETS, TABLES

    roots = [wh.table_root(*table) for table in TABLES] + [wh.bronze_root(d) for d in DATASETS]
    roots += [f"{wh.bronze_root(d)}/{COMPACTED}" for d in DATASETS]
    found = {root: fs.retired(wh.spark, root) for root in roots}
    return {root[len(wh.root.rstrip("/")) + 1 :]: [n for n in fs.list_dirs(wh.spark, root) if n not in old and re.match(r"(version|batch|batches)-\d", n)]
            for root, old in found.items()}


def record(wh: Warehouse) -> int:
    """Record the warehouse as it is now as the next load; returns the load's number."""
    number = max(_numbers(wh.spark, wh.root, "load"), default=0) + 1
    for layer, name in STREAMS:
        if fs.exists(wh.spark, wh.checkpoint(layer, name)):
            fs.copy_folder(wh.spark, wh.checkpoint(layer, name), f"{wh.root.rstrip('/')}/_loads/{number:06d}/{layer}/{name}")
    state = {"folders": _folders(wh), "after_rollback": last_rollback(wh.spark, wh.root)}
    fs.write_text(wh.spark, _file(wh.root, "load", number), json.dumps(state))
    return number


def roll_back(wh: Warehouse, load: int) -> None:
    """Return all tables and the streams' progress to their state after ``load``.

    Doing it twice equals doing it once. Later loads stay on record but can't be returned to, since their
    folders are retired.
    """
    spark = wh.spark
    finish_rollback(wh)
    if load not in _numbers(spark, wh.root, "load"):
        raise ValueError(f"there is no load {load}")
    kept = json.loads(fs.read_text(spark, _file(wh.root, "load", load)))["folders"]
    now = _folders(wh)
    lost = {root: sorted(set(names) - set(now.get(root, []))) for root, names in kept.items()}
    if any(lost.values()):
        raise ValueError(f"folders of load {load} were rolled back or erased: {lost}")
    gone = {root: sorted(set(names) - set(kept.get(root, []))) for root, names in now.items()}
    newest = max(_numbers(spark, wh.root, "load"))
    last = last_rollback(spark, wh.root)
    if last and not any(gone.values()):
        done = json.loads(fs.read_text(spark, _file(wh.root, "rollback", last)))
        if (done["load"], done["newest"]) == (load, newest):
            return
    fs.write_text(spark, _file(wh.root, "rollback", last + 1), json.dumps({"load": load, "newest": newest, "retired": gone}))
    finish_rollback(wh)


def finish_rollback(wh: Warehouse) -> None:
    """Carry out the newest rollback as far as it isn't done."""
    from starflow.plans.warehouse import TABLES

    spark, number = wh.spark, last_rollback(wh.spark, wh.root)
    if not number or number in _numbers(spark, wh.root, "finished"):
        return
    plan = json.loads(fs.read_text(spark, _file(wh.root, "rollback", number)))
    for root, names in plan["retired"].items():
        fs.retire(spark, f"{wh.root.rstrip('/')}/{root}", names)
    for layer, name in STREAMS:
        saved = f"{wh.root.rstrip('/')}/_loads/{plan['load']:06d}/{layer}/{name}"
        if fs.exists(spark, saved):
            fs.copy_folder(spark, saved, wh.checkpoint(layer, name))
    for table in TABLES:
        if catalog.latest_version(spark, wh.table_root(*table)) is None:
            spark.sql(f"DROP TABLE IF EXISTS {wh.name(*table)}")
    for layer, dataset in STREAMS[:3]:
        if fs.exists(spark, wh.checkpoint(layer, dataset)):
            wh.append_silver(dataset)
    wh.point_names()
    fs.write_text(spark, _file(wh.root, "finished", number), "{}")
