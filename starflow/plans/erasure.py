"""Erase the personal data of customers from a warehouse, leaving their orders and keys usable.

Erased copies are written first: one bronze batch with all customer rows, and the customer dimension.
Then a record names every older folder that can hold personal data, and these are retired; the next run
finishes a switch that was stopped midway. Silver customers are written anew from the erased bronze rows.
The library removes no files of earlier runs, so the caller gets the retired folders and removes them.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow import fs
from starflow.sources import catalog
from starflow.sources.landing import RESCUE_COLUMN
from starflow.streaming.ingest import COMPACTED, batch_folders

if TYPE_CHECKING:
    from starflow.plans.warehouse import Warehouse

#: Columns that identify a person, and those derived from them.
PERSONAL = ("email", "first_name", "last_name", "domains", "full_name")


def erased(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``rows`` with NULL in the personal columns of all customers in ``requests`` (column
    ``customer_id``). Personal values that were rescued from landing files go too. Rows without an id
    match no request, and unknown ids do nothing.
    """
    asked = requests.select(F.col("customer_id").alias("_asked")).where("_asked IS NOT NULL").distinct()
    keep = F.col("_asked").isNull()
    values = {c: F.when(keep, F.col(c)) for c in rows.columns if c.lower() in PERSONAL}
    if RESCUE_COLUMN in rows.columns:
        left = F.map_filter(F.from_json(RESCUE_COLUMN, "map<string,string>"), lambda k, v: ~F.lower(k).isin(*PERSONAL))
        values[RESCUE_COLUMN] = F.when(keep, F.col(RESCUE_COLUMN)).when(F.size(left) > 0, F.to_json(left))
    return rows.join(asked, rows["customer_id"] == F.col("_asked"), "left").withColumns(values).select(*rows.columns)


def _roots(wh: Warehouse) -> list[str]:
    bronze = wh.bronze_root("customers")
    return [bronze, f"{bronze}/{COMPACTED}", wh.table_root("silver", "customers"), wh.table_root("gold", "DimCustomers")]


def _record(wh: Warehouse, kind: str, number: int) -> str:
    return f"{wh.root.rstrip('/')}/_loads/{kind}-{number:06d}.json"


def last_erasure(wh: Warehouse, kind: str = "erasure") -> int:
    """Number of the newest erasure, 0 if there was none."""
    names = fs.list_files(wh.spark, f"{wh.root.rstrip('/')}/_loads")
    return max((int(m.group(1)) for m in (re.match(rf"^{kind}-(\d{{6,}})\.json$", name) for name in names) if m), default=0)


def erase_customers(wh: Warehouse, requests: DataFrame) -> list[str]:
    """Erase the personal data of the customers in ``requests`` from bronze, silver and the dimension.

    Returns the folders that still hold the old values, for the caller to remove; no table reads them any
    more. Keys, orders and the fact table stay as they are. Loads from before can't be rolled back to.
    """
    wh.reopen()
    spark, bronze = wh.spark, wh.bronze_root("customers")
    batches = batch_folders(spark, bronze)
    if not batches:
        return []
    last = re.match(r"batch-\d+", batches[-1].rsplit("/", 1)[-1]).group()
    copy = f"{last}-{uuid.uuid4().hex[:8]}"
    erased(wh.bronze("customers"), requests).write.parquet(f"{bronze}/{copy}")
    kept = {f"{bronze}/{copy}"}
    dimension = wh.current("gold", "DimCustomers")
    if dimension is not None:
        kept.add(catalog.write_version(erased(dimension, requests), wh.table_root("gold", "DimCustomers")))
    old = {root: [n for n in fs.list_dirs(spark, root) if not n.startswith("_") and f"{root}/{n}" not in kept] for root in _roots(wh)}
    fs.write_text(spark, _record(wh, "erasure", last_erasure(wh) + 1), json.dumps(old))
    finish_erasure(wh)
    return [f"{root}/{name}" for root, names in old.items() for name in names]


def finish_erasure(wh: Warehouse) -> None:
    """Carry out the newest erasure as far as it isn't done."""
    number = last_erasure(wh)
    if number == last_erasure(wh, "erased"):
        return
    for root, names in json.loads(fs.read_text(wh.spark, _record(wh, "erasure", number))).items():
        fs.retire(wh.spark, root, names)
    wh.append_silver("customers")
    wh.point_names()
    fs.write_text(wh.spark, _record(wh, "erased", number), "{}")
