"""starflow: a retail star schema (bronze, silver, gold) built from landing files on stock
Apache Spark and Parquet, with the DataFrame and Structured Streaming operators it is made of.

Entry points: ``starflow.plans.warehouse.load_warehouse`` for a whole warehouse run and
``starflow.queries`` for ready-made jobs over a folder of landed tables.
"""

__version__ = "0.1.0"
