"""Publishing the source tables as tables of a named database.

Every run writes a table's rows to a new folder first and points the database
to it when they are complete, so a stopped run leaves the earlier contents and
a running reader keeps its files. Folders that no table points to any more can
be removed by whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions.text import norm
from cargoledger.sources.schemas import SCHEMAS
from cargoledger.sources.tables import COMPANY_PART, LEDGER_PART, Database, read_table

DEFAULT_DATABASE = "cargoledger"


def publish_table(spark: SparkSession, rows: DataFrame, database: Database, name: str, partitions: tuple[str, ...] = ()) -> None:
    """Make `rows` the contents of a table, in place of what an earlier run published."""
    table = database.table(name)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and was not published from here")
    folder = f"{spark.catalog.getDatabase(database.name).locationUri.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    # A rebalanced write keeps files few and splits a partition that holds most rows.
    writer = rows.hint("rebalance", *partitions).write.partitionBy(*partitions) if partitions else rows.write
    writer.parquet(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    by = f"PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING PARQUET {by} LOCATION '{folder}'")
    if partitions:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def publish_catalog_tables(spark: SparkSession, location: str, database: str = DEFAULT_DATABASE, folder: str | None = None) -> DataFrame:
    """Publish all source tables, ledger documents partitioned by company and ledger.

    `folder` places a new database elsewhere than in the session's warehouse.
    Returns, per table, the rows and the distinct values of the first column
    that the database now holds.
    """
    place = f"LOCATION '{folder}'" if folder else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` {place}")
    target = Database(database)
    for name in SCHEMAS:
        rows, parts = read_table(spark, location, name), ()
        if name == "acc_transaction_header":
            parts = (COMPANY_PART, LEDGER_PART)
            rows = rows.withColumn(COMPANY_PART, F.col("AH_GC")).withColumn(LEDGER_PART, norm("AH_Ledger"))
        publish_table(spark, rows, target, name, parts)
    counts = [
        read_table(spark, target, name).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(schema.names[0]).alias("key_count"))
        .select(F.lit(name).alias("table_name"), "row_count", "key_count")
        for name, schema in SCHEMAS.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def run_publish_catalog_tables(spark: SparkSession, location: str) -> DataFrame:
    """Publish every source table in the database cargoledger and count what it holds."""
    return publish_catalog_tables(spark, location)
