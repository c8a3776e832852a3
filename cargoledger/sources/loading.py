"""Loading the source tables: counts of rows read, rejected and kept,
quarantine of rejected rows, and kept rows with code columns normalised.

A row is rejected when its first column is NULL or it repeats an earlier row
exactly. Ledger line versions differ in their edit time, so they are all kept.
Counting is one grouped aggregation per table over all its columns, combined
map-side, so repeated rows never travel more than once per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cargoledger.functions.text import norm
from cargoledger.sources.schemas import CODE_COLUMNS, SCHEMAS, SOURCE_TABLES
from cargoledger.sources.storage import work_dir
from cargoledger.sources.tables import read_table


def _row_counts(df: DataFrame) -> DataFrame:
    """One row per distinct row of df with its multiplicity n."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def table_counts(df: DataFrame, name: str) -> DataFrame:
    first = df.columns[0]
    g = _row_counts(df)
    rejected = F.when(F.col(first).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)
    return g.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(rejected), F.lit(0)).cast("bigint").alias("rows_rejected"),
    ).withColumn("rows_kept", F.col("rows_read") - F.col("rows_rejected"))


def rejected_rows(df: DataFrame, name: str) -> DataFrame:
    """The rejected copies of each row, as JSON text with the table name."""
    first = df.columns[0]
    g = _row_counts(df)
    extra = F.when(F.col(first).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)
    g = g.where(extra > 0).withColumn("_copies", F.sequence(F.lit(1), extra))
    g = g.withColumn("_copy", F.explode("_copies"))
    reason = F.when(F.col(first).isNull(), F.lit("KEY_NULL")).otherwise(F.lit("REPEATED_ROW"))
    return g.select(F.lit(name).alias("table_name"), reason.alias("reason"), F.to_json(F.struct(*df.columns)).alias("row"))


def kept_rows(df: DataFrame) -> DataFrame:
    """Rows with a non-NULL first column, each distinct row once."""
    return df.where(F.col(df.columns[0]).isNotNull()).dropDuplicates()


def _normalise_field(c: Column, path: list[str], dtype) -> Column:
    """Normalise the code field at `path` inside column c (through arrays and structs)."""
    if not path:
        return norm(c)
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda e: _normalise_field(e, path, dtype.elementType))
    if isinstance(dtype, StructType):
        head, rest = path[0], path[1:]
        fields = []
        for f in dtype.fields:
            sub = c[f.name]
            fields.append((_normalise_field(sub, rest, f.dataType) if f.name == head else sub).alias(f.name))
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    return c


def normalise_codes(df: DataFrame, name: str) -> DataFrame:
    """Upper-case and right-trim the table's code columns, nested ones included."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for spec in CODE_COLUMNS.get(name, []):
        top, *rest = spec.split(".")
        df = df.withColumn(top, _normalise_field(F.col(top), rest, types[top]))
    return df


def clean_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Kept rows of one table, declared types unchanged, code columns normalised."""
    return normalise_codes(kept_rows(read_table(spark, location, name)), name)


def load_tables(spark: SparkSession, location: str, quarantine: str | None = None, tables=SOURCE_TABLES) -> DataFrame:
    """Per source table: rows read, rejected and kept. Reading fails on a schema
    mismatch. Rejected rows are written to `quarantine` (JSON, partitioned by
    table) when a folder is given."""
    frames = {name: read_table(spark, location, name) for name in tables}
    counts = None
    for name, df in frames.items():
        c = table_counts(df, name)
        counts = c if counts is None else counts.unionByName(c)
    if quarantine is not None:
        rej = None
        for name, df in frames.items():
            r = rejected_rows(df, name)
            rej = r if rej is None else rej.unionByName(r)
        rej.write.mode("overwrite").partitionBy("table_name").json(quarantine)
    return counts


def run_load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Load report of every source table, quarantining rejected rows."""
    counts = load_tables(spark, location, quarantine=work_dir(spark, "quarantine"))
    return counts.select("table_name", "rows_read", "rows_rejected", "rows_kept")


__all__ = ["SCHEMAS", "clean_table", "load_tables", "normalise_codes", "table_counts"]
