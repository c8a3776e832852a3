"""Building small source tables with the declared schemas for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoledger.sources.schemas import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of `name`'s declared schema; missing fields are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ref(kind: str, **fields) -> dict:
    """One ref_code row of `kind` with its struct filled from `fields`."""
    key = {"TAX": "tax", "CHARGE": "charge", "CHARGEMAP": "charge_map", "COMPANY": "company", "PORT": "port",
           "COUNTRY": "country", "UNIT": "unit"}[kind]
    return {"kind": kind, key: fields}
