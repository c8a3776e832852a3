"""Incremental refresh of a stored charge sheet.

Each run fingerprints every shipment's inputs (its charges with their posted
invoice numbers, jobs, the shipment row, its consol links and the linked
consols with their legs) and the shared inputs (organisations and reference
codes). Only shipments whose fingerprint changed, appeared or disappeared
are rebuilt; a change in the shared inputs rebuilds all of them.

Stored rows live in hash buckets of the shipment key. A run writes the
touched buckets as new version folders (untouched shipments of a touched
bucket are carried over from the previous version), then a manifest naming
the version of every bucket. Readers and the next run only follow manifests,
so an interrupted run leaves the previous complete state in place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoledger.operators.lookups import charge_invoice_numbers
from cargoledger.plans.charge_sheet import SHEET_COLUMNS, shipment_charge_sheet
from cargoledger.sources import storage
from cargoledger.sources.tables import Tables

BUCKETS = 64
KEY = "JobShipmentPK"


def _row_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> F.Column:
    """Hash of a row's values with their column names, so a value that moves to another column counts."""
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in exclude])))


def _sum_hash(h: F.Column) -> F.Column:
    return F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")


def shipment_fingerprints(t: Tables) -> DataFrame:
    """Per shipment: an order-independent fingerprint of every input row it depends on."""
    charges = t.charges
    nums = charge_invoice_numbers(charges.select("JR_PK", "JR_AL_APLine", "JR_AL_ARLine"), t.lines_of("AL_PK", "AL_AH"), t.headers)
    jobs = t.jobs
    c = charges.join(nums, "JR_PK", "left").join(jobs, F.col("JR_JH") == F.col("JH_PK"), "inner")
    charge_part = c.select(F.col("JH_ParentID").alias("JS_PK"), _row_hash(c).alias("_h"))
    link_part = t.links.select(F.col("JN_JS").alias("JS_PK"), _row_hash(t.links).alias("_h"))
    consol_hash = t.consols.select(F.col("JK_PK").alias("_jk"), _row_hash(t.consols).alias("_ch"))
    consol_part = t.links.join(consol_hash, F.col("JN_JK") == F.col("_jk"), "inner").select(
        F.col("JN_JS").alias("JS_PK"), F.col("_ch").alias("_h")
    )
    ship_part = t.shipments.select("JS_PK", _row_hash(t.shipments).alias("_h"))
    parts = ship_part.unionByName(charge_part).unionByName(link_part).unionByName(consol_part)
    return parts.where(F.col("JS_PK").isNotNull()).groupBy("JS_PK").agg(
        _sum_hash(F.col("_h")).alias("fp"), F.count(F.lit(1)).alias("n")
    )


def shared_fingerprint(t: Tables) -> str:
    """Fingerprint of the inputs every shipment shares (organisations, reference codes)."""
    a = t.orgs.select(_sum_hash(_row_hash(t.orgs)).alias("h"), F.count(F.lit(1)).alias("n")).first()
    b = t.ref_code.select(_sum_hash(_row_hash(t.ref_code)).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return f"{a['h']}:{a['n']}:{b['h']}:{b['n']}"


class ChargeSheetStore:
    """A stored charge sheet under `root`, refreshed shipment by shipment."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def manifest(self) -> dict:
        names = [n for n in storage.list_names(self.spark, f"{self.root}/_manifest") if n.endswith(".json")]
        if not names:
            return {"run": 0, "buckets": {}, "fingerprints": None, "shared": None}
        return json.loads(storage.read_text(self.spark, f"{self.root}/_manifest/{names[-1]}"))

    def _bucket(self, col: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(col)), F.lit(self.buckets)).cast("int")

    def _read(self, versions: dict[str, str], wanted) -> DataFrame | None:
        paths = [f"{self.root}/data/{versions[str(b)]}/bucket={b}" for b in wanted if str(b) in versions]
        if not paths:
            return None
        return self.spark.read.parquet(*paths).select(*SHEET_COLUMNS)

    def current(self) -> DataFrame:
        """The stored charge sheet rows."""
        m = self.manifest()
        df = self._read(m["buckets"], range(self.buckets))
        if df is None and "schema" not in m:
            raise LookupError(f"{self.root} was never refreshed")
        return self.spark.createDataFrame([], StructType.fromJson(m["schema"])) if df is None else df

    def refresh(self, t: Tables) -> dict:
        """Rebuild changed shipments and commit a new manifest; returns it."""
        storage.checkpoint_dir(self.spark)
        m = self.manifest()
        run = m["run"] + 1
        version = f"v={run}"
        fps = shipment_fingerprints(t).withColumn("bucket", self._bucket("JS_PK"))
        shared = shared_fingerprint(t)
        if m["fingerprints"] and shared == m["shared"]:
            old = self.spark.read.parquet(f"{self.root}/fingerprints/{m['fingerprints']}")
            cmp = fps.alias("n").join(old.alias("o"), F.col("n.JS_PK") == F.col("o.JS_PK"), "full_outer")
            changed = cmp.where(
                F.col("n.JS_PK").isNull() | F.col("o.JS_PK").isNull()
                | (F.col("n.fp") != F.col("o.fp")) | (F.col("n.n") != F.col("o.n"))
            ).select(F.coalesce(F.col("n.JS_PK"), F.col("o.JS_PK")).alias("JS_PK"))
        else:
            changed = fps.select("JS_PK")
        changed = changed.withColumn("bucket", self._bucket("JS_PK")).checkpoint()
        touched = sorted(r[0] for r in changed.select("bucket").distinct().collect())
        versions = dict(m["buckets"])
        if touched:
            # Written apart from the kept rows: a union would lose the order by bucket that fresh rows come in.
            fresh = shipment_charge_sheet(t, shipments=changed.select("JS_PK"), bucket=self._bucket("JS_PK"))
            fresh.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/data/{version}")
            kept = self._read(versions, touched)
            if kept is not None:
                kept = kept.join(changed.select(F.col("JS_PK").alias(KEY)), KEY, "left_anti").withColumn("bucket", self._bucket(KEY))
                kept.write.mode("append").partitionBy("bucket").parquet(f"{self.root}/data/{version}")
            written = set(storage.list_names(self.spark, f"{self.root}/data/{version}"))
            for b in touched:
                if f"bucket={b}" in written:
                    versions[str(b)] = version
                else:
                    versions.pop(str(b), None)
        fps.select("JS_PK", "fp", "n").write.mode("overwrite").parquet(f"{self.root}/fingerprints/{version}")
        manifest = {"run": run, "buckets": versions, "fingerprints": version, "shared": shared}
        manifest["schema"] = shipment_charge_sheet(t).select(*SHEET_COLUMNS).schema.jsonValue()
        storage.write_text(self.spark, f"{self.root}/_manifest/{run:020d}.json", json.dumps(manifest))
        return manifest


def run_charge_sheet_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Refresh a new store twice (the second run finds nothing changed) and return its rows."""
    store = ChargeSheetStore(spark, storage.work_dir(spark, "charge_sheet_store"))
    t = Tables(spark, location)
    store.refresh(t)
    store.refresh(t)
    return store.current()
