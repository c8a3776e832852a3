"""Reading the source tables.

`read_table` reads one table with its declared schema after checking the stored
schema (a missing column or a changed type fails the read). `Tables` is the
bundle every report takes: it reads each table once per bundle, exposes the
current version of ledger lines, charges without repeat rows, the nested lists
(addresses, registrations, legs, containers, parties) as flat DataFrames, and
the reference-code dimensions.

Reference dimensions come from `ref_code`, a fixed-size code table. They are
broadcast only after their size has been checked against a row bound; beyond
the bound the joins are left to the planner (sort-merge).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoledger.functions.text import norm
from cargoledger.sources.schemas import SCHEMAS

# Largest reference table (rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class Database:
    """A database of the session's catalog, accepted wherever a folder of tables is."""

    name: str

    def table(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"


# Columns that a published document table is partitioned by, beside its own.
COMPANY_PART, LEDGER_PART = "part_company", "part_ledger"


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _strip_nullability(t):
    from pyspark.sql.types import ArrayType, MapType, StructField

    if isinstance(t, StructType):
        return StructType([StructField(f.name, _strip_nullability(f.dataType), True) for f in t.fields])
    if isinstance(t, ArrayType):
        return ArrayType(_strip_nullability(t.elementType), True)
    if isinstance(t, MapType):
        return MapType(_strip_nullability(t.keyType), _strip_nullability(t.valueType), True)
    return t


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: column {f.name} is missing")
        if _strip_nullability(have[f.name]) != _strip_nullability(f.dataType):
            raise SchemaMismatch(
                f"{name}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, location: str | Database, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema as it is stored now; fail on a schema mismatch.

    The stored schema comes from the Parquet footer or the catalog, no data is scanned."""
    declared = schema or SCHEMAS[name]
    if isinstance(location, Database):
        stored = spark.table(location.table(name))
        check_schema(name, stored.schema, declared)
        return stored.select(*declared.names)
    path = table_path(location, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when df has at most max_rows rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def table_is_bounded(spark: SparkSession, location: str, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a stored table has at most max_rows rows."""
    return is_bounded(read_table(spark, location, name), max_rows)


class Tables:
    """The source tables of one data set, read once per bundle."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | Database,
        overrides: dict[str, DataFrame] | None = None,
        broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    ):
        self.spark = spark
        self.location = location
        self.broadcast_max_rows = broadcast_max_rows
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._overridden = set(overrides or {})
        self._line_views: dict[tuple[str, ...], DataFrame] = {}
        self._bounded: bool | None = None

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.location, name)
        return self._frames[name]

    # -- base tables ---------------------------------------------------------
    @property
    def shipments(self) -> DataFrame:
        return self.raw("job_shipment")

    @property
    def jobs(self) -> DataFrame:
        return self.raw("job_header")

    @property
    def headers(self) -> DataFrame:
        return self.raw("acc_transaction_header")

    def documents_of(self, company, ledger: str) -> DataFrame:
        """Ledger documents; of a published table only the partition of this company and ledger."""
        if not isinstance(self.location, Database) or "acc_transaction_header" in self._overridden:
            return self.headers
        stored = self.spark.table(self.location.table("acc_transaction_header"))
        mine = (F.col(COMPANY_PART) == F.lit(company)) & (F.col(LEDGER_PART) == ledger.upper())
        return stored.where(mine).select(*self.headers.columns)

    @property
    def line_versions(self) -> DataFrame:
        return self.raw("acc_transaction_lines")

    @property
    def job_rates(self) -> DataFrame:
        return self.raw("job_ex_rate")

    @property
    def consols(self) -> DataFrame:
        return self.raw("job_consol")

    @property
    def links(self) -> DataFrame:
        return self.raw("job_con_ship_link")

    @property
    def custom_values(self) -> DataFrame:
        return self.raw("custom_add_on_value")

    @property
    def orgs(self) -> DataFrame:
        return self.raw("org_header")

    @property
    def reference_rates(self) -> DataFrame:
        return self.raw("ref_exchange_rate")

    @property
    def ref_code(self) -> DataFrame:
        return self.raw("ref_code")

    # -- derived views -------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Current ledger lines: the latest version of each line id. A merged
        line table written earlier (see plans.delivery.write_current_lines)
        can be passed as the override "current_lines" to skip the merge."""
        from cargoledger.operators.versions import LINE_KEY, current_lines

        if "current_lines" in self._frames:
            merged = self._frames["current_lines"]
            return merged.select(*[c for c in merged.columns if c != "version_count"]) if LINE_KEY in merged.columns else merged
        return current_lines(self.line_versions)

    def lines_of(self, *cols: str) -> DataFrame:
        """Current ledger lines restricted to `cols`. The merge reads only these
        columns (versions of a line id at one edit time are copies, so any
        subset of columns picks the same version)."""
        from cargoledger.operators.versions import EDIT_TIME, LINE_KEY, current_lines

        if "current_lines" in self._frames:
            return self.lines.select(*cols)
        if cols not in self._line_views:
            needed = list(dict.fromkeys([LINE_KEY, EDIT_TIME, *cols]))
            self._line_views[cols] = current_lines(self.line_versions.select(*needed)).select(*cols)
        return self._line_views[cols]

    def lines_in(self, documents: DataFrame, *cols: str) -> DataFrame:
        """Current ledger lines that can belong to `documents` (AH_PK), restricted
        to `cols`. Only their versions are merged, so a report on one company does
        not merge the lines of all; join the result to the documents."""
        from cargoledger.operators.versions import EDIT_TIME, LINE_KEY, current_lines, versions_touching

        if "current_lines" in self._frames:
            return self.lines.select(*cols)
        needed = list(dict.fromkeys([LINE_KEY, EDIT_TIME, "AL_AH", *cols]))
        return current_lines(versions_touching(self.line_versions.select(*needed), documents)).select(*cols)

    @cached_property
    def charges(self) -> DataFrame:
        """Job charges with exact repeat rows removed (one row per JR_PK)."""
        return self.raw("job_charge").dropDuplicates(["JR_PK"])

    @cached_property
    def org_registrations(self) -> DataFrame:
        """One row per organisation registration (customs code)."""
        return self.orgs.select("OH_PK", F.explode("cus_codes").alias("k")).select(
            "OH_PK", "k.OK_PK", "k.OK_CodeType", "k.OK_CustomsRegNo"
        )

    @cached_property
    def legs(self) -> DataFrame:
        """One row per consol routing leg."""
        return self.consols.select("JK_PK", F.explode("legs").alias("l")).select("JK_PK", "l.*")

    @cached_property
    def containers(self) -> DataFrame:
        """One row per shipment container."""
        return self.shipments.select("JS_PK", F.explode("containers").alias("c")).select("JS_PK", "c.*")

    @cached_property
    def parties(self) -> DataFrame:
        """One row per shipment party."""
        return self.shipments.select("JS_PK", F.explode("parties").alias("p")).select("JS_PK", "p.*")

    # -- reference dimensions ------------------------------------------------
    def reference_is_small(self) -> bool:
        """Whether ref_code and ref_exchange_rate fit the broadcast bound (checked once)."""
        if self._bounded is None:
            n = self.broadcast_max_rows
            if {"ref_code", "ref_exchange_rate"} & self._overridden:
                self._bounded = is_bounded(self.ref_code, n) and is_bounded(self.reference_rates, n)
            else:
                self._bounded = table_is_bounded(self.spark, self.location, "ref_code", n) and table_is_bounded(
                    self.spark, self.location, "ref_exchange_rate", n
                )
        return self._bounded

    def small(self, df: DataFrame) -> DataFrame:
        """Mark a reference-derived frame for broadcast when its source is bounded."""
        return F.broadcast(df) if self.reference_is_small() else df

    def code_rows(self, kind: str, field: str) -> DataFrame:
        """Reference rows of one kind as stored, repeated keys included."""
        return self.ref_code.where(norm("kind") == kind).select(f"{field}.*")

    def _one_per_key(self, kind: str, field: str, key: str, order: list[str]) -> DataFrame:
        """Reference rows of one kind, one per non-NULL key (repeated keys keep
        the row first in `order`, NULLs last), so lookups never add rows."""
        from cargoledger.operators.top1 import top1_per_key

        rows = self.code_rows(kind, field).where(F.col(key).isNotNull())
        return top1_per_key(rows, [key], [F.col(c).asc_nulls_last() for c in order])

    @cached_property
    def tax_codes(self) -> DataFrame:
        return self._one_per_key("TAX", "tax", "AT_PK", ["AT_Code"])

    @cached_property
    def charge_codes(self) -> DataFrame:
        return self._one_per_key("CHARGE", "charge", "AC_PK", ["AC_Code", "AC_ChargeGroup"])

    @cached_property
    def charge_map(self) -> DataFrame:
        return self.code_rows("CHARGEMAP", "charge_map")

    @cached_property
    def companies(self) -> DataFrame:
        return self._one_per_key(
            "COMPANY", "company", "GC_PK", ["GC_RX_NKLocalCurrency", "GC_RN_NKCountryCode"]
        )

    @cached_property
    def ports(self) -> DataFrame:
        return self.code_rows("PORT", "port")

    @cached_property
    def countries(self) -> DataFrame:
        return self.code_rows("COUNTRY", "country")

    @cached_property
    def unit_factors(self) -> DataFrame:
        return self.code_rows("UNIT", "unit")
