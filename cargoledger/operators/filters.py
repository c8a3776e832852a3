"""Scope filters of the reports.

Each adds only the predicates whose parameter is supplied, on bare columns, so
Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoledger.functions.codes import flag
from cargoledger.functions.text import contains_ci, norm


class _All:
    """Sentinel: every shipment."""

    def __repr__(self) -> str:
        return "ALL"


ALL = _All()


def as_timestamp(value: datetime | str | None) -> datetime | None:
    if value is None or isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)


def zoneless(value: datetime):
    """A timestamp literal without time zone (as stored), whatever the
    session or process time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def nothing(df: DataFrame) -> DataFrame:
    """The same columns, no rows."""
    return df.where(F.lit(False))


def invoice_date_range(
    df: DataFrame,
    column: str = "AH_InvoiceDate",
    from_date: datetime | str | None = None,
    to_date: datetime | str | None = None,
) -> DataFrame:
    """from <= date < to + 1 day. `to` is not truncated to a date; a missing
    bound imposes nothing, so a NULL date survives only when both are missing."""
    lo, hi = as_timestamp(from_date), as_timestamp(to_date)
    if lo is not None:
        df = df.where(F.col(column) >= zoneless(lo))
    if hi is not None:
        df = df.where(F.col(column) < zoneless(hi + timedelta(days=1)))
    return df


def optional_key_filter(df: DataFrame, column: str, value, existing: DataFrame | None = None, existing_key: str | None = None) -> DataFrame:
    """Equality filter that a None value switches off. With `existing`, the key
    must also be present there (a dangling reference never matches)."""
    if value is None:
        return df
    df = df.where(F.col(column) == F.lit(value))
    if existing is not None:
        key = existing_key or column
        known = existing.where(F.col(key) == F.lit(value)).select(F.col(key).alias("_known"))
        df = df.join(known, F.col(column) == F.col("_known"), "left_semi")
    return df


def ledger_scope(headers: DataFrame, company, ledger: str, doc_type: str | None = None) -> DataFrame:
    """Documents of one company and ledger, optionally of one document type.
    A None company selects nothing; NULL column values never match."""
    if company is None:
        return nothing(headers)
    out = headers.where((F.col("AH_GC") == F.lit(company)) & (norm("AH_Ledger") == ledger.upper()))
    if doc_type is not None:
        out = out.where(norm("AH_TransactionType") == doc_type.upper())
    return out


def select_shipments(df: DataFrame, shipments=ALL, key: str = "JS_PK") -> DataFrame:
    """Restrict to a requested shipment set: ALL, one key, an iterable of keys,
    or a one-column DataFrame of keys. None or an empty set selects nothing."""
    if shipments is ALL:
        return df
    if shipments is None:
        return nothing(df)
    if isinstance(shipments, DataFrame):
        keys = shipments.select(F.col(shipments.columns[0]).alias("_sel"))
        return df.join(keys, F.col(key) == F.col("_sel"), "left_semi")
    if isinstance(shipments, Iterable) and not isinstance(shipments, (str, bytes)):
        values = list(shipments)
        if not values:
            return nothing(df)
        return df.where(F.col(key).isin(values))
    return df.where(F.col(key) == F.lit(shipments))


def active_shipments(shipments: DataFrame) -> DataFrame:
    """Not cancelled (a NULL cancelled flag excludes), and CFS-registered, or
    forward-registered, or booked but not shipping (NULL flags count false)."""
    not_cancelled = F.coalesce(~F.col("JS_IsCancelled"), F.lit(False))
    live = (
        flag("JS_IsCFSRegistered")
        | flag("JS_IsForwardRegistered")
        | (flag("JS_IsBooking") & ~flag("JS_IsShipping"))
    )
    return shipments.where(not_cancelled & live)


def pattern_filter(df: DataFrame, column: str, needle: str, type_column: str | None = None, code_type: str | None = None) -> DataFrame:
    """Rows whose text contains `needle` case-insensitively (NULL never
    matches), optionally also of one normalised code type."""
    out = df.where(contains_ci(column, needle))
    if type_column is not None and code_type is not None:
        out = out.where(norm(type_column) == code_type.upper())
    return out
