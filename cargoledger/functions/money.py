"""Money expressions: currency conversion at a job rate and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoledger.functions.text import col, norm

MONEY_TYPE = "decimal(19,4)"
RATE_TYPE = "decimal(18,9)"


def format_amount(c: str | Column) -> Column:
    """Amount as report text: rounded half away from zero to two places, ','
    every three integer digits, '.' and two decimals ('1,234.57', '-0.50').
    A value rounding to zero prints '0.00'; NULL stays NULL."""
    return F.format_number(F.round(col(c), 2), 2)


def convert_to_home(amount: str | Column, currency: str | Column, rate: str | Column, home: str) -> Column:
    """Amount in the home currency: unchanged when the currency is the home one
    or the rate is NULL or zero, otherwise amount / rate rounded half away from
    zero to four places. The division only runs when the rate is non-zero."""
    a, r = col(amount), col(rate)
    keep = (F.coalesce(norm(currency) == home, F.lit(False))) | r.isNull() | (r == 0)
    converted = F.round(a / r, 4)
    return F.when(keep, a).otherwise(converted).cast(MONEY_TYPE)


def base_rate(currency: str | Column, rate: str | Column, home: str) -> Column:
    """1 for the home currency; else the job rate when present (0 stays 0); else 1."""
    is_home = F.coalesce(norm(currency) == home, F.lit(False))
    return F.when(is_home, F.lit(1)).otherwise(F.coalesce(col(rate), F.lit(1))).cast(RATE_TYPE)


def todays_rate(currency: str | Column, reference_rate: str | Column, home: str) -> Column:
    """1 for the home currency; else the reference rate valid at posting (may be NULL)."""
    is_home = F.coalesce(norm(currency) == home, F.lit(False))
    return F.when(is_home, F.lit(1)).otherwise(col(reference_rate)).cast(RATE_TYPE)
