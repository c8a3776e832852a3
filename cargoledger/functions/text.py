"""Text expressions: code normalisation, registration cuts, LIKE patterns,
charge-description parsing and payment terms.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Code as compared: upper-cased, trailing spaces removed. NULL stays NULL."""
    return F.upper(F.rtrim(col(c)))


def contains_ci(c: str | Column, needle: str) -> Column:
    """Case-insensitive 'contains'; a NULL text never matches."""
    return F.coalesce(F.instr(F.upper(col(c)), needle.upper()) > 0, F.lit(False))


def after_first_pipe(c: str | Column) -> Column:
    """Text after the first '|', or the whole text when there is none."""
    s = col(c)
    pos = F.instr(s, "|")
    return F.when(pos > 0, s.substr(pos + 1, F.length(s))).otherwise(s)


def before_first_pipe(c: str | Column) -> Column:
    """Text before the first '|', or the whole text when there is none."""
    return F.substring_index(col(c), "|", 1)


def like_pattern_regex(pattern: str | Column) -> Column:
    """Anchored, case-insensitive regular expression equivalent to a stored LIKE
    pattern: '%' any run, '_' one character, '[a-b]' a character class.

    Inside a class '%' and '_' stand for themselves; a bracket that is never
    closed is a plain character.
    """
    parts = F.regexp_extract_all(col(pattern), F.lit(r"(?s)\[[^\]]+\]|."), F.lit(0))

    def part(x: Column) -> Column:
        inside = F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), r"([\\\[&])", r"\\$1")
        return (
            F.when(F.length(x) > 1, F.concat(F.lit("["), inside, F.lit("]")))
            .when(x == "%", ".*")
            .when(x == "_", ".")
            .otherwise(F.regexp_replace(x, r"([\\.^$|?*+(){}\[\]])", r"\\$1"))
        )

    return F.concat(F.lit("(?is)^"), F.array_join(F.transform(parts, part), ""), F.lit("$"))


def charge_description_parts(desc: str | Column) -> dict[str, Column]:
    """Split 'name - quantity @ price/unit' into its three text parts.

    Positions are the first '-', '@' and '/' anywhere in the text. The name is
    what precedes '-', untrimmed (the whole text when there is no '-'). Quantity
    needs '-' before '@' with at least one character between; unit price needs
    the same of '@' before '/'. Both are trimmed of spaces, otherwise NULL.
    """
    d = col(desc)
    dash = F.instr(d, "-")
    at = F.instr(d, "@")
    slash = F.instr(d, "/")
    cost_desc = F.when(dash > 0, d.substr(F.lit(1), dash - 1)).otherwise(d)
    quantity = F.when(
        (dash > 0) & (at - dash > 1), F.trim(d.substr(dash + 1, at - dash - 1))
    )
    unit_price = F.when(
        (at > 0) & (slash - at > 1), F.trim(d.substr(at + 1, slash - at - 1))
    )
    return {"CostDesc": cost_desc, "Quantity": quantity, "UnitPrice": unit_price}


def payment_terms(term: str | Column, days: str | Column) -> Column:
    """'CASH' for COD; '<days> DAYS' for INV (NULL days give ' DAYS'); else NULL."""
    t = norm(term)
    return F.when(t == "COD", F.lit("CASH")).when(
        t == "INV", F.concat(F.coalesce(col(days).cast("string"), F.lit("")), F.lit(" DAYS"))
    )


def yes_no(flag: str | Column) -> Column:
    """'Y' when the flag is true; 'N' when false or NULL."""
    return F.when(F.coalesce(col(flag), F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))
