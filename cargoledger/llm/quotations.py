"""Conversations from messages that quote each other.

Lines that begin with > are quoted, with >> quoted within a quote, and so on.
The quoted passage of the first level is hashed in a normal form and looked up
among what the messages of the same mailbox wrote themselves. The latest earlier
message that wrote it is the one replied to; if only parts were quoted, their
single lines decide. Replies form trees, and every message loses its quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_dir

_MARKS = r"^(?:[ \t]*>)+"
# The line that mail programs put above a quote, such as "On 3 May, Ann wrote:".
_ATTRIBUTION = r"(?i)^[^>]{0,200}\b(?:wrote|schrieb|a écrit|escribió)\s*:\s*$"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", ""))


def quoted_lines(text: Column) -> Column:
    """A message's lines as an array of (level, line), the marks and the blank after them removed."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    return F.transform(
        lines, lambda x: F.struct(quote_level(x).alias("level"), F.regexp_replace(x, _MARKS + " ?", "").alias("line"))
    )


def own_text(lines: Column) -> Column:
    """What the author wrote: unquoted lines but those that announce a quote."""
    own = F.filter(lines, lambda x: (x["level"] == 0) & ~x["line"].rlike(_ATTRIBUTION))
    return F.btrim(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), F.lit(" \t\r\n"))


def _hashed(lines: DataFrame) -> DataFrame:
    """Normal form of a line: lower case, single blanks; lines without a letter or digit say nothing."""
    normal = F.trim(F.lower(F.regexp_replace("line", r"\s+", " ")))
    return lines.withColumn("line", normal).where(F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("hash", F.xxhash64("line"))


def passage(lines: Column, level: int) -> Column:
    """Hash of all text at one quote level in normal form, wherever its lines break; null if it says nothing."""
    own = F.filter(lines, lambda x: (x["level"] == level) & ~x["line"].rlike(_ATTRIBUTION))
    text = F.array_join(F.transform(own, lambda x: x["line"]), " ")
    normal = F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))
    return F.when(normal.rlike(r"[\p{L}\p{N}]"), F.xxhash64(normal))


def latest_sources(written: DataFrame, quoted: DataFrame) -> DataFrame:
    """Rows of `quoted` with `source`, the latest earlier message of their mailbox that wrote the same hash."""
    rows = written.withColumn("wrote", F.lit(1)).unionByName(quoted.withColumn("wrote", F.lit(0)), allowMissingColumns=True)
    rows = rows.where("mailbox IS NOT NULL AND position IS NOT NULL AND hash IS NOT NULL")
    # Quotes stand before what was written at the same position, so they never meet it.
    earlier = Window.partitionBy("mailbox", "hash").orderBy("position", "wrote", "message_id").rowsBetween(Window.unboundedPreceding, 0)
    source = F.last(F.when(F.col("wrote") == 1, F.struct("position", "message_id")), ignorenulls=True).over(earlier)
    return rows.withColumn("source", source).where("wrote = 0 AND source IS NOT NULL")


def reply_links(messages: DataFrame) -> DataFrame:
    """message_id and parent_id of messages whose quotes were found in an earlier message.

    The latest earlier message that wrote the whole quoted passage is the parent.
    If none did, single lines decide: each belongs to the latest earlier message
    that wrote it; more quoted characters win, then the later message.
    """
    keys = ("mailbox", "message_id", "position")
    whole = latest_sources(messages.select(*keys, passage(F.col("lines"), 0).alias("hash")), messages.select(*keys, passage(F.col("lines"), 1).alias("hash")))
    found = whole.groupBy("message_id").agg(F.max("source").alias("source")).select("message_id", F.col("source.message_id").alias("parent_id")).checkpoint()
    lines = messages.select(*keys, F.explode("lines").alias("x")).select(*keys, "x.*")
    open_quotes = lines.where("level = 1").join(found, "message_id", "left_anti")
    written = _hashed(lines.where("level = 0")).select(*keys, "hash")
    votes = latest_sources(written, _hashed(open_quotes).select(*keys, "hash", F.length("line").alias("size")))
    votes = votes.groupBy("message_id", "source").agg(F.sum("size").alias("size"))
    best = votes.groupBy("message_id").agg(F.max(F.struct("size", "source")).alias("best"))
    return found.union(best.select("message_id", F.col("best.source.message_id").alias("parent_id")))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Build conversations from `messages` (mailbox, message_id, position, role, text).

    Returns one row per message: thread_id (the message that began it), depth
    (replies above it), position, message_id, parent_id, role and text without
    quotes. Order by thread_id, depth and position to read a conversation. A
    message that quotes nothing known begins a thread; so does one without a
    position or mailbox. Null texts become empty. Repeated rows are kept;
    message_id must tell different messages apart.
    """
    checkpoint_dir(messages.sparkSession)
    parsed = messages.withColumn("lines", quoted_lines(F.col("text")))
    parents = reply_links(parsed).checkpoint()
    ids = messages.where("message_id IS NOT NULL").select("message_id").distinct()
    up = ids.join(parents, "message_id", "left").select(
        "message_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth")
    ).checkpoint()
    while True:  # each round doubles how far up a message sees
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        step = up.join(above, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), "more").checkpoint()
        up = step.drop("more")
        if step.where("more > 0").isEmpty():
            break
    placed = parsed.join(up, "message_id", "left").join(parents, "message_id", "left")
    return placed.select(
        F.coalesce("top", "message_id").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "position",
        "message_id", "parent_id", "role", own_text(F.col("lines")).alias("text"),
    )
