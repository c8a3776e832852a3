"""Consol schedules: earliest arrivals between ports and how well carriers keep to their times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.functions.text import norm
from cargoledger.operators.filters import as_timestamp, zoneless
from cargoledger.operators.lookups import AGENT_ROLES, agent_codes
from cargoledger.sources.tables import Tables


def useful_legs(t: Tables, ready: datetime) -> DataFrame:
    """origin, destination, departs and arrives of the legs worth taking: no later leg between the ports arrives as early."""
    legs = t.legs.select(
        norm("JW_RL_NKLoadPort").alias("load"), norm("JW_RL_NKDiscPort").alias("port"), F.col("JW_ETD").alias("departs"), F.col("JW_ETA").alias("arrives")
    ).where(F.col("load").isNotNull() & (F.col("load") != F.col("port")) & (F.col("departs") <= F.col("arrives")) & (F.col("departs") >= zoneless(ready)))
    legs = legs.groupBy("load", "port", "departs").agg(F.min("arrives").alias("arrives"))
    later = Window.partitionBy("load", "port").orderBy(F.col("departs").desc()).rowsBetween(Window.unboundedPreceding, -1)
    best = F.min("arrives").over(later)
    return legs.withColumn("_later", best).where("_later IS NULL OR arrives < _later").drop("_later")


def earliest_port_arrivals(t: Tables, ready: datetime | str = datetime(2024, 1, 1)) -> DataFrame:
    """Earliest scheduled arrival between all ports for cargo ready at a time, changing between consols where needed.

    Round n finds the earliest arrivals with at most n legs: it goes on only
    from ports that round n - 1 reached earlier than before, so it ends when no
    further leg helps. Among equal arrivals the first found has the fewest legs.
    """
    legs = useful_legs(t, as_timestamp(ready)).checkpoint()
    reached = legs.groupBy(F.col("load").alias("origin"), "port").agg(F.min("arrives").alias("arrival")).withColumn("leg_count", F.lit(1)).checkpoint()
    fresh, n = reached, 1
    while not fresh.isEmpty():
        n += 1
        onward = fresh.select("origin", F.col("port").alias("load"), "arrival").join(legs, "load").where("departs >= arrival AND port <> origin")
        found = onward.groupBy("origin", "port").agg(F.min("arrives").alias("_found"))
        both = reached.join(found, ["origin", "port"], "full").withColumn("_better", F.expr("_found IS NOT NULL AND (arrival IS NULL OR _found < arrival)"))
        both = both.select(
            "origin", "port", F.expr("IF(_better, _found, arrival)").alias("arrival"), F.expr(f"IF(_better, {n}, leg_count)").alias("leg_count"), "_better"
        ).checkpoint()
        fresh, reached = both.where("_better"), both.drop("_better")
    return reached.select("origin", F.col("port").alias("destination"), "arrival", "leg_count")


def carrier_schedule_reliability(t: Tables) -> DataFrame:
    """Per carrier and trade lane: legs, late departures and arrivals, and mean delays in hours."""
    role = {"carrier": AGENT_ROLES["CarrierCode"]}
    x = t.legs.join(agent_codes(t.consols, t.orgs, role), "JK_PK", "left")
    aggregates = [F.count(F.lit(1)).alias("leg_count")]
    for planned, actual, done, late, mean in (
        ("JW_ETD", "JW_ATD", "departed_count", "late_departures", "mean_departure_delay"),
        ("JW_ETA", "JW_ATA", "arrived_count", "late_arrivals", "mean_arrival_delay"),
    ):
        delay = F.timestamp_diff("MICROSECOND", F.col(planned), F.col(actual))
        aggregates += [F.count(delay).alias(done), F.count_if(delay > 0).alias(late), (F.avg(delay) / 3.6e9).alias(mean)]
    lane = [F.left(norm(port), F.lit(2)).alias(name) for port, name in (("JW_RL_NKLoadPort", "load_country"), ("JW_RL_NKDiscPort", "discharge_country"))]
    return x.groupBy("carrier", *lane).agg(*aggregates)


def run_earliest_port_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Earliest arrival between all ports for cargo ready on 2024-01-01."""
    return earliest_port_arrivals(Tables(spark, location))


def run_carrier_schedule_reliability(spark: SparkSession, location: str) -> DataFrame:
    """How far departures and arrivals ran behind schedule, per carrier and trade lane."""
    return carrier_schedule_reliability(Tables(spark, location))
