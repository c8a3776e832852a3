"""Charge totals per shipment and charge group, and per shipment.

As a table of their own, totals are grouped aggregations, combined map-side.
Reports that show them beside every charge take window sums instead: the rows
already lie together by shipment, so the joins below run once and one sort by
(shipment, group) serves both levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cargoledger.functions.text import norm

SUM_TYPE = "decimal(29,4)"


def _sum(amount: str | Column, over: WindowSpec | None) -> Column:
    total = F.sum(amount)
    return total if over is None else total.over(over)


def _zero_sum(amount: str, when: Column | None = None, over: WindowSpec | None = None) -> Column:
    """Sum with NULL amounts (and rows outside `when`) as 0; an empty group gives 0."""
    value = F.coalesce(F.col(amount), F.lit(0))
    if when is not None:
        value = F.when(when, value).otherwise(F.lit(0))
    return F.coalesce(_sum(value, over), F.lit(0)).cast(SUM_TYPE)


def group_total_columns(home: str = "JPY", over: WindowSpec | None = None) -> dict[str, Column]:
    """Totals of a charge group, for a grouping or over a window:

    * TotalOSCostAmount_JPY / TotalOSSellAmount_JPY: OS amounts of rows in the
      home currency;
    * TotalLocalCostAmount_JPY / TotalSellLocalAmount_JPY: local amounts of rows
      in another, non-NULL currency;
    * CostSubTotal (equal to the home-currency OS cost, so foreign costs are
      left out) and SellSubTotal (all local sell).
    """
    cost_cur, sell_cur = norm("JR_RX_NKCostCurrency"), norm("JR_RX_NKSellCurrency")
    return {
        "TotalOSCostAmount_JPY": _zero_sum("JR_OSCostAmt", cost_cur == home, over),
        "TotalLocalCostAmount_JPY": _zero_sum("JR_LocalCostAmt", cost_cur != home, over),
        "TotalOSSellAmount_JPY": _zero_sum("JR_OSSellAmt", sell_cur == home, over),
        "TotalSellLocalAmount_JPY": _zero_sum("JR_LocalSellAmt", sell_cur != home, over),
        "CostSubTotal": _zero_sum("JR_OSCostAmt", cost_cur == home, over),
        "SellSubTotal": _zero_sum("JR_LocalSellAmt", None, over),
    }


def group_totals(rows: DataFrame, home: str = "JPY", shipment: str = "JS_PK", group: str = "_group") -> DataFrame:
    """Per (shipment, group) of charge rows its `group_total_columns`, and
    _sell_sum and _cost_sum: plain sums of local sell and cost (NULL when all
    are NULL), from which shipment grand totals are summed."""
    return rows.groupBy(shipment, group).agg(
        *[c.alias(name) for name, c in group_total_columns(home).items()],
        F.sum("JR_LocalSellAmt").cast(SUM_TYPE).alias("_sell_sum"),
        F.sum("JR_LocalCostAmt").cast(SUM_TYPE).alias("_cost_sum"),
    )


def grand_totals(group_sums: DataFrame, shipment: str = "JS_PK") -> DataFrame:
    """Per shipment, GrandTotalSell and GrandTotalCost summed from the group
    sums (NULL when every amount of the shipment is NULL)."""
    return group_sums.groupBy(shipment).agg(
        F.sum("_sell_sum").cast(SUM_TYPE).alias("GrandTotalSell"),
        F.sum("_cost_sum").cast(SUM_TYPE).alias("GrandTotalCost"),
    )


def with_totals(
    rows: DataFrame, home: str = "JPY", shipment: str = "JS_PK", group: str = "_group", sorted_by: str | None = None
) -> DataFrame:
    """Detail rows with their group totals and shipment grand totals beside
    them, as window sums. Rows whose group is NULL form one group. With
    `sorted_by`, a column that depends on the shipment alone, one sort serves
    both levels and leaves each partition sorted by that column."""
    in_group, in_shipment = Window.partitionBy(shipment, group), Window.partitionBy(shipment)
    if sorted_by is not None:
        # One window ordered by group: rows of one group are peers, and all peers are the frame's current row.
        by_group = Window.partitionBy(sorted_by, shipment).orderBy(group)
        in_group = by_group.rangeBetween(Window.currentRow, Window.currentRow)
        in_shipment = by_group.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    grand = {
        "GrandTotalSell": _sum("JR_LocalSellAmt", in_shipment).cast(SUM_TYPE),
        "GrandTotalCost": _sum("JR_LocalCostAmt", in_shipment).cast(SUM_TYPE),
    }
    if sorted_by is not None:
        return rows.withColumns(grand | group_total_columns(home, in_group))
    # The shipment window comes first: its partitioning satisfies the group window too.
    return rows.withColumns(grand).withColumns(group_total_columns(home, in_group))
