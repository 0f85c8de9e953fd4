"""The overdue backlog at every month end: are inspectors catching up?

An establishment's state changes only when it is visited or its mandate runs
out. So it isn't listed for every month: each change adds to or takes from its
month, and the sums along the calendar give the backlog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.numeric import pct_half_up
from inspectra.operators.followup import dated_visits
from inspectra.operators.marts import CLOSED_RESULTS, MANDATE_DAYS

OVERDUE = {"High": "critical_overdue", "Medium": "moderate_overdue", "Low": "low_overdue"}


def month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def state_changes(star) -> DataFrame:
    """Rows (``month``, ``state``, ``change``): so many more establishments are open, or overdue at a level, from that month end on."""
    visits = dated_visits(star, "risk_level")
    # The last visit of a month is all that its month end sees, so an establishment has at most one row per month.
    last = visits.groupBy("establishment_key", month_number("inspection_date").alias("month")).agg(
        F.max("inspection_date").alias("visited"),
        F.max_by("results", F.struct("inspection_date", "inspection_id")).alias("results"),
        F.first("risk_level").alias("risk_level"),
    )
    next_month = F.lead("month").over(Window.partitionBy("establishment_key").orderBy("month"))
    mandate = F.lit(None).cast("int")
    state = F.lit(None).cast("string")
    for level, days in MANDATE_DAYS.items():
        mandate = F.when(F.col("risk_level") == level, days).otherwise(mandate)
        state = F.when(F.col("risk_level") == level, OVERDUE[level]).otherwise(state)
    lasting = last.withColumns({"until": next_month, "overdue": state, "due": month_number(F.date_add("visited", mandate + 1))})
    still_open = lasting.where(F.coalesce(~F.col("results").isin(CLOSED_RESULTS), F.lit(True)))

    def change(month: str, state: Column, by: int, when: Column) -> Column:
        return F.when(when, F.struct(F.col(month).alias("month"), state.alias("state"), F.lit(by).alias("change")))

    left = F.col("until").isNotNull()
    runs_out = F.col("due").isNotNull() & (~left | (F.col("due") < F.col("until")))
    opened = F.lit("open_establishments")
    changes = F.array(
        change("month", opened, 1, F.lit(True)), change("until", opened, -1, left),
        change("due", F.col("overdue"), 1, runs_out), change("until", F.col("overdue"), -1, runs_out & left),
    )
    return still_open.select(F.inline(F.array_compact(changes)))


def backlog_history(star, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month end from ``first``'s month to ``last``'s: open establishments, and those past their mandate by risk level."""
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    states = ["open_establishments", *OVERDUE.values()]
    # What happened before the first month is in force there. The sums leave one row per month.
    changed = state_changes(star).groupBy(F.greatest("month", F.lit(start)).alias("month")).agg(
        *[F.sum(F.when(F.col("state") == s, F.col("change")).otherwise(0)).alias(s) for s in states]
    )
    months = star.fact_inspections.sparkSession.range(start, end + 1).withColumnRenamed("id", "month")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    summed = months.join(changed, "month", "left").select("month", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in states])
    month_end = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)))
    return summed.select(month_end.alias("as_of"), *states).withColumn("overdue_pct", pct_half_up(" + ".join(OVERDUE.values()), "open_establishments"))
