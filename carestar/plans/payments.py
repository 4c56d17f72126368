"""How fast charges are paid: delay by payer and days in receivables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payment_delay_by_payor(lines: DataFrame, until: dt.date, horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Share of charges still unpaid after some days, and the median delay, per payer.

    ``lines`` are current clean billing lines (PayorID, Amount, ServiceDate, PaidDate) known up
    to ``until``. Open lines count for as long as they have been open (Kaplan-Meier estimate):
    at each delay, the share shrinks by the part of the lines open that long which was then
    paid. Lines are first reduced to counts per payer and delay, so the running sums stay small.
    """
    end = F.lit(until)
    valid = (F.col("Amount") > 0) & (F.col("ServiceDate") <= end) & (F.col("PaidDate").isNull() | (F.col("PaidDate") >= F.col("ServiceDate")))
    days = F.date_diff(F.coalesce("PaidDate", end), F.col("ServiceDate"))
    counts = lines.where(valid).groupBy("PayorID", days.alias("days")).agg(F.count("*").alias("n"), F.count("PaidDate").alias("paid"))
    longest_first = Window.partitionBy("PayorID").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("PayorID").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longest_first))
    shares = at_risk.withColumn("unpaid", F.product(1 - F.col("paid") / F.col("at_risk")).over(shortest_first))
    return shares.groupBy("PayorID").agg(
        F.sum("n").alias("lines"),
        (F.sum("n") - F.sum("paid")).alias("open_lines"),
        *[F.coalesce(F.min(F.when(F.col("days") <= t, F.col("unpaid"))), F.lit(1.0)).alias(f"unpaid_{t}") for t in horizons],
        F.min(F.when((F.col("paid") > 0) & (F.col("unpaid") <= 0.5 + 1e-9), F.col("days"))).alias("median_days"),
    )


def days_in_receivables_by_month(fact: DataFrame, until: dt.date, window: int = 90) -> DataFrame:
    """Per hospital and month end, the days of charges that stand unpaid.

    A charge opens a balance on its service date and closes it when paid. Both are summed per
    hospital and day, and running sums over those days give the open amount and the charges of
    the last ``window`` days at every month end; lines are never joined with months. Month ends
    are those of months with a charge, up to ``until``.
    """
    charges = fact.where((F.col("Amount") > 0) & F.col("ServiceDate").isNotNull())
    amount, nothing = F.col("Amount").cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)")
    paid = F.when(F.col("PaidDate").isNotNull(), F.greatest("ServiceDate", "PaidDate"))
    events = F.array(
        F.struct(F.col("ServiceDate").alias("day"), amount.alias("charged"), amount.alias("opened"), F.lit(False).alias("month_end")),
        F.struct(paid.alias("day"), nothing.alias("charged"), (-amount).alias("opened"), F.lit(False).alias("month_end")),
        F.struct(F.last_day("ServiceDate").alias("day"), nothing.alias("charged"), nothing.alias("opened"), F.lit(True).alias("month_end")),
    )
    daily = (
        charges.select("datasource", F.inline(events))
        .where("day is not null")
        .groupBy("datasource", "day")
        .agg(F.sum("charged").alias("charged"), F.sum("opened").alias("opened"), F.bool_or("month_end").alias("month_end"))
        .withColumn("number", F.unix_date("day"))
    )
    by_day = Window.partitionBy("datasource").orderBy("number")
    sums = daily.select(
        "datasource", "day", "month_end",
        F.sum("opened").over(by_day).cast("double").alias("open_amount"),
        F.sum("charged").over(by_day.rangeBetween(1 - window, 0)).cast("double").alias(f"charges_{window}_days"),
    )
    return sums.where(F.col("month_end") & (F.col("day") <= F.lit(until))).select(
        "datasource", F.col("day").alias("month_end"), "open_amount", f"charges_{window}_days",
        (F.col("open_amount") / (F.col(f"charges_{window}_days") / window)).alias("days_in_receivables"),
    )
