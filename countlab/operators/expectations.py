"""Hourly counts compared with what the same counter measured at comparable hours.

Comparable hours share site, direction, month, hour and kind of day.  Counts are
summed over those first, so the comparison joins small tables, not hourly rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

COMPARABLE = ["site_id", "richting", "month", "is_weekend", "hour"]
LOCKDOWN_PERIODS = ["first_lockdown", "summer", "second_lockdown"]
NORMAL_PERIODS = ["pre_covid", "post_covid"]


def _summed(hourly: DataFrame, *keys: str) -> DataFrame:
    return hourly.groupBy(*COMPARABLE, *keys).agg(F.count("count").alias("n"), F.sum("count").alias("total"))


def _comparison() -> list[Column]:
    """Compared rows, their actual and expected total; a sum without ``expected`` is not compared."""
    compared = F.col("expected").isNotNull()
    return [F.sum(F.when(compared, F.col("n")).otherwise(0)).alias("n_compared"),
            F.sum(F.when(compared, F.col("total")).otherwise(0)).alias("actual_total"),
            F.coalesce(F.sum(F.col("n") * F.col("expected")), F.lit(0.0)).alias("expected_total")]


def _ratio() -> Column:
    return F.when(F.col("expected_total") != 0, F.col("actual_total") / F.col("expected_total"))


def like_for_like_growth(hourly: DataFrame) -> DataFrame:
    """Growth from the year before in each municipality, over hours that the same counters measured in both.

    ``growth`` is 1.05 for 5% more and null where nothing can be compared.
    """
    sums = _summed(hourly, "gemeente", "year")
    before = _summed(hourly, "year").select(
        *COMPARABLE, (F.col("year") + 1).alias("year"), (F.col("total") / F.col("n")).alias("expected"))
    return (sums.join(before, [*COMPARABLE, "year"], "left").groupBy("gemeente", "year")
            .agg(F.sum("n").alias("n_rows"), *_comparison()).withColumn("growth", _ratio()))


def lockdown_impact(hourly: DataFrame) -> DataFrame:
    """Each counter's traffic in the lockdown periods, as a share of its traffic at comparable normal hours.

    ``rush_share`` is the part of the counter's weekday traffic that falls in
    rush hours; commuter routes have a high one.
    """
    sums = _summed(hourly.withColumn("is_rush", F.col("is_morning_rush") | F.col("is_evening_rush")),
                   "gemeente", "covid_period", "is_rush")
    normal = (sums.where(F.col("covid_period").isin(NORMAL_PERIODS)).groupBy(*COMPARABLE)
              .agg((F.sum("total") / F.sum("n")).alias("expected")))
    weekday = F.when(~F.col("is_weekend"), F.col("total"))
    rush = sums.groupBy("site_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_rush"), weekday)), F.lit(0)).alias("rush"), F.sum(weekday).alias("weekdays"))
    share = F.when(F.col("weekdays") != 0, F.col("rush") / F.col("weekdays")).alias("rush_share")
    return (sums.where(F.col("covid_period").isin(LOCKDOWN_PERIODS)).join(normal, COMPARABLE, "left")
            .groupBy("site_id", "covid_period").agg(F.first("gemeente").alias("gemeente"), *_comparison())
            .join(rush.select("site_id", share), "site_id")
            .select("site_id", "covid_period", "gemeente", "rush_share", "n_compared", "actual_total",
                    "expected_total", _ratio().alias("ratio")))
