"""Unusually busy days: events that neighbouring counters saw too, and sensor faults that they did not."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from countlab.functions.calendar import day_of_week

SERIES = ["site_id", "richting"]
SEASON = [*SERIES, "month", "is_weekend"]


def event_days(joined: DataFrame) -> DataFrame:
    """Days on which a counter's direction was far busier than is usual for the month and kind of day.

    Witnesses are the other series of the site or municipality with counts on
    that date.  If at least half of them had an unusual day too, the verdict is
    ``event``, otherwise ``fault``; without witnesses it is ``unknown``.
    """
    date = F.to_date("timestamp")
    days = joined.groupBy(*SERIES, "gemeente", date.alias("date")).agg(F.sum("count").alias("count"))
    days = days.withColumns({"month": F.month("date"), "is_weekend": day_of_week(F.col("date")) >= 5})
    usual = days.groupBy(*SEASON).agg(F.percentile("count", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"))
    limit = F.col("q")[2] + 1.5 * (F.col("q")[2] - F.col("q")[0])
    # A site lies in one municipality, so its series are among those; without one, they are all there is.
    in_town = F.col("gemeente").isNotNull()
    near = F.struct(in_town.alias("in_town"), F.when(in_town, F.col("gemeente")).otherwise(F.col("site_id")).alias("name"))
    judged = days.join(usual, SEASON).select(
        *SERIES, "date", "gemeente", "count", F.col("q")[1].alias("usual_count"),
        (F.col("count") > limit).alias("is_unusual"), near.alias("near"))
    around = judged.groupBy("near", "date").agg(
        (F.count(F.lit(1)) - 1).alias("n_witnesses"), (F.count_if("is_unusual") - 1).alias("n_agreeing"))
    verdict = (F.when(F.col("n_witnesses") == 0, "unknown")
               .when(2 * F.col("n_agreeing") >= F.col("n_witnesses"), "event").otherwise("fault"))
    return judged.where("is_unusual").join(around, ["near", "date"]).select(
        *SERIES, "date", "gemeente", "count", "usual_count", "n_witnesses", "n_agreeing", verdict.alias("verdict"))
