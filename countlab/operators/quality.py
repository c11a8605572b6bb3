"""Quality of landed readings: hours without data per site, and faulty lines per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from countlab.operators.cleaning import start_time
from countlab.operators.joins import bounded_broadcast

FAULTS = ["bad_time", "no_count", "negative_count", "unknown_site"]


def _skips_an_hour(date: Column) -> Column:
    """The last Sunday of March, whose hour 2 the clock skips."""
    return (F.month(date) == 3) & (F.dayofmonth(date) >= 25) & (F.dayofweek(date) == 1)


def site_coverage(readings: DataFrame) -> DataFrame:
    """Which clock hours each site was offline, for every date from its first to its last reading.

    ``readings`` are parsed lines.  An hour is a bit of an integer, so repeated
    lines change nothing and each site-day needs two numbers.  The hour that
    the clock skips in spring never counts as offline.
    """
    hour = F.expr("shiftleft(1, hour(van))")
    days = (readings.groupBy("site_id", F.to_date("van").alias("first"))
            .agg(F.bit_or(hour).alias("counted"), F.bit_or(F.when(F.col("aantal") != 0, hour)).alias("busy")))
    # Every day also stands for the dates without any line up to the next one.
    following = F.lead("first").over(Window.partitionBy("site_id").orderBy("first"))
    last = F.coalesce(F.date_sub(following, 1), "first")
    dates = days.withColumn("last", last).withColumn("date", F.explode(F.sequence("first", "last")))

    def on_first(hours: str):
        return F.when(F.col("date") == F.col("first"), F.coalesce(hours, F.lit(0))).otherwise(0)

    skipped = _skips_an_hour(F.col("date"))
    return (dates.select("site_id", "date", on_first("counted").alias("counted"), on_first("busy").alias("busy"),
                         skipped.alias("skipped"))
            .select("site_id", "date", F.bit_count("counted").alias("hours_counted"),
                    (F.bit_count("counted") - F.bit_count("busy")).alias("hours_zero"),
                    F.expr("filter(sequence(0, 23), h -> (shiftright(counted, h) & 1) = 0"
                           " and not (h = 2 and skipped))").alias("offline_hours"))
            .withColumn("is_complete", F.size("offline_hours") == 0))


def fill_offline_hours(hourly: DataFrame, weeks: int = 4) -> DataFrame:
    """Hourly counts plus estimates for the hours between a series' first and last row that have none.

    An estimate is the median of the series' counts at the same hour of the
    week, up to ``weeks`` weeks before and after; hours without such counts
    stay absent.  The hour that the clock skips in spring is not missing.

    Only hours that have a row within so many weeks are ever made, each from
    the nearest such row, so long silences cost nothing.
    """
    series = ["site_id", "richting"]
    day = F.unix_date(F.to_date("timestamp"))
    slot = Window.partitionBy(*series, "weekday", "hour").orderBy("week")
    spans = hourly.groupBy(*series).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    rows = hourly.select(*series, "timestamp", F.col("count").cast("double").alias("count"),
                         F.pmod(day, F.lit(7)).alias("weekday"), F.hour("timestamp").alias("hour"),
                         F.floor(day / 7).cast("int").alias("week"))
    # Weeks to the neighbouring rows; a missing week belongs to the row before it, if that is near enough.
    apart = rows.withColumns({"before": F.coalesce(F.col("week") - F.lag("week").over(slot), F.lit(2 * weeks + 1)),
                              "after": F.coalesce(F.lead("week").over(slot) - F.col("week"), F.lit(weeks + 1))})
    made = F.expr(f"filter(sequence(-{weeks}, {weeks}), k -> k > -greatest(before - {weeks}, 1) and k < after)")
    hours = apart.join(spans, series, "left").withColumn("moved", F.explode(made)).select(
        *series, "weekday", "hour", "first", "last", (F.col("week") + F.col("moved")).alias("week"),
        F.expr("timestamp + make_dt_interval(7 * moved)").alias("timestamp"),
        F.when(F.col("moved") == 0, F.col("count")).alias("count"), (F.col("moved") != 0).alias("is_estimated"))
    skipped = _skips_an_hour(F.col("timestamp")) & (F.col("hour") == 2)
    missing = (F.col("timestamp") > F.col("first")) & (F.col("timestamp") < F.col("last")) & ~skipped
    near = F.array_sort(F.collect_list("count").over(slot.rangeBetween(-weeks, weeks)))
    median = F.expr("(get(near, (size(near) - 1) div 2) + get(near, size(near) div 2)) / 2")
    return (hours.where(~F.col("is_estimated") | missing).withColumn("near", near)
            .where(~F.col("is_estimated") | (F.size("near") > 0))
            .select(*series, "timestamp", F.when(F.col("is_estimated"), median).otherwise(F.col("count")).alias("count"),
                    "is_estimated"))


def check_lines(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Each different line once, with its number of ``copies``, its ``faults`` and whether it is ``late``."""
    distinct = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
    known = sites.select("site_id").where("site_id is not null").distinct().withColumn("known", F.lit(True))
    started = start_time(F.col("van"))
    name = r"^data-([0-9]{4})-(0[1-9]|1[0-2])\.csv$"
    file_year, file_month = (F.regexp_extract("source_file", name, k).try_cast("int") for k in (1, 2))
    found = {"bad_time": started.isNull(), "no_count": F.col("aantal").isNull(),
             "negative_count": F.col("aantal") < 0, "unknown_site": F.col("known").isNull()}
    return (distinct.join(bounded_broadcast(known), "site_id", "left")
            .withColumn("faults", F.array_compact(F.array(*(F.when(found[f], f) for f in FAULTS))))
            .withColumn("late", F.coalesce(
                F.year(started) * 12 + F.month(started) < file_year * 12 + file_month, F.lit(False)))
            .drop("known"))


def audit_readings(lines: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    """Set faulty lines aside under ``path`` and count the damage per file.

    ``path/faulty`` gets every different faulty line once, with all its
    ``reasons`` and the number of ``lines`` it stands for; ``path/clean`` gets
    the others.  Of equal lines, all but one are faulty as repeats.
    """
    checked = check_lines(lines, sites).checkpoint()
    sound = F.size("faults") == 0
    repeats = F.when(F.col("copies") > 1, F.array(F.lit("repeated"))).otherwise(F.array().cast("array<string>"))
    (checked.where(~sound | (F.col("copies") > 1))
     .select(*lines.columns, F.concat("faults", repeats).alias("reasons"),
             (F.col("copies") - sound.cast("int")).alias("lines")).write.parquet(f"{path}/faulty"))
    checked.where(sound).select(*lines.columns).write.parquet(f"{path}/clean")

    def total(which, number="copies"):
        return F.sum(F.when(which, F.col(number)).otherwise(0))

    return checked.groupBy("source_file").agg(
        F.sum("copies").alias("n_lines"), *(total(F.array_contains("faults", f)).alias(f) for f in FAULTS),
        F.sum(F.col("copies") - 1).alias("repeated"), total(F.col("late")).alias("late"),
        F.count_if(sound).alias("n_clean"))
