"""Traffic profiles, rankings and dashboard selections over the hourly and daily tables.

Each function returns the table behind one chart or widget.  All of them are
aggregations with map-side partial aggregation; nothing but the row counts of
size checks reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from countlab.functions.calendar import ntz_literal
from countlab.operators.joins import bounded_broadcast


def _day_type(is_weekend: F.Column) -> F.Column:
    return F.when(is_weekend, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def filter_selection(rows: DataFrame, years: Sequence[int] | None = None,
                     municipality: str | None = None, ts: str = "timestamp") -> DataFrame:
    """Rows whose calendar year is in ``years`` and, optionally, of one municipality.

    ``years=None`` means the three latest years present, chosen inside the
    plan (a semi join to a three-row table) rather than on the driver; an
    empty list selects nothing.  The municipality is matched exactly; a null
    ``gemeente`` never matches a given name but is kept when no name is given.
    """
    with_year = rows if "year" in rows.columns else rows.withColumn("year", F.year(ts).cast("int"))
    if years is None:
        latest = (with_year.select(F.col("year").cast("int").alias("year"))
                  .filter(F.col("year").isNotNull()).distinct()
                  .orderBy(F.col("year").desc()).limit(3))
        selected = (with_year.join(F.broadcast(latest), "year", "left_semi")
                    .select(*with_year.columns))
    elif years:
        selected = with_year.filter(F.col("year").isin([int(y) for y in years]))
    else:
        selected = with_year.filter(F.lit(False))
    if municipality is not None:
        selected = selected.filter(F.col("gemeente") == F.lit(municipality))
    return selected


def _network_totals(features: DataFrame, years: Sequence[int] | None, municipality: str | None,
                    *keys: str) -> DataFrame:
    """Total count and number of rows per date and ``keys``.

    If the years are yet to be chosen, dates of all years are listed, and those
    without a row of the municipality have ``n_rows`` 0.
    """
    rows = features if years is None else filter_selection(features, years)
    counted = (F.lit(True) if municipality is None
               else F.coalesce(F.col("gemeente") == F.lit(municipality), F.lit(False)))
    return (rows.groupBy(F.to_date("timestamp").alias("date"), *keys)
            .agg(F.sum(F.when(counted, F.col("count"))).alias("total"), F.count_if(counted).alias("n_rows")))


def _yearly_sums(totals: DataFrame, years: Sequence[int] | None, *keys: str) -> DataFrame:
    """Sums of the network totals per year and ``keys``; by default of the three latest years.

    The years are chosen among these few rows, so the readings are read once.
    """
    sums = totals.groupBy(F.year("date").alias("year"), *keys).agg(
        F.sum("total").alias("total"), F.count("total").alias("n_totals"),
        F.count_if(F.col("n_rows") > 0).alias("n_dates"))
    if years is None:
        age = F.dense_rank().over(Window.orderBy(F.col("year").desc()))
        sums = sums.filter(F.col("year").isNotNull()).withColumn("age", age).filter(F.col("age") <= 3)
    return sums.filter(F.col("n_dates") > 0)


def hourly_mean_profile(features: DataFrame) -> DataFrame:
    """Mean count per hourly row by (hour, Weekday/Weekend)."""
    return (features.groupBy("hour", _day_type(F.col("is_weekend")).alias("day_type"))
            .agg(F.avg("count").alias("avg_count"), F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def hourly_total_profile(features: DataFrame, years: Sequence[int] | None = None,
                         municipality: str | None = None) -> DataFrame:
    """Network total per (date, hour), averaged over dates per (hour, Weekday/Weekend).

    Date-hours without rows are not counted as zero.
    """
    totals = _network_totals(features, years, municipality, "hour", "is_weekend")
    return (_yearly_sums(totals, years, "hour", "is_weekend")
            .groupBy("hour", _day_type(F.col("is_weekend")).alias("day_type"))
            .agg(F.try_divide(F.sum("total"), F.sum("n_totals")).alias("avg_total"),
                 F.sum("n_dates").alias("n_dates")))


def weekday_mean_profile(features: DataFrame) -> DataFrame:
    """Mean count per hourly row for each day of the week (Monday 0)."""
    return (features.groupBy("day_of_week")
            .agg(F.avg("count").alias("avg_count"), F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def daily_totals(rows: DataFrame) -> DataFrame:
    """Network total per calendar date, with its day of week and month."""
    return (rows.groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.sum("count").alias("total"))
            .withColumn("day_of_week", F.weekday("date").cast("int"))
            .withColumn("month", F.month("date").cast("int")))


def daily_total_profiles(features: DataFrame, years: Sequence[int] | None = None,
                         municipality: str | None = None) -> DataFrame:
    """Mean daily network total by day of week and, separately, by month.

    Both groupings come from one grouping-sets aggregate over sums of the per-date totals.
    """
    totals = (_network_totals(features, years, municipality)
              .withColumn("day_of_week", F.weekday("date").cast("int"))
              .withColumn("month", F.month("date").cast("int")))
    sums = _yearly_sums(totals, years, "day_of_week", "month")
    grouped = sums.groupingSets([["day_of_week"], ["month"]], "day_of_week", "month").agg(
        F.try_divide(F.sum("total"), F.sum("n_totals")).alias("avg_daily_total"),
        F.sum("n_dates").alias("n_dates"),
        F.grouping_id().alias("gid"))
    return grouped.select(
        F.when(F.col("gid") == 1, F.lit("day_of_week")).otherwise(F.lit("month")).alias("grouping"),
        F.when(F.col("gid") == 1, F.col("day_of_week")).otherwise(F.col("month")).cast("int").alias("value"),
        "avg_daily_total", "n_dates")


def monthly_seasonality(features: DataFrame) -> DataFrame:
    """Box-plot statistics of daily network totals per calendar month.

    Quartiles interpolate linearly between order statistics; whiskers are the
    most extreme totals within 1.5 IQR of the quartiles.  The per-date table
    has one row per date, so the exact percentile per month is small.
    """
    totals = daily_totals(features).select("month", F.col("total").cast("double").alias("total"))
    return _box_stats(totals, ["month"])


def site_seasonality(features: DataFrame) -> DataFrame:
    """Box-plot statistics of each site's daily totals per calendar month."""
    totals = (features.groupBy("site_id", F.to_date("timestamp").alias("date"))
              .agg(F.sum("count").cast("double").alias("total"))
              .withColumn("month", F.month("date").cast("int")))
    return _box_stats(totals, ["site_id", "month"])


def _box_stats(totals: DataFrame, keys: list[str]) -> DataFrame:
    # One group holds the dates of one month (of one site): bounded by the span.
    q = F.percentile("total", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = totals.groupBy(*keys).agg(q.alias("q"), F.collect_list("total").alias("totals")).select(
        *keys, "totals", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    outside = F.size(F.filter("totals", lambda t: (t < low) | (t > high)))
    return stats.select(
        *[F.col(k) for k in keys if k != "month"], F.col("month").cast("int").alias("month"),
        "q1", "median", "q3",
        F.array_min(F.filter("totals", lambda t: t >= low)).alias("lower_whisker"),
        F.array_max(F.filter("totals", lambda t: t <= high)).alias("upper_whisker"),
        F.size("totals").cast("bigint").alias("n_dates"), outside.cast("bigint").alias("n_outside"))


def approx_monthly_seasonality(features: DataFrame) -> DataFrame:
    """Quartiles of daily totals per month.

    There is one total per date, so even a century leaves few enough for exact
    quartiles; nothing is gained by a sketch.
    """
    totals = daily_totals(features).select("month", F.col("total").cast("double").alias("total"))
    q = F.percentile("total", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (totals.groupBy("month")
            .agg(q.alias("q"), F.count(F.lit(1)).cast("bigint").alias("n_dates"))
            .select(F.col("month").cast("int").alias("month"), F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "n_dates"))


def yearly_totals(features: DataFrame) -> DataFrame:
    """Total count per calendar year; partial years are not scaled."""
    return features.groupBy("year").agg(F.sum("count").cast("bigint").alias("total"))


def busiest_site_heatmap(features: DataFrame) -> DataFrame:
    """Mean count per (day of week, hour) of the site with the largest total.

    Ties go to the smallest site id.  The 7 x 24 grid is complete; empty
    cells hold null.
    """
    def cell(day: F.Column, hour: F.Column, total: F.Column, n: F.Column) -> F.Column:
        return F.struct(day.cast("int").alias("day_of_week"), hour.cast("int").alias("hour"),
                        total.cast("bigint").alias("total"), n.cast("bigint").alias("n"))

    # At most 168 cells per site and municipality; the site is chosen among these sums.
    sums = (features.groupBy("site_id", "gemeente", "day_of_week", "hour")
            .agg(F.sum("count").alias("total"), F.count("count").alias("n")))
    cells = F.collect_list(cell(*(F.col(c) for c in ("day_of_week", "hour", "total", "n"))))
    top = (sums.groupBy("site_id")
           .agg(F.sum("total").alias("site_total"), F.max("gemeente").alias("gemeente"), cells.alias("cells"))
           .orderBy(F.col("site_total").desc(), F.col("site_id").asc()).limit(1))
    empty = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(6)), lambda day: F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda hour: cell(day, hour, F.lit(None), F.lit(0)))))
    return (top.select("site_id", "gemeente", F.inline(F.concat("cells", empty)))
            .groupBy("site_id", "gemeente", "day_of_week", "hour")
            .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("avg_count")))


DEFAULT_COMPARISON_RANGE = (dt.datetime(2019, 4, 1), dt.datetime(2022, 4, 1))


def year_month_comparison(features: DataFrame, start: dt.datetime | None = None,
                          end: dt.datetime | None = None) -> DataFrame:
    """Mean hourly count by (year, month) within a closed time range."""
    start = start or DEFAULT_COMPARISON_RANGE[0]
    end = end or DEFAULT_COMPARISON_RANGE[1]
    ts = F.col("timestamp")
    selected = features.filter((ts >= ntz_literal(start)) & (ts <= ntz_literal(end)))
    return (selected.groupBy("year", "month")
            .agg(F.avg("count").alias("avg_count"), F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def daily_weather_summary(features: DataFrame) -> DataFrame:
    """Per date over all sites: total count, mean temperature, total rain, mean wind."""
    return (features.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.sum("count").cast("bigint").alias("total_count"),
        F.avg("temperature_2m").alias("avg_temp"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("total_precip"),
        F.avg("wind_speed_10m").alias("avg_wind"))
        .dropna(subset=["avg_temp", "avg_wind"]))


def municipality_centroids(daily: DataFrame) -> DataFrame:
    """Mean position per municipality over daily rows (sites weigh by days observed)."""
    return (daily.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                         & F.col("gemeente").isNotNull())
            .groupBy("gemeente")
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                 F.count(F.lit(1)).cast("bigint").alias("n_rows")))


def dimension_values(features: DataFrame, n_default_years: int = 3) -> DataFrame:
    """Sorted municipalities and years a user can choose, and the default years.

    The sets are bounded by the number of municipalities and years, not by the
    number of rows; each task contributes only its distinct values.
    """
    values = features.agg(
        F.array_sort(F.collect_set("gemeente")).alias("municipalities"),
        F.array_sort(F.collect_set(F.col("year").cast("int"))).alias("years"))
    n = F.size("years")
    return values.select(
        "municipalities", "years",
        F.when(n <= n_default_years, F.col("years"))
        .otherwise(F.slice("years", n - (n_default_years - 1), n_default_years)).alias("default_years"))


def observed_weather_response(daily: DataFrame, municipality: str | None = None) -> DataFrame:
    """Observed (temperature, count) of daily rows, for one municipality or all."""
    rows = daily if municipality is None else daily.filter(F.col("gemeente") == F.lit(municipality))
    return rows.select("date", "site_id", "gemeente", "temperature_2m", "count")


def top_municipalities(features: DataFrame, top_n: int = 15) -> DataFrame:
    """Municipalities ranked by mean daily total over their dates with rows."""
    per_day = (features.filter(F.col("gemeente").isNotNull())
               .groupBy("gemeente", F.to_date("timestamp").alias("date"))
               .agg(F.sum("count").alias("total")))
    ranked = (per_day.groupBy("gemeente").agg(F.avg("total").alias("avg_daily"))
              .orderBy(F.col("avg_daily").desc(), F.col("gemeente").asc()).limit(top_n))
    # The window runs over at most top_n rows.
    w = Window.orderBy(F.col("avg_daily").desc(), F.col("gemeente").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "gemeente", "avg_daily")


def top_sites(features: DataFrame, top_n: int = 50) -> DataFrame:
    """Sites ranked by mean count per hourly row, with marker size and map centre."""
    rows = features.dropna(subset=["site_id", "gemeente", "lat", "lon"])
    per_site = rows.groupBy("site_id", "gemeente", "lat", "lon").agg(
        F.sum("count").alias("total"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.to_date("timestamp")).alias("n_dates"))
    per_site = (per_site.withColumn("avg_per_row", F.col("total") / F.col("n_rows"))
                .withColumn("avg_per_day", F.col("total") / F.col("n_dates")))
    order = [F.col("avg_per_row").desc(), F.col("site_id").asc(), F.col("gemeente").asc(),
             F.col("lat").asc(), F.col("lon").asc()]
    top = per_site.orderBy(*order).limit(top_n)
    # Windows below run over at most top_n rows.
    everything = Window.partitionBy()
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "site_id", "gemeente", "lat", "lon", "avg_per_row", "avg_per_day",
        (F.lit(3.0) + F.lit(17.0) * F.try_divide(F.col("avg_per_row"), F.max("avg_per_row").over(everything)))
        .alias("marker_size"),
        F.avg("lat").over(everything).alias("centre_lat"),
        F.avg("lon").over(everything).alias("centre_lon"))


def site_activity(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    """Observation window and volume of every listed site.

    Counters cover windows of the span of very different length, so averages
    per site mean little without them.  One row per site of the site list:
    first and last hour with a reading, hourly rows, distinct dates, total
    count and mean count per hourly row (zeros and nulls for silent sites).
    """
    per_site = hourly.groupBy("site_id").agg(
        F.min("timestamp").alias("first_hour"), F.max("timestamp").alias("last_hour"),
        F.count(F.lit(1)).cast("bigint").alias("n_hours"),
        F.count_distinct(F.to_date("timestamp")).cast("bigint").alias("n_dates"),
        F.sum("count").cast("bigint").alias("total"))
    listed = sites.select("site_id", "naam", "gemeente")
    return (listed.join(per_site, "site_id", "left")
            .select("site_id", "naam", "gemeente", "first_hour", "last_hour",
                    F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"),
                    F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates"),
                    F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.try_divide(F.col("total"), F.col("n_hours")).alias("avg_count")))


def direction_balance(hourly: DataFrame, directions: DataFrame) -> DataFrame:
    """Share of each direction in its site's total count, with the direction's description.

    One row per (site, direction) with readings: hourly rows, total count and
    share of the site's total (null when the site total is 0).  Repeated
    lines of the direction list give one description (the smallest).
    """
    per_direction = hourly.groupBy("site_id", "richting").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_hours"),
        F.sum("count").cast("bigint").alias("total"))
    names = directions.groupBy("site_id", "richting").agg(F.min("omschrijving").alias("omschrijving"))
    # The window holds the few directions of one site.
    site_total = F.sum("total").over(Window.partitionBy("site_id"))
    return (per_direction.join(names, ["site_id", "richting"], "left")
            .select("site_id", "richting", "omschrijving", "n_hours", "total",
                    F.try_divide(F.col("total").cast("double"), site_total.cast("double")).alias("share")))


def site_hourly_profile(features: DataFrame) -> DataFrame:
    """Mean count per hourly row by (site, hour of day, Weekday/Weekend), for per-counter views."""
    return (features.groupBy("site_id", "hour", _day_type(F.col("is_weekend")).alias("day_type"))
            .agg(F.avg("count").alias("avg_count"), F.count(F.lit(1)).cast("bigint").alias("n_rows")))
