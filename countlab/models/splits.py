"""Time-ordered splits of the daily table: cutoff date, train/test split, folds.

No step sorts the whole table on one task.  The cutoff is a percentile of
day numbers (memory bounded by the number of distinct dates); expanding
folds are cut from per-date row counts, and only the rows of the few dates a
cut falls inside are ranked, within their own date.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

DEFAULT_QUANTILE = 0.8
ROW_ORDER = ["date", "site_id", "gemeente"]


class EmptySplitError(ValueError):
    """A split would leave the training or the test side empty."""


def quantile_cutoff(daily: DataFrame, q: float = DEFAULT_QUANTILE) -> DataFrame:
    """Cutoff date at quantile ``q`` of the rows' dates, interpolated, truncated to a day.

    One entry per row, so busy dates weigh more.  Returns (cutoff, n_rows).
    """
    days = F.unix_date("date").cast("double")
    return (daily.agg(F.percentile(days, F.lit(q)).alias("p"), F.count(F.lit(1)).alias("n_rows"))
            .select(F.date_from_unix_date(F.floor("p").cast("int")).alias("cutoff"),
                    F.col("n_rows").cast("bigint").alias("n_rows")))


def approx_quantile_cutoff(daily: DataFrame, q: float = DEFAULT_QUANTILE,
                           accuracy: int = 10_000) -> DataFrame:
    """Cutoff from an approximate quantile (rank error about 1/accuracy), for huge tables."""
    days = F.unix_date("date")
    return (daily.agg(F.percentile_approx(days, q, accuracy).alias("p"),
                      F.count(F.lit(1)).alias("n_rows"))
            .select(F.date_from_unix_date(F.col("p").cast("int")).alias("cutoff"),
                    F.col("n_rows").cast("bigint").alias("n_rows")))


def cutoff_date(daily: DataFrame, q: float = DEFAULT_QUANTILE) -> dt.date:
    """The cutoff of :func:`quantile_cutoff` as a Python date."""
    row = quantile_cutoff(daily, q).first()
    if row is None or row["cutoff"] is None:
        raise EmptySplitError("no rows to choose a cutoff from")
    return row["cutoff"]


def time_split(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Label rows ``train`` (date < cutoff) or ``test``; fail when a side is empty."""
    labelled = daily.withColumn(
        "split", F.when(F.col("date") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test")))
    sizes = labelled.agg(F.count_if(F.col("split") == "train").alias("train"),
                         F.count_if(F.col("split") == "test").alias("test")).first()
    if not sizes["train"] or not sizes["test"]:
        raise EmptySplitError(f"cutoff {cutoff} leaves train={sizes['train']} test={sizes['test']} rows")
    return labelled


def train_rows(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("split") == "train").drop("split")


def test_rows(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("split") == "test").drop("split")


def time_span(daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """First date, last date and row count of all rows, the train part and the test part."""
    part = F.when(F.col("date") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
    per_part = daily.groupBy(part.alias("part")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    overall = daily.agg(F.lit("all").alias("part"), F.min("date").alias("first_date"),
                        F.max("date").alias("last_date"),
                        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return overall.unionByName(per_part)


# ---------------------------------------------------------------- expanding folds

@dataclass(frozen=True)
class Cut:
    """Row position ``pos`` (0-based, in date order) as (date, offset within that date)."""
    pos: int
    date: dt.date | None
    offset: int


@dataclass(frozen=True)
class FoldPlan:
    n: int
    k: int
    t: int
    cuts: dict[int, Cut]

    def start(self, i: int) -> int:
        return self.n - (self.k - i) * self.t

    def end(self, i: int) -> int:
        return self.start(i) + self.t


def plan_folds(train: DataFrame, k: int = 5) -> FoldPlan:
    """Row positions of the expanding-window cuts, from per-date row counts.

    With ``t = n // (k + 1)``, fold ``i`` tests positions ``n - (k - i) t`` to
    ``n - (k - i) t + t - 1`` and trains on all earlier positions.  Only the
    per-date count table (one row per date) is windowed.
    """
    per_date = train.groupBy("date").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_date.withColumn("upto", F.sum("c").over(w)).withColumn("before", F.col("upto") - F.col("c"))
    n = int(train.count())
    t = n // (k + 1)
    if t == 0:
        raise EmptySplitError(f"{n} training rows are too few for {k} folds")
    positions = sorted({n - (k - i) * t for i in range(k)} | {n - (k - i) * t + t for i in range(k)}
                       | {n - (k - i) * t - 1 for i in range(k)} | {n - (k - i) * t + t - 1 for i in range(k)})
    positions = [p for p in positions if 0 <= p < n]
    # Only the (at most 4k) dates holding a cut reach the driver.
    holds_cut = functools.reduce(
        lambda a, b: a | b, [(F.col("before") <= p) & (F.lit(p) < F.col("upto")) for p in positions])
    located = cum.filter(holds_cut).select("date", "before", "upto").collect()
    cuts: dict[int, Cut] = {}
    for p in positions:
        for r in located:
            if r["before"] <= p < r["upto"]:
                cuts[p] = Cut(p, r["date"], int(p - r["before"]))
    cuts[n] = Cut(n, None, 0)
    return FoldPlan(n=n, k=k, t=t, cuts=cuts)


def with_positions(train: DataFrame, plan: FoldPlan) -> DataFrame:
    """Add ``rank_in_date`` on the dates a cut falls inside (null elsewhere).

    The rows of those dates take one partition per date at most, since every fit and
    every scoring of a fold starts a task for each partition, empty ones included.
    """
    cut_dates = sorted({c.date for c in plan.cuts.values() if c.date is not None})
    order = Window.partitionBy("date").orderBy(*ROW_ORDER[1:])
    on_cut = train.filter(F.col("date").isin(cut_dates)).repartition(len(cut_dates), "date").withColumn(
        "rank_in_date", (F.row_number().over(order) - 1).cast("long"))
    off_cut = train.filter(~F.col("date").isin(cut_dates)).withColumn(
        "rank_in_date", F.lit(None).cast("long"))
    return on_cut.unionByName(off_cut)


def _before(plan: FoldPlan, pos: int) -> F.Column:
    """Rows at positions strictly below ``pos``."""
    if pos >= plan.n:
        return F.lit(True)
    cut = plan.cuts[pos]
    return (F.col("date") < F.lit(cut.date)) | (
        (F.col("date") == F.lit(cut.date)) & (F.col("rank_in_date") < F.lit(cut.offset)))


def part_number(plan: FoldPlan) -> F.Column:
    """0 for rows that every fold trains on, ``i + 1`` for the test rows of fold ``i``."""
    return functools.reduce(lambda a, b: a + b, [(~_before(plan, plan.start(i))).cast("int") for i in range(plan.k)])


def fold_frames(positioned: DataFrame, plan: FoldPlan, i: int) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of fold ``i`` from a table made by :func:`with_positions`."""
    start, end = plan.start(i), plan.end(i)
    train = positioned.filter(_before(plan, start)).drop("rank_in_date")
    test = positioned.filter(~_before(plan, start) & _before(plan, end)).drop("rank_in_date")
    return train, test


def fold_summary(train: DataFrame, k: int = 5) -> DataFrame:
    """One row per fold: sizes and the dates at each cut."""
    plan = plan_folds(train, k)
    spark = train.sparkSession
    rows = []
    for i in range(k):
        s, e = plan.start(i), plan.end(i)
        rows.append((i, s, plan.t, plan.cuts[s - 1].date if s > 0 else None,
                     plan.cuts[s].date, plan.cuts[e - 1].date))
    return spark.createDataFrame(
        rows, "fold int, n_train bigint, n_test bigint, train_last_date date, "
              "test_first_date date, test_last_date date")
