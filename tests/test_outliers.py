"""Isolation-forest flags on planted data and on the landed tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from countlab.operators.outliers import drop_outliers, flag_outliers
from countlab.plans import queries


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up hourly counts shaped like counter data: 10,000 skewed values
    # (many zeros and small counts, a long tail to ~170) and ten spikes of 5,000.
    rows = [(str(i % 37), "IN", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i),
             int(-25 * math.log(1 - ((i * 7919) % 1000) / 1000.0)))
            for i in range(10_000)]
    rows += [("s", "IN", dt.datetime(2030, 1, 1) + dt.timedelta(hours=i), 5000) for i in range(10)]
    return spark.createDataFrame(rows, "site_id string, richting string, timestamp timestamp_ntz, count int")


def test_planted_spikes_are_flagged(planted):
    flagged = flag_outliers(planted).cache()
    assert flagged.filter((F.col("count") == 5000) & ~F.col("is_outlier")).count() == 0
    n = flagged.count()
    assert n == 10_010
    assert flagged.filter("is_outlier").count() <= 0.01 * n
    per_value = flagged.groupBy("count").agg(F.count_distinct("is_outlier").alias("k"))
    assert per_value.filter("k > 1").count() == 0


def test_spikes_stand_out_from_evenly_spread_counts(spark):
    # Made-up counts: 10,000 spread evenly over 5 to 50, and ten spikes.
    rows = [("s", "IN", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), 5 + i % 46 if i < 10_000 else 5000)
            for i in range(10_010)]
    flagged = flag_outliers(spark.createDataFrame(
        rows, "site_id string, richting string, timestamp timestamp_ntz, count int"))
    assert {(r["count"], r["n"]) for r in flagged.filter("is_outlier").groupBy("count")
            .agg(F.count("*").alias("n")).collect()} == {(5000, 10)}


def test_negative_counts_always_flagged(spark, planted):
    neg = spark.createDataFrame([("n", "IN", dt.datetime(2031, 1, 1), -3)],
                                "site_id string, richting string, timestamp timestamp_ntz, count int")
    flagged = flag_outliers(planted.unionByName(neg))
    assert flagged.filter("count < 0").first().is_outlier is True


def test_many_negative_counts_leave_spikes_flagged(spark, planted):
    """150 made-up faulty lines, more than 1% of all."""
    negative = spark.createDataFrame([("n", "IN", dt.datetime(2031, 1, 1) + dt.timedelta(hours=i), -3) for i in range(150)],
                                     "site_id string, richting string, timestamp timestamp_ntz, count int")
    flagged = flag_outliers(planted.unionByName(negative)).where("is_outlier")
    assert flagged.where("count = 5000").count() == 10 and flagged.where("count < 0").count() == 150


def test_drop_reports_and_partitions_rows(planted):
    flagged = flag_outliers(planted).cache()
    kept, report = drop_outliers(flagged)
    assert kept.count() + report["n_outliers"] == flagged.count()
    assert "is_outlier" not in kept.columns
    assert report["share"] <= 0.01


def test_landed_table_laws(spark, data_root):
    flagged = queries.flag_outliers(spark, f"{data_root}/sf0.01").cache()
    n = flagged.count()
    k = flagged.filter("is_outlier").count()
    assert k <= 0.01 * n
    p99, median = flagged.approxQuantile("count", [0.99, 0.5], 0.0)
    spikes = flagged.filter(F.col("count") > 10 * p99)
    if spikes.count() < 0.005 * n:
        assert spikes.filter(~F.col("is_outlier")).count() == 0
    assert flagged.filter((F.col("count") == median) & F.col("is_outlier")).count() == 0
