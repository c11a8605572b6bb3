"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from countlab.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two columns of ids; direction, repeats, self-links and null
    ends don't matter.  Returns ``node, component`` for ids with a link to
    another id.  Alternates large-star and small-star steps (each points
    neighbours at the smallest id seen so far) until nothing changes.
    Smallest neighbours come from a partially aggregated minimum, so an id with
    very many links is not gathered in one task.
    """
    left, right = (F.col(c) for c in links.columns)
    edges = staged(links.where(left != right).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        edges = staged(small, "links")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
