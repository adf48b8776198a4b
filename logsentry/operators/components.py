"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.session import new_run_dir
from logsentry.sinks.tables import append_and_read


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b): the least node that it reaches.

    Every node first points at its least neighbour or itself. Then, round by round, linked nodes
    offer their targets to each other's targets, and each node skips to its target's target.
    The rounds end when no link joins different targets; their number grows with the logarithm
    of the longest chain in ordinary graphs. Each round is stored, so that plans stay short and a
    lost executor costs one round at most. Null ends and links to oneself are ignored.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    links = append_and_read(spark, links.where("a <> b").select("a", "b").distinct(), f"{run}/links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component"))
    number = 0
    while True:
        state = append_and_read(spark, state, f"{run}/round={number}")
        a, b = (state.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
        # Links between groups that still differ: the greater target learns of the lesser one.
        open_ = links.join(a, "a").join(b, "b").where("of_a <> of_b").select(
            F.greatest("of_a", "of_b").alias("node"), F.least("of_a", "of_b").alias("offer")).distinct()
        offers = append_and_read(spark, open_.groupBy("node").agg(F.min("offer").alias("offer")), f"{run}/offers={number}")
        if offers.isEmpty():
            return state
        roots = (state.join(offers, "node", "left")
                 .select("node", F.least("component", F.coalesce("offer", "component")).alias("component")))
        targets = roots.select(F.col("node").alias("component"), F.col("component").alias("next"))
        state = roots.join(targets, "component").select("node", F.col("next").alias("component"))
        number += 1
