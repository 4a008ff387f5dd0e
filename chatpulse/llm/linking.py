"""Groups of similar items without comparing all pairs of a group.

`link_members` takes buckets of candidates and a check for pairs. It first
compares each member with one hub of its bucket, and on request with some
neighbours, joins what passed into components, and then compares only members
that share a bucket but not yet a component. The result equals checking every pair of every bucket, because pairs
inside a component cannot change it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Distributed union-find over `edges` (a, b): (node, component).

    The component is its smallest node. Each pass points the larger neighbours
    of a node to its smallest one, then does the same among the smaller
    neighbours, until every node points to its root; the number of passes grows
    with the logarithm of the longest chain. Passes cut the lineage through
    the shared folder. Nodes without an edge are not returned.
    """
    links = edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("root"))
        lifted = (both.where("other > node").join(lowest, "node")
                  .select(F.col("other").alias("high"), F.least("node", "root").alias("low"))
                  .distinct())
        parents = lifted.groupBy("high").agg(F.min("low").alias("root"))
        siblings = (lifted.join(parents, "high").where("low <> root")
                    .select(F.col("low").alias("high"), F.col("root").alias("low")))
        links = materialize(siblings.union(parents).distinct(), "components")
        if _all_at_roots(links):
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low"), F.col("low")).distinct())


def _all_at_roots(links: DataFrame) -> bool:
    """Whether each node has one link down, and none leads to a node that has one."""
    uses = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return uses.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").isEmpty()


def link_members(members: DataFrame, values: DataFrame, alike: Callable[[Column, Column], Column],
                 confirm: Callable[[DataFrame], DataFrame] = lambda pairs: pairs, neighbours: int = 0) -> DataFrame:
    """Components of nodes that share a bucket and have values that are alike.

    `members` has (bucket, node), both integers, for buckets of several nodes
    (see `shared_buckets`), and `values` (node, value); both are read several
    times, so pass stored tables. `alike` is a symmetric condition on two values. It is checked inside the
    joins, so that only links leave them. Where `values` are short forms that
    can only rule pairs out, `confirm` keeps the real links of the pairs (a, b)
    left. In large groups where few members are like the hub, comparing each with
    some `neighbours` as well leaves far fewer links to be found among all pairs.
    Returns (node, component) for linked nodes.
    """
    links = materialize(confirm(_links(_with_hub(members), values, alike)), "links")
    components = materialize(connected_components(links), "components")
    if neighbours:
        near = _with_neighbours(_unsettled(members, components), neighbours)
        links = materialize(links.union(confirm(_links(near, values, alike))), "links")
        components = materialize(connected_components(links), "components")
    crossing = confirm(_cross_links(_unsettled(members, components), values, alike))
    links = materialize(links.union(crossing), "links")
    return materialize(connected_components(links), "components")


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one node, with one shuffle."""
    bucket = Window.partitionBy("bucket")
    return (members.withColumns({"first": F.min("node").over(bucket), "last": F.max("node").over(bucket)})
            .where("first < last").drop("first", "last"))


def _with_hub(rows: DataFrame) -> DataFrame:
    """(a, b) for each member and the first node of its bucket."""
    hubs = rows.groupBy("bucket").agg(F.min("node").alias("a"))
    return rows.join(hubs, "bucket").where("a < node").select("a", F.col("node").alias("b")).distinct()


def _with_neighbours(rows: DataFrame, count: int) -> DataFrame:
    """(a, b) for each member and the next `count` of its bucket that lie in other components.

    Each bucket has an order of its own, so that members of several meet others in each.
    """
    following = Window.partitionBy("bucket").orderBy(F.xxhash64("bucket", "node")).rowsBetween(1, count)
    near = rows.withColumn("near", F.collect_list(F.struct("node", "component")).over(following))
    others = F.filter("near", lambda other: other["component"] != F.col("component"))
    return near.select("node", F.explode(others["node"]).alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _links(pairs: DataFrame, values: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """The pairs (a, b) whose values are alike."""
    one, two = values.toDF("a", "one"), values.toDF("b", "two")
    return pairs.join(one, "a").join(two, "b").where(alike(F.col("one"), F.col("two"))).select("a", "b")


def _unsettled(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Rows of the buckets that still hold more than one component."""
    placed = rows.select("bucket", "node").join(components, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return placed.join(mixed.select("bucket"), "bucket")


def _cross_links(rows: DataFrame, values: DataFrame, alike: Callable[[Column, Column], Column]) -> DataFrame:
    """(a, b) for members of a bucket that are alike but lie in different components."""
    valued = rows.join(values, "node")
    one = valued.toDF("a", "bucket", "of_a", "one")
    two = valued.toDF("b", "bucket", "of_b", "two")
    return one.join(two, (one["bucket"] == two["bucket"]) & F.expr("of_a < of_b") & alike(
        F.col("one"), F.col("two"))).select("a", "b")
