"""Groups of linked items: links found through shared buckets, and connected components.

Both work on links as rows. Nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medtrail.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``item`` and ``component`` (the smallest item reachable) of all ends of ``links(a, b)``.

    Each round gives every item the smallest label among its neighbours and then
    the label of that label, so long chains shrink fast. The neighbour minimum is
    summed up before the shuffle, so an item with very many links is no burden.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = both.groupBy(F.col("a").alias("item")).agg(F.min("b").alias("low"))
    labels = stored(labels.select("item", F.least("item", "low").alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("item")).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("item") == F.col("a")).select(
            "item", F.col("component").alias("was"), F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("item").alias("via"), F.col("component").alias("further"))
        stepped = stored(lower.join(jump, F.col("lower") == F.col("via"), "left").select(
            "item", F.least("lower", "further").alias("component"), "was"), "labels")
        labels = stepped.select("item", "component")
        if stepped.where("component < was").isEmpty():
            return labels


def bucket_components(members: DataFrame, verify: Callable[[DataFrame], DataFrame],
                      refine: Callable[[DataFrame], DataFrame], rounds: int = 2) -> DataFrame:
    """``item`` and ``component`` of all items that verified links join to others.

    ``members`` has distinct rows ``item, bucket``; ``verify`` takes candidate pairs
    ``a, b`` and returns those that are truly linked. Pairs within a bucket are not
    written out: each bucket names a hub, the member that shares buckets with the most
    others, and only pairs with the hub are verified. The original of many altered copies
    shares the most buckets, so this joins nearly all of a group.

    Two members may be linked with each other but not with their hub. What they share is
    then something that the hub lacks, or they lack the same thing. ``refine`` takes rows
    ``item, hub`` and returns new rows ``item, bucket``, where such members meet again by
    their differences from the hub. New buckets that hold several components are treated
    in the same way. Each round finds nearly all links that the last one left, so a few
    ``rounds`` are enough; every round writes a number of rows in proportion to the items.
    """
    links = tried = None
    labels = None
    best = F.max_by("item", F.struct("weight", -F.col("item")))
    for left in reversed(range(rounds)):
        if labels is not None:
            members = members.join(labels, "item", "left").withColumn("component", F.coalesce("component", "item"))
        else:
            members = members.withColumn("component", F.col("item"))
        sizes = (members.groupBy("bucket").agg(F.count("*").alias("count"), F.min("component").alias("low"),
                                               F.max("component").alias("high"))
                 .where("low < high").select("bucket", "count"))
        shared = stored(members.join(sizes, "bucket").select("item", "bucket", "count"), "shared")
        weight = shared.groupBy("item").agg(F.sum("count").alias("weight"))
        shared = stored(shared.select("item", "bucket").join(weight, "item"), "shared")
        hubs = shared.groupBy("bucket").agg(best.alias("hub"))
        stars = shared.join(hubs, "bucket").where("item != hub").select("item", "hub").distinct()
        if tried is not None:
            stars = stars.join(tried, ["item", "hub"], "left_anti")
        stars = stored(stars, "stars")
        if stars.isEmpty() and labels is not None:
            break
        tried = stars if tried is None else tried.union(stars)
        found = stored(verify(_pairs(stars)), "links")
        if labels is None or not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connected_components(links)
        if left:
            members = stored(refine(stars), "members")
    return labels


def _pairs(stars: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of the columns ``item`` and ``hub``."""
    return stars.select(F.least("item", "hub").alias("a"), F.greatest("item", "hub").alias("b")).distinct()
