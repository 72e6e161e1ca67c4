"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.frames import staged


def node_name(number: Column, suffix: Column) -> Column:
    """A text that names a node and sorts by ``number`` (a long) first; null comes last."""
    flipped = F.hex(number.cast("long").bitwiseXOR(F.lit(-2**63)))
    return F.concat_ws(":", F.coalesce(F.lpad(flipped, 16, "0"), F.lit("null")), suffix)


def named_id(name: Column) -> Column:
    """The number that ``node_name`` was given."""
    flipped = F.split(name, ":")[0]
    return F.when(flipped != "null", F.conv(flipped, 16, -10).cast("long").bitwiseXOR(F.lit(-2**63)))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node that it can reach: ``node``, ``component``.

    Nodes may be of any type that can be ordered; links with a null end are
    ignored, and so are nodes without a link to another one.  Every round points
    all neighbours of a node to its smallest neighbour, first upwards and then
    downwards (large-star and small-star), until nothing changes.  A component
    becomes a star after a number of rounds logarithmic in its size.  Each round
    is written to the shared work folder; nothing but two sums reaches the driver.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = staged(ends.where("u > v").distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        stars = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = staged(stars.where("u > v").distinct(), "links")
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        down = stars.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        edges = staged(least.select("u", F.col("m").alias("v")).unionByName(down).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Number of links and a sum over their hashes; equal sums mean equal tables."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
