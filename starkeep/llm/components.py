"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import save


def _with_least(links: DataFrame) -> DataFrame:
    """Each (node, other) with the least neighbour of ``node``, itself included."""
    least = links.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("least"))
    return links.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its least one."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    found = _with_least(links)
    return found.select("node", F.col("least").alias("other")).union(
        found.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node != other")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, other) but the components' own.

    A component is named by its least node. Large and small stars alternate until nothing
    changes, which takes rounds in the order of the logarithm of a component's size. Each
    round's links are stored in the shared folder.
    """
    now = save(
        links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(),
        "links",
    )
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "other")))
    before, after = None, now.select(state).first()
    while before != after:
        now = save(_small_star(_large_star(now).distinct()).distinct(), "links")
        before, after = after, now.select(state).first()
    return now.withColumnRenamed("other", "component")
