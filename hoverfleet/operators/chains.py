"""Rows that depend on each other in chains, such as followers of followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoverfleet.session import checkpoint_dir


def broken_chains(links: DataFrame) -> DataFrame:
    """The nodes whose chain ends badly: node.

    ``links`` has the columns node (each once), next and holds: whether ``next`` is good in itself. NULL says
    that this depends on the node of that name, which must be there. A chain that closes to a ring is good.
    Each round follows chains twice as far as the one before.
    """
    checkpoint_dir(links.sparkSession)
    links, before = links.select("node", "next", "holds").checkpoint(), None
    while True:
        waiting = links.where("holds IS NULL").count()
        if not waiting or waiting == before:
            return links.where("NOT holds").select("node")
        ahead = links.select(F.col("node").alias("next"), F.col("next").alias("later"), F.col("holds").alias("then"))
        links, before = links.where("holds IS NOT NULL").unionByName(
            links.where("holds IS NULL").join(ahead, "next").select("node", F.col("later").alias("next"), F.col("then").alias("holds"))
        ).checkpoint(), waiting
