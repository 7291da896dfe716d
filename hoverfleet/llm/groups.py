"""Joining rows with facts about their groups, whatever share of the rows one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, parts: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group. ``groups`` has each key once, and how many rows it has in ``size``.

    At most ``parts`` groups can hold more than one in ``parts`` of all rows, so these are broadcast.
    The others are small enough to be shuffled by key. Rows with a null key or without a group are left out.
    Both tables are read several times, so they should be written ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * parts > total
    crowded = groups.where(large)
    alone = rows.join(F.broadcast(crowded.select(*keys)), keys, "left_anti").join(groups.where(~large), keys)
    return rows.join(F.broadcast(crowded), keys).unionByName(alone)
