"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``key`` and how many rows share it in ``size``.

    Groups with more than one in ``most`` of all rows, fewer than ``most`` of
    them, are broadcast, so that their rows stay where they are. All others are
    shuffled. ``groups`` is read three times and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * most > total))
    cold = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(cold.join(groups, key))
