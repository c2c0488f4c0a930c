"""Ranks and top-k within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def rank_within(df: DataFrame, group, metric: str, name: str = "rank") -> DataFrame:
    """Rank rows by descending ``metric`` within ``group``.

    Equal values share a rank and the next rank skips (10, 10, 5 rank 1, 1, 3);
    NULL metrics rank after all others. The window is partitioned by the
    group, so each group is ranked in its own task.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(metric).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w))


def top_k(df: DataFrame, metric: str, k: int = 10, tie_break: str | None = None) -> DataFrame:
    """The ``k`` rows with the greatest ``metric`` (NULLs last), ties broken by ``tie_break``.

    Spark plans ``orderBy(...).limit(k)`` as a top-k per task followed by a
    merge of at most ``k`` rows per task, so nothing is sorted globally.
    """
    order: list[Column] = [F.col(metric).desc_nulls_last()]
    if tie_break:
        order.append(F.col(tie_break).asc())
    return df.orderBy(*order).limit(k)
