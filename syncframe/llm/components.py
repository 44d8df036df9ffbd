"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncframe.llm.cells import join_split
from syncframe.sources.workspace import new_run_dir, write_table


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id it is connected to, for every id in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, and then its smaller ones, to the smallest node it knows.  The links
    never grow in number, and each round is written before the next one reads it.
    """
    run = new_run_dir(links.sparkSession, "components")
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = write_table(links.where("a != b").select(larger, smaller).distinct(), f"{run}/0")
    state, turn = _state(current), 0
    while True:
        turn += 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        current = write_table(_to_smallest(both, "b > a"), f"{run}/{turn}-larger")
        step = _to_smallest(current, "true", keep_node=True)
        current = write_table(step, f"{run}/{turn}-smaller")
        state, before = _state(current), state
        if state == before:
            break
    return current.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        current.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )


def _to_smallest(links: DataFrame, which: str, keep_node: bool = False) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` for which ``which`` holds to the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = join_split(links.where(which), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if keep_node:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
