"""Joins that stay balanced when a few keys hold a large share of the rows.

A key holding a third of a table would put a third of the join into one task.
:func:`hot_keys` finds such keys for any number of tables in one action: Spark's
frequent-items sketch goes over each table once, merges like a partial aggregate and
shuffles nothing but the sketches.  With P shuffle partitions an even share of a task
is one part in P of the rows; a key is hot from half of that on, so a table has fewer
than 2 P of them at any size.

:func:`salted_left_join` spreads each hot key of the large side over as many salts as
its share of the rows asks for and copies the matching rows of the small side to every
salt.  Rows without a key match nothing and are spread freely; other keys join as usual.
AQE's skew-join splitting remains the second line of defence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Salts for each even share of a task that a hot key holds.  The hash deals salted pieces
# unevenly to the partitions; small pieces even that out.
PIECES = 16


def _parts(df: DataFrame, parts: int | None) -> int:
    return parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salts(rows: int, total: int, parts: int) -> int:
    """Salts for a key with ``rows`` of ``total`` rows: a power of two, so that few numbers occur."""
    return 2 ** math.ceil(math.log2(max(2.0, PIECES * parts * rows / total)))


def hot_keys(*keyed: tuple[DataFrame, Column], parts: int | None = None) -> list[dict]:
    """For each table and key column: the hot keys, each with the number of its salts.

    The sketch misses no key that holds half an even share of its table.
    """
    tables: dict[int, tuple[DataFrame, list[tuple[str, Column]]]] = {}
    for i, (df, key) in enumerate(keyed):
        tables.setdefault(id(df), (df, []))[1].append((f"k{i}", key))
    parts = _parts(keyed[0][0], parts)
    # The error of the sketch is below 3 / tracked of the rows, and a key must exceed it twice.
    tracked = min(max(16 * parts, 1024), 1_000_000)
    rows = []
    for df, keys in tables.values():
        found = [F.expr(f"approx_top_k({name}, {2 * parts}, {tracked})").alias(name) for name, _ in keys]
        total = [F.count(F.lit(1)).alias(f"n{name}") for name, _ in keys]
        rows.append(df.select(*[key.alias(name) for name, key in keys]).agg(*found, *total))
    seen = rows[0]
    for other in rows[1:]:
        seen = seen.unionByName(other, allowMissingColumns=True)
    seen = seen.collect()

    def of(name: str) -> dict:
        row = next(r for r in seen if r[name] is not None)
        total = row[f"n{name}"]
        return {e["item"]: _salts(e["count"], total, parts) for e in row[name]
                if e["item"] is not None and e["count"] * 2 * parts > total}

    return [of(f"k{i}") for i in range(len(keyed))]


def hot_products(left: DataFrame, left_key: str, right: DataFrame, right_key: str, parts: int | None = None) -> dict:
    """Hot keys of the equi-join ``left ⋈ right``, by the rows that they yield, with their salts.

    A key with k rows on one side and m on the other produces k*m joined rows,
    so a key can overload one task even when neither side alone is hot.
    """
    parts = _parts(left, parts)
    lc = left.groupBy(F.col(left_key).alias("_k")).agg(F.count(F.lit(1)).alias("_l")).where(F.col("_k").isNotNull())
    rc = right.groupBy(F.col(right_key).alias("_k")).agg(F.count(F.lit(1)).alias("_r"))
    counted = lc.join(rc, "_k").select("_k", (F.col("_l") * F.col("_r")).alias("_n"))
    # Fewer than 2 * parts keys can be hot; the sum is taken in the same pass.
    total = Observation()
    most = counted.observe(total, F.sum("_n").alias("rows")).orderBy(F.desc("_n")).limit(2 * parts).collect()
    return {r["_k"]: _salts(r["_n"], total.get["rows"], parts) for r in most
            if r["_n"] * 2 * parts > total.get["rows"]}


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says; the column is dropped.

    The copies come in blocks, so that no array grows with their number.
    """
    block = 4096
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(times) - 1) / block))
    copies = F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(block), F.col(times) - F.col("_block") * block))
    return df.withColumn("_block", F.explode(blocks)).withColumn("_copy", F.explode(copies)).drop(
        "_block", "_copy", times)


def _salts_of(key: Column, hot: dict) -> Column:
    """The number of salts of ``key``: one set lookup for each number that occurs."""
    known = F.when(F.lit(False), F.lit(1))
    for salts in sorted(set(hot.values())):
        known = known.when(key.isin(*[k for k, n in hot.items() if n == salts]), F.lit(salts))
    return known.otherwise(F.lit(1))


def salted_left_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: str, hot: dict,
                     how: str = "left") -> DataFrame:
    """``left ⟕ right`` (or ``how`` = ``inner``) on ``left_key == right[right_key]``
    with the ``hot`` keys salted; ``left`` must be the large side.

    The salt of a left row is a hash of the row itself, so it is the same when a
    task is retried; any salt finds its match because hot right rows are copied
    to all salts.  Equal rows share a salt: count them first and use
    :func:`repeat_rows` after the join where they can be many.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    free = F.pmod(row_hash, F.lit(1 << 30))
    salts = _salts_of(left_key, hot)
    lsalt = F.when(left_key.isNull(), free).when(salts > 1, F.pmod(row_hash, salts)).otherwise(F.lit(0))
    left_s = left.withColumn("_salt_l", lsalt.cast("int"))
    copies = F.explode(F.sequence(F.lit(0), _salts_of(F.col(right_key), hot) - 1)) if hot else F.lit(0)
    right_s = right.withColumn("_salt_r", copies)
    cond = (left_key == right_s[right_key]) & (left_s["_salt_l"] == right_s["_salt_r"])
    return left_s.join(right_s, cond, how).drop("_salt_l", "_salt_r")
