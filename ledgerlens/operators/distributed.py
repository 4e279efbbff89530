"""Building blocks that keep plans balanced when one key is very hot.

* :func:`join_small` broadcasts the small side of a join only after checking
  its size, and otherwise salts the join so a hot key spreads over tasks.
* :func:`number_within` numbers the rows of each group in a given order
  without ever putting a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import stored

# Row bound under which a dimension or mapping table is broadcast.
BROADCAST_MAX_ROWS = 2_000_000
# Number of salt buckets used when a join side is too large to broadcast.
JOIN_SALTS = 32


_PROBED: dict[tuple[int, int], bool] = {}


def at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The probe reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.  The answer is remembered per plan, so a
    table probed by several jobs of one session is counted once.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _PROBED:
        _PROBED[key] = df.limit(max_rows + 1).count() <= max_rows
    return _PROBED[key]


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` is small enough to broadcast: at most ``max_rows`` rows."""
    return at_most_rows(df, max_rows)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | Column,
    how: str,
    *,
    max_rows: int = BROADCAST_MAX_ROWS,
    salts: int = JOIN_SALTS,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    When ``small`` fits the broadcast bound it is broadcast, so ``big`` is
    never shuffled.  Otherwise both sides are salted: each ``big`` row picks
    one of ``salts`` buckets from a hash of the whole row and ``small`` is
    replicated to every bucket, so a key holding a third of ``big`` is split
    over ``salts`` tasks.  This is exact for inner, left, semi and anti joins
    because every ``big`` row still meets every matching ``small`` row once.

    ``on`` is a list of column names; with ``null_safe`` nulls match nulls.
    """
    keys = list(on) if not isinstance(on, Column) else None
    if keys is None:
        raise TypeError("join_small takes a list of key column names")
    if fits_broadcast(small, max_rows):
        return _join(big, F.broadcast(small), keys, how, null_safe, [])
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return _join(salted_big, salted_small, keys, how, null_safe, ["_salt"]).drop("_salt")


def _join(big, small, keys, how, null_safe, extra):
    if not null_safe:
        return big.join(small, keys + extra, how)
    renamed = small.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys + extra],
        *[c for c in small.columns if c not in keys + extra],
    )
    cond = None
    for k in keys:
        term = big[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    for k in extra:
        cond = cond & (big[k] == renamed[f"_r_{k}"])
    joined = big.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys + extra])


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group in ``order_cols`` order.

    Equivalent to ``row_number()`` over ``partitionBy(group_cols)``, but a
    window would load a whole group into one task.  Here the rows are range
    partitioned on (group, order), so a hot group is spread over many tasks;
    each task numbers its slice locally, and the slice sizes per group become a
    small table whose running sum gives each slice's offset.  The sliced rows
    are saved once, because both uses must see the very same slices.
    ``order_cols`` should make the order total; rows that tie get consecutive
    numbers in an arbitrary order.
    """
    group = [F.col(c) for c in group_cols]
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = stored(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    slices = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).drop("_n")
    # The slice table has one row per (task, group); adaptive execution turns
    # this into a broadcast join once it has measured that table.
    numbered = ranged.join(offsets, ["_pid", *group_cols], "inner")
    return numbered.withColumn(
        name, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("int")
    ).drop("_pid", "_mid", "_first", "_offset")


def first_per_key(df: DataFrame, key: Sequence[str], order: str = "_row_order") -> DataFrame:
    """One row per ``key``: the first in ``order`` (the stored position when
    the table was read with ``keep_order``), any copy when there is no order.

    ``min_by`` aggregates map-side, so a key repeated across a third of the
    rows still reduces in every task before the shuffle.
    """
    if order not in df.columns:
        return df.dropDuplicates(list(key))
    others = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first")).select(*key, "_first.*")
