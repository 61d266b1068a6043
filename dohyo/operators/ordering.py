"""Ordered numbering inside large groups without sorting a group in one task.

``row_number()`` over a window sorts each partition in one task. When a
group can be large (all bouts of a tournament), number it in blocks instead:
count rows per block, turn the block counts into per-group offsets with a
window over the (small) block table, and number rows inside each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_position(df: DataFrame, part: list[str], block_order: list[Column | str],
                     block_cols: list[str], within_order: list[Column | str],
                     name: str = "position") -> DataFrame:
    """1-based place of each row within ``part`` in the order
    ``block_order`` then ``within_order``.

    ``block_cols`` are the columns that define a block (rows with equal
    values share a block); ``block_order`` sorts blocks and may use
    expressions over ``block_cols``.
    """
    keys = [*part, *block_cols]
    blocks = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(*part).orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*keys, F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*keys).orderBy(*within_order)
    return (df.withColumn("_rn", F.row_number().over(inner))
            .join(offsets, keys)
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_off", "_rn"))
