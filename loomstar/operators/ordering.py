"""Gapless row numbers in a total order, without a single-partition sort.

A plain `row_number().over(Window.orderBy(...))` moves every row into one task.
Instead rows are grouped into bounded blocks whose keys follow the same order
(for example `line_no div 2^20`): each block is numbered in its own task, and a
small table of block sizes (one row per block) gives each block's offset.

The block-size table grows with rows / block size, not with the data's content
(1.5 million rows for 10^11 lines), so it is broadcast and the rows are not moved
once more for their offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering block when blocks are cut from a dense position column.
DEFAULT_BLOCK_ROWS = 1 << 16


def position_block(position: Column | str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block number of a non-negative position column: position div block_rows."""
    p = F.col(position) if isinstance(position, str) else position
    return F.floor(p / F.lit(block_rows)).cast("long")


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    blocks: Sequence[tuple[Column, bool]],
    name: str = "row_number",
    start: int = 1,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add `name` = start, start+1, ... following the total order `order`.

    `blocks` are (expression, ascending) pairs forming a coarse prefix of the order:
    sorting by the block keys and then by `order` must give the same total order.
    Block keys may not be null. Every block must be small enough for one task to sort. The rows are needed twice, for
    their numbers and for the sizes of the blocks: `keep` may write them and read them back,
    so that their source is read only once. A caller that knows the rows of each block gives
    them as `sizes`, with the block keys first and the number of rows last.
    """
    block_names = [f"_block_{i}" for i in range(len(blocks))]
    keyed = df.withColumns({n: e for n, (e, _) in zip(block_names, blocks)})
    within = Window.partitionBy(*block_names).orderBy(*order)
    numbered = keep(keyed.withColumn("_in_block", F.row_number().over(within)))

    if sizes is None:
        sizes = numbered.groupBy(*block_names).agg(F.max("_in_block").alias("_size"))
    sizes = sizes.toDF(*block_names, "_size")
    block_order = [
        F.col(n).asc_nulls_first() if asc else F.col(n).desc_nulls_last()
        for n, (_, asc) in zip(block_names, blocks)
    ]
    before = Window.orderBy(*block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *block_names, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    joined = numbered.join(F.broadcast(offsets), on=block_names, how="inner")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_in_block") + F.lit(start - 1)).cast("long")
    ).drop(*block_names, "_in_block", "_offset")
