"""Gap-free surrogate keys without a single-partition window.

``row_number()`` over an un-partitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted by the key order, each row
gets its position inside its partition, the per-partition row counts (one
small row per partition) are prefix-summed, and the offsets are broadcast
back.  The sorted, position-stamped rows are checkpointed first so both the
counts and the final numbering read the same materialised partitions, which
also keeps the keys stable if an executor is lost and a stage is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

_POSITION_BITS = 33


def surrogate_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Prepend ``name``: 1..N without gaps in the total order ``order``.

    ``order`` should be total (break ties with the remaining columns) so the
    numbering is reproducible; rows equal in every order column receive
    consecutive keys.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    stamped = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window below runs on a table whose size is the
    # partition count, not the data.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    keyed = stamped.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    key = (F.coalesce(F.col("_offset"), F.lit(0)) + pos + 1).cast("bigint").alias(name)
    return keyed.select(key, *cols)
