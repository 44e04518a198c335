"""Dense integer ids for served rows, without a single-partition stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrips.session import checkpoint_root

_ROW_BITS = 33


def assign_ids(df: DataFrame, start: int = 1, name: str = "id") -> DataFrame:
    """Number the rows ``start .. start + n - 1``, each id used once.

    The input is first cut from its lineage with a reliable checkpoint (in the
    shared checkpoint folder), so its partitions are fixed. Each row's place in
    its partition is added to the number of rows in the partitions before it,
    which come from a table of one short row per partition. The rows are not
    shuffled, and a recomputed task yields the same ids.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        fixed.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + start).alias("_base"))
    )
    placed = fixed.select("*", part.alias("_part"), place.alias("_place"))
    return placed.join(F.broadcast(bases), "_part").select(
        (F.col("_base") + F.col("_place")).alias(name), *[F.col(f"`{c}`") for c in fixed.columns]
    )
