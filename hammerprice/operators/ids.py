"""Dense consecutive ids in a given order without a single-partition window.

Rows are range-partitioned on the order key and sorted within partitions;
each row's index inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row index
in the lower 33). The per-partition row counts form a table with one row per
partition, whose running totals give each partition's offset. That small
table is broadcast back. The tagged rows are written to the shared folder
first, so the partition assignment cannot change between the two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hammerprice.session import materialize

_ROW_BITS = 33


def consecutive_ids(rows: DataFrame, order: list[str], base: Column, id_col: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... following ``order`` (ascending, unique keys)."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
    )
    tagged = materialize(tagged, "numbered-rows")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in rows.columns],
        (base + F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(id_col),
    )


def max_id(table: DataFrame, id_col: str = "id") -> Column:
    """Scalar column: the table's largest id, 0 when empty."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("m")).scalar()
