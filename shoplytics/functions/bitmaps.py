"""Marks on numbered rows, one bit each: small enough to reach every task where the rows themselves are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers share a bitmap by blocks of this many bits.
BLOCK_BITS = 15


def _place(number: Column) -> Column:
    return number.bitwiseAND((1 << BLOCK_BITS) - 1)


def bitmaps(numbers: DataFrame, number: Column) -> DataFrame:
    """The bitmaps of all values of ``number``, which must not be negative; repeats count once."""
    return (numbers.groupBy(F.shiftright(number, BLOCK_BITS).alias("_block"))
            .agg(F.bitmap_construct_agg(_place(number)).alias("_bits")))


def mark(rows: DataFrame, number: Column, marked: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether the row's ``number`` is in the bitmaps ``marked``."""
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(_place(number), 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), number.bitwiseAND(7)).cast("int")
    return (rows.join(F.broadcast(marked), F.shiftright(number, BLOCK_BITS) == F.col("_block"), "left")
            .withColumn(flag, F.coalesce(byte.bitwiseAND(bit) != 0, F.lit(False))).drop("_block", "_bits"))
