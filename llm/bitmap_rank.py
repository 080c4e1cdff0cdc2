"""Places of rows in id order within their group, read from bitmaps.

Each group has a bitmap of its ids, kept as those 64-bit words that are not
empty. Spark merges the tasks' words with a bitwise or. A directory counts the
bits before each word, so a row's place takes one look-up and a bit count, and
the rows themselves are not sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.running import in_order, running_sums

# Words to a block of the directory, as a power of 2.
BLOCK_BITS = 9


def _shifted(value: int, place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("long"), place.cast("int"))


def with_places(rows: DataFrame, group: str, id_column: str, tie: str) -> DataFrame:
    """Add each row's ``slot``, from 0, by ascending id within its group.

    ``group`` is never null. Rows that repeat an id of their group, and then
    those without an id, come after all others, by id and ``tie``.
    """
    columns = [*rows.columns, "slot"]
    word, place = F.shiftright(id_column, 6), F.col(id_column).bitwiseAND(63)
    rows = rows.withColumn("_word", word)
    words = rows.where(F.col(id_column).isNotNull()).groupBy(group, "_word").agg(F.bit_or(_shifted(1, place)).alias("_bits"), F.count("*").alias("_rows"))
    words = words.withColumns({"_block": F.shiftright("_word", BLOCK_BITS), "_set": F.bit_count("_bits").cast("long")}).checkpoint()
    blocks = in_order(words.groupBy(group, "_block").agg(F.sum("_set").alias("_all")), group, "_block")
    blocks = running_sums(blocks, group, {"_to": F.col("_all")}).select(group, "_block", (F.col("_to") - F.col("_all")).alias("_base"))
    in_block = Window.partitionBy(group, "_block").orderBy("_word").rowsBetween(Window.unboundedPreceding, 0)
    directory = words.withColumn("_to", F.sum("_set").over(in_block)).join(blocks, [group, "_block"])
    directory = directory.select(group, "_word", "_bits", (F.col("_base") + F.col("_to") - F.col("_set")).alias("_before"))
    below = F.bit_count(F.col("_bits").bitwiseAND(F.bitwise_not(_shifted(-1, place)))).cast("long")

    counts = words.agg(F.sum("_rows"), F.sum("_set")).first()
    if counts[0] == counts[1] and rows.where(F.col(id_column).isNull()).isEmpty():
        return rows.join(directory, [group, "_word"]).withColumn("slot", F.col("_before") + below).select(*columns)

    key = F.concat_ws("/", group, F.coalesce(F.col(id_column).cast("string"), F.lit("none")))
    rows = in_order(rows.withColumn("_key", key), "_key", tie)
    rows = running_sums(rows, "_key", {"_copy": F.lit(1).cast("long")}).drop("part", "at").checkpoint()
    first = (F.col("_copy") == 1) & F.col(id_column).isNotNull()
    known = rows.where(first).join(directory, [group, "_word"]).withColumn("slot", F.col("_before") + below)
    late = in_order(rows.where(~first), group, F.col(id_column).asc_nulls_last(), tie)
    late = running_sums(late, group, {"slot": F.lit(1).cast("long")}).join(words.groupBy(group).agg(F.sum("_set").alias("_all")), group, "left")
    late = late.withColumn("slot", F.col("slot") + F.coalesce("_all", F.lit(0)) - 1)
    return known.select(*columns).unionByName(late.select(*columns))
