"""Reading the Parquet tables of a crawl snapshot.

Each table is one Parquet dataset named ``<table>.parquet`` under a root
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_bucketed(
    df: DataFrame, path: str, columns: list[str], buckets: int, name_hint: str = "table", spread: Column | None = None
) -> DataFrame:
    """Store ``df`` as a table bucketed on ``columns`` and read it back.

    A bucketed scan reports its hash layout to the planner, so joins and
    aggregations on ``columns`` against data shuffled into the same number of
    partitions need no exchange on this side. Plain files or checkpoints read
    back without that layout. The table is external: its files live at
    ``path`` (a shared folder) and survive the loss of any executor. ``spread``
    splits a bucket's rows over several tasks and files by its values.
    """
    import uuid

    spark = df.sparkSession
    table = f"linkrank_{name_hint}_{uuid.uuid4().hex[:12]}"
    by_bucket = columns if spread is None else [F.pmod(F.hash(*columns), F.lit(buckets)), spread]
    (
        df.repartition(buckets, *by_bucket)
        .write.bucketBy(buckets, *columns)
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)
