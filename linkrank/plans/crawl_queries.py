"""Crawl hygiene and change-feed queries, each ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes, quality
from linkrank.sources.paths import is_complete, list_children, new_job_folder, path_exists
from linkrank.sources.tables import read_table


# Most files that one run adds to a crawl day.
FILES_PER_DAY = 8


def ingest_links_job(web_links: DataFrame, table_dir: str) -> DataFrame:
    """Load crawl records into the edge table ``<table_dir>/edges``
    (partitioned by ``crawl_day``) and unresolved ones into
    ``<table_dir>/quarantine``.

    Only records whose ``link_id`` the table does not hold yet are appended,
    checked per crawl day so that only the days present in the input are
    read; running the job again on the same input, or on input that adds
    only already-seen records, leaves both tables unchanged.
    """
    spark = web_links.sparkSession
    table_dir = table_dir.rstrip("/")
    schemas = {}
    for name, rows in (
        ("edges", quality.crawl_records(web_links)),
        ("quarantine", quality.unresolved_records(web_links)),
    ):
        path = f"{table_dir}/{name}"
        if path_exists(spark, path) and is_complete(spark, path):
            seen = spark.read.schema(rows.schema).parquet(path).select("crawl_day", "link_id")
            rows = rows.join(seen, ["crawl_day", "link_id"], "left_anti")
        schemas[name] = rows.schema
        few_files = rows.repartition("crawl_day", F.pmod(F.xxhash64("link_id"), F.lit(FILES_PER_DAY)))
        few_files.write.mode("append").partitionBy("crawl_day").parquet(path)
    return spark.read.schema(schemas["edges"]).parquet(f"{table_dir}/edges")


def ingest_links(spark: SparkSession, root: str) -> DataFrame:
    """Clean edge table: one row per resolved crawl record, with its UTC crawl day."""
    out = ingest_links_job(read_table(spark, root, "web_links"), new_job_folder(spark, "ingest"))
    return out.select(
        "link_id", "src_id", "dst_id", "crawled_at", "ingested_at", F.col("crawl_day").cast("date")
    )


def quarantine_links(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_links(
        read_table(spark, root, "web_links"), read_table(spark, root, "web_nodes")
    )


def dedupe_crawl_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_report(read_table(spark, root, "web_links"))


def crawl_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.crawl_day_summary(read_table(spark, root, "web_links"))


def late_link_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_link_arrivals(read_table(spark, root, "web_links"))


def canonicalize_page_urls(spark: SparkSession, root: str) -> DataFrame:
    return quality.canonical_pages(read_table(spark, root, "web_nodes"))


def resolve_link_targets(spark: SparkSession, root: str) -> DataFrame:
    return quality.resolve_link_targets(
        read_table(spark, root, "web_links"), read_table(spark, root, "web_nodes")
    )


def host_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    return quality.normalize_hosts(read_table(spark, root, "hosts"))


def seed_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_seeds(
        read_table(spark, root, "trust_seeds"), read_table(spark, root, "web_nodes")
    )


def invalid_change_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_change_records(read_table(spark, root, "link_changes"))


class VersionedTable:
    """A table kept as numbered, immutable versions ``<root>/version-NNNNN``.

    Writing a new version never touches the previous one; the current
    version is the newest one whose write committed. This makes a merge
    "in place" for readers while a crashed merge leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        return sorted(
            int(name.split("-")[1])
            for name in list_children(self.spark, self.root)
            if name.startswith("version-")
            and is_complete(self.spark, f"{self.root}/{name}")
        )

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/version-{versions[-1]:05d}")

    def commit(self, df: DataFrame) -> DataFrame:
        names = [n for n in list_children(self.spark, self.root) if n.startswith("version-")]
        nxt = max((int(n.split("-")[1]) for n in names), default=-1) + 1
        path = f"{self.root}/version-{nxt:05d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def merge_link_changes_job(
    table: VersionedTable, link_changes: DataFrame, base: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Merge the change feed into the edge table and return its present pairs
    (``src_id, dst_id, source``) and the number of ignored change records.

    The table keeps the winning change of every pair, removed pairs included,
    so feeds may be merged in any order and any number of times. ``base``
    seeds an empty table; any change outranks it.
    """
    current = table.current()
    if current is None:
        if base is None:
            raise ValueError("the edge table is empty and no base was given")
        current = base.select("src_id", "dst_id", *(F.lit(v).cast(t).alias(c) for c, t, v in (("present", "boolean", True), ("last_change_id", "bigint", None), ("last_event_time", "timestamp", None))))
    merged = table.commit(changes.merge_winners(current, changes.latest_changes(quality.valid_changes(link_changes))))
    source = F.when(F.col("last_change_id").isNull(), "base").otherwise("change")
    return merged.where("present").select("src_id", "dst_id", source.alias("source")), changes.ignored_change_count(link_changes)


def upsert_link_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs present after merging the change feed into the crawl's pairs."""
    table = VersionedTable(spark, new_job_folder(spark, "edge-table"))
    base = changes.base_pairs(read_table(spark, root, "web_links"))
    merged, _ = merge_link_changes_job(table, read_table(spark, root, "link_changes"), base)
    return merged
