"""Rank state and rank outputs as text lines.

Formats:

* state text: ``id<TAB>next,rank``; the sink (id 0) writes its successor as
  the token ``dummy``, and any other vertex without a successor as ``null``;
* rank TSV: ``id<TAB>rank``;
* rank tuples: ``(id,rank)``.

Ranks are written as the shortest decimal that reads back to the same
double, as the JVM prints doubles (E notation below 1e-3 and from 1e7 up).
Parsing is strict and runs as column expressions: a line is well formed only
when it matches the format exactly, and every other line is reported with
its position rather than silently dropped. Writers refuse an existing
output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.columns import double_text
from linkrank.sources.paths import checkpoint_root

SINK_TOKEN = "dummy"
NULL_TOKEN = "null"

# id TAB next , rank -- with next digits or a token, rank a finite decimal.
_STATE_LINE = (
    r"\A[0-9]+\t(?:[0-9]+|dummy|null),"
    r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
)
_MAX_DOUBLE = 1.7976931348623157e308


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Add ``well_formed, id, next, rank`` to rows holding a ``line`` column."""
    line = F.col("line")
    body = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    # One match tests the format, and a matching line is cut at its only tab and comma.
    # Spark may evaluate each column several times, which is cheap without further patterns.
    after_tab = F.substring_index(body, "\t", -1)
    parsed = lines.select(
        "*",
        body.rlike(_STATE_LINE).alias("_matched"),
        F.substring_index(body, "\t", 1).try_cast("bigint").alias("id"),
        F.substring_index(after_tab, ",", 1).alias("_next_text"),
        F.substring_index(after_tab, ",", -1).try_cast("double").alias("rank"),
    )
    next_id = F.when(
        F.col("_next_text").isin(SINK_TOKEN, NULL_TOKEN), F.lit(None).cast("bigint")
    ).otherwise(F.col("_next_text").try_cast("bigint"))
    good = (
        F.col("_matched")
        & F.col("id").isNotNull()
        & F.col("rank").isNotNull()
        & (F.abs(F.col("rank")) <= F.lit(_MAX_DOUBLE))
        & (F.col("_next_text").isin(SINK_TOKEN, NULL_TOKEN) | next_id.isNotNull())
        & ((F.col("_next_text") == SINK_TOKEN) == (F.col("id") == 0))
    )
    row = F.when(good, F.struct("id", next_id.alias("next"), "rank")).alias("_row")
    return parsed.select(*lines.columns, row).select(
        *lines.columns, F.col("_row").isNotNull().alias("well_formed"), "_row.id", "_row.next", "_row.rank"
    )


def read_state_text(lines: DataFrame) -> DataFrame:
    """Well-formed state lines as typed rows ``line_id, id, next, rank``."""
    return parse_state_lines(lines).where("well_formed").select("line_id", "id", "next", "rank")


def validate_state_text(lines: DataFrame) -> DataFrame:
    """Every line a rank run must refuse: ``line_id, shard, line, reason``.

    ``malformed`` for a line that is not well formed; ``repeated_id`` for
    every well-formed line whose id occurs on more than one well-formed line.
    """
    return _refused(parse_state_lines(lines))


def _refused(parsed: DataFrame) -> DataFrame:
    malformed = parsed.where(~F.col("well_formed")).select(
        "line_id", "shard", "line", F.lit("malformed").alias("reason")
    )
    good = parsed.where("well_formed")
    repeated_ids = (
        good.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("id")
    )
    repeated = good.join(repeated_ids, "id").select(
        "line_id", "shard", "line", F.lit("repeated_id").alias("reason")
    )
    return malformed.unionByName(repeated)


class RejectedStateLine(ValueError):
    """A rank run met a state line it must refuse."""


def accepted_state(lines: DataFrame, on_rejected: str = "fail") -> tuple[DataFrame, DataFrame]:
    """The accepted state ``id, next, rank`` and the rejected lines.

    ``on_rejected="fail"`` raises :class:`RejectedStateLine` naming one
    rejected ``line_id`` when there is any; ``"keep_apart"`` returns the
    rejected lines beside the accepted state for the caller to store.
    """
    if on_rejected not in ("fail", "keep_apart"):
        raise ValueError(f"unknown on_rejected mode {on_rejected!r}")
    checkpoint_root(lines.sparkSession)
    parsed = parse_state_lines(lines).checkpoint()  # every user of the state reads the parsed lines
    rejected = _refused(parsed)
    if on_rejected == "fail":
        first = rejected.orderBy("line_id").select("line_id", "reason").limit(1).collect()
        if first:
            raise RejectedStateLine(
                f"state line {first[0]['line_id']} is rejected ({first[0]['reason']})"
            )
    state = parsed.where("well_formed").join(rejected.select("line_id"), "line_id", "left_anti").select(
        "id", "next", "rank"
    )
    return state.checkpoint(), rejected


def state_line(state: DataFrame) -> F.Column:
    """The text line of a state row ``id, next, rank``."""
    next_text = F.coalesce(
        F.col("next").cast("string"),
        F.when(F.col("id") == 0, F.lit(SINK_TOKEN)).otherwise(F.lit(NULL_TOKEN)),
    )
    return F.concat(
        F.col("id").cast("string"), F.lit("\t"), next_text, F.lit(","), double_text("rank")
    )


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row to a new folder; an existing folder is an error."""
    lines.select(column).write.mode("errorifexists").text(path)


def write_state_text(state: DataFrame, path: str, ordered: bool = False) -> DataFrame:
    """Write state rows as ``id<TAB>next,rank`` lines; returns ``id, line``.

    ``ordered`` sorts the lines by id compared as text across the part files
    (a range-partitioned sort), as a shuffle on text keys delivers them.
    """
    out = state.select("id", state_line(state).alias("line"))
    if ordered:
        out = out.sort(F.col("id").cast("string"))
    write_lines(out, path)
    return out


def rank_tsv_line() -> F.Column:
    return F.concat(F.col("id").cast("string"), F.lit("\t"), double_text("rank"))


def rank_tuple_line() -> F.Column:
    return F.concat(F.lit("("), F.col("id").cast("string"), F.lit(","), double_text("rank"), F.lit(")"))


def write_rank_tsv(ranks: DataFrame, path: str) -> None:
    """Write ``id, rank`` rows as ``id<TAB>rank`` lines (no header, no sink)."""
    write_lines(ranks.where(F.col("id") != 0).select(rank_tsv_line().alias("line")), path)


def write_rank_tuples(ranks: DataFrame, path: str) -> None:
    """Write ``id, rank`` rows as ``(id,rank)`` lines."""
    write_lines(ranks.select(rank_tuple_line().alias("line")), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of a folder as ``line_id, shard, line``.

    ``shard`` is the part file's name and ``line_id`` a unique id that grows
    with the position in the file.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("shard"),
        F.col("value").alias("line"),
    )


def read_rank_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id<TAB>rank`` lines back as ``id, rank``; a bad line is an error."""
    parts = F.split(F.col("value"), "\t")
    rows = spark.read.text(path).select(
        "value",
        F.when(F.size(parts) == 2, parts.getItem(0).try_cast("bigint")).alias("id"),
        F.when(F.size(parts) == 2, parts.getItem(1).try_cast("double")).alias("rank"),
    )
    return _require_parsed(rows, "rank TSV")


def read_rank_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(id,rank)`` lines back as ``id, rank``; a bad line is an error."""
    pattern = r"\A\(([0-9]+),([^,()]+)\)\z"
    rows = spark.read.text(path).select(
        "value",
        F.regexp_extract("value", pattern, 1).try_cast("bigint").alias("id"),
        F.regexp_extract("value", pattern, 2).try_cast("double").alias("rank"),
    )
    return _require_parsed(rows, "rank tuple")


def _require_parsed(rows: DataFrame, what: str) -> DataFrame:
    bad = F.col("id").isNull() | F.col("rank").isNull()
    return rows.select(
        F.when(bad, F.raise_error(F.concat(F.lit(f"malformed {what} line: "), F.col("value"))))
        .otherwise(F.col("id"))
        .alias("id"),
        "rank",
    )
