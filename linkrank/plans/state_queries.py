"""Queries over a saved rank state (``rank_state_lines``), each ``(spark, root)``.

The state is read from its raw lines; the accepted state is every
well-formed line whose id occurs once. These queries rank the accepted state
and keep rejected lines apart (``validate_state_text`` lists them); the jobs
in :mod:`linkrank.plans.jobs` can instead refuse a state with any rejected
line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import deferred
from linkrank.operators.ordering import sort_by_text_key as sort_text
from linkrank.plans import jobs
from linkrank.sources import state_text as text
from linkrank.sources.paths import new_job_folder
from linkrank.sources.tables import read_table

ROUNDS = 10
DAMPING = 0.85


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rank_state_lines")


def _state(spark: SparkSession, root: str) -> DataFrame:
    state, _ = text.accepted_state(_lines(spark, root), "keep_apart")
    return state


def read_state_text(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed state lines as ``line_id, id, next, rank``."""
    return text.read_state_text(_lines(spark, root))


def validate_state_text(spark: SparkSession, root: str) -> DataFrame:
    """Lines a rank run must refuse, with the reason."""
    return text.validate_state_text(_lines(spark, root))


def write_state_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted state as text to a new folder; returns ``id, line``
    as read back from the files."""
    path = new_job_folder(spark, "state-text")
    text.write_state_text(_state(spark, root), path)
    written = text.read_lines(spark, path)
    parsed = text.parse_state_lines(written)
    return parsed.select("id", "line")


def sort_by_text_key(spark: SparkSession, root: str) -> DataFrame:
    """Accepted state rows ordered by id as text, with their position."""
    return sort_text(_state(spark, root)).select("id", "next", "rank", "pos")


def spread_sink_mass(spark: SparkSession, root: str) -> DataFrame:
    return deferred.spread_sink_mass(_state(spark, root))


def emit_messages(spark: SparkSession, root: str) -> DataFrame:
    return deferred.emit_messages(_state(spark, root))


def attach_structure(spark: SparkSession, root: str) -> DataFrame:
    return deferred.attach_structure(deferred.emit_messages(_state(spark, root)))


def deferred_step(spark: SparkSession, root: str) -> DataFrame:
    """One deferred round in both teleport forms."""
    state = _state(spark, root)
    n = deferred.state_vertices(state).count()
    forms = [
        deferred.deferred_step(state, DAMPING, form, n).select(
            F.lit(form).alias("teleport"), "id", "next", "rank"
        )
        for form in deferred.TELEPORTS
    ]
    return forms[0].unionByName(forms[1])


def fold_sink(spark: SparkSession, root: str) -> DataFrame:
    state = _state(spark, root)
    vertices = deferred.state_vertices(state)
    return deferred.fold_sink(state, vertices, vertices.count())


def pagerank_deferred(spark: SparkSession, root: str) -> DataFrame:
    """Ten deferred rounds and the fold, in both teleport forms."""
    state = _state(spark, root)
    forms = [
        deferred.pagerank_deferred(state, ROUNDS, DAMPING, form).select(
            F.lit(form).alias("teleport"), "id", "rank"
        )
        for form in deferred.TELEPORTS
    ]
    return forms[0].unionByName(forms[1])


def deferred_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """The deferred job on the saved state; rejected lines are written
    apart and the accepted state is ranked."""
    return jobs.deferred_rank_job(
        _lines(spark, root), new_job_folder(spark, "deferred-rank"), ROUNDS, DAMPING,
        on_rejected="keep_apart",
    )


def deferred_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """The deferred job writing state text after every round (resumable)."""
    return jobs.deferred_resume_job(
        _lines(spark, root), new_job_folder(spark, "deferred-resume"), ROUNDS, DAMPING,
        on_rejected="keep_apart",
    )
