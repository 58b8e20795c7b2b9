"""Operators for the file change feed, whose events may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crystal_screen.operators.ordering import top_per_group

IS_PUT = "op = 'put'"
IS_CHANGE = "op IN ('put', 'delete')"
# Orders changes to the same path: a higher version is newer.
VERSION_EXPR = "struct(event_ts, event_id)"


def get_latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest put or delete event for each path."""
    return top_per_group(
        events.filter(IS_CHANGE), ["path"], [expr(VERSION_EXPR).desc()], 1
    ).drop("rank")
