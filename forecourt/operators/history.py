"""Row history from change data capture (CDC): point-in-time states and their validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from forecourt.operators.ordered import (
    last_non_null,
    previous_value,
    with_running_aggregates,
    total,
)
from forecourt.sources.scratch import materialize


def row_states(snapshot: DataFrame, changes: DataFrame, *attributes: str) -> DataFrame:
    """Return every historical ``state`` of each row: a struct of ``attributes``, or null after a delete.

    ``snapshot`` is the table before any of ``changes``, which come from ``row_changes``. The result also has
    ``id``, ``log_pos`` and ``changed_at``; the last two are null for an initial state, so it sorts first.
    """
    state = struct(*attributes)
    changed_states = changes.select(
        "id", "log_pos", "changed_at", when(~col("deleted"), state).alias("state")
    )
    return changed_states.distinct().unionByName(
        snapshot.select("id", state.alias("state")), allowMissingColumns=True
    )


def with_state_as_of(events: DataFrame, key: str, states: DataFrame) -> DataFrame:
    """Add the ``state``, if any, that the row referenced by ``key`` had just before each event's ``log_pos``.

    This as-of join unions and sorts the events and ``row_states``, so the cost of a hot key is the sum of its
    event and change counts. With a range join it would be their product.
    """
    state_markers = states.select(
        col("id").alias(key), "log_pos", struct("state").alias("_mark")
    )
    timeline = materialize(events.unionByName(state_markers, allowMissingColumns=True))
    is_marker = col("_mark").isNotNull()
    forward_filled = with_running_aggregates(
        timeline,
        [key],
        ["log_pos", is_marker, xxhash64(*events.columns)],
        _last=last_non_null("_mark"),
    )
    return forward_filled.filter(~is_marker).select(*events.columns, "_last.state")


def state_periods(states: DataFrame) -> DataFrame:
    """Return the SCD Type 2 validity periods of each non-null ``state``, numbered per ``id`` as ``period_no``.

    ``valid_from`` is null for an initial state, and ``valid_to`` is null for a current one.
    """
    with_previous = with_running_aggregates(
        materialize(states), ["id"], ["log_pos"], old_state=previous_value("state")
    )
    transitions = materialize(
        with_previous.filter(~col("state").eqNullSafe(col("old_state")))
    )

    # A state transition opens a period, closes the previous one, or both.
    opens_period = col("state").isNotNull()
    closes_period = col("old_state").isNotNull()
    numbered = with_running_aggregates(
        transitions, ["id"], ["log_pos"], opened=total(opens_period.cast("int"))
    )
    boundaries = numbered.unpivot(
        ["id", "state", "changed_at"],
        [
            when(opens_period, col("opened")).alias("start"),
            when(closes_period, col("opened") - opens_period.cast("int")).alias("end"),
        ],
        "border",
        "period_no",
    )
    is_start = col("border") == "start"
    return (
        boundaries.dropna(subset="period_no")
        .groupBy("id", col("period_no").cast("int").alias("period_no"))
        .agg(
            F.max(when(is_start, col("state"))).alias("state"),
            F.max(when(is_start, col("changed_at"))).alias("valid_from"),
            F.max(when(~is_start, col("changed_at"))).alias("valid_to"),
        )
    )
