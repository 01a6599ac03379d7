"""Change data capture and SCD Type 2 history over a series of snapshots.

The input has one row per key and snapshot, and a ``step`` column with the snapshot's index in its
calendar. A window over one key therefore holds at most one row per date, and the whole history is
compared in one shuffle instead of one join per pair of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def track_changes(
    snapshots: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compare each row with the previous row for the same key and classify the change.

    Adds the structs ``current`` and ``previous`` of the compared fields, ``previous_step``,
    ``change_type`` (inserted, updated or unchanged) and ``then_absent``, which is true when the key is
    missing from the next step. A key that reappears after a gap counts as inserted.
    """
    key_window = Window.partitionBy(*keys).orderBy("step")
    step = F.col("step")
    with_previous = snapshots.withColumn("current", F.struct(*fields)).withColumns(
        {
            "previous": F.lag("current").over(key_window),
            "previous_step": F.lag("step").over(key_window),
            "then_absent": ~F.lead("step").over(key_window).eqNullSafe(step + 1),
        }
    )
    change_type = (
        F.when(~F.col("previous_step").eqNullSafe(step - 1), "inserted")
        .when(F.col("previous") != F.col("current"), "updated")
        .otherwise("unchanged")
    )
    return with_previous.withColumn("change_type", change_type)


def change_events(changes: DataFrame, last_step: int) -> DataFrame:
    """Return the tracked rows, plus a ``deleted`` event at each step where a key disappears."""
    current_event = F.struct("step", "change_type")
    delete_event = F.struct(
        (F.col("step") + 1).alias("step"), F.lit("deleted").alias("change_type")
    )
    is_deleted_next = F.col("then_absent") & (F.col("step") < last_step)
    events = F.when(is_deleted_next, F.array(current_event, delete_event)).otherwise(
        F.array(current_event)
    )
    other_columns = [
        column for column in changes.columns if column not in ("step", "change_type")
    ]
    return changes.select(*other_columns, F.inline(events))


def versions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 table with one row per key and run of consecutive identical snapshots.

    The result has the compared fields, ``version_no``, ``from_step`` and the exclusive ``to_step``. Only the
    rows that start or end a version are needed, and the partitioning from ``track_changes`` is reused.
    """
    key_window = Window.partitionBy(*keys).orderBy("step")
    step = F.col("step")
    is_new_version = F.col("change_type") != "unchanged"
    end_from_next_row = F.lead(F.when(is_new_version, step).otherwise(step + 1)).over(
        key_window
    )
    return (
        changes.filter(is_new_version | F.col("then_absent"))
        .withColumns(
            {
                "version_no": F.count_if(is_new_version).over(key_window).cast("int"),
                "to_step": F.when(F.col("then_absent"), step + 1).otherwise(
                    end_from_next_row
                ),
            }
        )
        .filter(is_new_version)
        .select(*keys, "current.*", "version_no", step.alias("from_step"), "to_step")
    )
