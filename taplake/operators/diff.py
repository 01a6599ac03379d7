"""Diff two snapshots by key, and merge a snapshot into a table with soft deletes.

Both sides must have unique, non-null keys. ``snapshots.latest_rows`` guarantees this, and leaves its
output partitioned and sorted as required by the diff's single join. Rows are matched on key presence.
Value comparisons are null-safe, and NaN equals NaN.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_TYPES = ("inserted", "updated", "deleted")


def inserted_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``new`` whose key is not in ``old``."""
    return new.join(old, list(keys), "left_anti")


def deleted_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``old`` whose key is not in ``new``."""
    return old.join(new, list(keys), "left_anti")


def surviving_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``new`` whose key is in both snapshots, whether or not they changed."""
    return new.join(old, list(keys), "left_semi")


def updated_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``new`` that differ from the row with the same key in ``old``."""
    return _changed_pairs(old, new, keys).select(*keys, "new.*")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changed rows with ``change_type`` as the first column. Deleted rows keep their old values."""
    merged = _merge(
        _pack_as_struct(old, keys, new.columns, "old").withColumn(
            "_was_live", F.lit(True)
        ),
        new,
        keys,
    )
    return merged.filter(F.col("change_type") != "unchanged").select(
        "change_type", *new.columns
    )


def merge_snapshot(
    target: DataFrame, new: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Upsert ``new`` into ``target``, returning every key with its latest values, ``status`` and ``change_type``.

    Rows missing from ``new`` are kept with status ``deleted``. Changed rows are fully replaced, even by nulls,
    and marked ``updated``; all others, including inserts, are ``ok``. If ``target`` already has a ``status``
    column, its tombstones are carried forward unchanged and a key that reappears counts as an insert.
    The ``carry`` columns of ``target`` are passed through without being compared, and are null for new keys.
    """
    was_live = (
        F.col("status") != "deleted" if "status" in target.columns else F.lit(True)
    )
    old = target.select(
        *keys,
        *carry,
        _values(keys, new.columns).alias("old"),
        was_live.alias("_was_live"),
    )
    status = (
        F.when(F.col("_is_gone"), "deleted")
        .when(F.col("change_type") == "updated", "updated")
        .otherwise("ok")
    )
    return _merge(old, new, keys).select(
        *new.columns, status.alias("status"), "change_type", *carry
    )


def changed_cells(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed field of each key in both snapshots, with the columns of ``cell_changes``."""
    cells = cell_changes("old", "new", new.drop(*keys).dtypes)
    return _changed_pairs(old, new, keys).select(*keys, F.inline(cells))


def cell_changes(old: str, new: str, fields: Sequence[tuple[str, str]]) -> Column:
    """Build an array with one entry per ``field`` that differs between two struct columns.

    ``fields`` holds (name, type) pairs. Floating-point values are reported in ``old_number`` and
    ``new_number``, and all others in ``old_text`` and ``new_text``.
    """

    def build_entry(field: str, data_type: str) -> Column:
        values = (f"{old}.`{field}`", f"{new}.`{field}`")
        nulls = ("null", "null")
        texts, numbers = (
            (nulls, values) if data_type in ("float", "double") else (values, nulls)
        )
        change_struct = F.expr(
            f"struct('{field}' as field, string({texts[0]}) as old_text, string({texts[1]}) as new_text, "
            f"double({numbers[0]}) as old_number, double({numbers[1]}) as new_number)"
        )
        return F.when(_differs(old, new, field), change_struct)

    return F.array_compact(F.array(*(build_entry(*field) for field in fields)))


def changed_fields(old: str, new: str, fields: Sequence[str]) -> Column:
    """Return the sorted, comma-separated names of the fields that differ between two struct columns."""
    return F.concat_ws(
        ",", *(F.when(_differs(old, new, field), field) for field in sorted(fields))
    )


def change_counts(change_types: Sequence[str] = CHANGE_TYPES) -> list[Column]:
    """Return one row-count aggregate per ``change_type``, aliased to that type."""
    return [
        F.count_if(F.col("change_type") == change_type).alias(change_type)
        for change_type in change_types
    ]


def change_summary(changes: DataFrame) -> DataFrame:
    """Summarize a diff or merge as one row of inserted, updated and deleted counts, including zeros."""
    return changes.agg(*change_counts())


def _merge(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    was_live = F.col("_was_live").eqNullSafe(True)
    is_deleted = F.col("new").isNull()
    change_type = (
        F.when(is_deleted, F.when(was_live, "deleted").otherwise("unchanged"))
        .when(~was_live, "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return (
        old.join(
            _pack_as_struct(new, keys, new.columns, "new"), list(keys), "full_outer"
        )
        .withColumns(
            {
                "_row": F.coalesce("new", "old"),
                "_is_gone": is_deleted,
                "change_type": change_type,
            }
        )
        .select(*old.drop("old").columns, "_row.*", "_is_gone", "change_type")
    )


def _changed_pairs(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    pairs = _pack_as_struct(old, keys, new.columns, "old").join(
        _pack_as_struct(new, keys, new.columns, "new"), list(keys)
    )
    return pairs.filter(F.col("old") != F.col("new"))


def _pack_as_struct(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], alias: str
) -> DataFrame:
    return df.select(*keys, _values(keys, columns).alias(alias))


def _values(keys: Sequence[str], columns: Sequence[str]) -> Column:
    return F.struct(*(column for column in columns if column not in keys))


def _differs(old: str, new: str, field: str) -> Column:
    return F.expr(f"{old}.`{field}` is distinct from {new}.`{field}`")
