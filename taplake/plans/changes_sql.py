"""DuckDB reference queries for the snapshot diffs."""

from taplake.plans.sql_parts import (
    BASELINE_AND_LATEST_CTES,
    LATEST_DATE,
    LATEST_SNAPSHOT,
    RECORD_COLUMNS_SQL,
    latest_rows_sql,
    merge_sql,
)
from taplake.schema import COORDINATES, VALUE_FIELDS

_DATE_BEFORE = f"(select max(snapshot_date) from landing_records where snapshot_date < {LATEST_DATE})"

SNAPSHOT_DIFF = f"""
    with old as {latest_rows_sql("landing_records", where=f"snapshot_date = {_DATE_BEFORE}")}, new as {LATEST_SNAPSHOT}
    select change_type, {RECORD_COLUMNS_SQL} from {merge_sql()} where change_type <> 'unchanged'
"""

_AGAINST_BASELINE = f"with {BASELINE_AND_LATEST_CTES} select {RECORD_COLUMNS_SQL} from {merge_sql()} where change_type"

DIFF_INSERTED = f"{_AGAINST_BASELINE} = 'inserted'"
DIFF_DELETED = f"{_AGAINST_BASELINE} = 'deleted'"
DIFF_SURVIVORS = f"{_AGAINST_BASELINE} in ('updated', 'unchanged')"
DIFF_UPDATED = f"{_AGAINST_BASELINE} = 'updated'"

_CELL_CHANGES = " union all by name ".join(
    f"""select id, '{field}' as field, old.{field} as old_{kind}, new.{field} as new_{kind}
        from old join new using (id) where old.{field} is distinct from new.{field}"""
    for field in VALUE_FIELDS
    for kind in ["number" if field in COORDINATES else "text"]
)

DIFF_CELLS = f"with {BASELINE_AND_LATEST_CTES} select id, field, old_text, new_text, old_number, new_number from ({_CELL_CHANGES})"

CHANGE_NOTICE = f"""
    with {BASELINE_AND_LATEST_CTES}
    select {LATEST_DATE} as run_date, count(*) filter (change_type = 'inserted') as inserted,
           count(*) filter (change_type = 'updated') as updated, count(*) filter (change_type = 'deleted') as deleted
    from {merge_sql()}
"""
