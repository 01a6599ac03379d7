"""DuckDB reference queries for the landing jobs."""

from taplake.plans.sql_parts import (
    FINITE_RECORD_COLUMNS_SQL,
    IS_LATE,
    LATEST_DATE,
    REQUEST_LOG_CTES,
    TYPED_ELEMENT,
)

API_TO_LANDING = f"""
    with {REQUEST_LOG_CTES}
    select feed_id, run_date, extract_id, page, ordinal, {TYPED_ELEMENT} from landed join served using (extract_id)
"""

JSON_SNAPSHOT_SCAN = f"""
    select snapshot_date, {FINITE_RECORD_COLUMNS_SQL} from landing_records
    union all
    select date '1900-01-01', {FINITE_RECORD_COLUMNS_SQL} from baseline_records
"""

LANDING_DAY_REPLACE = f"""
    select snapshot_date, feed_id, count(*) as records, count(distinct id) as distinct_ids, max(row_id) as max_row_id
    from landing_records where not {IS_LATE} or snapshot_date = {LATEST_DATE}
    group by all
"""

PREVIOUS_SNAPSHOT = f"""
    select feed_id, run_date, count(*) filter (snapshot_date = run_date) as records,
           count(*) filter (snapshot_date = run_date and {IS_LATE}) as late_records,
           max(snapshot_date) filter (snapshot_date < run_date) as previous_date,
           (run_date - previous_date)::int as gap_days
    from landing_records, (select distinct snapshot_date as run_date from landing_records)
    group by feed_id, run_date
"""
