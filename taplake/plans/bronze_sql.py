"""DuckDB reference queries for the bronze tables."""

from taplake.plans.sql_parts import (
    BASELINE_AND_LATEST_CTES,
    CLEAN_RECORD_COLUMNS_SQL,
    LATEST_SNAPSHOT,
    RECORD_COLUMNS_SQL,
    SNAPSHOT_CTES,
    VALUES_STRUCT,
    latest_rows_sql,
    merge_sql,
)

LANDING_TO_BRONZE = f"with {BASELINE_AND_LATEST_CTES} select {CLEAN_RECORD_COLUMNS_SQL}, status from {merge_sql()}"

LANDING_TO_BRONZE_PREVIOUS_DAY = f"""
    with aged as (
        select *, dense_rank() over (partition by feed_id order by snapshot_date desc) as age from landing_records
    ),
    feeds as (
        select feed_id, max(snapshot_date) as run_date, max(snapshot_date) filter (age = 2) as previous_date
        from aged group by feed_id
    ),
    old as {latest_rows_sql("aged", "feed_id, id", "age = 2")},
    new as {latest_rows_sql("aged", "feed_id, id", "age = 1")}
    select feed_id, run_date, previous_date, {CLEAN_RECORD_COLUMNS_SQL}, status
    from {merge_sql("feed_id, id")} join feeds using (feed_id)
"""

BRONZE_UPSERT = f"""
    with old as (select * from bronze_breweries where status <> 'deleted'),
    new as (select {CLEAN_RECORD_COLUMNS_SQL} from {LATEST_SNAPSHOT})
    select {RECORD_COLUMNS_SQL}, status from {merge_sql()}
    union all
    select {RECORD_COLUMNS_SQL}, status from bronze_breweries anti join new using (id) where status = 'deleted'
"""

BRONZE_BACKFILL = f"""
    with {SNAPSHOT_CTES},
    seen as (
        select id, step, record from snapshots
        union all select id, 0, {VALUES_STRUCT} from {latest_rows_sql("baseline_records")}
    ),
    changes as (
        select id, snapshot_date, step, today.record is not null and earlier.record is not null as is_update
        from seen today full join (select id, step + 1 as step, record from seen) earlier using (id, step)
             join calendar using (step)
        where today.record is distinct from earlier.record
    ),
    totals as (
        select id, max(snapshot_date) as last_change_date, count(*) as change_count,
               bool_or(is_update and step = (select count(*) from calendar)) as just_updated
        from changes group by id
    )
    select {CLEAN_RECORD_COLUMNS_SQL},
           case when step < (select count(*) from calendar) then 'deleted' when just_updated then 'updated'
                else 'ok' end as status,
           last_change_date, coalesce(change_count, 0) as change_count
    from (select id, step, unnest(record) from seen qualify step = max(step) over (partition by id))
         left join totals using (id)
"""
