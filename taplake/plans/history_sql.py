"""DuckDB SQL equivalents of the history jobs."""

from taplake.plans.sql_parts import (
    CLEAN_COUNTRY,
    LATEST_DATE,
    RECORD_COLUMNS_SQL,
    SNAPSHOT_CTES,
    latest_rows_sql,
)
from taplake.schema import VALUE_FIELDS

_CHANGED_FIELDS = ", ".join(
    f"if(today.{field} is distinct from earlier.{field}, '{field}', null)"
    for field in sorted(VALUE_FIELDS)
)

_EVENTS_CTE = f"""
    events as (
        select calendar.snapshot_date, step, id,
               case when today.row_id is null then 'deleted' when earlier.row_id is null then 'inserted'
                    when today.record is distinct from earlier.record then 'updated'
                    else 'unchanged' end as change_type,
               if(change_type = 'updated', concat_ws(',', {_CHANGED_FIELDS}), null) as changed_fields,
               coalesce(today.row_id, earlier.row_id) as row_id,
               if(change_type = 'deleted', earlier.country, today.country) as country
        from snapshots today full join (select * replace (step + 1 as step) from snapshots) earlier using (id, step)
             join calendar using (step)
    )"""

CHANGE_FEED = f"""
    with {SNAPSHOT_CTES}, {_EVENTS_CTE}
    select snapshot_date, id, change_type, changed_fields, row_id from events where change_type <> 'unchanged'
"""

DAILY_CHANGE_COUNTS = f"""
    with {SNAPSHOT_CTES}, {_EVENTS_CTE}
    select snapshot_date, {CLEAN_COUNTRY} as country,
           count(*) filter (change_type = 'inserted') as inserted,
           count(*) filter (change_type = 'updated') as updated,
           count(*) filter (change_type = 'deleted') as deleted,
           count(*) filter (change_type = 'unchanged') as unchanged
    from events where step > 1 group by 1, 2
"""

_FIELD_CHANGES = " union all ".join(
    f"""select today.snapshot_date, '{field}' as field, count(*) - count(earlier.{field}) as filled,
               count(*) - count(today.{field}) as cleared, count(*) - filled - cleared as edited
        from snapshots today join snapshots earlier on today.id = earlier.id and today.step = earlier.step + 1
        where today.{field} is distinct from earlier.{field} group by 1"""
    for field in VALUE_FIELDS
)

FIELD_CHANGE_COUNTS = f"with {SNAPSHOT_CTES} {_FIELD_CHANGES}"

RECORD_HISTORY = f"""
    with {SNAPSHOT_CTES},
    runs as (
        select {RECORD_COLUMNS_SQL}, island, min(snapshot_date) as valid_from, max(step) + 1 as step
        from (select *, step - row_number() over (partition by {RECORD_COLUMNS_SQL} order by step) as island from snapshots)
        group by all
    )
    select {RECORD_COLUMNS_SQL}, row_number() over (partition by id order by valid_from)::int as version_no,
           valid_from, snapshot_date as valid_to
    from runs left join calendar using (step)
"""

DIRECTORY_AS_OF = f"""
    with visible as (
        select * from landing_records where epoch_us(landed_at) <= epoch_us({LATEST_DATE} - interval 36 hour)
        qualify snapshot_date = max(snapshot_date) over (partition by feed_id)
    )
    select feed_id, snapshot_date, row_id, {RECORD_COLUMNS_SQL} from {latest_rows_sql("visible", "feed_id, id")}
"""

TYPE_TRANSITIONS = f"""
    with {SNAPSHOT_CTES},
    pairs as (
        select id, lag(brewery_type) over by_date as from_type, brewery_type as to_type from snapshots
        window by_date as (partition by id order by step)
        qualify lag(step) over by_date is not null and from_type is distinct from to_type
    )
    select from_type, to_type, count(*) as transitions, count(distinct id) as breweries,
           count(*) / sum(count(*)) over (partition by from_type) as share
    from pairs group by from_type, to_type
"""

RETURNING_IDS = f"""
    with {SNAPSHOT_CTES},
    gaps as (
        select id, feed_id, snapshot_date as last_seen, lead(snapshot_date) over by_date as returned_on,
               (lead(step) over by_date - step - 1)::int as missed_snapshots,
               lead(record) over by_date is distinct from record as changed
        from snapshots window by_date as (partition by id order by step) qualify missed_snapshots > 0
    )
    select * exclude (feed_id), not exists (
        select 1 from landing_records l
        where l.feed_id = gaps.feed_id and l.snapshot_date > last_seen and l.snapshot_date < returned_on
    ) as feed_outage
    from gaps
"""
