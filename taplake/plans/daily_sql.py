"""DuckDB reference queries for the daily pipeline outputs."""

from taplake.plans.sql_parts import (
    BASELINE_AND_LATEST_CTES,
    CLEAN_COUNTRY,
    CLEAN_RECORD_COLUMNS_SQL,
    KNOWN_TYPE,
    REQUEST_LOG_CTES,
    TYPED_ELEMENT,
    VALUES_STRUCT,
    latest_rows_sql,
    merge_sql,
)

_GOLD = f"select {CLEAN_COUNTRY} as country, {KNOWN_TYPE} as brewery_type, count(*) as num_of_breweries"

_LOADED = f"""
    {REQUEST_LOG_CTES},
    loaded as (
        select feed_id, run_date, id, country, brewery_type
        from landed join violations using (extract_id) join served using (extract_id) where list_sum(counts) = 0
    )"""

DAILY_RUN = f"""
    with {_LOADED},
    new as (select * from loaded where run_date = (select max(run_date) from api_extracts))
    {_GOLD} from (
        select country, brewery_type from new
        union all
        select country, brewery_type
        from {latest_rows_sql("baseline_records", "feed_id, id", "feed_id in (select feed_id from new)")}
             anti join new using (feed_id, id))
    group by 1, 2
"""

DAILY_RUN_SERIES = f"""
    with {_LOADED},
    days as (
        select feed_id, run_date, extract_id, ids, coalesce(first_ids, []) as first_ids
        from (select distinct feed_id, run_date from api_extracts)
             left join landed using (feed_id, run_date)
             left join (select feed_id, run_date, list(id) as ids from loaded group by all) using (feed_id, run_date)
             left join (select feed_id, list(distinct id) as first_ids from baseline_records
                        where id is not null group by all) using (feed_id)
    ),
    states as (
        select *, coalesce(last_value(ids ignore nulls) over earlier_days, first_ids) as live_before,
               coalesce(ids, live_before) as live, len(list_intersect(live, live_before)) as stayed,
               list_distinct(list_concat(first_ids, ids, flatten(list(ids) over earlier_days))) as ever
        from days
        window earlier_days as (
            partition by feed_id order by run_date rows between unbounded preceding and 1 preceding)
    )
    select feed_id, run_date,
           case when extract_id is null then 'not_landed' when ids is null then 'blocked' else 'loaded' end as outcome,
           len(live) - stayed as inserted, len(live_before) - stayed as deleted,
           len(live) as live_rows, len(ever) as bronze_rows
    from states
"""

ROLLING_BRONZE = f"""
    with {REQUEST_LOG_CTES},
    loads as (
        select feed_id, extract_id, row_number() over (partition by feed_id order by run_date) as step
        from landed join violations using (extract_id) where list_sum(counts) = 0
    ),
    seen as (
        select feed_id, id, step, {VALUES_STRUCT} as record
        from (select feed_id, step, {TYPED_ELEMENT} from loads join served using (extract_id))
        union all select feed_id, id, 0, {VALUES_STRUCT} from {latest_rows_sql("baseline_records", "feed_id, id")}
    ),
    judged as (
        select *, coalesce(lag(step) over life = step - 1 and lag(record) over life is distinct from record, false)
                  as is_update
        from seen window life as (partition by feed_id, id order by step)
    )
    select feed_id, {CLEAN_RECORD_COLUMNS_SQL},
           case when step < last_step then 'deleted' when is_update then 'updated' else 'ok' end as status,
           updated_count
    from (select feed_id, id, step, is_update, unnest(record),
                 count(*) filter (is_update) over (partition by feed_id, id) as updated_count
          from judged qualify step = max(step) over (partition by feed_id, id))
         left join (select feed_id, max(step) as last_step from loads group by feed_id) using (feed_id)
"""

RESUME_STOPPED_RUN = (
    f"with {BASELINE_AND_LATEST_CTES} {_GOLD} from {merge_sql()} group by 1, 2"
)
