"""DuckDB reference queries for the source health reports."""

from taplake.plans.sql_parts import (
    ELEMENTS_CTE,
    EXTRACTS_CTE,
    RECORD_FIELDS_SQL,
    MANDATORY_FIELDS_SQL,
    PAGES_CTE,
    json_string_sql,
)

PAGE_FETCH_AUDIT = f"""
    with {EXTRACTS_CTE}, {PAGES_CTE},
    needed as (select extract_id, total, unnest(range(1, page_count + 1))::int as page from extracts)
    select extract_id, page,
           case when fetched_at is null then 'missing' when http_status is distinct from 200 then 'http_error'
                when items is null then 'not_array' else 'ok' end as outcome,
           len(items)::int as elements,
           if(total is null, 0, least(50, total - 50 * (page - 1)))::int as expected,
           total is not null and elements is distinct from expected as refetch
    from needed full join pages using (extract_id, page)
"""

RECORD_FIELD_CHECK = f"""
    with {PAGES_CTE}, {ELEMENTS_CTE}
    select extract_id, field, count(*) as records, count(*) - count(kind) as absent_count,
           count(*) filter (kind = 'NULL') as null_count,
           count(*) filter (kind not in ('NULL', 'VARCHAR')) as non_string_count,
           absent_count = 0 and (field not in {MANDATORY_FIELDS_SQL} or null_count + non_string_count = 0) as passed
    from (select extract_id, field, json_type(element, '$.' || field) as kind
          from elements, unnest({RECORD_FIELDS_SQL}) as fields(field))
    group by extract_id, field
"""

SCHEMA_DRIFT = f"""
    with {PAGES_CTE}, {ELEMENTS_CTE},
    members as (
        select extract_id, unnest(json_keys(element)) as json_key, unnest(json_type(element, '$.*')) as kind
        from elements where json_type(element) = 'OBJECT'
    ),
    daily as (
        select run_date, json_key,
               case when kind = 'VARCHAR' then 'string' when kind in ('DOUBLE', 'BIGINT', 'UBIGINT') then 'number'
                    else lower(kind) end as json_type,
               count(*) as occurrences, count(distinct feed_id) as feeds
        from members join api_extracts using (extract_id) group by all
    )
    select *, json_key in {RECORD_FIELDS_SQL} as is_expected, min(run_date) over (partition by json_key, json_type) as first_seen
    from daily
"""

PAGE_OVERLAP = f"""
    with {PAGES_CTE}, {ELEMENTS_CTE}
    select extract_id, {json_string_sql("id")} as id, min(page) as first_page, max(page) as last_page,
           count(distinct page) as page_count, count(*) as occurrences
    from elements where id is not null group by all having page_count > 1
"""

FETCH_HEALTH = """
    with pulls as (
        select run_date, count(*) as feeds, sum(tries)::bigint as attempts,
               count(*) filter (tries > 1) as retried_feeds
        from (select run_date, feed_id, count(*) as tries from api_extracts group by all) group by all
    ),
    answers as (
        select run_date, count(page) as requests, count(page) - count(p.http_status) as timeouts,
               count(*) filter (p.http_status <> 200) as http_errors,
               list(elapsed_ms order by elapsed_ms) filter (elapsed_ms is not null) as times
        from api_extracts left join (select distinct * from api_pages) p using (extract_id) group by all
    )
    select * exclude (times), times[(50 * len(times) + 99) // 100] as p50_ms,
           times[(95 * len(times) + 99) // 100] as p95_ms
    from pulls join answers using (run_date)
"""
