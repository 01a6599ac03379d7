"""DuckDB SQL equivalents of the quality gate jobs."""

from taplake.plans.sql_parts import REQUEST_LOG_CTES

_FIRST_FAILED_RULE = "list_position([count > 0 for count in counts], true)"

LANDING_QUALITY_GATE = f"""
    with {REQUEST_LOG_CTES}
    select extract_id, rule_order, rule_name, counts[rule_order]::bigint as violations,
           counts[rule_order] = 0 as passed, rule_order is not distinct from {_FIRST_FAILED_RULE} as first_failure
    from violations, (
        values (1, 'json_array'), (2, 'required_keys'), (3, 'string_fields'), (4, 'unique_id'),
               (5, 'type_domain'), (6, 'row_count'), (7, 'name_not_null')
    ) as rules(rule_order, rule_name)
"""

FAILURE_NOTICE = f"""
    with {REQUEST_LOG_CTES},
    bad_pages as (
        select extract_id, min(page)::int as page
        from (select extract_id, unnest(range(1, page_count + 1)) as page from extracts)
             anti join (select * from pages where items is not null) using (extract_id, page)
        group by extract_id
    ),
    judged as (
        select *, if(counts is null, 'no_metadata', [
            'bad_page', 'missing_key', 'not_string', 'duplicate_id', 'type_mismatch', 'wrong_count'
        ][{_FIRST_FAILED_RULE}]) as cause
        from (select feed_id, run_date, max(extract_id) as extract_id, count(*) as attempts
              from api_extracts group by all)
             left join violations using (extract_id) left join bad_pages using (extract_id)
    )
    select feed_id, run_date, extract_id,
           if(cause in ('no_metadata', 'bad_page'), 'extract', 'validation') as stage, cause, page, attempts,
           printf('The run of feed %d for %s failed at the %s stage: %s.', feed_id, run_date::text, stage, cause)
               as message
    from judged where cause is not null
"""
