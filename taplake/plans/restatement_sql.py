"""DuckDB reference query for the bronze changes caused by the second date's late arrivals."""

from taplake.plans.sql_parts import (
    CLEAN_COUNTRY,
    IS_LATE,
    VALUES_STRUCT,
    latest_rows_sql,
)

_CLEAN_VALUES = VALUES_STRUCT.replace("country", f"country := {CLEAN_COUNTRY}")


def _daily_bronze(predicate: str) -> str:
    return f"""(
        select calendar.snapshot_date as run_date, id, record,
               case when seen.step < calendar.step then 'deleted' when is_update then 'updated' else 'ok' end as status
        from (select id, step, {_CLEAN_VALUES} as record,
                     lag(step) over life = step - 1 and lag({VALUES_STRUCT}) over life is distinct from {VALUES_STRUCT} as is_update
              from {latest_rows_sql("dated", "step, id", f"({predicate})")}
              window life as (partition by id order by step)) seen
             join calendar on seen.step <= calendar.step
        qualify seen.step = max(seen.step) over (partition by id, calendar.step))"""


BRONZE_RESTATEMENT = f"""
    with calendar as (
        select snapshot_date, row_number() over (order by snapshot_date) as step
        from (select distinct snapshot_date from landing_records)
    ),
    dated as (select * from landing_records join calendar using (snapshot_date))
    select run_date, id, was.status as status_before, now.status as status_after,
           was.record is distinct from now.record as record_changed
    from {_daily_bronze(f"not {IS_LATE} or step = 2")} now
         left join {_daily_bronze(f"not {IS_LATE}")} was using (run_date, id)
    where record_changed or status_before <> status_after
"""
