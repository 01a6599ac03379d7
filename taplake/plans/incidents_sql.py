"""DuckDB SQL for the expected stage reports after a series of injected failures."""

STAGE_FAILURE_NOTICES = """
    with runs as (
        select snapshot_date as run_date, (row_number() over (order by snapshot_date) - 1) % 4 as failing,
               (select count(id) from (select id from baseline_records
                                       union select id from landing_records where snapshot_date = days.snapshot_date))
               as size
        from (select distinct snapshot_date from landing_records) days
    ),
    outcomes as (
        select *, case when failing = 0 or number < failing then 'done' when number = failing then 'failed'
                       else 'skipped' end as outcome
        from runs, (values (1, 'bronze', 'bronze tables'), (2, 'silver', 'silver tables'), (3, 'gold', 'gold table'))
                   stages(number, stage, product)
    )
    select run_date, stage, outcome,
           last_value(if(outcome = 'done', run_date, null) ignore nulls) over so_far as serving_date,
           last_value(if(outcome = 'done', size, null) ignore nulls) over so_far as breweries,
           case when outcome = 'failed' then 'Error: Failed to create ' || product end as message
    from outcomes window so_far as (partition by stage order by run_date)
"""
