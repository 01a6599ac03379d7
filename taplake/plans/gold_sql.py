"""DuckDB SQL equivalents of the gold tables and reports."""

from taplake.plans.silver_sql import STAR_JOIN
from taplake.plans.sql_parts import (
    CLEAN_COUNTRY,
    KNOWN_TYPE,
    SNAPSHOT_CTES,
    latest_rows_sql,
)
from taplake.schema import BREWERY_TYPES

_GROUP_STRUCT = f"struct_pack(country := {CLEAN_COUNTRY}, brewery_type := {KNOWN_TYPE})"

SILVER_TO_GOLD = f"select country, brewery_type, count(id) as num_of_breweries from ({STAR_JOIN}) group by all"

GOLD_LIVE_COUNTS = f"""
    select *, num_of_breweries / nullif(sum(num_of_breweries) over (partition by country), 0) as country_share
    from (select country, {KNOWN_TYPE} as brewery_type, count(*) filter (status <> 'deleted') as num_of_breweries,
                 count(*) filter (status = 'deleted') as num_deleted
          from bronze_breweries group by 1, 2)
"""

GOLD_LOCATION_ROLLUP = f"""
    select case grouping(country, state, city) when 0 then 'city' when 1 then 'state' when 3 then 'country'
                else 'world' end as location_level,
           country, state, city, grouping(brewery_type) = 1 as all_types, brewery_type, count(*) as num_of_breweries
    from (select * replace ({KNOWN_TYPE} as brewery_type) from bronze_breweries)
    group by rollup (country, state, city), rollup (brewery_type) having count(*) > 0
"""

GOLD_TYPE_MATRIX = f"""
    select country, {", ".join(f"count(*) filter (brewery_type = '{label}') as n_{label}" for label in BREWERY_TYPES)},
           count(*) - count({KNOWN_TYPE}) as n_other, count(*) as num_of_breweries
    from bronze_breweries group by country
"""

GOLD_DAILY_TREND = f"""
    with {SNAPSHOT_CTES},
    counts as (select step, {_GROUP_STRUCT} as pair, count(*) as listed from snapshots group by all)
    select snapshot_date, pair.country, pair.brewery_type, num_of_breweries,
           num_of_breweries - lag(num_of_breweries) over (partition by pair order by snapshot_date) as net_change
    from (select snapshot_date, pair, sum(if(counts.step = calendar.step, listed, 0))::bigint as num_of_breweries
          from counts, calendar group by all)
"""

_FIRST_SNAPSHOT = latest_rows_sql(
    "landing_records",
    where="snapshot_date = (select min(snapshot_date) from landing_records)",
)

GOLD_INCREMENTAL_REFRESH = f"""
    with breweries as (
        select old, coalesce(new, old) as final, old is distinct from final as moved
        from (select id, {_GROUP_STRUCT} as old from bronze_breweries)
             full join (select id, {_GROUP_STRUCT} as new from {_FIRST_SNAPSHOT}) using (id)
    )
    select pair.country, pair.brewery_type, count(*) filter (is_before) as count_before,
           count(*) filter (moved and not is_before) as entered, count(*) filter (moved and is_before) as departed,
           count(*) filter (not is_before) as num_of_breweries
    from (select old as pair, moved, true as is_before from breweries where old is not null
          union all select final, moved, false from breweries)
    group by all
"""

TOP_CITIES = """
    select country, row_number() over (partition by country order by count(*) desc, city, state nulls last)::int
               as city_rank,
           state, city, count(*) as num_of_breweries,
           count(*) / sum(count(*)) over (partition by country) as country_share
    from bronze_breweries where status <> 'deleted' and country is not null and city is not null
    group by country, state, city qualify city_rank <= 5
"""
