"""DuckDB SQL equivalents of the data exploration jobs."""

from taplake.plans.sql_parts import HAS_VALID_COORDINATES
from taplake.schema import COORDINATES, TEXT_FIELDS

FILTER_PROJECT = """
    select name, city, country, longitude, latitude, snapshot_date, row_id, count(*) over () as match_count
    from landing_records
    where brewery_type in ('micro', 'nano', 'brewpub') and latitude between 0 and 60 and name like '%Brew%'
          and website_url is not null
"""

SORT_BY_COLUMN = """
    select row_id, id, name, row_number() over (order by name nulls last, row_id) - 1 as position_asc,
           row_number() over (order by name desc nulls last, row_id) - 1 as position_desc
    from landing_records
"""

VALUE_COUNTS = """
    select field, field_value, count(*) as row_count,
           row_number() over (partition by field order by field_value) as value_order
    from (unpivot landing_records on brewery_type, country, state, city, name into name field value field_value)
    group by field, field_value
"""

HISTOGRAM = """
    with cells as (
        select field, x from (unpivot landing_records on longitude, latitude into name field value x) where isfinite(x)
    ),
    ranges as (
        select field, min(x) - if(min(x) = max(x), 0.5, 0) as lo, max(x) + if(min(x) = max(x), 0.5, 0) as hi
        from cells group by field
    ),
    counts as (
        select field, least(floor((x - lo) / (hi - lo) * 100), 99)::int as bin, count(*) as found
        from cells join ranges using (field) group by all
    )
    select field, bin, lo + bin * (hi - lo) / 100 as lower_edge, lo + (bin + 1) * (hi - lo) / 100 as upper_edge,
           coalesce(found, 0) as row_count
    from (select *, unnest(range(100))::int as bin from ranges) left join counts using (field, bin)
"""

_TEXT_PROFILES = [f"""select * from (
            select '{field}' as field, count(*) - count({field}) as null_count,
                   count(distinct {field}) as distinct_count,
                   min(length({field}))::int as min_length, max(length({field}))::int as max_length
            from bronze_breweries
        ) left join (
            select {field} as top_value, count(*) as top_count from bronze_breweries
            where {field} is not null group by 1 order by 2 desc, 1 limit 1
        ) on true""" for field in TEXT_FIELDS]
_NUMBER_PROFILES = [
    f"""select '{field}' as field, count(*) - count({field}) as null_count, count(distinct {field}) as distinct_count,
               min({field}) filter (isfinite({field})) as min_number,
               max({field}) filter (isfinite({field})) as max_number
        from bronze_breweries"""
    for field in COORDINATES
]

COLUMN_PROFILE = " union all by name ".join(_TEXT_PROFILES + _NUMBER_PROFILES)

SCATTER_GRID = f"""
    select cell_degrees, cell_x, cell_y, sum(found)::bigint as points,
           first(brewery_type order by brewery_type is null, found desc, brewery_type) as top_type
    from (select cell_degrees, floor(longitude / cell_degrees)::int as cell_x,
                 floor(latitude / cell_degrees)::int as cell_y, brewery_type, count(*) as found
          from bronze_breweries, (values (16), (4), (1)) as sizes(cell_degrees)
          where status <> 'deleted' and {HAS_VALID_COORDINATES} group by all)
    group by all
"""
