"""DuckDB reference queries for the data quality checks."""

from taplake.plans.sql_parts import (
    CLEAN_COUNTRY,
    KNOWN_TYPE,
    MANDATORY_FIELDS_SQL,
    HAS_VALID_COORDINATES,
    WHITESPACE_PATTERN,
    BREWERY_TYPES_SQL,
    VALUES_STRUCT,
    folded,
)
from taplake.schema import MANDATORY_FIELDS, RECORD_FIELDS

SNAPSHOT_RULE_REPORT = f"""
    select *, violations = 0 as passed,
           not passed and sum(violations) over (partition by snapshot_date order by rule_order) = violations
               as first_failure
    from (select snapshot_date, unnest(range(1, 10))::int as rule_order,
                 unnest(['unique_id'] || [field || '_not_null' for field in {MANDATORY_FIELDS_SQL}] || ['type_domain'])
                     as rule_name,
                 unnest([count(id) - count(distinct id),
                         {", ".join(f"count(*) - count({field})" for field in MANDATORY_FIELDS)},
                         count(distinct brewery_type) + 13 - 2 * count(distinct {KNOWN_TYPE})]) as violations
          from landing_records group by snapshot_date)
"""

DUPLICATE_IDS = f"""
    select snapshot_date, id, count(*) as row_count, count(distinct {VALUES_STRUCT}) as versions,
           min(row_id) as first_row_id, max(row_id) as last_row_id
    from landing_records where id is not null group by all having row_count > 1
"""

TYPE_DOMAIN_CHECK = f"""
    select feed_id, snapshot_date, brewery_type, 'unexpected' as problem, count(*) as records
    from landing_records where {KNOWN_TYPE} is null group by all
    union all
    select *, 'missing', 0 from (
        select feed_id, snapshot_date, unnest({BREWERY_TYPES_SQL}) from landing_records
        except select feed_id, snapshot_date, brewery_type from landing_records)
"""

_CELLS = " union all ".join(
    f"select snapshot_date, '{field}' as field, {field}::text as cell from landing_records"
    for field in RECORD_FIELDS
)

NULL_COUNTS = f"""
    select *, lag(null_share) over (partition by field order by snapshot_date) as previous_null_share,
           not (null_count > 0 and field in {MANDATORY_FIELDS_SQL}) as passed
    from (select snapshot_date, field, count(*) as records, count(*) - count(cell) as null_count,
                 count(*) filter (regexp_full_match(cell, '{WHITESPACE_PATTERN}*')) as blank_count,
                 null_count / records as null_share
          from ({_CELLS}) group by snapshot_date, field)
"""

RECORD_QUARANTINE = f"""
    select row_id, feed_id, snapshot_date, id, concat_ws(',',
        if(id is null, 'null_id', null),
        if(name is null, 'null_name', null),
        if(address_1 || city || country || state is null, 'null_location', null),
        if({KNOWN_TYPE} is null, 'unknown_type', null),
        if(id is not null and row_id < max(row_id) over (partition by snapshot_date, id), 'superseded', null)
    ) as reasons
    from landing_records qualify reasons <> ''
"""

VOLUME_ALERTS = """
    select *, case when listings < 0.75 * usual then 'low' when listings > 1.25 * usual then 'high'
                   else 'none' end as alert
    from (select *, median(listings) over (
                        partition by feed_id order by snapshot_date rows between 7 preceding and 1 preceding) as usual
          from (select feed_id, snapshot_date, count(distinct id) as listings from landing_records group by all))
"""

COUNTRY_SPELLINGS = f"""
    select country as spelling, folded, row_count, usual_spelling,
           country <> usual_spelling and {CLEAN_COUNTRY} = usual_spelling as fixed_by_strip
    from (select *, first_value(country) over (partition by folded order by row_count desc, country) as usual_spelling
          from (select country, {folded("country")} as folded, count(*) as row_count
                from landing_records where country is not null group by all)
          qualify count(*) over (partition by folded) > 1)
"""

POSITION_OUTLIERS = f"""
    with judged as (
        select *, case when longitude is null or latitude is null then 'incomplete'
                       when not ({HAS_VALID_COORDINATES}) then 'out_of_range'
                       when longitude = 0 and latitude = 0 then 'zero' end as problem
        from bronze_breweries where longitude is not null or latitude is not null
    ),
    centres as (
        select country, state, city, list(longitude order by longitude)[(count(*) + 1) // 2] as city_longitude,
               list(latitude order by latitude)[(count(*) + 1) // 2] as city_latitude
        from judged where problem is null group by all having count(*) >= 5
    )
    select id, 'far_from_city' as problem, longitude, latitude, city_longitude, city_latitude
    from judged join centres using (country, state, city)
    where judged.problem is null and (abs(latitude - city_latitude) > 1
          or least(abs(longitude - city_longitude), 360 - abs(longitude - city_longitude)) > 1)
    union all
    select id, problem, longitude, latitude, null, null from judged where problem is not null
"""
