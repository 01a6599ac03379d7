"""DuckDB reference queries for the silver jobs."""

from taplake.plans.sql_parts import KNOWN_TYPE, TYPE_CODE, TYPE_LABEL

BRONZE_TO_SILVER = f"""
    select * replace ({KNOWN_TYPE} as brewery_type), {TYPE_CODE} as type_id, nullif(country, '') as fact_country
    from bronze_breweries
"""

STAR_JOIN = f"""
    select f.id, name, status, a.* exclude (id), {TYPE_LABEL} as brewery_type
    from silver_fact f left join silver_addresses a on f.id = a.id
"""

FACT_COUNTRY_SCAN = """
    select id, name, country, brewery_type, status from silver_fact
    where country <> '' and country in (select country from country_regions where region_name = 'Middle')
"""

SILVER_BY_REGION = f"""
    select id, name, coalesce(nullif(region_name, ''), 'Unassigned') as region_name, country, state,
           {TYPE_CODE} as brewery_type, status
    from bronze_breweries left join country_regions using (country)
"""

SILVER_PARTITION_REFRESH = f"""
    with sides as (
        select nullif(country, '') as country, true as is_stored, (id, name, brewery_type, status) as content
        from silver_fact
        union all
        select nullif(country, ''), false, (id, name, {TYPE_CODE}, status) from bronze_breweries
    )
    select country, count(*) filter (is_stored) as rows_before, count(*) filter (not is_stored) as rows_after,
           case when rows_before = 0 then 'added' when rows_after = 0 then 'removed'
                when list(content order by content) filter (is_stored)
                     is distinct from list(content order by content) filter (not is_stored) then 'replaced'
                else 'kept' end as action
    from sides group by country
"""

SILVER_INTEGRITY_CHECK = """
    with f as (select * from silver_fact where id is not null),
    a as (select * from silver_addresses where id is not null),
    concerned as (
        select 'null_fact_id' as problem, id from silver_fact where id is null
        union all select 'null_address_id', id from silver_addresses where id is null
        union all select 'repeated_fact', id from f qualify count(*) over (partition by id) > 1
        union all select 'repeated_address', id from a qualify count(*) over (partition by id) > 1
        union all select 'no_address', id from f anti join a using (id)
        union all select 'no_fact', id from a anti join f using (id)
        union all select 'bad_type_code', id from f where brewery_type is null or brewery_type not between 0 and 12
        union all select 'country_mismatch', f.id from f
            semi join a on f.id = a.id and nullif(f.country, '') is distinct from nullif(a.country, '')
    )
    select problem, id, count(*) as row_count from concerned group by all
"""
