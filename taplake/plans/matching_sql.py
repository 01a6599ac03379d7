"""DuckDB reference queries for the matching jobs."""

from taplake.plans.sql_parts import SNAPSHOT_CTES, folded

# DuckDB computes edit distance on bytes, so each pair of names is first re-encoded with one byte per code point.
DUPLICATE_LISTINGS = f"""
    with listings as (
        select id, string_split({folded("name")}, '') as letters,
               [{folded("country")}, {folded("city")}, {folded("address_1")}] as address
        from bronze_breweries
        where status <> 'deleted' and {folded("name")} <> '' and len([part for part in address if part <> '']) = 3
    ),
    pairs as (
        select a.id as id_a, b.id as id_b, a.letters as left_letters, b.letters as right_letters,
               list_distinct(a.letters || b.letters) as alphabet
        from listings a join listings b on a.address = b.address and a.id < b.id
    )
    select id_a, id_b, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) for letter in left_letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) for letter in right_letters], '')
    )::int as name_distance
    from pairs where name_distance <= 2
"""

LINKED_LISTING_GROUPS = """
    with recursive listings as (
        select id, regexp_replace(phone, '[^0-9]', '', 'g') as digits, website_url
        from bronze_breweries where status <> 'deleted'
    ),
    links as (
        select id, 'phone ' || digits as link from listings where length(digits) >= 7 and trim(digits, '0') <> ''
        union all select id, 'site ' || website_url from listings where website_url <> ''
    ),
    edges as (select distinct a.link, b.link as next_link from links a join links b using (id)),
    reach(link, member) as (
        select link, min(id) from links group by link
        union select next_link, member from reach join edges using (link)
    )
    select id, coalesce(min(member), id) as group_id, count(*) over (partition by group_id) as group_size
    from listings left join links using (id) left join reach using (link) group by id
"""

ID_LINEAGE = f"""
    with recursive {SNAPSHOT_CTES},
    firsts as (select * from snapshots qualify step = min(step) over (partition by id)),
    lasts as (select * from snapshots qualify step = max(step) over (partition by id)),
    links as (
        select a.id as old_id, b.id as new_id
        from lasts a join firsts b on b.step = a.step + 1 and a.name = b.name
             and (a.address_1, a.city, a.country) is not distinct from (b.address_1, b.city, b.country)
        qualify count(*) over (partition by a.id) = 1 and count(*) over (partition by b.id) = 1
    ),
    chains(id, origin_id, hops) as (
        select id, id, 0 from firsts where id not in (select new_id from links)
        union all select new_id, origin_id, hops + 1 from chains join links on id = old_id
    )
    select id, origin_id, arg_max(id, hops) over (partition by origin_id) as final_id, hops from chains
"""
