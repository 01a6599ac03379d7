"""SQL fragments shared by the DuckDB reference queries in ``*_sql.py``.

The queries define each job's expected output, favoring clarity over scalability.
"""

from taplake.schema import (
    BREWERY_TYPES,
    COORDINATES,
    MANDATORY_FIELDS,
    RECORD_FIELDS,
    VALUE_FIELDS,
)

BREWERY_TYPES_SQL = str(list(BREWERY_TYPES))
RECORD_FIELDS_SQL = str(list(RECORD_FIELDS))
MANDATORY_FIELDS_SQL = str(list(MANDATORY_FIELDS))

WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x{85}]"
CLEAN_COUNTRY = f"regexp_replace(country, '^{WHITESPACE_PATTERN}+', '')"
KNOWN_TYPE = f"case when brewery_type in {BREWERY_TYPES_SQL} then brewery_type end"
TYPE_CODE = f"(list_position({BREWERY_TYPES_SQL}, brewery_type) - 1)::int"
TYPE_LABEL = f"case when brewery_type between 0 and 12 then {BREWERY_TYPES_SQL}[brewery_type + 1] end"
HAS_VALID_COORDINATES = "longitude between -180 and 180 and latitude between -90 and 90"
IS_LATE = "epoch_us(landed_at) >= epoch_us(snapshot_date + interval 30 hour)"

RECORD_COLUMNS_SQL = ", ".join(RECORD_FIELDS)
CLEAN_RECORD_COLUMNS_SQL = RECORD_COLUMNS_SQL.replace(
    "country", f"{CLEAN_COUNTRY} as country"
)
FINITE_RECORD_COLUMNS_SQL = ", ".join(
    (
        f"case when isfinite({name}) then {name} end as {name}"
        if name in COORDINATES
        else name
    )
    for name in RECORD_FIELDS
)
VALUES_STRUCT = f"struct_pack({', '.join(VALUE_FIELDS)})"


def folded(column: str) -> str:
    """Build a SQL expression that trims the column and lowercases its ASCII letters."""
    trimmed = f"regexp_replace({column}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"translate({trimmed}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def latest_rows_sql(table: str, key: str = "id", where: str = "true") -> str:
    """Build a subquery that selects the row with the highest ``row_id`` per key, excluding null ids."""
    return f"""(select * from {table} where id is not null and {where}
                qualify row_number() over (partition by {key} order by row_id desc) = 1)"""


def merge_sql(key: str = "id") -> str:
    """Build a subquery that merges ``old`` and ``new``, returning the key, values, ``change_type`` and ``status``."""
    value_columns = ", ".join(VALUE_FIELDS)
    return f"""(
        select *, if(change_type in ('updated', 'deleted'), change_type, 'ok') as status from (
            select {key}, {value_columns}, 'deleted' as change_type from old anti join new using ({key})
            union all
            select {key}, {value_columns}, case when earlier is null then 'inserted'
                                         when earlier is distinct from {VALUES_STRUCT} then 'updated'
                                         else 'unchanged' end
            from new left join (select {key}, {VALUES_STRUCT} as earlier from old) using ({key})))"""


def json_string_sql(key: str) -> str:
    """Build a SQL expression that extracts ``key`` from ``element``, or null if its value is not a JSON string."""
    return f"case when json_type(element, '$.{key}') = 'VARCHAR' then element ->> '$.{key}' end"


TYPED_ELEMENT = ", ".join(
    (
        rf"""case when json_type(element, '$.{name}') in ('DOUBLE', 'BIGINT', 'UBIGINT')
                or regexp_full_match(element ->> '$.{name}', '-?[0-9]+(\.[0-9]+)?')
              then (element ->> '$.{name}')::double end as {name}"""
        if name in COORDINATES
        else f"element ->> '$.{name}' as {name}"
    )
    for name in RECORD_FIELDS
)

LATEST_DATE = "(select max(snapshot_date) from landing_records)"
LATEST_SNAPSHOT = latest_rows_sql(
    "landing_records", where=f"snapshot_date = {LATEST_DATE}"
)
BASELINE_AND_LATEST_CTES = (
    f"old as {latest_rows_sql('baseline_records')}, new as {LATEST_SNAPSHOT}"
)

SNAPSHOT_CTES = f"""
    calendar as (
        select snapshot_date, row_number() over (order by snapshot_date) as step
        from (select distinct snapshot_date from landing_records)
    ),
    snapshots as (
        select *, {VALUES_STRUCT} as record
        from {latest_rows_sql("landing_records", "snapshot_date, id")} join calendar using (snapshot_date)
    )"""

EXTRACTS_CTE = """
    extracts as (
        select extract_id, feed_id, run_date, requested_at,
               case when json_type(answer, '$.total') in ('UBIGINT', 'VARCHAR')
                     and regexp_full_match(answer ->> '$.total', '[0-9]{1,9}')
                    then (answer ->> '$.total')::bigint end as total,
               ceil(total / 50)::int as page_count
        from (select *, case when http_status = 200 and json_valid(body) then body end as answer from api_extracts)
    )"""

PAGES_CTE = """
    pages as (
        select *, case when json_type(answer) = 'ARRAY' then json_extract(answer, '$[*]') end as items
        from (select distinct *, case when http_status = 200 and json_valid(body) then body end as answer
              from api_pages)
    )"""

ELEMENTS_CTE = """
    elements as (
        select extract_id, page, generate_subscripts(items, 1)::int as ordinal, unnest(items) as element from pages
    )"""

PROGRESS_CTE = """
    progress as (
        select e.*, count(items) as good_pages, coalesce(sum(len(items)), 0)::bigint as records,
               coalesce(max(fetched_at), any_value(requested_at)) as completed_at,
               coalesce(count(items) = any_value(page_count), false) as complete
        from extracts e left join pages p
             on p.extract_id = e.extract_id and page between 1 and page_count and items is not null
        group by all
    )"""

LANDED_CTE = """
    landed as (
        select * from progress where complete
        qualify extract_id = max(extract_id) over (partition by feed_id, run_date)
    )"""

_MANDATORY_FIELD_NOT_STRING = " or ".join(
    f"{json_string_sql(field)} is null" for field in MANDATORY_FIELDS
)

VIOLATION_CTES = f"""
    served as (
        select elements.*, {json_string_sql("id")} as id, {json_string_sql("brewery_type")} as brewery_type,
               {json_string_sql("country")} as country
        from elements join extracts using (extract_id) where page between 1 and page_count
    ),
    violations as (
        select extract_id, [
            any_value(page_count - good_pages),
            count(page) filter (not coalesce(list_has_all(json_keys(element), {RECORD_FIELDS_SQL}), false)),
            count(page) filter ({_MANDATORY_FIELD_NOT_STRING}),
            count(id) - count(distinct id),
            count(distinct brewery_type) + 13 - 2 * count(distinct {KNOWN_TYPE}),
            abs(count(page) - any_value(total)),
            count(page) filter (coalesce(json_type(element, '$.name'), 'NULL') = 'NULL')
        ] as counts
        from progress left join served using (extract_id) where total is not null group by extract_id
    )"""

REQUEST_LOG_CTES = ", ".join(
    [EXTRACTS_CTE, PAGES_CTE, ELEMENTS_CTE, PROGRESS_CTE, LANDED_CTE, VIOLATION_CTES]
)
