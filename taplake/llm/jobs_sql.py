"""DuckDB SQL reference implementations of selected corpus jobs. Not intended to run at scale."""

BOILERPLATE_REMOVAL = """
    with lines as (
        select *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) as bare
        from (select doc_id, source, unnest(parts) as line, generate_subscripts(parts, 1) as number
              from (select *, string_split(text, chr(10)) as parts from documents))
    ),
    shared as (
        select bare, true as cut from (select distinct bare, source from lines where bare <> '')
        group by bare having count(*) >= 10
    )
    select doc_id,
           case when count(line) > 0
                then coalesce(string_agg(line, chr(10) order by number) filter (cut is null), '') end as text,
           count(line) as n_lines, count(cut) as n_removed
    from documents left join lines using (doc_id) left join shared using (bare)
    group by doc_id
"""

NEAREST_EMBEDDINGS = """
    with vectors as (
        select vec_id, [floor(64 * x::double) for x in embedding] as weights from embeddings
        where len([x for x in embedding if isfinite(x)]) = len(embedding)
    )
    select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
    from (select q.vec_id as query_id, v.vec_id, list_inner_product(q.weights, v.weights)::bigint as score
          from vectors q join vectors v on q.vec_id <> v.vec_id where q.vec_id % 20 = 0)
    qualify rank <= 20
"""

ARCHIVE_ROUND_TRIP = """
    select page_id, strlen(payload) as payload_bytes, sha1(payload) as payload_digest,
           if(refers_to is null, 'response', 'revisit') as record_type, refers_to
    from (select *, if(strlen(payload) >= 1000, nullif(max(page_id) over (partition by payload), page_id), null)
                    as refers_to
          from (select page_id, coalesce(html, '') as payload from pages))
"""
