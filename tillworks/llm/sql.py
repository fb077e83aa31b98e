"""The corpus queries that can be expressed in DuckDB SQL, each named after the corresponding query function."""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([coalesce(array_to_string(words[place : place + 4], ' '), '')
                                        FOR place IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM worded),
    sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT own.doc_id, other.doc_id AS partner FROM sized own JOIN sized other USING (shingle)
        GROUP BY own.doc_id, other.doc_id, own.size, other.size
        HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))),
    reached AS (
        SELECT doc_id, partner FROM links
        UNION SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner)
    SELECT doc_id, class_id, n_links
    FROM (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id)
    JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)"""
