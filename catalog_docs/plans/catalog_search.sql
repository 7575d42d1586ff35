-- The 50 resources of the run day that rank highest for "order amount", written for DuckDB over the snapshot views.
WITH run AS (
    SELECT max(p_day) AS day
    FROM (SELECT p_day FROM meta_db UNION ALL SELECT p_day FROM meta_table UNION ALL SELECT p_day FROM meta_column)
),
resource AS (
    SELECT 'db' AS kind, gdid, arg_max({'name': db_name, 'comment': db_comment}, etl_time) AS r
    FROM meta_db WHERE p_day = (SELECT day FROM run) GROUP BY gdid
    UNION ALL
    SELECT 'table', gdid, arg_max({'name': table_name, 'comment': table_comment}, etl_time)
    FROM meta_table WHERE p_day = (SELECT day FROM run) GROUP BY gdid
    UNION ALL
    SELECT 'column', gdid, arg_max({'name': column_name, 'comment': column_comment}, etl_time)
    FROM meta_column WHERE p_day = (SELECT day FROM run) GROUP BY gdid
),
worded AS (
    SELECT kind, gdid, coalesce(r.name, 'NULL') AS name,
           regexp_extract_all(regexp_replace(lower(concat_ws(' ', r.name, r.comment)), '(\p{Han})', ' \1 ', 'g'),
                              '\p{Han}|[\p{L}\p{Nd}]+') AS words
    FROM resource
),
total AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM worded WHERE len(words) > 0),
hit AS (
    SELECT kind, gdid, name, len(words) AS length, q.word, len(list_filter(words, lambda w: w = q.word)) AS f
    FROM worded, (VALUES ('order'), ('amount')) q(word)
    WHERE list_contains(words, q.word)
),
spread AS (SELECT word, count(*) AS n FROM hit GROUP BY word),
scored AS (
    SELECT kind, gdid, name,
           round(sum(ln(1 + (total.n - spread.n + 0.5) / (spread.n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / total.mean)), 6) AS score
    FROM hit JOIN spread USING (word), total
    GROUP BY kind, gdid, name
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, kind, gdid) AS INTEGER) AS rank, kind, gdid, name, score
FROM scored ORDER BY rank LIMIT 50
