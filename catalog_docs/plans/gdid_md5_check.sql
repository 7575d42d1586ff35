-- Every (snapshot, id, digest) whose digest is not the lower-case MD5 of the id, over all days.
-- Written for DuckDB over the snapshot views.
WITH ids AS (
    SELECT 'meta_db' AS source, gdid, gdid_md5 FROM meta_db
    UNION ALL SELECT 'meta_table', gdid, gdid_md5 FROM meta_table
    UNION ALL SELECT 'meta_column', gdid, gdid_md5 FROM meta_column
)
SELECT source, gdid, gdid_md5,
       CASE WHEN gdid_md5 IS NULL THEN 'missing' WHEN lower(gdid_md5) = md5(gdid) THEN 'case' ELSE 'wrong' END AS reason,
       count(*) AS rows
FROM ids WHERE gdid_md5 IS DISTINCT FROM md5(gdid)
GROUP BY source, gdid, gdid_md5
