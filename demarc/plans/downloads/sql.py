"""Reference queries used to test the loading jobs, covering the logic expressible in plain DuckDB SQL."""

WORKBOOK_LINKS = r"""
SELECT page_id, url,
       CASE WHEN html IS NULL THEN 'unreadable' WHEN line IS NULL THEN 'no_marker'
            WHEN link IS NULL THEN 'no_link' ELSE 'found' END AS status,
       link
FROM (
    SELECT *, nullif(regexp_extract(line, '^.*href="(.*\.xlsx)?', 1), '') AS link
    FROM (
        SELECT *, [l FOR l IN string_split(html, chr(10)) IF contains(l, 'title="PLZ Verzeichnis"')][1] AS line
        FROM (SELECT page_id, url, try(decode(body)) AS html FROM landing_pages)
    )
)
"""
