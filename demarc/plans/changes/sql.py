"""DuckDB reference queries for testing the change-feed jobs."""

VALID_CHANGES = """
SELECT DISTINCT * FROM municipality_changes
WHERE municipality_code IS NOT NULL AND effective_at IS NOT NULL AND change_type IN ('upsert', 'retire')
"""

LATEST_CHANGES = f"""
SELECT * FROM ({VALID_CHANGES})
QUALIFY row_number() OVER (PARTITION BY municipality_code ORDER BY effective_at DESC, change_id DESC) = 1
"""

MUNICIPALITY_REGISTER_MERGE = f"""
WITH winners AS ({LATEST_CHANGES})
SELECT municipality_code, municipality_name AS municipality, postal_code, change_id
FROM winners WHERE change_type = 'upsert'
UNION ALL
SELECT municipality_code, municipality_name, postal_code_of_the_municipal, NULL
FROM municipality_rows ANTI JOIN winners USING (municipality_code)
"""

MUNICIPALITY_HISTORY = f"""
WITH events AS (
    SELECT *, if(change_type = 'upsert', [municipality_name, postal_code], []) AS entry FROM ({VALID_CHANGES})
    QUALIFY change_id = max(change_id) OVER (PARTITION BY municipality_code, effective_at)
), turns AS (
    FROM events QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY municipality_code ORDER BY effective_at)
)
SELECT municipality_code, effective_at AS valid_from,
       lead(effective_at) OVER (PARTITION BY municipality_code ORDER BY effective_at) AS valid_to,
       municipality_name AS municipality, postal_code
FROM turns QUALIFY change_type = 'upsert'
"""

MUNICIPALITY_SUCCESSORS = f"""
WITH RECURSIVE retired AS (FROM ({LATEST_CHANGES}) WHERE change_type = 'retire'),
reached(origin, code) AS (
    SELECT municipality_code, successor_code FROM retired
    UNION
    SELECT origin, successor_code FROM reached JOIN retired ON code = municipality_code
)
SELECT origin AS municipality_code,
       CASE WHEN final_code IS NOT NULL THEN 'resolved' WHEN dissolves THEN 'dissolved' ELSE 'cycle' END AS status,
       final_code, if(final_code IS NULL, NULL, n_links) AS hops
FROM (
    SELECT origin, count(*) AS n_links, bool_or(code IS NULL) AS dissolves,
           min(code) FILTER (WHERE municipality_code IS NULL) AS final_code
    FROM reached LEFT JOIN retired ON code = municipality_code GROUP BY origin
)
"""
