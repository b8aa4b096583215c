"""Reference DuckDB queries over the input tables, used by tests to validate the output of the register jobs."""

POSTAL_DIRECTORY = """
SELECT 'AT' AS country, plz AS postal_code,
       CASE bundesland
           WHEN 'W' THEN 'Vienna' WHEN 'N' THEN 'Lower Austria' WHEN 'B' THEN 'Burgenland'
           WHEN 'O' THEN 'Upper Austria' WHEN 'Sa' THEN 'Salzburg' WHEN 'T' THEN 'Tyrol'
           WHEN 'V' THEN 'Vorarlberg' WHEN 'St' THEN 'Styria' WHEN 'K' THEN 'Carinthia'
       END AS state,
       ort AS city
FROM postal_rows WHERE adressierbar = 'Ja'
"""

POSTAL_DIRECTORY_PATTERN_STATES = """
WITH RECURSIVE patterns(step, abbreviation, name) AS (
    VALUES (1, 'W', 'Vienna'), (2, 'N', 'Lower Austria'), (3, 'B', 'Burgenland'), (4, 'O', 'Upper Austria'),
           (5, 'Sa', 'Salzburg'), (6, 'T', 'Tyrol'), (7, 'V', 'Vorarlberg'), (8, 'St', 'Styria')
), recoded(step, bundesland, state) AS (
    SELECT DISTINCT 0, bundesland, bundesland FROM postal_rows
    UNION ALL
    SELECT p.step, bundesland, if(contains(bundesland, abbreviation), replace(state, abbreviation, name), state)
    FROM recoded r JOIN patterns p ON p.step = r.step + 1
)
SELECT 'AT' AS country, plz AS postal_code, state, ort AS city
FROM postal_rows LEFT JOIN (FROM recoded WHERE step = 8) USING (bundesland) WHERE adressierbar = 'Ja'
"""

MUNICIPALITIES_IN_ORDER = """
SELECT row_number() OVER (ORDER BY municipality_code, municipality_name, postal_code_of_the_municipal) AS sort_position,
       municipality_code, municipality_name AS municipality, postal_code_of_the_municipal AS postal_code
FROM municipality_rows
"""

DISTRICTS_IN_ORDER = """
SELECT row_number() OVER (ORDER BY pol_district_code, political_district, federal_province) AS sort_position,
       pol_district_code AS political_district_code, political_district, federal_province AS state
FROM district_rows
"""

LOCALITY_POSTAL_CODES = """
SELECT left(gemeindekennziffer, 3) AS political_district_code, gemeindekennziffer AS municipality_code,
       gemeindename AS municipality, ortschaftsname AS city,
       unnest(coalesce(generate_series(1, len(string_split(postleitzahl, ' '))), [NULL])) AS token_no,
       unnest(coalesce(string_split(postleitzahl, ' '), [NULL])) AS postal_code
FROM locality_rows
"""

DISTRICT_POSTAL_CODES = f"""
SELECT federal_province AS state, political_district_code, political_district, postal_code
FROM (SELECT DISTINCT political_district_code, postal_code FROM ({LOCALITY_POSTAL_CODES}))
LEFT JOIN district_rows ON political_district_code IS NOT DISTINCT FROM pol_district_code
"""

SHARED_POSTAL_CODES = f"SELECT * FROM ({DISTRICT_POSTAL_CODES}) QUALIFY count(*) OVER (PARTITION BY postal_code) > 1"

CODE_MENTIONS = """
SELECT * FROM (
    SELECT gemeindekennziffer AS municipality_code, left(gemeindekennziffer, 3) AS political_district_code,
           unnest(list_distinct(string_split(postleitzahl, ' '))) AS postal_code
    FROM (SELECT DISTINCT * FROM locality_rows)
) WHERE municipality_code IS NOT NULL AND postal_code <> ''
"""

POSTAL_DISTRICT_WEIGHTS = f"""
SELECT postal_code, political_district_code, count(*) AS n_localities,
       count(*) / sum(count(*)) OVER (PARTITION BY postal_code) AS share,
       rank() OVER (PARTITION BY postal_code ORDER BY count(*) DESC, political_district_code) = 1 AS is_main
FROM ({CODE_MENTIONS}) GROUP BY postal_code, political_district_code
"""

REGISTER_KEY_AUDIT = """
SELECT register_name, code, count(*) AS n_rows, count(DISTINCT rest) AS n_variants
FROM (
    SELECT 'municipalities', municipality_code, [municipality_name, postal_code_of_the_municipal] FROM municipality_rows
    UNION ALL SELECT 'districts', pol_district_code, [political_district, federal_province] FROM district_rows
    UNION ALL SELECT 'postal', plz, [ort, bundesland] FROM postal_rows WHERE adressierbar = 'Ja'
) entries(register_name, code, rest)
GROUP BY register_name, code HAVING count(*) > 1 OR code IS NULL
"""

MUNICIPALITY_CODE_RECONCILIATION = """
SELECT code AS municipality_code, coalesce(f.n, 0) AS n_features, coalesce(m.n, 0) AS n_register_rows,
       coalesce(l.n, 0) AS n_localities
FROM (SELECT g_id AS code, count(*) AS n FROM boundary_features GROUP BY 1) f
FULL JOIN (SELECT municipality_code AS code, count(*) AS n FROM municipality_rows GROUP BY 1) m USING (code)
FULL JOIN (SELECT gemeindekennziffer AS code, count(*) AS n FROM locality_rows GROUP BY 1) l USING (code)
WHERE code IS NOT NULL AND f.n + m.n + l.n IS NULL
"""

POSTAL_CODE_COVERAGE = """
WITH listed AS (SELECT unnest(list_distinct(string_split(postleitzahl, ' '))) AS token FROM locality_rows),
codes(postal_code) AS (
    SELECT plz FROM postal_rows UNION SELECT postal_code_of_the_municipal FROM municipality_rows UNION FROM listed
)
SELECT postal_code,
       EXISTS (FROM postal_rows WHERE plz = postal_code) AS in_directory,
       EXISTS (FROM postal_rows WHERE plz = postal_code AND adressierbar = 'Ja') AS addressable,
       (SELECT count(DISTINCT municipality_code) FROM municipality_rows
        WHERE postal_code_of_the_municipal = postal_code) AS n_municipalities,
       (SELECT count(*) FROM listed WHERE token = postal_code) AS n_localities,
       EXISTS (FROM municipality_rows JOIN boundary_features ON municipality_code IS NOT DISTINCT FROM g_id
               WHERE postal_code_of_the_municipal = postal_code AND len(geometry) > 0) AS on_map
FROM codes WHERE postal_code <> ''
"""

ENRICHED_FEATURES = f"""
SELECT feature_id, country, state, g_id AS municipality_code, g_name AS municipality, city,
       postal_code_of_the_municipal AS postal_code, geometry
FROM boundary_features
LEFT JOIN municipality_rows m ON g_id IS NOT DISTINCT FROM m.municipality_code
LEFT JOIN ({POSTAL_DIRECTORY}) d ON postal_code_of_the_municipal IS NOT DISTINCT FROM d.postal_code
"""

FEATURE_AREAS = """
WITH polygons AS (SELECT feature_id, unnest(geometry) AS polygon FROM boundary_features),
rings AS (SELECT feature_id, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no FROM polygons),
measured AS (
    SELECT feature_id, if(ring_no = 1, 0.5, -0.5) * abs(list_sum(
        [ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y FOR i IN range(1, len(ring))])) AS area
    FROM rings
)
SELECT feature_id, coalesce(sum(area), 0) AS area
FROM boundary_features LEFT JOIN measured USING (feature_id) GROUP BY feature_id
"""

UNMAPPED_FEATURES = f"""
WITH listings AS (FROM municipality_rows JOIN postal_rows ON postal_code_of_the_municipal IS NOT DISTINCT FROM plz)
SELECT feature_id, g_id AS municipality_code,
       CASE WHEN coalesce(len(geometry), 0) = 0 THEN 'no_shape'
            WHEN NOT EXISTS (FROM municipality_rows m WHERE m.municipality_code IS NOT DISTINCT FROM g_id)
                THEN 'not_in_register'
            WHEN NOT EXISTS (FROM listings l WHERE l.municipality_code IS NOT DISTINCT FROM g_id)
                THEN 'not_in_directory'
            WHEN NOT EXISTS (FROM listings l WHERE l.municipality_code IS NOT DISTINCT FROM g_id
                             AND adressierbar = 'Ja') THEN 'not_addressable'
            ELSE 'unknown_state' END AS reason,
       area
FROM boundary_features JOIN ({FEATURE_AREAS}) USING (feature_id)
WHERE feature_id NOT IN (SELECT feature_id FROM ({ENRICHED_FEATURES}) WHERE state IS NOT NULL AND len(geometry) > 0)
"""

NAMESAKE_MUNICIPALITIES = f"""
SELECT municipality, count(DISTINCT municipality_code) AS n_codes, count(DISTINCT state) AS n_states,
       max(n_in_state) > 1 AS fused_within_state
FROM (
    SELECT *, count(DISTINCT municipality_code) OVER (PARTITION BY municipality, state) AS n_in_state
    FROM ({ENRICHED_FEATURES}) WHERE municipality IS NOT NULL AND municipality_code IS NOT NULL
) GROUP BY municipality HAVING n_codes > 1
"""

STATE_PROVINCE_CROSSTAB = f"""
SELECT state, province, count(*) AS n_features, sum(area) AS area
FROM (
    SELECT DISTINCT feature_id, state, federal_province AS province FROM ({ENRICHED_FEATURES})
    LEFT JOIN district_rows ON left(municipality_code, 3) IS NOT DISTINCT FROM pol_district_code
) JOIN ({FEATURE_AREAS}) USING (feature_id) GROUP BY state, province
"""
