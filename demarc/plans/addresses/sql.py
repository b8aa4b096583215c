"""Reference queries for testing the address jobs, covering the logic that plain DuckDB SQL can express."""

COVERING_FEATURES = """
WITH rings AS (SELECT feature_id, unnest(flatten(geometry)) AS ring FROM boundary_features),
edges AS (SELECT feature_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
boxes AS (SELECT feature_id, min(a.x) west, max(a.x) east, min(a.y) south, max(a.y) north FROM edges GROUP BY 1),
tests AS (
    SELECT *, (b.x - a.x) * (y - a.y) - (b.y - a.y) * (x - a.x) AS turn
    FROM (SELECT DISTINCT address_id, x, y FROM address_points)
    JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
    JOIN edges USING (feature_id)
    WHERE x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
)
SELECT address_id, feature_id FROM tests GROUP BY address_id, feature_id
HAVING bool_or(turn = 0 AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
    OR count(*) FILTER (WHERE (a.x <= x) <> (b.x <= x) AND turn * (b.x - a.x) > 0) % 2 = 1
"""

LOCATE_ADDRESSES = f"""
SELECT address_id, feature_id, g_id AS municipality_code, g_name AS municipality, n_features
FROM (
    SELECT address_id, min(feature_id) AS feature_id, count(feature_id) AS n_features
    FROM (SELECT DISTINCT address_id FROM address_points) LEFT JOIN ({COVERING_FEATURES}) USING (address_id)
    GROUP BY address_id
) LEFT JOIN boundary_features USING (feature_id)
"""

POSTAL_AREA_AGREEMENT = f"""
WITH regions AS (
    SELECT feature_id, postal_code_of_the_municipal AS region
    FROM boundary_features JOIN municipality_rows ON g_id IS NOT DISTINCT FROM municipality_code
    WHERE len(geometry) > 0 AND region IS NOT NULL
), verdicts AS (
    SELECT address_id, postal_code, bool_or(region = postal_code) AS fits
    FROM address_points LEFT JOIN ({COVERING_FEATURES}) USING (address_id) LEFT JOIN regions USING (feature_id)
    WHERE postal_code IS NOT NULL AND isfinite(x) AND isfinite(y) GROUP BY address_id, postal_code
)
SELECT postal_code, postal_code IN (SELECT region FROM regions) AS has_region, count(*) AS n_addresses,
       count(*) FILTER (WHERE fits) AS n_inside, count(*) FILTER (WHERE NOT fits) AS n_elsewhere,
       count(*) FILTER (WHERE fits IS NULL) AS n_unmapped
FROM verdicts GROUP BY postal_code
"""
