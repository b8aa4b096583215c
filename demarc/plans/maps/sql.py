"""Reference queries used to test the map jobs, covering the logic expressible in plain DuckDB SQL."""

from demarc.plans.registers.sql import ENRICHED_FEATURES

GEOPARQUET_FEATURES = f"""
WITH spelled AS (
    SELECT *, flatten(flatten(geometry)) AS vertices,
           [[[v.x || ' ' || v.y FOR v IN ring] FOR ring IN polygon] FOR polygon IN geometry]::VARCHAR AS brackets
    FROM ({ENRICHED_FEATURES})
)
SELECT feature_id, country, state, municipality_code, municipality, city, postal_code,
       sha256(st_aswkb(('MULTIPOLYGON' || translate(nullif(brackets, '[]'), '[]', '()'))::GEOMETRY)) AS wkb_sha256,
       list_min([v.x FOR v IN vertices]) AS x_min, list_min([v.y FOR v IN vertices]) AS y_min,
       list_max([v.x FOR v IN vertices]) AS x_max, list_max([v.y FOR v IN vertices]) AS y_max
FROM spelled
"""
