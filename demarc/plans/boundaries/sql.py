"""DuckDB reference queries for testing the boundary jobs, limited to what plain SQL can express."""

from demarc.plans.registers.sql import ENRICHED_FEATURES

ENRICHED_BOUNDARIES = f"""
SELECT feature_id, country, state, municipality_code, municipality, city, postal_code, geometry
FROM ({ENRICHED_FEATURES}) ORDER BY country, postal_code
"""
