"""Reference DuckDB queries that tests compare with the streaming results once all input is processed."""

from demarc.plans.addresses.sql import LOCATE_ADDRESSES
from demarc.plans.changes.sql import LATEST_CHANGES
from demarc.plans.downloads.sql import WORKBOOK_LINKS
from demarc.plans.registers.sql import CODE_MENTIONS, POSTAL_DIRECTORY

LATEST_WORKBOOK_LINKS = f"""
SELECT url,
       last(link ORDER BY fetched_at, page_id) FILTER (WHERE link IS NOT NULL) AS link,
       max(fetched_at) FILTER (WHERE link IS NOT NULL) AS link_fetched_at,
       count(*) AS n_fetches, count(DISTINCT link) AS n_links,
       last(status <> 'found' ORDER BY fetched_at, page_id) AS is_stale
FROM ({WORKBOOK_LINKS}) JOIN landing_pages USING (page_id, url) GROUP BY url
"""

CURRENT_MUNICIPALITIES = f"""
SELECT municipality_code, change_id, effective_at, change_type = 'upsert' AS is_active,
       if(is_active, municipality_name, NULL) AS municipality, if(is_active, w.postal_code, NULL) AS postal_code,
       if(is_active, first_state, NULL) AS state
FROM ({LATEST_CHANGES}) w
LEFT JOIN (SELECT postal_code, min(state) AS first_state FROM ({POSTAL_DIRECTORY}) GROUP BY postal_code) d
ON w.postal_code IS NOT DISTINCT FROM d.postal_code
"""

SPANNING_POSTAL_CODES = f"""
SELECT postal_code, count(DISTINCT political_district_code) AS n_districts,
       min(political_district_code) AS first_district, max(political_district_code) AS last_district
FROM ({CODE_MENTIONS}) GROUP BY postal_code HAVING n_districts > 1
"""

DAILY_ADDRESS_COUNTS = f"""
SELECT CAST(make_timestamp(epoch_us(recorded_at)) AS DATE) AS recorded_on,
       left(municipality_code, 3) AS political_district_code, count(DISTINCT address_id) AS n_addresses
FROM address_points JOIN ({LOCATE_ADDRESSES}) USING (address_id) WHERE recorded_at IS NOT NULL GROUP BY 1, 2
"""
