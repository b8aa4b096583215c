"""Compare job results with equivalent SQL queries."""

import pytest

from demarc.plans.addresses import locating
from demarc.plans.addresses import sql as addresses_sql
from demarc.plans.boundaries import enrichment
from demarc.plans.boundaries import sql as boundaries_sql
from demarc.plans.changes import register
from demarc.plans.changes import sql as changes_sql
from demarc.plans.downloads import loading
from demarc.plans.downloads import sql as downloads_sql
from demarc.plans.maps import geoparquet
from demarc.plans.maps import sql as maps_sql
from demarc.plans.registers import audits, cleaning, postal_codes
from demarc.plans.registers import sql as registers_sql
from tests.support.compare import assert_same_rows
from tests.support.stored import assert_written_in_order

STATEMENTS = {
    cleaning.postal_directory: registers_sql.POSTAL_DIRECTORY,
    cleaning.postal_directory_pattern_states: registers_sql.POSTAL_DIRECTORY_PATTERN_STATES,
    cleaning.municipalities_in_order: registers_sql.MUNICIPALITIES_IN_ORDER,
    cleaning.districts_in_order: registers_sql.DISTRICTS_IN_ORDER,
    postal_codes.locality_postal_codes: registers_sql.LOCALITY_POSTAL_CODES,
    postal_codes.district_postal_codes: registers_sql.DISTRICT_POSTAL_CODES,
    postal_codes.shared_postal_codes: registers_sql.SHARED_POSTAL_CODES,
    postal_codes.postal_district_weights: registers_sql.POSTAL_DISTRICT_WEIGHTS,
    audits.register_key_audit: registers_sql.REGISTER_KEY_AUDIT,
    audits.municipality_code_reconciliation: registers_sql.MUNICIPALITY_CODE_RECONCILIATION,
    audits.postal_code_coverage: registers_sql.POSTAL_CODE_COVERAGE,
    audits.unmapped_features: registers_sql.UNMAPPED_FEATURES,
    audits.namesake_municipalities: registers_sql.NAMESAKE_MUNICIPALITIES,
    audits.state_province_crosstab: registers_sql.STATE_PROVINCE_CROSSTAB,
    enrichment.enriched_boundaries: boundaries_sql.ENRICHED_BOUNDARIES,
    geoparquet.export_geoparquet_features: maps_sql.GEOPARQUET_FEATURES,
    loading.workbook_links: downloads_sql.WORKBOOK_LINKS,
    register.municipality_register_merge: changes_sql.MUNICIPALITY_REGISTER_MERGE,
    register.municipality_history: changes_sql.MUNICIPALITY_HISTORY,
    register.municipality_successors: changes_sql.MUNICIPALITY_SUCCESSORS,
    locating.locate_addresses: addresses_sql.LOCATE_ADDRESSES,
    locating.postal_area_agreement: addresses_sql.POSTAL_AREA_AGREEMENT,
}

# Sort keys for each job that writes a sorted table named after the job.
ORDERS = {
    cleaning.postal_directory: ["country", "postal_code"],
    cleaning.municipalities_in_order: ["sort_position"],
    cleaning.districts_in_order: ["sort_position"],
    postal_codes.district_postal_codes: ["political_district_code", "postal_code"],
    postal_codes.shared_postal_codes: ["postal_code"],
    enrichment.enriched_boundaries: ["country", "postal_code"],
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, world, tmp_path, job):
    result_df = (
        job(spark, data_dir, tmp_path) if job in ORDERS else job(spark, data_dir)
    )
    assert_same_rows(result_df, world.sql(STATEMENTS[job]))
    if job in ORDERS:
        assert_written_in_order(tmp_path, job.__name__, *ORDERS[job])
