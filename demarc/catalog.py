"""Registry of the jobs available from the command line, keyed by name."""

from demarc.plans.addresses import dated, locating, postal_areas
from demarc.plans.boundaries import (
    enrichment,
    proximity,
    quality,
    regions,
    repair,
    service_areas,
    topology,
)
from demarc.plans.changes import register, revisions
from demarc.plans.downloads import build, footprints, loading, loose
from demarc.plans.maps import delivery, drawing, geojson, geoparquet
from demarc.plans.registers import audits, cleaning, postal_codes
from demarc.streaming import downloads, geography, registers

_JOBS = (
    build.boundary_build_from_files,
    build.boundary_build_keeping_unassigned,
    build.build_country,
    loading.workbook_links,
    loading.workbook_cells,
    loading.archive_members,
    loading.register_file_audit,
    loading.municipality_register_load,
    loading.district_register_load,
    loading.district_postal_codes_from_files,
    loading.postal_directory_from_pages,
    loading.postal_directory_from_named_sheet,
    loading.boundary_layer_load,
    loading.enriched_boundaries_from_files,
    loose.load_download_folder,
    loose.load_locality_file,
    loose.load_layer_file,
    footprints.layer_footprints,
    cleaning.postal_directory,
    cleaning.postal_directory_pattern_states,
    cleaning.municipalities_in_order,
    cleaning.districts_in_order,
    postal_codes.locality_postal_codes,
    postal_codes.district_postal_codes,
    postal_codes.shared_postal_codes,
    postal_codes.postal_district_weights,
    postal_codes.approx_district_counts,
    postal_codes.postal_zones,
    audits.register_key_audit,
    audits.municipality_code_reconciliation,
    audits.postal_code_coverage,
    audits.unmapped_features,
    audits.namesake_municipalities,
    audits.state_province_crosstab,
    audits.match_unlisted_features,
    enrichment.enriched_boundaries,
    regions.state_boundaries,
    regions.municipality_boundaries,
    regions.municipality_boundaries_by_name,
    regions.postal_boundaries,
    regions.district_boundaries,
    regions.boundary_hierarchy,
    regions.postal_boundaries_by_localities,
    quality.feature_measures,
    quality.approx_area_quantiles,
    quality.geometry_validation,
    quality.feature_overlaps,
    quality.coverage_gaps,
    topology.municipality_neighbours,
    topology.state_borders,
    topology.state_exclaves,
    topology.fill_missing_states,
    service_areas.postal_service_areas,
    proximity.postal_codes_in_radius,
    repair.repair_coverage,
    drawing.map_layers,
    drawing.postal_label_points,
    drawing.postal_map_colours,
    delivery.postal_map_tiles,
    delivery.state_map_raster,
    delivery.simplified_boundaries,
    delivery.export_postal_layers,
    geojson.export_geojson_regions,
    geoparquet.export_geoparquet_features,
    locating.locate_addresses,
    dated.addresses_as_of_date,
    locating.snap_stray_addresses,
    locating.postal_choropleth,
    locating.postal_area_agreement,
    postal_areas.predict_address_postal_code,
    postal_areas.postal_areas_from_addresses,
    register.municipality_register_merge,
    register.municipality_history,
    register.municipality_successors,
    register.postal_boundaries_refresh,
    revisions.boundary_revision_upsert,
    revisions.revision_crosswalk,
    downloads.stream_latest_workbook_link,
    downloads.stream_register_ingest,
    downloads.stream_archive_enrichment,
    registers.stream_municipality_register,
    registers.stream_shared_postal_codes,
    geography.stream_state_boundaries,
    geography.stream_address_counts,
)

JOBS = {job.__name__: job for job in _JOBS}
