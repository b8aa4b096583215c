"""In-memory test tables and derived reference data shared across tests."""

from collections import defaultdict, namedtuple
from functools import cache, cached_property

import duckdb
import pyarrow.parquet as pq

from demarc.plans.registers.sql import ENRICHED_FEATURES
from demarc.sources.tables import SCHEMAS, table_path


def to_records(table):
    record_type = namedtuple("Record", table.column_names)
    return [record_type(**row) for row in table.to_pylist()]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


class ReferenceDataset:
    def __init__(self, data_dir, jts):
        self.jts, self.duck = jts, duckdb.connect()
        self.table = cache(
            lambda name: to_records(pq.read_table(table_path(data_dir, name)))
        )
        for name in SCHEMAS:
            self.duck.register(name, pq.read_table(table_path(data_dir, name)))

    def sql(self, query):
        return to_records(self.duck.sql(query).to_arrow_table())

    def merged(self, keyed_geometries):
        return {
            key: self.jts.union(geometries)
            for key, geometries in group_by_key(keyed_geometries).items()
        }

    @cached_property
    def features(self):
        return {
            feature.feature_id: feature for feature in self.table("boundary_features")
        }

    @cached_property
    def shapes(self):
        return {
            key: self.jts.shape(feature.geometry)
            for key, feature in self.features.items()
            if feature.geometry
        }

    @cached_property
    def enriched(self):
        return self.sql(ENRICHED_FEATURES)

    @cached_property
    def states(self):
        return self.merged(
            (row.state, row.geometry) for row in self.enriched if row.state is not None
        )

    @cached_property
    def postal_regions(self):
        return self.merged(
            (row.postal_code, row.geometry)
            for row in self.enriched
            if row.postal_code is not None
        )

    @cached_property
    def named_regions(self):
        return self.merged(
            (f.g_name, f.geometry)
            for f in self.features.values()
            if f.g_name is not None
        )

    @cached_property
    def municipalities(self):
        return self.merged(
            (f.g_id, f.geometry) for f in self.features.values() if f.g_id is not None
        )

    @cached_property
    def land(self):
        return self.jts.union(feature.geometry for feature in self.features.values())

    @cached_property
    def placed_addresses(self):
        return self.sql(
            "SELECT DISTINCT * FROM address_points WHERE isfinite(x) AND isfinite(y) ORDER BY address_id"
        )

    def status(self, geometry):
        """Return the geometry's first validation error, or ``"valid"`` if there is none."""
        if not geometry:
            return "no_shape"
        rings = [ring for polygon in geometry for ring in polygon or [None]]
        coordinates = [
            value
            for ring in rings
            for v in ring or []
            for value in (v or {"x": None}).values()
        ]
        if any(value is None or value - value != 0 for value in coordinates):
            return "bad_coordinate"
        if any(len(ring or []) < 4 for ring in rings):
            return "short_ring"
        if any(ring[0] != ring[-1] for ring in rings):
            return "open_ring"
        return "valid" if self.jts.shape(geometry).java.isValid() else "bad_topology"

    @cached_property
    def winning_revisions(self):
        valid_revisions = [
            revision
            for revision in self.table("boundary_revisions")
            if None not in (revision.g_id, revision.valid_from)
            and self.status(revision.geometry) == "valid"
        ]
        return {
            r.g_id: r
            for r in sorted(
                valid_revisions, key=lambda r: (r.valid_from, r.revision_id)
            )
        }
