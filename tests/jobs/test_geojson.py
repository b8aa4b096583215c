import json
import math

import pytest
from pyspark.sql import functions as F

from demarc.functions.projection import LambertConic
from demarc.functions.shapes import PATH_TYPE
from demarc.plans.conventions import PROJECTION
from demarc.plans.maps.geojson import export_geojson_regions
from tests.support.compare import assert_same_rows


def project_to_plane(longitude, latitude):
    """Project coordinates to the default CRS using the standard Lambert conformal conic formulas."""
    e = math.sqrt(0.0066943799901413165)
    sines = [math.sin(math.radians(angle)) for angle in (46, 49, 47.5, latitude)]
    m1, m2, _, _ = (math.sqrt((1 - s * s) / (1 - e * e * s * s)) for s in sines)
    t1, t2, t0, t = (
        math.sqrt((1 - s) / (1 + s) * ((1 + e * s) / (1 - e * s)) ** e) for s in sines
    )
    n = math.log(m1 / m2) / math.log(t1 / t2)
    rho0, rho = (6378137 * m1 / n * (value / t1) ** n for value in (t0, t))
    theta = n * math.radians(longitude - 40 / 3)
    return 400_000 + rho * math.sin(theta), 400_000 + rho0 - rho * math.cos(theta)


def test_inverse_projection_matches_known_coordinates(spark):
    def unproject(projection, x, y):
        paths_df = spark.createDataFrame([([(x, y)],)], f"path {PATH_TYPE}")
        return paths_df.select(projection.to_degrees(F.col("path"))).first()[0][0]

    assert unproject(PROJECTION, 100_000.0, 100_000.0) == pytest.approx(
        [9.547432, 44.735389], abs=1e-6
    )
    southern_projection = LambertConic((-46, -49), -47.5, 40 / 3, 400_000, 400_000)
    assert unproject(southern_projection, 100_000.0, 700_000.0) == pytest.approx(
        [9.547432, -44.735389], abs=1e-6
    )


def test_exported_features_reproject_to_source_regions(
    spark, data_dir, world, jts, tmp_path
):
    result_df = export_geojson_regions(spark, data_dir, tmp_path)
    expected = []
    levels = {
        "state": world.states,
        "municipality": world.named_regions,
        "postal_code": world.postal_regions,
    }
    for level, regions in levels.items():
        files = tmp_path.glob(f"geojson_regions/v000001/level={level}/part-*")
        features = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert sorted(f["properties"]["label"] for f in features) == sorted(
            k for k in regions if regions[k].polygons
        )
        for feature in features:
            label, polygons = (
                feature["properties"]["label"],
                feature["geometry"]["coordinates"],
            )
            assert (feature["type"], feature["geometry"]["type"]) == (
                "Feature",
                "MultiPolygon",
            )
            shape = jts.shape(
                [
                    [
                        [project_to_plane(*position) for position in ring]
                        for ring in rings
                    ]
                    for rings in polygons
                ]
            )
            assert (shape.area, *shape.box) == pytest.approx(
                (regions[label].area, *regions[label].box), 1e-8, 1e-3
            )
            for rings in polygons:
                shoelace_sums = [
                    sum(
                        (a[0] - b[0]) * (a[1] + b[1] - 2 * r[0][1])
                        for a, b in zip(r, r[1:])
                    )
                    for r in rings
                ]
                assert shoelace_sums[0] > 0 and all(
                    hole_sum < 1e-15 for hole_sum in shoelace_sums[1:]
                )
            lons, lats = zip(
                *(position for rings in polygons for ring in rings for position in ring)
            )
            expected.append(
                (
                    level,
                    label,
                    *regions[label].measures[2:],
                    min(lons),
                    min(lats),
                    max(lons),
                    max(lats),
                )
            )
    assert_same_rows(result_df, expected)
