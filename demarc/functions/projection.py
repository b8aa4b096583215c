"""From the plane back to longitude and latitude, in built-in functions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The series from conformal to geodetic latitude: for sin(2x) to sin(8x), the factors of e^2, e^4, e^6 and e^8.
_LATITUDE_SERIES = (
    (1 / 2, 5 / 24, 1 / 12, 13 / 360),
    (0, 7 / 48, 29 / 240, 811 / 11520),
    (0, 0, 7 / 120, 81 / 1120),
    (0, 0, 0, 4279 / 161280),
)


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic projection (Snyder, "Map Projections: A Working Manual", 1987, chapter 15).

    Angles are in degrees and lengths in metres. The ellipsoid is WGS 84 unless another is given.
    """

    parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    origin_x: float = 0.0
    origin_y: float = 0.0
    radius: float = 6_378_137.0
    flattening: float = 1 / 298.257223563

    def to_degrees(self, path: Column) -> Column:
        """A list of vertices as a list of ``[longitude, latitude]``."""
        e2 = self.flattening * (2 - self.flattening)

        def isometric(latitude: float) -> float:
            sine = math.sin(math.radians(latitude))
            return math.atanh(sine) - math.sqrt(e2) * math.atanh(math.sqrt(e2) * sine)

        def parallel_radius(latitude: float) -> float:
            angle = math.radians(latitude)
            return (
                self.radius * math.cos(angle) / math.sqrt(1 - e2 * math.sin(angle) ** 2)
            )

        first, second = self.parallels
        if first == second:
            cone = math.sin(math.radians(first))
        else:
            cone = math.log(parallel_radius(first) / parallel_radius(second)) / (
                isometric(second) - isometric(first)
            )
        to_equator = parallel_radius(first) / cone * math.exp(cone * isometric(first))
        apex_y = self.origin_y + to_equator * math.exp(
            -cone * isometric(self.origin_latitude)
        )
        terms = [
            sum(factor * e2**power for power, factor in enumerate(row, 1))
            for row in _LATITUDE_SERIES
        ]

        def on_sphere(vertex: Column) -> Column:
            east = (vertex["x"] - self.origin_x) / to_equator
            south = (apex_y - vertex["y"]) / to_equator
            return F.array(
                F.atan2(east, south) / cone,
                F.atan(F.sinh(-F.log(F.hypot(east, south)) / cone)),
            )

        def on_ellipsoid(angles: Column) -> Column:
            latitude = sum(
                (term * F.sin(2 * k * angles[1]) for k, term in enumerate(terms, 1)),
                angles[1],
            )
            return F.array(
                self.origin_longitude + F.degrees(angles[0]), F.degrees(latitude)
            )

        return F.transform(F.transform(path, on_sphere), on_ellipsoid)
