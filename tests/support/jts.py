"""Independent reference geometry operations, backed by the JTS library bundled with Spark."""

import struct
from collections import defaultdict
from functools import cached_property

import numpy as np


def as_pairs(geometry):
    """Convert a geometry's vertices from rows, dicts or pairs to ``(x, y)`` tuples."""
    return [
        [
            [(v["x"], v["y"]) if isinstance(v, dict) else tuple(v) for v in ring]
            for ring in polygon
        ]
        for polygon in geometry or []
    ]


def _encode_wkb_polygon(polygon):
    rings = (
        struct.pack(f"<I{2 * len(ring)}d", len(ring), *(c for v in ring for c in v))
        for ring in polygon
    )
    return struct.pack("<BII", 1, 3, len(polygon)) + b"".join(rings)


def _parse_wkb_polygons(wkb, offset=0):
    """Parse the big-endian WKB geometry at ``offset`` and return its polygons and end offset."""
    wkb_type, count = struct.unpack_from(">II", wkb, offset + 1)
    if wkb_type in (1, 2):
        return [], offset + (21 if wkb_type == 1 else 9 + 16 * count)
    parts, offset = [], offset + 9
    for _ in range(count):
        if wkb_type == 3:
            (n_points,) = struct.unpack_from(">I", wkb, offset)
            parts.append(
                list(
                    struct.iter_unpack(
                        ">2d", wkb[offset + 4 : offset + 4 + 16 * n_points]
                    )
                )
            )
            offset += 4 + 16 * n_points
        else:
            polygons, offset = _parse_wkb_polygons(wkb, offset)
            parts += polygons
    return ([parts] if wkb_type == 3 and parts else parts), offset


class Jts:
    def __init__(self, spark):
        package = spark._jvm.org.locationtech.jts
        self.reader = package.io.WKBReader()
        self.writer = package.io.WKBWriter()
        self.overlay = package.operation.overlayng.OverlayNGRobust
        self.inscribed_circle = package.algorithm.construct.MaximumInscribedCircle
        self.line_extracter = package.geom.util.LineStringExtracter
        self.voronoi_builder = package.triangulate.VoronoiDiagramBuilder

    def shape(self, geometry):
        return self._collection(
            6, [_encode_wkb_polygon(polygon) for polygon in as_pairs(geometry)]
        )

    def union(self, geometries):
        polygons = [
            _encode_wkb_polygon(polygon)
            for geometry in geometries
            for polygon in as_pairs(geometry)
        ]
        return Shape(
            self,
            self.overlay.union(self._collection(7, list(dict.fromkeys(polygons))).java),
        )

    def points(self, *positions):
        return self._collection(
            4, [struct.pack("<BI2d", 1, 1, x, y) for x, y in positions]
        )

    def lines_of(self, shape):
        return Shape(self, self.line_extracter.getGeometry(shape.java))

    def nearest_site_areas(self, site_labels, land):
        """Return the total Voronoi cell area per label, clipped to ``land``. ``site_labels`` maps positions to labels."""
        builder = self.voronoi_builder()
        builder.setSites(self.points(*site_labels).java)
        builder.setClipEnvelope(
            self.points(
                *site_labels, land.box[:2], land.box[2:]
            ).java.getEnvelopeInternal()
        )
        sites = np.array(list(site_labels))
        cells_by_label = defaultdict(list)
        for polygon in Shape(self, builder.getDiagram(land.java.getFactory())).polygons:
            site = sites[
                ((sites - np.mean(polygon[0], axis=0)) ** 2).sum(axis=1).argmin()
            ]
            cells_by_label[site_labels[tuple(site)]].append([polygon])
        return {
            label: (self.union(cells) & land).area
            for label, cells in cells_by_label.items()
        }

    def _collection(self, wkb_type, members):
        return Shape(
            self,
            self.reader.read(
                struct.pack("<BII", 1, wkb_type, len(members)) + b"".join(members)
            ),
        )


class Shape:
    def __init__(self, jts, java):
        self.jts, self.java = jts, java

    @cached_property
    def polygons(self):
        return _parse_wkb_polygons(self.jts.writer.write(self.java))[0]

    @cached_property
    def area(self):
        return self.java.getArea()

    @cached_property
    def length(self):
        return self.java.getLength()

    @cached_property
    def box(self):
        xs, ys = zip(*(vertex for polygon in self.polygons for vertex in polygon[0]))
        return min(xs), min(ys), max(xs), max(ys)

    @cached_property
    def outline(self):
        return Shape(self.jts, self.java.getBoundary())

    @property
    def measures(self):
        """Area, perimeter, polygon count and hole count."""
        return (
            self.area,
            self.length,
            len(self.polygons),
            sum(len(polygon) - 1 for polygon in self.polygons),
        )

    def __and__(self, other):
        return Shape(self.jts, self.jts.overlay.overlay(self.java, other.java, 1))

    def __sub__(self, other):
        return Shape(self.jts, self.jts.overlay.overlay(self.java, other.java, 3))

    def __xor__(self, other):
        return Shape(self.jts, self.jts.overlay.overlay(self.java, other.java, 4))

    def is_near(self, bbox, margin=0):
        return all(
            self.box[i] - margin <= bbox[i + 2] and bbox[i] <= self.box[i + 2] + margin
            for i in (0, 1)
        )


def find_candidate_pairs(shapes):
    """Yield the key pairs of shapes whose bounding boxes intersect, smaller key first."""
    keys = sorted(
        (key for key in shapes if shapes[key].polygons),
        key=lambda key: shapes[key].box[0],
    )
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if shapes[b].box[0] > shapes[a].box[2]:
                break
            if shapes[a].is_near(shapes[b].box):
                yield min(a, b), max(a, b)
