"""Small synthetic input tables in which almost every row is an edge case.

Keys are null, empty, padded or duplicated. Geometries lie on a coarse grid around the origin, so that they touch,
overlap and coincide exactly with tile boundaries, pixel centres and address points.
"""

import math
from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

from tests.support.builders import box, ring

STEP = 1250
FIRST_DAY = datetime(1969, 12, 30, tzinfo=UTC)
FLAGS = [None, "ja", *["Ja"] * 7]
CODES = [
    None,
    "",
    "1",
    "10",
    " 10101",
    "😀😀😀😀",
    *(f"{p}0{d}0{m}" for p, d, m in product("123", "12", "12345")),
]
POSTAL_CODES = [
    None,
    "",
    " ",
    "1010 ",
    "0101",
    "10101",
    "～",
    "😀",
    *map(str, range(1010, 1022)),
]
NAMES = [
    None,
    "",
    "Öd",
    "Öd",
    "oed ",
    "Straß",
    "Strass",
    "Au",
    "au",
    "Aue",
    *(f"Dorf {n}" for n in range(14)),
]
STATES = [None, "", "X", "st", "W/V", "W", "N", "B", "St", "K", "W", "N", "B"]
PAGES = [
    None,
    b"\xff",
    b"",
    *(
        b'title="PLZ Verzeichnis" href="%b"' % link
        for link in (b"a.xlsx", b"b.xlsx", b"c")
    ),
]


def edge_case_tables(seed):
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp():
        return FIRST_DAY + timedelta(
            hours=12 * rng.randrange(9), microseconds=-choice([0, 1])
        )

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def build_table(columns, rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    def generate_with_duplicates(count, make_row):
        rows = [make_row(i) for i in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def random_coordinate():
        return choice(
            [
                None,
                math.nan,
                math.inf,
                -0.0,
                9e5,
                *(STEP / 5 * rng.randint(-55, 55) for _ in range(90)),
            ]
        )

    def random_postal_codes():
        return maybe_null(
            choice(["", " "])
            + " ".join(rng.choices(POSTAL_CODES[1:], k=choice([0, 1, 1, 1, 2])))
        )

    shapes = [
        _random_shape(rng, 2 * x, 2 * y)
        for x, y in product(range(-5, 5), repeat=2)
        if rng.random() < 0.9
    ]
    shapes += [None, [], *rng.choices(shapes, k=8), *[shapes[30]] * 4]
    revision_shapes = [
        None,
        [[ring(0, 0, 900, 900, 900, 0, 0, 900)]],
        [[box(0, 0, 99, 99)[0][0][:-1]]],
    ]
    revision_shapes += [
        _random_shape(rng, rng.randint(-9, 9), rng.randint(-9, 9)) for _ in range(12)
    ]
    change_types = [None, "Retire", *["upsert", "retire"] * 5]
    return {
        "landing_pages": build_table(
            "page_id url fetched_at body",
            [
                (n, choice(["", *"aAbcde"]), random_timestamp(), choice(PAGES))
                for n in range(30)
            ],
        ),
        "postal_rows": build_table(
            "plz ort bundesland adressierbar",
            generate_with_duplicates(
                20,
                lambda _: (
                    choice(POSTAL_CODES),
                    choice(NAMES),
                    choice(STATES),
                    choice(FLAGS),
                ),
            ),
        ),
        "municipality_rows": build_table(
            "municipality_code municipality_name postal_code_of_the_municipal",
            generate_with_duplicates(
                45,
                lambda _: (
                    choice([*CODES, "10188", "10199", "20199"]),
                    choice(NAMES),
                    choice(POSTAL_CODES),
                ),
            ),
        ),
        "district_rows": build_table(
            "pol_district_code political_district federal_province",
            generate_with_duplicates(
                10,
                lambda _: (
                    choice([None, "", "1", "101", "102", "201"]),
                    choice(NAMES[:4]),
                    choice(NAMES[:4]),
                ),
            ),
        ),
        "locality_rows": build_table(
            "gemeindekennziffer gemeindename ortschaftsname postleitzahl",
            generate_with_duplicates(
                60,
                lambda _: (
                    choice(CODES),
                    choice(NAMES[:2]),
                    choice(NAMES),
                    random_postal_codes(),
                ),
            ),
        ),
        "boundary_features": build_table(
            "feature_id g_id g_name geometry",
            [
                (7 * i % 211 - 50, choice(CODES), choice(NAMES), shape)
                for i, shape in enumerate(shapes)
            ],
        ),
        "boundary_revisions": build_table(
            "revision_id g_id g_name valid_from received_at geometry",
            generate_with_duplicates(
                15,
                lambda n: (
                    n,
                    choice(CODES[:9]),
                    choice(NAMES),
                    maybe_null(random_timestamp()),
                    random_timestamp(),
                    revision_shapes[n],
                ),
            ),
        ),
        "municipality_changes": build_table(
            "change_id municipality_code change_type municipality_name postal_code successor_code"
            " effective_at received_at",
            generate_with_duplicates(
                150,
                lambda n: (
                    *(
                        n,
                        choice(CODES[:24]),
                        choice(change_types),
                        choice(NAMES[:2]),
                        choice(POSTAL_CODES[:4]),
                        choice(CODES[:26]),
                    ),
                    *(maybe_null(random_timestamp()), random_timestamp()),
                ),
            ),
        ),
        "address_points": build_table(
            "address_id x y postal_code recorded_at",
            generate_with_duplicates(
                400,
                lambda n: (
                    n,
                    random_coordinate(),
                    random_coordinate(),
                    choice(POSTAL_CODES),
                    maybe_null(random_timestamp()),
                ),
            )
            + [
                (
                    900 - n,
                    0.0,
                    choice([0.0, -0.0]),
                    choice(POSTAL_CODES[:4]),
                    random_timestamp(),
                )
                for n in range(30)
            ],
        ),
    }


def _random_shape(rng, x, y):
    """Return a random geometry in or around the 2x2 square with lower-left corner ``(x, y)``, in units of ``STEP``."""
    square = box(0, 0, 2, 2)
    templates = [
        *[square] * 6,
        [[ring(0, 0, 1, 0, 2, 0, 2, 0, 2, 1, 2, 2, 0, 2)]],
        [[ring(0, 0, 2, 0, 2, 2)]],
        [[ring(1, 0, 2, 1, 1, 2, 0, 1)]],
        [[square[0][0], box(0.5, 0.5, 1, 1)[0][0]]],
        [[square[0][0], ring(0, 1, 0.5, 0.5, 0.5, 1.5)]],
        box(0, 0, 1, 1) + box(1, 1, 2, 2),
        box(0, 0, 2, 1) + box(5, 5, 6, 6),
        box(0, 0, 3, 2.5),
        box(0, 0, 2, 2 - 1 / 128),
    ]
    winding = rng.choice([1, -1])
    return [
        [
            [(STEP * (x + dx), STEP * (y + dy)) for dx, dy in vertices[::winding]]
            for vertices in polygon
        ]
        for polygon in rng.choice(templates)
    ]
