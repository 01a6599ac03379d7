"""Generate small input tables of edge-case rows. All values, including corrupted response bodies, are synthetic."""

import json
import random
from datetime import timedelta

from taplake.schema import BREWERY_TYPES, RECORD_FIELDS
from tests.support import day, make_timestamp, make_valid_records, pull

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
ZERO_WIDTH_SPACE = chr(0x200B)

# The emoji sorts before the fullwidth tilde in UTF-16 order, but after it in code point order.
BEER, WIDE_TILDE = chr(0x1F37A), chr(0xFF5E)

COUNTRIES = [
    "Aland",
    "Aland",
    "Aland",
    "Aland",
    " Aland",
    f"{NO_BREAK_SPACE}\tAland",
    f"\x1f{WIDE_SPACE}Aland",
    "Aland ",
    "ALAND",
    f"{ZERO_WIDTH_SPACE}Aland",
    "Éire",
    "éire",
    "007",
    "A/B",
    "d'Or, x=1",
    "%41",
    "_x",
    "..",
    "*{a}",
    "null",
    "",
    " ",
    None,
]
RAW_COORDINATES = [1.5, "-3.25", "n/a", 2, 1e-7, None]
FIELD_VALUES = {
    "name": [
        "Old Brew",
        "Old Brews",
        "old brew ",
        "Gold Brew",
        f"Old Brew{BEER}",
        f"Old Brew{WIDE_TILDE}",
        'Say "Brew"\r\n\\',
        "a",
        "b",
        "",
        None,
    ],
    "brewery_type": [*BREWERY_TYPES, "micro", "micro", "Micro", "cidery", "", None],
    "address_1": ["1 Main St", "1 Main St", " 1 MAIN ST", "2 Side St", "", None],
    "address_2": [None, None, "", "|", "|,", "|null"],
    "address_3": [None, None, "", "|", "|,", "|null"],
    "city": ["Alton"] * 6
    + ["alton", "Bree", "Cork", "Dale", "Eton", BEER, WIDE_TILDE, "", None],
    "state_province": ["North", WIDE_SPACE, None],
    "postal_code": ["00501", "1e3", None],
    "country": COUNTRIES + ["Aland"] * 10,
    "longitude": [
        179.5,
        179.75,
        -179.9,
        180.0,
        179.25,
        -180.0,
        12.5,
        1e-7,
        0.0,
        -0.0,
        200.0,
        NAN,
        INFINITY,
        None,
    ],
    "latitude": [
        45.0,
        45.25,
        44.5,
        46.0,
        45.5,
        60.0,
        -90.0,
        0.0,
        -0.0,
        0.1 + 0.2,
        NAN,
        -INFINITY,
        None,
    ],
    "phone": [None] * 8
    + [
        "000-000-0000",
        "12345",
        "(555) 010-0001",
        "5550100001",
        *(f"555010{n:04}" for n in range(40)),
    ],
    "website_url": [None] * 8
    + ["", "5550100001", *(f"http://site{n}.example" for n in range(40))],
    "state": ["North"] * 5 + ["South", "", None],
    "street": ["1 Main St", None],
}


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ids = [
        "",
        "hot",
        "HOT",
        "hot ",
        BEER,
        WIDE_TILDE,
        *(f"{rng.getrandbits(24):06x}" for _ in range(140)),
    ]
    listings = [
        {
            "id": key,
            **{field: rng.choice(values) for field, values in FIELD_VALUES.items()},
        }
        for key in ids
    ]
    bronze = [
        _maybe_mutate_row(rng, row, 0.3)
        | {"status": rng.choice(["ok", "ok", "ok", "updated", "deleted"])}
        for row in rng.sample(listings, 130)
    ]
    return {
        "landing_records": _landing(rng, listings[:90]),
        "baseline_records": _generate_baseline(rng, listings),
        "bronze_breweries": bronze,
        "country_regions": [
            ("Aland", "Middle"),
            ("A/B", "Middle"),
            ("007", "Middle"),
            ("%41", "Middle"),
            ("", "Middle"),
            ("d'Or, x=1", "Far/East"),
            ("Éire", ""),
        ],
        **_generate_silver(rng, bronze),
        **_generate_request_logs(rng),
    }


def _maybe_mutate_row(rng, row, probability):
    field = rng.choice(list(FIELD_VALUES))
    return (
        row | {field: rng.choice(FIELD_VALUES[field])}
        if rng.random() < probability
        else row
    )


def _landing(rng, listings):
    """Generate eight snapshots with a date gap, in which listings are updated, deleted, reinserted and rekeyed."""
    rows = []
    for day_number in (1, 2, 3, 5, 6, 7, 8, 9):
        listings = [
            (
                row | {"id": f"{rng.getrandbits(24):06x}"}
                if rng.random() < 0.1
                else _maybe_mutate_row(rng, row, 0.3)
            )
            for row in listings
        ]
        feeds = [feed for feed in range(4) if rng.random() < 0.8]
        snapshot = [
            (n % 4, row)
            for n, row in enumerate(listings)
            if n % 4 in feeds and rng.random() < 0.9
        ]
        snapshot += [
            (rng.randrange(5), _maybe_mutate_row(rng, row, 0.5))
            for _, row in snapshot
            if rng.random() < 0.05
        ]
        snapshot += [
            (5, _maybe_mutate_row(rng, listings[0], 0.5) | {"id": "hot"})
            for _ in range(len(snapshot) // 2)
        ]
        snapshot += [
            (rng.choice([0, 6, 10 + day_number]), listings[1] | {"id": None})
            for _ in range(2)
        ]
        rows += [
            {
                "feed_id": feed,
                "snapshot_date": day(day_number),
                "landed_at": make_timestamp(day_number, rng.choice(hours)),
                **row,
            }
            for feed, row in snapshot
            for hours in [(23, 23, 23.5, 29.999, 30, 36, 36.001, 100)]
        ]
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-5_000, 5_000), len(rows)))
    ]


def _generate_baseline(rng, listings):
    rows = [
        (rng.randrange(4), _maybe_mutate_row(rng, row, 0.4))
        for row in rng.choices(listings, k=150)
    ]
    rows += [
        (feed, _maybe_mutate_row(rng, row, 0.5))
        for feed in range(6)
        for row in make_valid_records(20)[8:] * 2
    ]
    rows.append((0, listings[0] | {"id": None}))
    return [{"row_id": n, "feed_id": feed, **row} for n, (feed, row) in enumerate(rows)]


def _generate_silver(rng, bronze):
    def encode_brewery_type(row):
        label = row["brewery_type"]
        return row | {
            "brewery_type": (
                BREWERY_TYPES.index(label) if label in BREWERY_TYPES else None
            )
        }

    def make_invalid_key_rows(count):
        keys = ["hot", "hot", "hot", None, "orphan", *(row["id"] for row in bronze[:5])]
        countries = ["Aland", "Gone", "", None]
        return [
            bronze[0] | {"id": rng.choice(keys), "country": rng.choice(countries)}
            for _ in range(count)
        ]

    fact = [encode_brewery_type(row) for row in bronze if row["country"] != "007"]
    fact += [
        row | {"brewery_type": rng.choice([3, -1, 13, 2**31 - 2, None])}
        for row in make_invalid_key_rows(50)
    ]
    return {
        "silver_fact": fact,
        "silver_addresses": rng.sample(bronze, 120) + make_invalid_key_rows(30),
    }


def _corrupt_element(rng, element):
    field = rng.choice([*RECORD_FIELDS, "id", "name", "longitude", "latitude"])
    values = [
        None,
        7,
        -2.5,
        True,
        "",
        "7",
        "-0.50",
        "1e3",
        " 1",
        "1.",
        "1\n",
        [1, "a"],
        {"z": 1, "id": "inner"},
    ]
    return rng.choice(
        [
            element | {field: rng.choice(values)},
            element | {field: rng.choice(values)},
            element | {rng.choice(["ID", "a.b", "", "taps"]): rng.choice(values)},
            element | {"id": "b0"},
            element | {"brewery_type": "cidery"},
            {key: value for key, value in element.items() if key != field},
            rng.choice(
                [None, 0, "withheld", "", [], {}, [element], json.dumps(element)]
            ),
        ]
    )


def _generate_request_logs(rng):
    extracts, pages = [], []
    for extract_id in range(70):
        elements = [
            row
            | {
                "country": rng.choice(COUNTRIES[:-1]),
                "longitude": rng.choice(RAW_COORDINATES),
            }
            for row in make_valid_records(
                rng.choice([0, 13, 14, 15, 16, 49, 50, 51, 120])
            )
        ]
        corruption_rate = rng.choice([0, 0, 0, 0.02, 0.4])
        elements = [
            (
                _corrupt_element(rng, element)
                if rng.random() < corruption_rate
                else element
            )
            for element in elements
        ]
        total = rng.choice(
            [None] * 12
            + [
                str(len(elements)),
                "0051",
                len(elements) + 1,
                400,
                -1,
                13.0,
                "many",
                10**9,
            ]
        )
        extract, responses = pull(
            extract_id, elements, rng.randrange(8), rng.choice([11, 12, 14]), total
        )
        extracts.append(
            extract
            | rng.choice(
                [{}] * 20 + [{"http_status": 500}, {"body": None}, {"body": '{"tot'}]
            )
        )
        if responses and extract_id % 9 == 0:
            responses += [responses[0] | {"page": page} for page in (0, 9, 2**31 - 1)]
        for response in responses:
            body = response["body"]
            response |= {
                "fetched_at": response["fetched_at"]
                + timedelta(minutes=rng.randrange(30))
            }
            response |= rng.choice(
                [{"elapsed_ms": rng.randrange(900)}] * 40
                + [
                    {"http_status": 503},
                    {"http_status": None, "elapsed_ms": None, "body": None},
                    {"body": None},
                    {"body": ""},
                    {"body": body[:-1]},
                    {"body": body + "]"},
                    {"body": body + body},
                    {"body": f"{body},1"},
                    {"body": f"\n {body} "},
                    {"body": '{"id": "b0"}'},
                    {"body": "<html>"},
                    {"extract_id": 900 + extract_id},
                ]
            )
            pages += [response] * rng.choice([1, 1, 1, 2, 3])
    return {"api_extracts": extracts, "api_pages": pages}
