"""Small edge-case input tables with ties, missing values, boundary values and skewed keys.

All values are synthetic, and many are deliberately malformed.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from ledgerline.sources.tables import INPUT_TABLES
from tests.support import (
    make_booked_line,
    clean_line,
    make_payload,
    make_rate,
    utc,
    write_table,
)

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

# Maps each raw column to (common values, rare values).
_RAW_FIELD_VALUES = {
    "order_id": ([f"o{n}" for n in range(40)], [" o1", "O1", "o1\n"]),
    "customer_id": (
        ["1", "2", "3", "5000000001"],
        ["2.0", "2.5", "-4", "+3", "1e2", "C-7", " 3", str(2**63 - 1), str(2**63)],
    ),
    "customer_email": (
        ["customer1@a.example", "customer2@a.example", "guest@a.example"],
        ["Customer1@a.example", "old.customer007@x", "customer99999999999999999999@x"],
    ),
    "order_ts": (
        ["2024-12-30T10:00:00Z", "1735552800", "1735552800123", "12/30/2024 9:05"],
        [
            "13/04/2024",
            "2024-02-30",
            "20240301",
            "-86400",
            "99999999999",
            "100000000000",
            "10:00",
        ]
        + [
            "2024-12-31T23:59:59.9999999-03:30",
            "1677-09-21",
            "2262-04-10 23:59",
            "8 Oct 2024",
        ],
    ),
    "status": (
        ["completed", "refunded", "shipped"],
        ["TEST", " test", "Refunded", "tested"],
    ),
    "channel": (["web", "mobile"], ["WEB", f"web{NBSP}"]),
    "sku": (
        ["SKU-EL-001", "SKU-FA-003", "SKU-BK-010"],
        ["SKUEL001", " SKU HK 003", "SKU-FA-O03", "sku-el-001"]
        + [f"SKU-SP-00{n}" for n in range(9)],
    ),
    "product_name": (
        ["Lamp", "Atlas"],
        ['15" "pro", \\ é', "a\r\nb", "#1", "😀" * 3, "x" * 5000],
    ),
    "category": (["Books"], [None] * 20 + ["books", f"{EM_SPACE}Books"]),
    "qty": (["1", "2", "250"], ["0", "-1", "2.0", "+2", "1.5", "n/a", "3e0"]),
    "unit_price": (
        ["100", "0.125", "0.135", "10.000001", "10.000002", "999999"],
        [
            "999999.0000004",
            "1000000",
            "0",
            "-5",
            "NaN",
            "12d",
            "12,50",
            ".5",
            "0.0000004",
            "1e13",
        ],
    ),
    "currency": (["EUR", "RON"], ["eur", "ron ", "USD"]),
    "country": (["RO", "DE", "NA"], ["ro", "\tde"]),
    "fx_reference_date": (
        ["2024-12-28", "2024-12-30", "2025-07-04"],
        [
            "12/01/2024",
            "30.12.2024",
            "2024-12-29T23:30:00-05:00",
            "1717200000",
            "2024-13-01",
        ],
    ),
}
_MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "{}",
    '"[]"',
    "[{}",
    '[{"qty":1},2]',
    "[null]",
    "[] []",
]
_AMOUNTS = ["0.10", "0.30", "0.50", "10.00", "10.00", "99.99", "20000.00"]
_SKUS = ["SKU-EL-001", "SKU-EL-002", "SKU-EL-011", "SKU-BK-001", "SKU-BK-100"]
_INVALID_SKUS = [
    "sku-el-001",
    "SKU-EL-01",
    "SKU-EL-0011",
    "SKU-EL-001\n",
    "SKU-LE-001",
    "é",
    "",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = random.Random(seed)
    tables = {
        "order_feed": _with_duplicates(rng, [_raw(rng) for _ in range(900)]),
        "order_payloads": _random_payloads(rng),
        "staged_lines": _with_duplicates(
            rng, [_random_staged_line(rng) for _ in range(700)]
        ),
        "booked_lines": _with_duplicates(
            rng, [_random_booked_line(rng) for _ in range(900)]
        ),
        "rate_feed": _random_rates(rng, 70, [None]),
        "currency_rates": _random_rates(rng, 150, ["RON", "HUF", "EUR", "ron", None]),
        "rate_files": [_random_rate_file(rng, file_id) for file_id in range(14)],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", rows, INPUT_TABLES[name])


def _with_duplicates(rng, rows: list[dict]) -> list[dict]:
    """Duplicate some rows, and add skew by repeating one until it is a third of the table."""
    rows = rows + rng.sample(rows, 40) + rows[:1] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _raw(rng) -> dict:
    def sample_value(common, rare):
        return rng.choice(
            rng.choices([common, rare, [None, "", f" {NBSP}\t"]], [80, 15, 5])[0]
        )

    return {name: sample_value(*values) for name, values in _RAW_FIELD_VALUES.items()}


def _random_payloads(rng) -> list[dict]:
    def make_record() -> dict:
        fields = {
            name: text for name, text in _raw(rng).items() if text or rng.random() < 0.5
        }
        extra = rng.choice(
            [{}, {"qty": 2}, {"Qty": 1.5}, {"gift": True, "to": {"sku": [1]}}]
        )
        return fields | extra

    bodies = [[make_record() for _ in range(rng.randint(1, 25))] for _ in range(40)]
    bodies += rng.sample(bodies, 15) + [
        json.dumps(bodies[0], indent=2),
        "[{}]",
        *_MALFORMED_BODIES,
    ]
    bodies.append("[]")
    timestamps = [utc(2024, 12, 29) + timedelta(hours=7 * step) for step in range(30)]
    return [
        make_payload(
            index * 3 - 20,
            body,
            fetched_at=rng.choice(timestamps)
            + timedelta(microseconds=rng.choice([0, 0, 999_999])),
            http_status=rng.choice([200] * 12 + [399, 400, None]),
        )
        for index, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _random_shared_fields(rng) -> dict:
    customer_id = rng.choice([1, rng.randint(-3, 60), rng.randint(-3, 60)])
    email = f"c{customer_id + rng.choice([0] * 9 + [1])}@a.example"
    return {
        "order_id": rng.choice(
            [None, "", "hot", "hot", *[f"o{rng.randint(0, 150)}"] * 6]
        ),
        "customer_id": customer_id,
        "customer_email": rng.choice([email] * 6 + [email.upper(), email + NBSP, " "]),
        "status": rng.choice(["completed"] * 4 + ["refunded", "refunded", "Refunded"]),
        "channel": rng.choice(["web", "web", "", None]),
        "sku": rng.choice(_SKUS * 6 + _INVALID_SKUS),
        "product_name": rng.choice(
            [None, "", " ", *_RAW_FIELD_VALUES["product_name"][1]]
        ),
        "category": rng.choice(["Books", "Electronics", "books", ""]),
        "qty": rng.randint(1, 3),
        "country": rng.choice(["DE", "RO", "NA", "", None, "😀", "ｚ"]),
    }


def _random_staged_line(rng) -> dict:
    day = date(2025, 6, 30) + timedelta(days=rng.randint(-50, 25))
    prices = ["10"] * 20 + [
        "10.01",
        "9.99",
        "2",
        "50",
        "50.000001",
        "1.999999",
        "1000000",
    ]
    return clean_line(
        rng.choice([*_AMOUNTS, "-0.10", "0"]),
        **_random_shared_fields(rng),
        order_ts=rng.choice(
            [utc(1969, 12, 31, 23), utc(2025, 5, 31, 23, 59), utc(2025, 6, 20)]
        ),
        unit_price=Decimal(rng.choice([*prices, "999999", "0", "-1"])),
        currency=rng.choice(["RON"] * 5 + ["EUR", "EUR", "HUF", "ron", "", None]),
        fx_reference_date=day,
    )


def _random_booked_line(rng) -> dict:
    day_offsets = [*range(50), *range(105, 115), 30, -19400]
    day = utc(2022, 11, 20) + timedelta(days=rng.choice(day_offsets))
    return make_booked_line(
        rng.choice(_AMOUNTS),
        **_random_shared_fields(rng),
        order_ts=day + timedelta(microseconds=rng.choice([0, 0, -1, 1])),
        currency=rng.choice(["EUR", "RON"]),
        fx_reference_date=day.date(),
        fx_rate_to_eur=Decimal(rng.choice(["1", "0.2"])),
    )


def _random_rates(rng, count: int, currencies: list) -> list[dict]:
    dates = [
        None,
        *(date(2025, 6, 30) + timedelta(days=offset) for offset in range(-42, 20, 2)),
    ]
    rates = [None, "0.25", "0.25", "0.255", "0.25500001", "2.5"]
    return [
        make_rate(
            seq,
            rng.choice(dates),
            rng.choice(rates),
            base_currency=rng.choice(currencies),
        )
        for seq in rng.sample(range(-5, 500), count)
    ]


def _random_rate_file(rng, file_id: int) -> dict:
    row_format = rng.choice(["{0},{1}", '"a, b","{1}","{0}"', "x,{0},y,{1}"])
    dates = [f"2024-12-{day}" for day in range(20, 33)] + ["2024-1-5", "total"]
    rates = ["0.2", "0.123456785", "2e-1", "0.21", "", "N/A"]
    header = row_format.format(rng.choice(["date"] * 6 + ["Date"]), "rate")
    row_count = rng.randint(0, 9)
    lines = [
        row_format.format(rng.choice(dates), rng.choice(rates))
        for _ in range(row_count)
    ]
    return {
        "file_id": file_id,
        "fetched_at": utc(2025, 1, rng.randint(1, 3)),
        "http_status": rng.choice([200] * 6 + [500, None]),
        "body": (
            rng.choice(["\n", "\r\n"]).join([header, *lines, "", "end"])
            if file_id
            else None
        ),
    }
