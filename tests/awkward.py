"""Generate a small random dataset with many edge cases.

The data is skewed: one card, one timestamp, one SKU and one file each account for about a third of
their table's rows. It includes ties, boundary values, orphaned foreign keys and nulls. All names,
contact details and malformed records are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

from tillwise.schema import (
    AMOUNT,
    CHECK_LABELS,
    CHURN_LABELS,
    FREQUENCY_LABELS,
    ID,
    LOADABLE_TABLES,
    TEXT,
    TIME,
    TableSpec,
)

ANALYSIS_DATE = datetime(2025, 6, 1, 12)
# This local time doesn't exist in Berlin because it falls in the daylight saving gap.
DST_GAP_TIME = datetime(2025, 3, 30, 2, 30)
TINY_AMOUNT = Decimal("0.0000000000001")
HUGE_AMOUNT = Decimal("99999.9999999999999")

NAMES = [
    "Tea",
    "Tea",
    "tea",
    " Tea ",
    "",
    "NULL",
    'a,"b"\tc\\',
    "two\nlines",
    "cr\r\nlf\r",
    "#😀",
]
STORES = [1, 1, 2, 3, 99]

_VALID_FIELDS = {
    AMOUNT: [
        "1",
        " 2.50 ",
        "-0.00000000000005",
        '"+99999.99999999999994"',
        "0" * 50 + "7",
    ],
    TIME: ["1.2.2025 3:04:05", "2025-3-30 2:30:00.499999", '"31.12.2024 23:59:59.5"'],
    TEXT: ["Ann", '"Анна-Мария"', "de la Cruz"],
}
_EDGE_CASE_FIELDS = {
    ID: ["", '""', " ", "1.0", "9223372036854775808", "١", "x", '1"', "1\n"],
    AMOUNT: [
        "",
        '""',
        "1e3",
        ".5",
        "5.",
        "100000",
        "99999.99999999999995",
        "NaN",
        "0." + "3" * 60,
    ],
    TIME: [
        "",
        '""',
        "29.2.2025 0:00:00",
        "1.1.2025 24:00:00",
        "1.1.25 1:00:00",
        "2025-01-01",
    ],
    TEXT: [
        "",
        '""',
        "-Ann",
        "a@bcde",
        '"+70000000001\n"',
        '"open',
        '"a""b,\t\n"',
        "\\N",
        "José",
    ],
}


def _random_time(rng: random.Random) -> datetime | None:
    day = ANALYSIS_DATE + timedelta(days=rng.choice([-400, -90, *range(-20, 4)]))
    offset = timedelta(seconds=rng.choice([0, 0, 0, 1800, 3600, 3601, 1800.25]))
    return rng.choices([day + offset, DST_GAP_TIME, None], [6, 3, 1])[0]


def _random_amount(rng: random.Random) -> Decimal:
    return Decimal(
        rng.choice([0, 10, 10, 20, 20, 23, 100, -20, TINY_AMOUNT, HUGE_AMOUNT])
    )


def _random_card_id(rng: random.Random) -> int:
    return rng.choice([1, rng.randrange(-2, 50), rng.randrange(-2, 50)])


def _random_sku_id(rng: random.Random) -> int:
    return rng.choice([1, rng.randrange(1, 24), rng.randrange(1, 24)])


def _random_receipt_line(rng: random.Random, receipt_id: int, sku_id: int) -> tuple:
    amount = Decimal(rng.choice([10, 20, 20, 100, 100, -20, 0, 9000]))
    discount_rate = Decimal(
        rng.choice(["0", "0", "0", "0.2", "0.25", "0.55", "0.05", "-0.1"])
    )
    discount = amount * discount_rate + rng.choice([0] * 12 + [TINY_AMOUNT, 1])
    paid = amount - discount + rng.choice([0] * 12 + [5])
    return (
        receipt_id,
        sku_id,
        rng.choice([1, 1, 2, "0.3333333333333", -1]),
        amount,
        paid,
        discount,
    )


def _random_record(
    rng: random.Random, spec: TableSpec, delimiter: str, error_rate: float
) -> str:
    def random_field(name: str, dtype) -> str:
        if rng.random() < error_rate:
            return rng.choice(_EDGE_CASE_FIELDS[dtype])
        if dtype == ID:
            id_value = (
                rng.randrange(2, 1500) if (name,) == spec.key else rng.randrange(1, 4)
            )
            id_value = rng.choice([id_value] * 5 + [rng.randrange(1000, 1004)])
            return rng.choice(["{}", "{}", " +00{} ", '"{}"']).format(id_value)
        contacts = {
            "customer_primary_email": "a@b.test",
            "customer_primary_phone": "+70000000001",
        }
        return contacts.get(name) or rng.choice(_VALID_FIELDS[dtype])

    fields = [random_field(name, dtype) for name, dtype in spec.columns.items()]
    if rng.random() < error_rate:
        fields = [*fields, "0"][: rng.randrange(len(fields) + 2)]
    return delimiter.join(fields)


def _random_import_records(rng: random.Random) -> list[tuple]:
    records = []
    for spec, batch in product(LOADABLE_TABLES, range(14)):
        delimiter = ";" if batch == 13 else "\t,"[batch % 2]
        size, error_rate = (60, 0.15) if batch == 0 else (rng.randrange(4), 0.02)
        lines = [
            "header",
            *(_random_record(rng, spec, delimiter, error_rate) for _ in range(size)),
        ]
        target_table = "segments" if batch == 12 else spec.name
        file_name = f"drop{batch}/{spec.name}" if batch > 1 else f"drop{batch}"
        records += [
            (file_name, target_table, delimiter, *entry)
            for entry in enumerate(lines, 1)
        ]
    rng.shuffle(records)
    return [
        (record_id, *record, ANALYSIS_DATE) for record_id, record in enumerate(records)
    ]


def _regular_customer_rows() -> dict[str, list[tuple]]:
    """Build a customer who buys from one SKU group weekly and a single-SKU group occasionally."""
    weeks = range(6)
    return {
        "customers": [(70, "Ann", None, "a70", None)],
        "cards": [(70, 70)],
        "skus": [(170, "Salt", 7)],
        "store_prices": [(7, 1, 6, 10), (7, 170, 6, 10)],
        "receipts": [
            (600 + week, 70, 20, ANALYSIS_DATE - timedelta(weeks=week), 7)
            for week in weeks
        ],
        "receipt_lines": [
            *[(600 + week, 1, 2, 20, 20, 0) for week in weeks],
            *[(600 + week, 170, 1, 10, 10, 0) for week in (0, 1, 5)],
        ],
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_contact(template: str) -> str | None:
        contact = template.format(rng.randrange(30))
        return rng.choice([None, "", template.format("x"), contact, contact])

    def random_receipt_change(change_id: int) -> tuple:
        operation = rng.choice(["insert", "insert", "update", "delete", "INSERT"])
        timestamp = _random_time(rng)
        delay = timedelta(hours=48, microseconds=rng.choice([0, 0, 500_001]))
        logged_at = (timestamp or ANALYSIS_DATE) + delay
        timestamp = timestamp and timestamp + timedelta(
            microseconds=rng.choice([0, 499_999, 500_000])
        )
        receipt_id = rng.choice([7, rng.randrange(460), rng.randrange(380, 460)])
        row = (
            maybe_null(_random_card_id(rng)),
            maybe_null(_random_amount(rng)),
            timestamp,
            maybe_null(rng.choice(STORES)),
        )
        return change_id, operation, receipt_id, *row, logged_at

    def random_price_change(change_id: int) -> tuple:
        prices = (maybe_null(rng.choice([5, 6])), maybe_null(10))
        return (
            change_id,
            rng.choice(STORES),
            _random_sku_id(rng),
            *prices,
            _random_time(rng),
        )

    lines = [
        _random_receipt_line(rng, rng.randrange(410), _random_sku_id(rng))
        for _ in range(1000)
    ]
    lines += [_random_receipt_line(rng, 5, sku_id) for sku_id in range(1, 150)] + lines[
        :60
    ]
    segments = list(product(CHECK_LABELS, FREQUENCY_LABELS, CHURN_LABELS))
    receipt_changes = [random_receipt_change(change_id) for change_id in range(240)]
    price_changes = [random_price_change(change_id) for change_id in range(200)]
    tables = {
        "customers": [
            (
                key,
                maybe_null("Ann"),
                rng.choice(NAMES),
                random_contact(rng.choice("aAяЯ") + "{}"),
                random_contact("a{}"),
            )
            for key in range(-3, 57)
        ],
        "cards": [(key, rng.randrange(-3, 60) if key > 3 else 1) for key in range(55)],
        "sku_groups": [(key, NAMES[key]) for key in range(5)],
        "skus": [
            (key, NAMES[key % 10] if key > 12 else "Tea", key % 6)
            for key in range(1, 23)
        ],
        "store_prices": [
            (
                store_id,
                sku_id,
                rng.choice([0, 2, 6, 6 + TINY_AMOUNT, 30]),
                rng.choice([0, 10, 10, 10, 20]),
            )
            for store_id, sku_id in product([1, 2, 3], range(1, 25))
            if rng.random() < 0.85
        ],
        "receipts": [
            (
                key,
                _random_card_id(rng),
                _random_amount(rng),
                _random_time(rng),
                rng.choice(STORES),
            )
            for key in range(400)
        ],
        "receipt_lines": lines,
        "segments": [
            (key, *labels) for key, labels in enumerate(segments[1:] + segments[-5:])
        ],
        "analysis_date": [
            (ANALYSIS_DATE - timedelta(days=99),),
            (ANALYSIS_DATE,),
            (ANALYSIS_DATE,),
        ],
        "import_records": _random_import_records(rng),
        "receipt_changes": receipt_changes
        + receipt_changes[:20]
        + receipt_changes[:1] * 100,
        "price_changes": price_changes + price_changes[:20],
    }

    def random_offer(offer_id: int) -> tuple:
        timestamp = _random_time(rng)
        offset = timedelta(days=rng.choice([0, 30, 30, 45, 45, 20_000]))
        customer_id = rng.choice([1, rng.randrange(-3, 60), rng.randrange(-3, 60)])
        return (
            offer_id,
            offer_id % 3,
            customer_id,
            1,
            5.0,
            timestamp and timestamp - offset,
            rng.random() < 0.4,
        )

    offers = [random_offer(offer_id) for offer_id in range(300)]
    tables["offer_log"] = offers + offers[:20]
    return {
        name: rows + _regular_customer_rows().get(name, [])
        for name, rows in tables.items()
    }
