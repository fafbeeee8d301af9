"""Small input tables that satisfy the declared keys but are otherwise full of edge cases.

All data, including the deliberately corrupted text, is synthetic. Values are drawn from very small
pools so that ties, duplicates and matches are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from saldoflow import schemas
from tests.support import make_file_content

ENTITY_NAMES = [
    "Alfa & Syn",
    "Beta  <Hurt>",
    "Gamma Łąka",
    "Delta",
    "Epsilon",
    "Zeta",
    "Eta",
    "Twin Name",
    " twin  NAME ",
    " ",
]
COUNTERPARTY_NAMES = [
    None,
    "",
    "   ",
    "Żółta Łódka",
    "Zolta Lodka",
    "zolta lodki",
    "zolta lodkix",
    "zolta odkix",
    "abcdefg",
    "abcdefh",
    "abcdefgh",
    "📦bcdefgh",
    "～bcdefgh",
    "Bąk",
    "bak",
]
EDGE_CASE_TEXTS = [
    "Czynsz",
    "czynsz",
    "",
    " a|b ",
    "a<b>c ]]> &amp;",
    "\x01x\x0b\uffff",
    "r\rn\n",
    '"📦\\',
]
ACCOUNTS = [f"PL{number:026d}" for number in range(12)] + [
    "PL61109010140000071219812874",
    "A&1",
]
STATEMENT_NUMBERS = [
    "",
    " 1",
    "1/2",
    "1%2F2",
    "a",
    "A",
    "_X",
    "..",
    "Ż *+",
    "📦",
    "～",
] + [f"S{number}" for number in range(50)]
AMOUNTS = ["100", "100", "100", "250.5", "0", "0.004", "0.005", "1.005"]
RARE_AMOUNTS = ["7777.77", "999999999999999.9999", "2345678901321.4377"]
BAD_AMOUNTS = [
    None,
    "",
    " ",
    "1e3",
    "1,234,567",
    "--1",
    ".",
    "12\n",
    "٣",
    "9999999999999999",
]
BAD_DATES = [
    None,
    "",
    "31.02.2024",
    "2024.3.7",
    "07.03.24",
    "17521231",
    "40000101",
    "1.1.2024\n",
]
DATE_FORMATS = ["%Y%m%d", "%Y-%m-%d", "%Y_%m/%d", "%d.%m.%Y", "%d %m %Y"]


def generate_tables(seed):
    rng = random.Random(seed)
    statements, lines = _generate_ledger(rng)
    deliveries, raw_headers, raw_lines = _generate_staging_rows(rng)
    events, details = _generate_error_log(rng)
    return {
        schemas.ENTITIES: [
            (
                f"E{number}",
                name,
                "026",
                f"00{number}",
                *(rng.choice(EDGE_CASE_TEXTS) for _ in range(11)),
            )
            for number, name in enumerate(ENTITY_NAMES)
        ],
        schemas.ACCOUNTS: list(
            zip(ACCOUNTS[1:], ["E0", "E0", "E0", "NONE", *_entity_ids()[1:]])
        ),
        schemas.CURRENCIES: [
            (None, code, None) for code in ("PLN", "PLN", "eur", "X ", None)
        ],
        schemas.LEDGER_STATEMENTS: statements,
        schemas.LEDGER_LINES: lines,
        schemas.DELIVERIES: deliveries,
        schemas.RAW_HEADERS: raw_headers,
        schemas.RAW_LINES: raw_lines,
        schemas.INBOX_FILES: _generate_inbox_files(rng),
        schemas.ERROR_EVENTS: events,
        schemas.ERROR_DETAILS: details,
        schemas.REPORT_REQUESTS: _generate_requests(rng),
    }


def _entity_ids():
    return [f"E{number}" for number in range(len(ENTITY_NAMES))]


def _usual_or_rare(rng, usual_value, *rare_values, chance=0.03):
    return rng.choice(rare_values) if rng.random() < chance else usual_value


def _random_amount(rng):
    return Decimal(
        _usual_or_rare(rng, rng.choice(AMOUNTS), *RARE_AMOUNTS)
    ) * rng.choice([1, -1])


def _random_ledger_date(rng):
    return date(2023, 9, 28) + timedelta(
        _usual_or_rare(rng, rng.randrange(6), -95, -40, 100, chance=0.1)
    )


def _random_timestamp(rng):
    """Return a timestamp on a 15-minute grid, around a DST transition and a month boundary."""
    offset = timedelta(
        minutes=15 * rng.randrange(100),
        microseconds=_usual_or_rare(rng, 0, 1, chance=0.2),
    )
    return (
        datetime(2024, 3, 31, 1)
        + offset
        + timedelta(_usual_or_rare(rng, 0, 40, chance=0.2))
    )


def _generate_ledger(rng):
    statements = [
        (
            statement_no,
            _usual_or_rare(rng, ACCOUNTS[1], *ACCOUNTS, chance=0.7),
            _random_amount(rng),
            _random_amount(rng),
            _usual_or_rare(rng, "PLN", "EUR", "<&>", chance=0.15),
            *(_random_ledger_date(rng) for _ in range(3)),
        )
        for statement_no in STATEMENT_NUMBERS[:-1]
    ]
    lines = []
    for statement_no in STATEMENT_NUMBERS:
        line_count = 900 if statement_no == "S0" else rng.choice([0, 1, 12, 40, 80])
        boundary_values = [-(2**63), -1, 0, 2**40, 2**63 - 1]
        for line_no in rng.sample(
            [*range(1, line_count + 2), *boundary_values], line_count
        ):
            counterparty = rng.choice(
                rng.choice([ENTITY_NAMES, ENTITY_NAMES[:3], COUNTERPARTY_NAMES])
            )
            description = _usual_or_rare(
                rng, EDGE_CASE_TEXTS[0], *EDGE_CASE_TEXTS, chance=0.3
            )
            lines.append(
                (
                    statement_no,
                    line_no,
                    _random_ledger_date(rng),
                    _random_amount(rng),
                    _random_amount(rng),
                    counterparty,
                    description,
                )
            )
    return statements, lines


def _generate_delivery(rng):
    """Return the raw header and line rows of one delivery, without the delivery id."""

    def random_raw_date(usual_month_day, *rare_month_days):
        text = date(
            2024, *_usual_or_rare(rng, usual_month_day, *rare_month_days)
        ).strftime(rng.choice(DATE_FORMATS))
        return _usual_or_rare(rng, text, *BAD_DATES, "1.1.9999", chance=0.015)

    def random_raw_amount():
        text = rng.choice(
            ["100", "-100,00", "1 234,5", "-1,234.56", "1.234,56785", "+.5", "5."]
        )
        return _usual_or_rare(rng, text, *BAD_AMOUNTS, chance=0.01)

    def perturb_key(key):
        return (
            _usual_or_rare(rng, key, key.lower() + " ", key.lower(), chance=0.2) or None
        )

    headers, lines = [], []
    statement_numbers = [
        *STATEMENT_NUMBERS[:12],
        *(f"N/{number}" for number in range(30)),
    ]
    for statement_no in rng.sample(
        statement_numbers, rng.choice([0, 1, 1, 1, 2, 2, 3])
    ):
        for _ in range(_usual_or_rare(rng, 1, 0, 2, 4, chance=0.12)):
            account = _usual_or_rare(
                rng, rng.choice(ACCOUNTS), None, "pl1", ACCOUNTS[1].lower()
            )
            currency = _usual_or_rare(rng, rng.choice(["PLN", "Eur", "x"]), None, "ZZZ")
            created_date = random_raw_date((3, 1), (1, 31), (3, 31))
            date_from = random_raw_date((2, 1), (2, 10), (3, 9))
            date_to = random_raw_date((2, 29), (2, 10), (1, 9))
            balances = random_raw_amount(), random_raw_amount()
            headers.append(
                (
                    perturb_key(statement_no),
                    created_date,
                    account,
                    currency,
                    date_from,
                    date_to,
                    *balances,
                )
            )
        for line_no in range(
            1, 1 + _usual_or_rare(rng, rng.randint(1, 4), 0, 70, chance=0.08)
        ):
            raw_line_no = _usual_or_rare(
                rng, str(line_no), " 01 ", "-63", "65", None, "1.0", "2147483648"
            )
            op_date = random_raw_date((2, rng.randint(9, 11)), (2, 1), (2, 29), (3, 5))
            text_fields = rng.choice(COUNTERPARTY_NAMES), _usual_or_rare(
                rng, rng.choice(EDGE_CASE_TEXTS), None
            )
            lines.append(
                (
                    perturb_key(statement_no),
                    raw_line_no,
                    op_date,
                    random_raw_amount(),
                    random_raw_amount(),
                    *text_fields,
                )
            )
    return (
        headers + headers[: _usual_or_rare(rng, 0, 1)],
        lines + lines[: _usual_or_rare(rng, 0, 2)],
    )


def _generate_staging_rows(rng):
    deliveries, raw_headers, raw_lines = [], [], []
    for delivery_id in [-(2**63), *range(-3, 300), 2**63 - 1]:
        if rng.random() < 0.95:
            deliveries.append(
                (delivery_id, _random_timestamp(rng), "user", f"host{delivery_id % 3}")
            )
        headers, lines = _generate_delivery(rng)
        raw_headers += [(delivery_id, *row) for row in headers]
        raw_lines += [(delivery_id, *row) for row in lines]
    return deliveries, raw_headers, raw_lines


def _file(rng, layout, rows):
    rows = [[field or "" for field in row] for row in rows]
    column_names = layout.title_row.split("\t")
    blank_row = [""] * len(column_names)
    corrupt_rows = [
        [],
        ["short"],
        [*blank_row, "long"],
        column_names,
        blank_row,
        ["x" * 21, "y" * 300, *blank_row[2:]],
    ]
    corrupt_rows += [
        ["📦" * 20, *blank_row[1:]],
        ["\ud83d", "\udce6", *blank_row[2:]],
        ["\ufeff", *blank_row[1:]],
    ]
    if rng.random() < 0.2:
        rows += [rng.choice(corrupt_rows)] * rng.choice([1, 2])
    content = make_file_content(
        layout,
        rows,
        titles=_usual_or_rare(
            rng, None, "\t".join(reversed(column_names)), layout.title_row.upper()
        ),
        start=rng.choice(["", "\ufeff", "\ufeff\r\n\r\n"]),
        end=rng.choice(["", "\r\n", "\r\n\r\n"]),
    )
    return _usual_or_rare(
        rng, content, b"", b"\xff\xfe", content[:-1], content[:-3], chance=0.08
    )


def _generate_inbox_files(rng):
    files = []
    for delivery_id in range(-3, 150):
        for layout, rows in zip(schemas.FILE_LAYOUTS, _generate_delivery(rng)):
            kind = _usual_or_rare(rng, layout.kind, layout.kind.upper(), chance=0.06)
            files.append(
                (
                    delivery_id,
                    kind,
                    _random_timestamp(rng),
                    "user",
                    kind,
                    _file(rng, layout, rows),
                )
            )
    return files


def _generate_error_log(rng):
    events = [
        (
            event_id,
            rng.choice(EDGE_CASE_TEXTS),
            _random_timestamp(rng),
            "user",
            rng.choice(["a", "a", "A", ""]),
        )
        for event_id in range(-5, 115)
    ]
    return events, [
        (rng.randrange(60, 130), rng.choice(COUNTERPARTY_NAMES[1:])) for _ in range(200)
    ]


def _generate_requests(rng):
    requests = []
    for request_id in range(150):
        statement_no = rng.choice(
            [None, "unknown", "s0  ", "s1", *STATEMENT_NUMBERS[:25]]
        )
        mode = rng.choice(
            [None, "", "xml", "pdf", "headers", " headers", "details", "DETAILS "]
        )
        requests += [
            (request_id, statement_no, mode, _random_timestamp(rng))
        ] * _usual_or_rare(rng, 1, 2, 30, chance=0.1)
    return requests
