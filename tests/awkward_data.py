"""A small synthetic dataset that is as dirty as the table schemas allow.

Payments are skewed: one user has a third of them, and many of those are duplicates except for their
id. Strings differ only in case, whitespace or Unicode normalisation form, timestamps fall into DST
gaps, and the CSV lines, rate pages and JSON payloads are deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import make_payment, make_rate_row, user, uuid
from tillwatch.schema import TABLES

HOT_USER_ID = uuid(1)

_ARROW_TYPES = {
    "uuid": pa.string(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINE_COLUMNS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "table_name": "string",
    "line": "string",
}

_SOURCES = [
    "TILL",
    "Till",
    "TILL ",
    " till",
    "api.v2",
    'a"b,c',
    "`x`",
    "caf\u00e9",
    "cafe\u0301",
]
_STATES = ["COMPLETED"] * 6 + [
    "DECLINED",
    "",
    "null",
    "～",
    "\U0001f6b2",
    "a\\b",
    "it's",
]
_TIMESTAMPS = [
    datetime(2016, 1, 1),
    datetime(2016, 1, 31, 23, 59, 59, 999999),
    datetime(2016, 10, 30, 0, 30),
    datetime(2017, 2, 10),
    datetime(2017, 3, 26, 1, 30),
]
_BAD_VALUES = {
    "id": ["", "not-an-id", uuid(5)[:-1], uuid(5) + " ", uuid(5).replace("-", "")],
    "user_id": ["", "{" + uuid(5) + "}"],
    "currency": ["", "ABCD", "\U0001f6b2" * 3, "\U0001f6b2" * 4],
    "amount": ["1.0", "+1", " 1", "1e3", "١", "9223372036854775808", "-0", "007", ""],
    "amount_usd": [
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,5",
        ".5",
        "5.",
        "-1E-2",
        ".",
    ],
    "created_date": [
        "2017-02-29 10:00:00",
        "2017-02-01T10:00:00",
        "2017-02-01 24:00:00",
        "2017-02-01 10:00:60",
        "2017-02-01 10:00:00.1234567",
        "2017-02-01 10:00:00.",
        "2017-02-01 10:00:00Z",
        "2017-2-1 10:00:00",
        "2017-02-01",
        "1500-02-28 10:00:00.5",
    ],
    "merchant_category": ["x" * 4000, '"' * 100, "NA", "null", ",", "ends in \\", " "],
    "has_email": ["True", "2147483648", ""],
    "is_fraudster": ["yes", "1", "t", "TRUE", "fAlSe", "true ", ""],
    "terms_version": ["2016-02-30", "2016-02-29", "2016", "2016-01-01 00:00:00"],
    "country": ["NA", "ABC"],
}


def build_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    tables = {
        "users": [_make_user(rng, number) for number in range(1, 121)],
        "payments": _payments(rng, range(1000, 2500)),
        "fraudsters": [
            {"user_id": uuid(number)} for number in (*range(7, 140, 14), 2, 3, 999)
        ],
        "currency_details": _rows(
            "currency_details",
            [
                ("AAA", 2, False),
                ("BBB", 0, False),
                ("CCC", None, False),
                ("X.Y", 8, True),
            ],
        ),
        "countries": _rows(
            "countries",
            [
                ("AA", "Zedland", "aAA", 1, 1),
                ("AA", 'Île \U0001f6b2 of the Outer, "Far" Reefs', "AAA", 1, 1),
                ("BB", "Beeland", "BBB", 2, None),
                ("BB", "Beeland", "BBB", 2, None),
                ("NA", None, "nAM", None, 3),
                (None, "Nowhere", None, None, None),
            ],
        ),
        "rate_pages": _make_rate_pages(),
        "crypto_quotes": _make_crypto_quotes(),
        "model_scores": _make_model_scores(rng),
    }
    tables["payment_feed"] = _make_feed(rng, tables["payments"])
    tables["csv_lines"] = _make_csv_lines(rng, tables)
    return tables


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write all tables as Parquet files; any missing from ``tables`` are written empty."""
    for table_name in (*TABLES, "csv_lines"):
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    dtypes = (
        {c.name: c.kind for c in TABLES[name].columns}
        if name in TABLES
        else _LINE_COLUMNS
    )
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in dtypes.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _rows(name: str, values: list[tuple]) -> list[dict]:
    return [dict(zip(TABLES[name].column_names, row)) for row in values]


def _make_user(rng: Random, number: int) -> dict:
    is_fraudster = number % 7 == 0
    return user(
        id=uuid(number),
        has_email=rng.choice([0, 1]),
        is_fraudster=is_fraudster,
        state="LOCKED" if is_fraudster else rng.choice(["ACTIVE"] * 9 + ["locked"]),
        phone_country=rng.choice(["AA", "AA/BB", "", "BB", "NA", None]),
        country=rng.choice(["AA"] * 6 + ["BB"] * 3 + ["NA", "aa", "ZZ", None]),
        birth_year=rng.choice([None, 1900, *range(1970, 1990)]),
        kyc=rng.choice(["PASSED"] * 5 + ["passed", "PASSED ", "FAILED", None]),
    )


def _payments(rng: Random, numbers: range) -> list[dict]:
    rows = []
    for number in numbers:
        is_hot_user = rng.random() < 1 / 3
        if is_hot_user and rng.random() < 0.4:
            rows.append(
                make_payment(id=uuid(number), user_id=HOT_USER_ID, amount_usd=400.0)
            )
            continue
        usd_cents = [
            None,
            math.nan,
            0.0,
            400.0,
            -250.0,
            *[float(rng.randrange(90_000))] * 6,
        ]
        rows.append(
            make_payment(
                id=uuid(number),
                user_id=(
                    HOT_USER_ID
                    if is_hot_user
                    else uuid(int(rng.triangular(4, 140, 20)))
                ),
                currency=rng.choice(["AAA"] * 5 + ["BBB", "CCC", "X.Y", "aaa", "AA "]),
                amount=rng.choice([0, -300, 2**33, *[rng.randrange(9000)] * 20]),
                state=rng.choice(_STATES),
                created_date=rng.choice(_TIMESTAMPS)
                + timedelta(microseconds=rng.choice([0, 1, rng.randrange(10**11)])),
                merchant_category=rng.choice(
                    [None, "OTHER", "grocer", f"shop {int(rng.expovariate(0.08))}"]
                ),
                merchant_country=rng.choice(
                    [None, None, "AAA", "aAA", "BBB", "NAM", "ZZZ"]
                ),
                entry_method="rare" if number % 700 == 0 else "tap",
                type=rng.choice(["PURCHASE", "purchase", "WIRE"]),
                source=f"once {number}" if number % 90 == 0 else rng.choice(_SOURCES),
                amount_usd=rng.choice(usd_cents),
            )
        )
    return rows


def _make_rate_pages() -> list[dict]:
    invalid_rates = "".join(
        make_rate_row("AAA", rate) for rate in ("n/a", "", ".", "-1", "1,5", "1.2.3")
    )
    pages = {
        date(2016, 1, 1): invalid_rates
        + make_rate_row("AAA", "1.25")
        + make_rate_row("AAA", "9"),
        date(2016, 1, 2): make_rate_row("BBB", "7")
        + "\r\n"
        + make_rate_row(" AAA", "3."),
        date(2016, 2, 1): None,
        date(2016, 10, 1): "<html>Try again later</html>",
        date(2017, 2, 1): make_rate_row("AAA", ".5")
        + make_rate_row("BBB", "0")
        + make_rate_row("CCC", "2"),
        date(2017, 3, 1): make_rate_row("aaa", "4")
        + make_rate_row("B\nB", "1")
        + make_rate_row("AAA", "2")[:-5],
    }
    return _rows("rate_pages", list(pages.items()))


def _make_crypto_quotes() -> list[dict]:
    payloads = [
        None,
        "",
        '{"X.Y":{"USD":',
        '{"X.Y":{"USD":"5"}}',
        '{"X.Y":{"USD":true}}',
        '{"X.Y":{"usd":5}}',
        '{"x.y":{"USD":5}}',
        '{"X":{"Y":{"USD":5}}}',
        '{"X.Y":{"USD":5}} and more',
        "{'X.Y':{'USD':5}}",
        '[{"X.Y":{"USD":5}}]',
        ' { "note": [1, {}], "X.Y": { "EUR": null, "USD": 1.5e3 } }\n',
        '{"X.Y":{"USD":7}}',
    ]
    quotes = [(date(2017, 2, 1), "X.Y", payload) for payload in payloads]
    quotes += [
        (date(2016, 1, 1), "X.Y", '{"X.Y":{"USD":0}}'),
        (date(2016, 1, 1), "AAA", '{"AAA":{"USD":99}}'),
        (date(2016, 10, 1), "AAA", '{"AAA":{"USD":2.5}}'),
        (date(2017, 3, 1), "X.Y", '{"X.Y":{"USD":null}}'),
        (date(2017, 3, 2), "X.Y", '{"X.Y":{"USD":3}}'),
    ]
    return _rows(
        "crypto_quotes", [(number, *quote) for number, quote in enumerate(quotes)]
    )[::-1]


def _make_model_scores(rng: Random) -> list[dict]:
    rows = []
    for score_id in range(600):
        model_name = rng.choice(["deep", "deep", "Deep", "rules", "clean"])
        scores = [None, math.nan, -0.1, 1.5, 0.0, 0.5, 0.6, 1.0, *[rng.random()] * 12]
        rows.append(
            {
                "score_id": score_id,
                "model_name": model_name,
                "run_no": 1 if model_name == "clean" else rng.choice([1, 1, 2]),
                "user_id": (
                    HOT_USER_ID
                    if model_name == "clean"
                    else uuid(rng.randrange(1, 130))
                ),
                "scored_at": rng.choice(_TIMESTAMPS),
                "score": None if model_name == "rules" else rng.choice(scores),
                "prediction": rng.choice([1, -1, -1, 0]),
                "weight": rng.choice(
                    [None, 0.0, -1.0, math.inf, math.nan, 0.25, 1.0, 3.0, 8.0]
                ),
            }
        )
    return rows + rows[::9] + rows[:1] * 100


def _make_feed(rng: Random, payments: list[dict]) -> list[dict]:
    ids = [row["id"] for row in payments[::12]] + [
        uuid(number) for number in range(5000, 5120)
    ]
    messages = [
        {
            **row,
            "id": rng.choice(ids),
            "message_no": number,
            "sent_at": datetime(2018, 1, 1),
        }
        for number, row in enumerate(_payments(rng, range(400)))
    ]
    messages += messages[::7] + messages[:1] * 60
    rng.shuffle(messages)
    return messages


def _make_csv_lines(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    def to_csv_lines(
        name: str, rows: list[dict], columns: list[str] | None = None
    ) -> list[str]:
        columns = columns or rng.sample(
            TABLES[name].column_names, len(TABLES[name].columns)
        )
        quoting = [csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL]
        body = [
            csv_line([row.get(c) for c in columns], rng.choice(quoting)) for row in rows
        ]
        return [
            csv_line([column.title() for column in columns], rng.choice(quoting)),
            *body,
        ]

    def make_corrupt_rows(row: dict, start_id: int) -> list[dict]:
        overrides = [
            {c: value}
            for c, values in _BAD_VALUES.items()
            if c in row
            for value in values
        ]
        return [
            {**row, "id": uuid(start_id + n), **override}
            for n, override in enumerate(overrides)
        ]

    new_payments = _payments(rng, range(7000, 7300))
    duplicates = [
        {**row, "id": row["id"].upper()} for row in new_payments[:20]
    ] + new_payments[20:21] * 60
    conflicts = [{**row, "merchant_category": "another"} for row in new_payments[30:40]]
    invalid_duplicates = [{**row, "amount": "x"} for row in new_payments[40:45]]
    columns = TABLES["payments"].column_names
    valid_line = csv_line([new_payments[50][column] for column in columns])
    malformed_lines = [
        "",
        " ",
        valid_line + ",",
        '"' + valid_line,
        valid_line.replace("tap", 't"p'),
        '"a"b' + valid_line[36:],
    ]
    files = [
        (
            "payments",
            to_csv_lines(
                "payments", new_payments + make_corrupt_rows(make_payment(), 8000)
            ),
        ),
        (
            "payments",
            to_csv_lines("payments", duplicates + conflicts + invalid_duplicates),
        ),
        (
            "payments",
            to_csv_lines("payments", tables["payments"][:30], [*columns[:-1], "note"]),
        ),
        ("payments", [",".join(columns), *malformed_lines, ",".join(columns)]),
        ("payments", ['"' + ",".join(columns), valid_line]),
        ("payments", [None, valid_line]),
        ("payments", [",".join(columns)]),
        (
            "payments",
            [
                ",".join(columns),
                valid_line + "\r",
                valid_line.replace("tap", "t\rp"),
                "\r",
            ],
        ),
        (
            "users",
            to_csv_lines(
                "users",
                tables["users"] + tables["users"][:3] + make_corrupt_rows(user(), 300),
            ),
        ),
        ("fraudsters", ["USER_ID,user_id", f"{uuid(1)},x", f'"{uuid(2)}",']),
        (
            "currency_details",
            to_csv_lines("currency_details", tables["currency_details"] * 2),
        ),
        ("countries", to_csv_lines("countries", [*tables["countries"], {}])),
        ("Payments", [",".join(columns), valid_line]),
    ]
    rows = [
        dict(zip(_LINE_COLUMNS, (file_id, line_no, table_name, line)))
        for file_id, (table_name, lines) in enumerate(files, start=10)
        for line_no, line in enumerate(lines)
        if line is not None
    ]
    rng.shuffle(rows)
    return rows
