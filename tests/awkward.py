"""Small test tables covering edge cases and malformed values. All data is synthetic."""

import csv
import io
import math
import random
import zipfile
from datetime import date, timedelta

from quotemill.schema import PRICE_COLUMNS, QUOTE_COLUMNS, QUOTE_KEY
from tests.support import (
    HEADER,
    NAN,
    make_archive,
    parse_utc_timestamp,
    quote,
    make_request,
    make_sheet_lines,
    make_zip,
)

NAMES = [
    *[
        "Tomato",
        "TOMATO",
        "Tomato ",
        "Tomatoe",
        "Tomatoes",
        "Potato",
        "potato",
        "Sweet Potato",
        "Pineapple",
    ],
    *["Pear", "Peas", "Jalapeño", "Jalapen\u0303o", "Chilli, Dried", "Mix 50%", "साग"],
    *["\U0001f345 Plum", "\uff21pple", "Smoked Fish", "Salt", "Rock Salt"],
]
LOCATIONS = ["North", "NORTH", "South, Gate 2", "Marché", ""]
INVALID_PRICES = [None, NAN, 0.0, -3.0, math.inf, -math.inf]
FIRST_DAY = date(2021, 12, 20)
DAYS = 900


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rows = _make_quotes(rng)
    master = list(
        {
            tuple(row[key] for key in QUOTE_KEY): row
            for row in rows
            if row["name_original"]
        }.values()
    )
    raw = rng.sample(rows, len(rows) // 2)
    raw += [_corrupt_row(rng, row, 0.3) for row in rng.choices(raw, k=400)] + [
        raw[0]
    ] * (len(raw) // 2)
    sheets = [_make_sheet(rng, rng.sample(raw, 120)) for _ in range(3)]
    return {
        "master_quotes": master,
        "raw_quotes": raw,
        "quote_feed": _make_feed(rng, rows),
        "csv_lines": _make_lines(sheets),
        "quote_archives": _make_archives(sheets),
        "dashboard_requests": _make_requests(rng),
        "basket_keywords": _make_keywords(),
    }


def without_infinities(rows: list[dict]) -> list[dict]:
    """Replace infinite prices with null, because the embedded database rejects them."""
    infinities = (math.inf, -math.inf)
    return [
        row | {column: None for column in PRICE_COLUMNS if row[column] in infinities}
        for row in rows
    ]


def _make_quotes(rng: random.Random) -> list[dict]:
    rows = []
    for index, name in enumerate(NAMES):
        for location in rng.sample(LOCATIONS, 3 if index < 8 else 1):
            product_type = rng.choice([None, "Big", "Red", "a=b"])
            color = rng.choice([None, "Red", "White"])
            label = f"{name.strip().title()} {rng.choice(['Big', 'Local(Upland)'])}"
            offset = rng.randrange(10)
            while offset < DAYS:
                seasonality = math.sin(2 * math.pi * offset / 365 + index % 3)
                price = (
                    7.0
                    if "Salt" in name
                    else round(40 * math.exp(0.4 * seasonality + rng.gauss(0, 0.05)), 1)
                )
                attributes = {"name": name, "type": product_type, "color": color}
                prices = {"maximum": price + 2 * (index % 4), "minimum": price - 1}
                row = quote(
                    label,
                    FIRST_DAY + timedelta(offset),
                    price,
                    location,
                    **attributes,
                    **prices,
                )
                if name == "Smoked Fish":
                    row |= dict.fromkeys(PRICE_COLUMNS, NAN)
                rows.append(row if "Salt" in name else _corrupt_row(rng, row, 0.02))
                offset += rng.choice([1, 1, 1, 2, 3, 7, 8, 15, 16])
    island_rows = [
        quote("Kelp", FIRST_DAY + timedelta(offset), 5.0 + offset, "Island")
        for offset in range(3)
    ]
    return (
        rows
        + island_rows
        + [quote("Tofu", FIRST_DAY + timedelta(DAYS + 9), None, None)]
    )


def _corrupt_row(rng: random.Random, row: dict, rate: float) -> dict:
    corrupted = {
        column: None if rng.random() < rate / 2 else value
        for column, value in row.items()
    }
    for price_col in PRICE_COLUMNS:
        if rng.random() < rate:
            corrupted[price_col] = rng.choice([*INVALID_PRICES, 900.0])
    if rng.random() < rate:
        corrupted["unit"] = rng.choice(["KG", " kg ", "", " ", "dozen"])
    if rng.random() < rate:
        corrupted["name"] = rng.choice(["", " ", "Tomato", "Onion"])
    return corrupted


def _make_feed(rng: random.Random, rows: list[dict]) -> list[dict]:
    recent_rows = [
        row for row in rows if row["date"] is None or row["date"] > date(2024, 2, 20)
    ]
    sampled_rows = [
        _corrupt_row(rng, row, 0.1) for row in rng.choices(recent_rows, k=600)
    ]
    hot_key_rows = [
        quote("Tomato Big", "2024-03-31", rng.choice([10.0, 11.0, NAN]))
        for _ in range(300)
    ]
    gaps = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(hours=9),
    ]
    payloads = sampled_rows + hot_key_rows + [quote("Leek", "1969-12-31")]
    rng.shuffle(payloads)
    received_at = parse_utc_timestamp("2024-02-29 23:00")
    messages = []
    for message_id, payload in zip(rng.sample(range(10_000), len(payloads)), payloads):
        received_at += rng.choice(gaps)
        messages.append(
            {"message_id": message_id, "received_at": received_at} | payload
        )
    messages += rng.choices(messages, k=60) + [messages[5]] * 300
    rng.shuffle(messages)
    return messages


def _make_sheet(rng: random.Random, rows: list[dict]) -> list[str]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    for row in rows:
        writer.writerow(
            "NaN" if row[column] is NAN else row[column] for column in QUOTE_COLUMNS
        )
    return [HEADER, *buffer.getvalue().splitlines(), *MALFORMED_LINES]


MALFORMED_LINES = [
    *[
        "",
        "   ",
        HEADER,
        "see next sheet",
        ",",
        ",,,,,,,,,",
        '"",Onion,,,North,2023-01-05,kg,1,1,1',
    ],
    "Onion A,Onion,,,North,2023-1-5,kg,Rs 10,n/a,40-45",
    'Onion B,Onion,,,North,1/5/2023,kg,"1,250",.5,7.',
    "Onion C,Onion,,,North,2023-02-30,kg,Infinity,10f,0x10",
    "Onion D,Onion,,,North,2023-01-05 10:00:00,kg,NaN,-2,+3,extra,",
    " Onion E , Onion,,,North,2023,kg,1,2",
    '"Onion, ""F""",Onion,"","",North,2023-01,kg,1,2,3,',
    "\t",
    "Onion G,Onion,,,North,2023-01-05TBD,kg,Rs NaN,Rs,Rs Rs 4",
    'Onion H,Onion,,,North,2023-01-05 to 2023-02-09,kg,"Rs 12,345.5","1,25","-1,000"',
    "Onion I,Onion,,,North,02/30/2023,kg,1,2,3",
    "Onion J,Onion,,,North,1/5/23,kg,1,2,3",
    "#Onion " + "long " * 400 + ",Onion,,,North,2024-02-29T01:00,kg,1,2,3",
]


def _make_lines(sheets: list[list[str]]) -> list[dict]:
    data_line = "Okra,Okra,,,North,2023-05-05,kg,1,9,5"
    edge_case_sheets = [
        [HEADER],
        [HEADER.upper().replace(",", ", "), data_line],
        [
            HEADER.replace("maximum,minimum", "minimum,maximum") + ",name",
            data_line + ",other",
        ],
        ["label,name", data_line],
        ['"average","name_original"', "4.5,Kale", "x"],
    ]
    headerless_lines = make_sheet_lines(99, HEADER, data_line, data_line)[1:]
    return [
        line
        for index, sheet in enumerate(sheets + edge_case_sheets)
        for line in make_sheet_lines(index, *sheet)
    ] + headerless_lines


def _make_archives(sheets: list[list[str]]) -> list[dict]:
    unix_csv = "\n".join(sheets[0])
    windows_csv = "\ufeff" + "\r\n".join(sheets[1]) + "\r\n"
    valid_zip = make_zip(
        ("prices.csv", unix_csv),
        ("sheets/", ""),
        ("sheets/MARCHÉ.CSV", windows_csv),
        ("notes.txt", "a\nb"),
    )
    uncompressed_zip = make_zip(
        ("prices.csv", unix_csv),
        ("notes.txt", "remark"),
        compression=zipfile.ZIP_STORED,
    )
    contents = [
        *[
            valid_zip,
            valid_zip,
            b"",
            b"<html>Not found</html>",
            valid_zip[:-30],
            make_zip(),
            make_zip(("folder/", "")),
        ],
        uncompressed_zip.replace(b"remark", b"rework"),
        make_zip(
            ("a.csv", unix_csv),
            ("a.csv", "\n".join(sheets[2])),
            ("empty.csv", ""),
            ("inner.zip", valid_zip),
        ),
        b"",
    ]
    return [
        make_archive(index, content, f"2024-03-{20 - index:02d}")
        for index, content in enumerate(contents)
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    search_terms = NAMES + [
        None,
        "",
        " ",
        "tomato",
        " tomato",
        "tomtao",
        "pe",
        "Pea",
        "4x4BOX",
        "leek(upland)",
        "x" * 900,
    ]
    budgets = [
        None,
        None,
        "",
        "49",
        "50",
        "0075",
        "150",
        "400",
        "999999999",
        "1000000000",
        " 500",
        "50\n",
        "٥٠",
    ]
    timestamps = [
        "2024-03-01 00:00",
        "2024-03-01 23:59:59.999999",
        "2024-03-02 06:00",
        "2023-07-15 12:00",
        "2030-01-01",
    ]
    requests = [
        make_request(
            request_id,
            rng.choice(search_terms),
            rng.choice(budgets),
            rng.choice(timestamps),
        )
        for request_id in range(300)
    ]
    return requests + requests[:20] + [requests[0]] * 150


def _make_keywords() -> list[dict]:
    baskets = {
        "staples": ["Potato", "potato", "Tomat", "to", "Tomat", None],
        "marks / signs": ["%", ".", "_", ","],
        "": ["JALAPEÑO", " Potato", "\U0001f345"],
        "2024": ["apple", "Fish"],
        "nothing": ["Tom%", "longer than any name in the table"],
        "blank": ["", None],
        None: ["Pear"],
    }
    return [
        {"basket": basket, "keyword": keyword}
        for basket, keywords in baskets.items()
        for keyword in keywords
    ]
