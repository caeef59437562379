"""A small synthetic market dataset with deliberately malformed and ambiguous rows in every table."""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import make_event, make_quote, make_response

CONCEPT_NAMES = [
    "Whole market",
    "PM2.5",
    "pm2.5",
    "WiFi 6",
    " padded ",
    "a,b",
    'say "hi"',
    "back`tick",
    "back\\slash/too",
    "金刚石（线）",
    "\U00020bb7\U0001f600",
    "￥ wide",
    "trade_date",
    "line\nbreak",
    "a name that is longer than thirty code points",
    "",
]
SYMBOLS = [f"{number:06d}.XA" for number in range(22)] + [
    "000001.xa",
    "PM2.5",
    "0000000001.XA",
]
BASE_DATE = date(2023, 1, 1)
BAD_DATES = [
    None,
    "",
    "2023-02-30",
    "2023-13-01",
    "20230105",
    "2023",
    " 2023-01-05",
    "2023-01-05T10",
    "n/a",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "nan",
    "Infinity",
    "1e999",
    "1,5",
    "1d",
    "0x1p3",
    "5%",
    "--",
    "1\n",
]
EDGE_CASE_NUMBERS = [" 7 ", "+.5", "5.", "1e2", "-3"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables. The output is deterministic for a given seed."""
    rng = Random(seed)
    return {
        "membership_log": _generate_membership_log(rng),
        "stock_returns": _generate_returns(rng),
        "raw_heat": _generate_stored_heat(rng),
        "raw_constituents": _generate_delivery(rng),
        "feed_responses": _generate_responses(rng),
        "concept_catalog": _generate_catalog(),
        "catalog_lines": _generate_catalog_lines(),
        "heat_requests": _requests(rng),
        "date_ranges": _generate_date_ranges(rng),
    }


def _random_date(rng: Random) -> date:
    return BASE_DATE + timedelta(days=rng.randrange(-60, 380, 3))


def _generate_membership_log(rng: Random) -> list[dict]:
    rows = [
        make_event("only undated", SYMBOLS[0], None),
        make_event("only removed", SYMBOLS[0], "03-01", "剔除"),
    ]
    rows += [
        make_event("cancels out", SYMBOLS[0], "02-01"),
        make_event("cancels out", SYMBOLS[1], "02-01", "ADD", -0.5),
    ]
    rows += [make_event("wiped out", SYMBOLS[2], "2022-01-01", similarity=0.9)]
    rows += [
        make_event(f"copy {n}", symbol, "01-31", similarity=0.75)
        for n in range(3)
        for symbol in SYMBOLS[3:7]
    ]
    for index, concept in enumerate(CONCEPT_NAMES):
        for symbol in SYMBOLS if index < 2 else rng.sample(SYMBOLS, rng.randint(1, 6)):
            day = date(2022, 6, 1)
            for _ in range(rng.randint(1, 4)):
                status = rng.choice(
                    ["ADD", "ADD", "ADD", "纳入", "纳入", "REMOVE", "剔除", "2"]
                )
                similarity = rng.choice(
                    [0.0, *(round(rng.uniform(-0.02, 1), 4) for _ in range(9))]
                )
                for _ in range(rng.randint(1, 3)):
                    updated_at = datetime(2023, 8, 31, 23, 59) + timedelta(
                        days=rng.choice([0, 1, 30, 75, 130])
                    )
                    name = rng.choice([None, "甲", "乙"])
                    rows.append(
                        make_event(
                            concept,
                            symbol,
                            day,
                            status,
                            similarity,
                            symbol_name=name,
                            updated_at=updated_at,
                        )
                    )
                day = rng.choice(
                    [day, None, _random_date(rng), _random_date(rng), _random_date(rng)]
                )
    rng.shuffle(rows)
    return [{**row, "seq": 3 * index - 50} for index, row in enumerate(rows)]


def _generate_returns(rng: Random) -> list[dict]:
    days = [BASE_DATE + timedelta(days=n) for n in range(-6, 372, 3)]
    rows = [
        make_quote("05-02", SYMBOLS[0], None),
        make_quote("05-03", None, 1.0),
        make_quote(None, SYMBOLS[0], 1.0),
    ]
    rows += [
        make_quote("08-01", SYMBOLS[2], -150.0),
        make_quote("08-01", "no concept", 3.0),
    ]
    for dt in (day for day in days if day.weekday() < 5 and day.month != 6):
        for symbol in SYMBOLS[:-1]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                value = round(rng.gauss(0, 2), 4)
                if rng.random() < 0.1:
                    value = rng.choice([None, math.nan, math.inf, -math.inf, 0.0])
                loaded_at = datetime(dt.year, dt.month, dt.day) + timedelta(
                    days=rng.choice([0] * 30 + [200])
                )
                rows.append(
                    make_quote(
                        dt, symbol, 1.25 if symbol == SYMBOLS[8] else value, loaded_at
                    )
                )
    return rows


def _generate_observations(rng: Random, start_date: date, n_days: int) -> list[dict]:
    rows = []
    for n in range(n_days):
        obs_date = start_date + timedelta(days=n - rng.choice([0] * 15 + [1, 9]))
        heat = (
            0.1
            if 25 <= n < 48
            else round(rng.gauss(50, 4) * rng.choice([1] * 9 + [2]), 2)
        )
        row = {
            "date": obs_date.isoformat(),
            "val1": str(heat),
            "val2": "" if n % 3 == 0 else f"{900 + n}.25",
        }
        if n % 7 == 0:
            row["date"] = f"{obs_date.year}-{obs_date.month}-{obs_date.day}"
        if rng.random() < 0.08:
            field = rng.choice(list(row))
            row[field] = rng.choice(
                BAD_DATES if field == "date" else BAD_NUMBERS + EDGE_CASE_NUMBERS
            )
        rows.append(row)
    return rows


def _generate_stored_heat(rng: Random) -> list[dict]:
    periods = {
        "0": (date(2022, 12, 1), 410),
        "unlisted": (BASE_DATE, 30),
        "5": (BASE_DATE, 5),
    }
    periods |= {
        str(number): (date(2023, 8, 1), 160) for number in (1, 2, 3, 6, 10, 13, 15)
    }
    return [
        {"concept_id": concept_id, "obs_date": row.pop("date"), **row}
        for concept_id, period in periods.items()
        for row in _generate_observations(rng, *period)
    ]


def _generate_record(rng: Random) -> dict:
    def random_date_string() -> str | None:
        day = rng.choice([date(2022, 6, 1), _random_date(rng)])
        return rng.choice(
            [None, f"{day}", f"{day}", f"{day} 10:11:12", rng.choice(BAD_DATES)]
        )

    return {
        "code": rng.choice([*SYMBOLS, None, ""]),
        "name": rng.choice(
            [None, "甲", '{"quoted": 1.50}', "\U0001f600" * 30, "x" * 31]
        ),
        "conceptSimilarity": rng.choice(
            [0.25, "0.8", 1, rng.choice(BAD_NUMBERS + EDGE_CASE_NUMBERS)]
        ),
        "isvalid": rng.choice([1, 1, "1", 0, "0", 2, None]),
        "addDate": random_date_string(),
        "delDate": random_date_string(),
    }


def _generate_delivery(rng: Random) -> list[dict]:
    columns = (
        "code",
        "stock_name",
        "concept_similarity",
        "isvalid",
        "add_date",
        "del_date",
    )
    rows = []
    for _ in range(400):
        raw_values = [
            None if value is None else str(value)
            for value in _generate_record(rng).values()
        ]
        concept_id = rng.choice(["0", str(rng.randrange(18))])
        rows.append(
            {"concept_id": concept_id, **dict(zip(columns, raw_values, strict=True))}
        )
    return rows


def _generate_payload(rng: Random, endpoint: str) -> object:
    bad_items = [None, 7, [1], '{"code": "looks like a record"}']
    if endpoint == "constituents":
        return {
            "symbols": [
                rng.choice(bad_items),
                *(_generate_record(rng) for _ in range(rng.randrange(8))),
            ]
        }
    if endpoint == "heat":
        return [
            rng.choice(bad_items),
            *_generate_observations(rng, date(2023, 12, 1), rng.choice([3, 24])),
        ]
    items = [rng.choice(bad_items), {}]
    for _ in range(12):
        day = rng.choice(
            [
                *(f"{date(2023, 9, 1) + timedelta(days=n)}" for n in range(110)),
                *BAD_DATES,
            ]
        )
        title = rng.choice(["b", "a", "甲", "", 5, None])
        items.append(
            {
                "date": day,
                "title": title,
                rng.choice(["Title", "a.b"]): rng.choice([*bad_items, True, {}]),
            }
        )
    return items


def _generate_responses(rng: Random) -> list[dict]:
    failures = [
        {"http_status": 502},
        *(
            {"body": text}
            for text in (
                None,
                "",
                "<html>",
                "[]",
                "null",
                '{"status_code":0,"data":[{"a":1}',
            )
        ),
        *(
            {"body": text}
            for text in ('{"status_code":0} tail', "{}", '{"status_code":"0"}')
        ),
        *(
            {"body": json.dumps({"flag": flag, "status_code": 0})}
            for flag in (-1, "0", False, None, 0.0)
        ),
        *(
            {"body": json.dumps({"status_code": 0, "data": data})}
            for data in (None, "text", {"symbols": 1})
        ),
    ]
    entries = [
        {"id": rng.choice([n, str(n)]), "name": name}
        for n, name in enumerate(CONCEPT_NAMES)
    ]
    extras = [
        {"id": 1, "name": "renamed"},
        {"id": "02", "name": "WiFi 6"},
        {"id": True, "name": "x"},
        {"id": 9},
        4,
    ]
    rows = [
        make_response("catalog", None, page, 3)
        for page in (entries, [*extras, entries[0]], entries)
    ]
    rows.append(make_response("catalog", None, [{"id": 77, "name": "outdated"}], 2))
    for batch_id in (1, 2, 3):
        for endpoint in ("constituents", "heat", "news"):
            for concept_id in [None, "99", *map(str, range(len(CONCEPT_NAMES)))]:
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    row = make_response(
                        endpoint, concept_id, _generate_payload(rng, endpoint), batch_id
                    )
                    row |= rng.choice(failures) if rng.random() < 0.3 else {}
                    rows += [row] * rng.choice([1, 1, 1, 2])
    start_time = datetime(2024, 3, 10, 1, 30)
    return [
        {**row, "fetched_at": start_time + timedelta(seconds=30 * n)}
        for n, row in enumerate(rows)
    ]


def _generate_catalog() -> list[dict]:
    entries = [
        ("07", "PM2.5"),
        ("3", "old name"),
        *((str(n), name) for n, name in enumerate(CONCEPT_NAMES) if n != 4),
    ]
    return [
        {"concept_id": concept_id, "concept": name}
        for concept_id, name in entries + entries[2:4]
    ]


def _generate_catalog_lines() -> list[dict]:
    valid = [
        "PM2.5,1",
        "PM2.5,1",
        "PM2.5,01",
        '"a,b",5',
        '"say ""hi""","6"',
        " padded ,4",
        "back\\slash/too,8",
    ]
    edge_cases = [
        '"""",1',
        '"ends\\",2',
        "#hash,3",
        "\N{BOM}marked,4",
        " ,5",
        "null,6",
        '" a ",7',
        "\\N,8",
    ]
    invalid = [
        "",
        "one field",
        "a,1,extra",
        ",1",
        '"",1',
        "a,",
        "a,x1",
        "a, 1",
        'a"b,1',
        '"a"b,1',
        '"a,1',
        "a,１",
    ]
    return [
        {"line_text": text} for text in [edge_cases[3], *valid, *edge_cases, *invalid]
    ]


def _requests(rng: Random) -> list[dict]:
    valid_ranges = [
        None,
        "all",
        "real",
        "1week",
        "9week",
        "1month",
        "003month",
        "1year",
        "999year",
    ]
    explicit_ranges = [
        "2023-8-5~2023-11-30",
        "2023-12-01~2023-01-01",
        "2023-09-01~2023-09-01",
    ]
    invalid_ranges = [
        "",
        "0week",
        "1000week",
        "1Week",
        " all",
        "2023-01-01~",
        "2023-02-30~2023-03-01",
        "1week\n",
    ]
    as_of_dates = [
        date(2022, 1, 1),
        date(2023, 3, 31),
        date(2023, 10, 31),
        date(2023, 12, 24),
        date(2024, 2, 29),
    ]
    return [
        {"concept": concept, "date_range": date_range, "as_of": rng.choice(as_of_dates)}
        for date_range in valid_ranges + explicit_ranges + invalid_ranges
        for concept in [
            CONCEPT_NAMES[0],
            CONCEPT_NAMES[0],
            CONCEPT_NAMES[1],
            rng.choice([*CONCEPT_NAMES, None, "unknown"]),
        ]
    ]


def _generate_date_ranges(rng: Random) -> list[dict]:
    def random_bound() -> date | None:
        return rng.choice(
            [
                None,
                _random_date(rng),
                _random_date(rng),
                date(2023, 3, rng.randint(1, 6)),
            ]
        )

    concepts = [
        *CONCEPT_NAMES,
        *[CONCEPT_NAMES[0]] * 8,
        None,
        "unknown",
        "wiped out",
        "only undated",
    ]
    return [
        {"concept": concept, "start_date": random_bound(), "end_date": random_bound()}
        for concept in concepts * 4
    ]
