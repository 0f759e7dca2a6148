"""A small test dataset dominated by edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists to produce key collisions, timestamp ties and exact boundary values.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from pricevault import schemas
from pricevault.schemas import Table
from tests.support import OPEN_END_TIME

# The first timestamp falls in the DST gap in Europe/London, the test session's time zone.
RUN_TIMES = [
    datetime(2025, 3, 30, 1, 30, 0, 1),
    datetime(2025, 3, 31, 1),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 2),
]
PRODUCT_IDS = [
    "p1",
    "P1",
    "p1 ",
    "é",
    "\U0001f600",
    "\uffee",
    *[f"q{n}" for n in range(24)],
]
USER_IDS = ["u1", "U1", " u1", *[f"v{n}" for n in range(12)]]
NAMES = [
    "Braided Cord",
    "Night Lamp",
    "Spare Filter",
    "night lamp ",
    "Élan",
    "élan",
    "",
]
CATEGORY_NAMES = ["Audio", "audio", "Café&Tea", "Garden&Patio", "Toys"]
CURRENCIES = [
    "USD",
    "USD",
    "EUR",
    "EUR",
    "EUR ",
    "eur",
    "GBP",
    "JPY",
    "XAA",
    "XBB",
    "",
    None,
]
COUNTRIES = ["Avenor", "avenor", "Fjörnau", "Brelland", None]
CITIES = ["Dabriper", "Pezutaeø", "Lubrisk Bay", "\U0001f600", "\uffee", None]
PRICES = ["0", "-10", "9", "10", "10", "11", "12.34", "99999999.99"]
PERCENTAGES = [None, "0", "9", "10", "11.01", "-1", "100", "100.01"]

_PRODUCT_VALUES = {
    "product_name": NAMES,
    "discounted_price": [None, *PRICES],
    "actual_price": PRICES,
    "discount_percentage": PERCENTAGES,
    "rating": [None, "1", "4.5"],
    "rating_count": [None, 0, 7],
    "about_product": [None, "", "soft light", "long cord"],
    "product_link": [
        None,
        "",
        "?a",
        *[f"link{n}{query}" for n in range(9) for query in ("", "?x")],
    ],
    "currency": CURRENCIES,
}
_REVIEW_VALUES = {
    "product_id": [*PRODUCT_IDS[:12], "unknown", None],
    "user_id": [*USER_IDS, "unknown", None],
    "review_title": [None, "", "fine"],
    "review_content": [None, "", "good \U0001f600"],
}
_LOCATION_VALUES = {
    "product_id": [*PRODUCT_IDS[:24], "unknown", None],
    "country": COUNTRIES,
    "city": CITIES,
}


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    rng = Random(seed)

    def sample_row(choices: dict) -> dict:
        return {name: rng.choice(values) for name, values in choices.items()}

    def generate_keyed_rows(key: str, count: int, choices: dict) -> list[dict]:
        return [
            {key: row_id, **sample_row(choices)}
            for row_id in rng.sample(range(1, 3 * count), count)
        ]

    def generate_extracts(
        key: str,
        ids: list,
        choices: dict,
        inclusion_prob: float = 0.85,
        volatile_cols: tuple = (),
    ) -> list[dict]:
        rows = []
        for entity_id in ids:
            attributes = sample_row(choices)
            for extracted_at in RUN_TIMES:
                if rng.random() < 0.4:
                    changed_col = rng.choice([*choices, *volatile_cols * 3])
                    attributes = {
                        **attributes,
                        changed_col: rng.choice(choices[changed_col]),
                    }
                if rng.random() < inclusion_prob:
                    rows.append(
                        {key: entity_id, **attributes, "extracted_at": extracted_at}
                    )
        return rows

    category_ids = [1, 2, 3, 4, 5]
    start_times = [
        datetime(2025, 1, 1) + timedelta(days=days, hours=hours)
        for days in (0, 1, 30, 31, 60, 61, 88)
        for hours in (0, 1, 12)
    ]
    scd_values = {
        "start_date": start_times,
        "end_date": [
            *start_times,
            datetime(2025, 1, 31, 23, 59, 59, 999999),
            *[OPEN_END_TIME] * 12,
        ],
        "source_id": [1],
        "insert_id": [None, 1, 2, 3, 4],
        "update_id": [None, None, 2, 3, 4],
    }
    fetch_times = [*start_times[::4], *RUN_TIMES[:3], datetime(2025, 4, 3)]
    fact_dates = [
        date(2020, 6, 1),
        date(2025, 1, 1),
        date(2025, 1, 31),
        date(2025, 3, 1),
        date(2025, 3, 2),
        date(2025, 3, 30),
    ]
    entity_values = {
        "product_sk": [None, *range(1, 730)],
        "user_sk": [None, *range(1, 99)],
        "user_name": ["Sam", None],
        "review_id": [None, *[f"r{n}" for n in range(70)]],
        "location_id": [None, *range(1, 30), 99],
    }
    dimension_values = {
        "full_date": [None, *fact_dates[1:], *[date(2025, 3, 30)] * 3],
        "category_id": category_ids,
        "category_name": CATEGORY_NAMES,
        "product_name": [None, *NAMES],
    }
    fact_key_bounds = {
        "date_sk": 30,
        "product_sk": 80,
        "category_sk": 15,
        "location_sk": 80,
    }
    return {
        schemas.CATALOG_LINES: generate_keyed_rows("line_no", 400, _catalog_fields()),
        schemas.RATE_RESPONSES: _generate_rate_responses(rng),
        schemas.STAGED_RATES: [
            sample_row(
                {
                    "fetched_at": fetch_times,
                    "base_currency": [base],
                    "target_currency": targets,
                    "rate": ["0", "0.5", "1", "2.25"],
                }
            )
            for base, targets, count in (
                ("USD", ["USD", "EUR", "EUR ", "GBP"], 40),
                ("USD", ["JPY"], 2),
                ("EUR", ["USD", "XAA", "GBP"], 8),
                ("GBP", ["XAA"], 3),
                ("XAA", ["XBB"], 3),
            )
            for _ in range(count)
        ],
        schemas.CATEGORY_EXTRACTS: generate_extracts(
            "category_id", category_ids, {"category_name": CATEGORY_NAMES}
        ),
        schemas.USER_EXTRACTS: generate_extracts(
            "user_id", USER_IDS, {"user_name": ["Sam", "sam", "Sam "]}, 0.75
        ),
        schemas.PRODUCT_EXTRACTS: generate_extracts(
            "product_id",
            PRODUCT_IDS,
            {**_PRODUCT_VALUES, "category_id": [*category_ids * 2, 9, None]},
            volatile_cols=("currency", "category_id", "actual_price"),
        ),
        schemas.REVIEW_EXTRACTS: generate_extracts(
            "review_id", [f"r{n}" for n in range(60)], _REVIEW_VALUES
        ),
        schemas.LOCATION_EXTRACTS: generate_extracts(
            "location_id", list(range(1, 60)), _LOCATION_VALUES
        ),
        schemas.CHANGE_REQUESTS: generate_keyed_rows(
            "request_id",
            200,
            {
                **_PRODUCT_VALUES,
                **_LOCATION_VALUES,
                "change_kind": [
                    *[
                        "add_category",
                        "add_product",
                        "add_user",
                        "add_location",
                        "set_currency",
                    ]
                    * 2,
                    *["add_review"] * 4,
                    "delete_product",
                    "ADD_USER",
                ],
                "product_id": [
                    *PRODUCT_IDS[:8],
                    *[f"new{n}" for n in range(8)],
                    "unknown",
                    None,
                ],
                "product_name": [*NAMES, None],
                "actual_price": [*PRICES, None],
                "category_name": [
                    *CATEGORY_NAMES,
                    *[f"New {n}" for n in range(9)],
                    None,
                ],
                "user_id": [*USER_IDS[:4], *[f"new{n}" for n in range(8)], None],
                "user_name": ["Kim", "Lee", None],
                "review_id": ["r1", "r2", *[f"new{n}" for n in range(10)], None],
            },
        ),
        schemas.CATEGORY_HISTORY: [
            {
                "categories_sk": key,
                **sample_row(
                    {
                        "category_id": category_ids,
                        "category_name": CATEGORY_NAMES,
                        **scd_values,
                    }
                ),
            }
            for key in range(1, 13)
        ],
        schemas.PRODUCT_HISTORY: generate_keyed_rows(
            "products_sk",
            240,
            {
                **_PRODUCT_VALUES,
                "product_id": [*["p1"] * 8, *PRODUCT_IDS[:20]],
                "category_sk": range(1, 14),
                "currency": CURRENCIES[:5] + [None],
                **scd_values,
            },
        ),
        schemas.PRICING_FACTS: generate_keyed_rows(
            "pricing_sk",
            900,
            {
                "full_date": fact_dates,
                "product_id": [*PRODUCT_IDS, "unknown"],
                "category_id": [*category_ids, 1, 1, 9, None],
                "location_id": [*range(1, 30), 99, None],
                "actual_price": [*PRICES[:-1], None],
                "discounted_price": [None, "9"],
                "discount_percentage": PERCENTAGES,
                "currency": CURRENCIES,
                "rate_to_base": [None, "0", "0.5", "1", "1", "2.25"],
            },
        ),
        schemas.ENTITY_HISTORY: [
            {**row, "table_name": name}
            for name, count in (
                ("user_history", 30),
                ("review_history", 150),
                ("location_history", 900),
                ("other", 9),
            )
            for row in generate_keyed_rows(
                "version_sk",
                count,
                {**_REVIEW_VALUES, **_LOCATION_VALUES, **entity_values, **scd_values},
            )
        ],
        schemas.LEGACY_RATE_HISTORY: generate_keyed_rows(
            "exchange_rates_sk",
            900,
            {
                **entity_values,
                "fetched_at": fetch_times,
                "rate_to_base": [None, "1"],
                **scd_values,
            },
        ),
        schemas.STAR_DIMENSIONS: [
            {**row, "table_name": name}
            for name, count in (
                ("dim_date", 9),
                ("dim_category", 4),
                ("dim_product", 25),
                ("dim_location", 25),
                (None, 3),
            )
            for row in generate_keyed_rows(
                "member_sk",
                count,
                {**_LOCATION_VALUES, **entity_values, **dimension_values},
            )
            for _ in range(rng.choice([1, 1, 2]))
        ],
        schemas.STAR_FACTS: [
            sample_row(
                {
                    "pricing_sk": range(30_000),
                    **{
                        name: [None, *range(upper_bound)]
                        for name, upper_bound in fact_key_bounds.items()
                    },
                }
            )
            for _ in range(20_000)
        ],
    }


def _catalog_fields() -> dict[str, list]:
    long_prefix = "x" * 254 + "\U0001f600"
    price_values = [
        "₹1,250",
        "18.405",
        "\xa0-5\t",
        ".5",
        "99999999.994",
    ] * 4 + ["99999999.995", "1e3", "1 0", "٣", "₹", "", None]
    text_values = [
        None,
        "",
        " ",
        'say "hi", ok',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash\\",
        '"',
        "#",
        "\ufeff\U0001f600",
    ]
    return {
        "product_id": [
            *PRODUCT_IDS,
            long_prefix + "a",
            long_prefix + "b",
            *[f"rare{n}" for n in range(40)],
            "",
            None,
        ],
        "product_name": [*NAMES, *NAMES[:4], long_prefix + "c", None],
        "category": [
            "A|B|C",
            "A|B",
            " A\u2003|\u3000B||D",
            "a",
            "|B",
            " ",
            "C|",
            long_prefix + "d|E",
            "",
            None,
        ],
        "discounted_price": price_values,
        "actual_price": price_values,
        "discount_percentage": ["31%", " 12 % ", "33.335", "%", None] * 4
        + ["999.995%", "half"],
        "rating": ["4.1", " 4.445 ", "nan", "12f", "4,5", "", None] * 3 + ["9.995"],
        "rating_count": ["12,408", "007", "2147483647", "-1", "7.0", "", None] * 3
        + ["2147483648"],
        "about_product": text_values,
        "user_id": [
            *USER_IDS,
            long_prefix + "a",
            long_prefix + "b",
            *[f"rare{n}" for n in range(120)],
            "a,b",
            "",
            None,
        ],
        "user_name": ["Sam", "Kim", " ", long_prefix + "e", "", None],
        "review_id": [
            *[f"r{n}" for n in range(90)],
            long_prefix + "a",
            long_prefix + "b",
            "",
            None,
        ],
        "review_title": [*text_values, long_prefix + "f"],
        "review_content": [*text_values, "word " * 3000],
        "product_link": text_values,
        "currency": [*CURRENCIES, "EUR        X"],
        "country": [*COUNTRIES, "", "y" * 100 + "a", "y" * 100 + "b"],
        "city": [*CITIES, ""],
    }


def _generate_rate_responses(rng: Random) -> list[dict]:
    fetch_times = [
        datetime(2025, 3, 30, 1, 30),
        datetime(2025, 3, 30, 1, 59),
        datetime(2025, 3, 30, 2),
        datetime(2025, 4, 1),
    ]
    invalid_overrides = [
        {"result": "Success"},
        {"result": None},
        {"base_code": 840},
        {"base_code": "USDT"},
        {"conversion_rates": {}},
        {"conversion_rates": [1]},
        *[
            {"conversion_rates": {"EUR": 1, "GBP": invalid_rate}}
            for invalid_rate in ("1.5", None, True, 1e10, {"a": 1})
        ],
        {"conversion_rates": {"EUR": 1, "EURO": 1}},
    ]
    rows = []
    for response_id in range(1, 160):
        rates = {
            code: rng.choice([1, 1, 1, 1.2, 0.8, 1.21, 10, 1.5e-8])
            for code in ("EUR", "eur", "GBP")
        }
        payload = {
            "conversion_rates": rates,
            "result": "success",
            "base_code": rng.choice(["USD", "USD", "EUR"]),
        }
        valid_body = json.dumps(payload)
        invalid_body = json.dumps(
            payload | invalid_overrides[response_id % len(invalid_overrides)]
        )
        body = rng.choice(
            [
                *[valid_body] * 10,
                *[invalid_body] * 6,
                valid_body[:-1],
                valid_body + "}",
                f"[{valid_body}]",
                "<html>",
                "",
                None,
            ]
        )
        rows += [
            {
                "response_id": response_id,
                "fetched_at": rng.choice(fetch_times),
                "response_json": body,
            }
        ] * rng.choice([1, 1, 2])
    return rows
