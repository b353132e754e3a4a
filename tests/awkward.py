"""Small synthetic test tables that cover edge cases, including malformed CSV lines.

The data is skewed: one customer makes a third of the purchases. IDs differ only in case or
whitespace, are empty, or sort differently by code point than by UTF-16 code unit. Timestamps tie,
are exactly 30 days apart, or fall in the DST gap. Numbers include the boundary values of their types.
"""

import random
from datetime import date, datetime, timedelta

CUSTOMER_IDS = ["house", "c1", "C1", "c1 ", "", "ｚ", "🧺" * 10, "x" * 11] + [
    f"c{i}" for i in range(2, 26)
]
PRODUCT_IDS = ["", "P1", "p" * 11] + [f"p{i}" for i in range(1, 12)]
CAMPAIGN_IDS = ["", "a", "A", "ｚ", "🧺", "k" * 11] + [f"k{i}" for i in range(8)]
CATEGORIES = ["Games", "games", "Pantry", "None", "ALL", "Games"]

TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31),
    datetime(2024, 1, 31, 0, 0, 0, 1),
    datetime(2024, 2, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(1969, 12, 31, 23, 59),
]

CAMPAIGN_DATE_RANGES = [
    (date(2024, 3, 1), date(2024, 4, 20)),
    (date(2024, 7, 3), date(2024, 12, 31)),
    (date(2023, 12, 1), date(2025, 2, 1)),
    (date(2024, 1, 31), date(2024, 1, 31)),
    (date(2024, 5, 2), date(2024, 5, 1)),
    (None, date(2024, 5, 1)),
    (date(2024, 5, 1), None),
    (date(2025, 1, 1), date(2025, 1, 9)),
    (date(2024, 6, 1), date(2999, 12, 31)),
]

HEADERS = {
    "customers": "customer_id,age,gender,region,loyalty_tier,signup_date,email_opt_in",
    "products": "product_id,product_name,category,base_price,margin_pct,brand",
    "purchases": "TRANSACTION_ID,CUSTOMER_ID",
    "returns": "a,b",
}

LINES = {
    "customers": [
        "c1,41,F,North,Plus,2020-02-29,True",
        '"c2","","","Río, ""Alto""", Plus ,,fALSE',
        "c3,-2147483648,,,,,",
        "c4,2147483648,,,,2021-02-29,",
        "c5,+4,,,,,",
        "c6,٤٢,,,,,",
        "c7,007,,,,2021-2-3,",
        "c8,,,,,0000-01-01,",
        "c9,,,,,,yes",
        "c10,,,,,,true ",
        '"",x,,,,,',
        'c11,,a"b,,,,',
        '"c12"x,,,,,,',
        '"c13,,,,,,',
        'c14,,,"two\nlines",,,',
        "c15,,,two\nlines,,,",
        "c16,,,,,,\n",
        'c17,"4\n",,,,,',
        "c18;4;F;North;Plus;;",
        "c19,,,,,,,",
        ",,,,,,",
    ],
    "products": [
        "p2,back\\slash\\,Games,1.005,-0.125,Acme",
        "p2,later copy,Games,2,0.1,Acme",
        "p1,bad first,Games,1e3,0.1,Acme",
        'p1,"5"" nail, steel",,99999999.994,999.99,',
        "p3,,,99999999.995,,",
        "p4,,,.5,,",
        "p5,,,5.,,",
        "p6," + "🧺" * 255 + ",,,,",
        "p7," + "n" * 256 + ",,,,",
        'p8,"' + '""x' * 20_000 + '",,,,',
        "ｚ,,,-0.004,,",
        "🧺,,,,,",
    ],
    "purchases": [
        "t1,c1,p1,2024-03-10 02:30:00,1,2.50,0.05,2.505,web,,False",
        '"t2","","p1","","-3","","","","","k1","TRUE"',
        "t3,c1,p1,2024-02-30 00:00:00,1,1,0,1,web,,False",
        "t4,c1,p1,2024-02-03 24:00:00,1,1,0,1,web,,False",
        "t5,c1,p1,2024-02-03T10:00:00,1,1,0,1,web,,False",
        "t6,c1,p1,2024-02-03,1,1,0,1,web,,False",
        "t7,c1,p1,,1.0,1,0,1,web,,False",
        "t8,c1,p1,,1,1,1000,1,web,,False",
        "t9,c1,p1,,1,NaN,0,1,web,,False",
        "t10,c1,p1,,1,1,0,1,web,,",
        ",c1,p1,,1,1,0,1,web,,True",
    ],
    "returns": ["1,2"],
}


def generate_edge_case_tables(seed: int = 1, size: int = 600) -> dict[str, list[dict]]:
    """Generate rows for all input tables, deterministically for a given seed."""
    rng = random.Random(seed)

    def choose_or_null(values, null_rate=0.07):
        return None if rng.random() < null_rate else rng.choice(values)

    def make_customer(customer_id):
        return {
            "customer_id": customer_id,
            "age": choose_or_null([0, 18, 35, 52, 70, 124]),
            "gender": choose_or_null(["F", "M"] * 6 + ["g" * 11]),
            "region": choose_or_null(["North", "north", "Süd", "", "None"]),
            "loyalty_tier": choose_or_null(
                ["Basic", "Plus", "plus", "None", "ｚ", "🧺" * 20]
            ),
            "signup_date": choose_or_null([date(2020, 2, 29), date(2023, 1, 1)]),
            "email_opt_in": choose_or_null([True, False]),
        }

    def make_purchase(transaction_id):
        campaign_id = choose_or_null([*CAMPAIGN_IDS, "gone"], null_rate=0.45)
        random_timestamp = datetime(2024, 1, 1) + timedelta(
            minutes=rng.randrange(366 * 1440)
        )
        return {
            "transaction_id": transaction_id,
            "customer_id": choose_or_null(
                ["house"] * 18 + CUSTOMER_IDS + ["late1", "late2", "gone"]
            ),
            "product_id": choose_or_null([*PRODUCT_IDS, "gone"]),
            "transaction_date": choose_or_null(TIMESTAMPS + [random_timestamp] * 22),
            "quantity": choose_or_null([1, 1, 2, 3, 0, -1, 40]),
            "unit_price": choose_or_null(["9.50", "10.05", "0.00"]),
            "discount_pct": choose_or_null(["0.00", "0.05", "0.10", "0.50"]),
            "total_amount": choose_or_null(
                ["9.50", "0.00", f"{rng.randrange(-2000, 50000) / 100:.2f}"]
            ),
            "channel": choose_or_null(
                ["web", "Web", " shop", "", "None", "🧺" * 20] * 3 + ["c" * 21]
            ),
            "campaign_id": campaign_id,
            "ad_exposed": (campaign_id is not None) != (rng.random() < 0.1),
        }

    def add_delivery_metadata(rows):
        delivery_ids = rng.sample(range(10**10, 10**10 + 10 * len(rows)), len(rows))
        return [
            {"delivery_id": delivery_id, "received_at": rng.choice(TIMESTAMPS[:-1])}
            | row
            for delivery_id, row in zip(delivery_ids, rows, strict=True)
        ]

    transaction_ids = ["", "ｚ", "🧺" * 15, "t" * 16, "T1", "#t"] + [
        f"t{i}" for i in range(size)
    ]
    purchases = [make_purchase(transaction_id) for transaction_id in transaction_ids]
    boundary_values = [
        {"quantity": 2**31 - 1},
        {"quantity": 2**31},
        {"quantity": -(2**31)},
        {"unit_price": "99999999.9949"},
        {"unit_price": "-99999999.9950"},
        {"discount_pct": "999.9950"},
        {"discount_pct": "-0.0050"},
        {"total_amount": "9999999999.9950"},
        {"total_amount": "1.0050"},
    ]
    feed_ids = transaction_ids[:60] + [f"new{i}" for i in range(60)]
    purchase_feed = [
        make_purchase(choose_or_null(feed_ids))
        | rng.choice(boundary_values + [{}] * 20)
        for _ in range(size // 2)
    ]
    customers = [make_customer(customer_id) for customer_id in CUSTOMER_IDS]
    customer_feed = [
        make_customer(choose_or_null([*CUSTOMER_IDS[:12], "late1", "late2", "b"]))
        for _ in range(40)
    ]
    names = [
        'a, "b"',
        " outer ",
        "line\nbreak",
        "cr\r\nlf\r",
        "back\\",
        "",
        "n" * 256,
        "#1",
        '""',
    ]

    csv_lines = []
    for feed_name, raw_lines in LINES.items():
        for file_name, body in {
            "a.csv": [*raw_lines, "", None],
            "b.csv": raw_lines[:2] * 2,
        }.items():
            for line_no, text in enumerate([HEADERS[feed_name], *body], start=1):
                line = {
                    "feed": feed_name,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": text,
                }
                csv_lines.append({"line_id": 3 * len(csv_lines)} | line)

    tables = {
        "purchases": purchases
        + rng.choices(purchases, k=size // 10)
        + [purchases[9]] * 50,
        "customers": customers,
        "products": [
            {
                "product_id": product_id,
                "product_name": choose_or_null(names),
                "category": choose_or_null(CATEGORIES),
                "base_price": choose_or_null(
                    ["10.05", "10.00", "0.00", "499.99", "35.10"]
                ),
                "margin_pct": choose_or_null(["0.10", "0.33"]),
                "brand": choose_or_null(["Acme", "acme", "", "Bolt, Inc"]),
            }
            for product_id in PRODUCT_IDS
        ],
        "campaigns": [
            {
                "campaign_id": campaign_id,
                "campaign_name": choose_or_null([names[i % len(names)]]),
                "channel": choose_or_null(
                    ["search", "Search", "social", "organic", "", "ALL", "None"]
                ),
                "target_category": choose_or_null(CATEGORIES),
                "start_date": CAMPAIGN_DATE_RANGES[i % len(CAMPAIGN_DATE_RANGES)][0],
                "end_date": CAMPAIGN_DATE_RANGES[i % len(CAMPAIGN_DATE_RANGES)][1],
                "budget_usd": choose_or_null(["0.00", "400.00", "1234.56", "80000.00"]),
                "cpm": choose_or_null(["0.00", "2.50"]),
                "target_audience": choose_or_null(["everyone"]),
            }
            for i, campaign_id in enumerate(CAMPAIGN_IDS)
        ],
        "purchase_feed": add_delivery_metadata(purchase_feed + purchases[60:80]),
        "customer_feed": add_delivery_metadata(customer_feed + customers[12:16]),
        "csv_lines": csv_lines,
    }
    impressions = [
        {
            "impression_id": i,
            "customer_id": row["customer_id"],
            "campaign_id": choose_or_null([row["campaign_id"]] * 20 + CAMPAIGN_IDS),
            "impression_time": choose_or_null(
                [row["transaction_date"]] * 8 + TIMESTAMPS
            ),
            "held_out": rng.random() < 0.3,
        }
        for i, row in enumerate(rng.choices(purchases, k=size))
    ]
    return tables | {"ad_impressions": impressions + impressions[:40]}
