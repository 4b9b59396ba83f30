"""Small edge-case tables with nulls, duplicates, ties and boundary values.

All data here, including the malformed CSV text, is synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta

from ebbwatch.schemas import TABLE_SCHEMAS
from tests.helpers import make_invoice_line, write_parquet

TENANTS = [
    ("EU", 2, "NL  BE TR NL IS"),
    ("APAC", 2, "JP TR "),
    ("LA", 1, "AR"),
    ("IDLE", 9, ""),
]
ACCOUNTS = [
    None,
    "007",
    "7",
    " pad ",
    'say "hi"',
    "a,b",
    "back\\slash",
    "é",
    "e\u0301",
    "Z" * 400,
]
MAX_AMOUNT = "9999999999999999.99"
HEADER = "COUNTRY,customer_id,Source_Customer_Id,bill_number,bill_date,amount,units"


def invoice_lines(rng):
    lines = []
    markets = [("EU", "NL"), ("EU", "BE"), ("EU", "TR"), ("APAC", "TR"), ("APAC", "JP")]
    invalid_markets = [
        ("LA", "NL"),
        ("EU", "nl"),
        ("EU", " NL"),
        ("EU", None),
        ("GONE", "NL"),
        ("EU", ""),
    ]
    for customer_id in range(1, 41):
        day = date(2022, 1, 3) + timedelta(days=rng.randrange(700))
        last_day = day + timedelta(days=rng.choice([0, 100, 400, 2000, 2000]))
        mean_interval_days = rng.choice([5, 30, 60, 500])
        home_market = rng.choice(markets)
        while day <= min(last_day, date(2025, 1, 20)):
            bill_number = rng.randrange(10_000)
            tenant, country = rng.choice([home_market] * 40 + markets + invalid_markets)
            for _ in range(rng.randint(1, 3)):
                bill_date = day + timedelta(days=rng.choice([0] * 9 + [33]))
                line = make_invoice_line(
                    rng.choice([customer_id] * 40 + [None]),
                    rng.choice([bill_number] * 40 + [None]),
                    rng.choice([bill_date] * 40 + [None]),
                    rng.choice([100, 100, 100, 19.99, 0.01, 0, -100, None]),
                    country=country,
                    tenant=tenant,
                    account=None if customer_id % 7 == 0 else rng.choice(ACCOUNTS),
                    loaded=bill_date + timedelta(days=rng.choice([1] * 8 + [20, 200])),
                )
                lines += [line] * rng.choice([1] * 9 + [2])
            day += timedelta(days=rng.randrange(2 * mean_interval_days))
    return [
        *lines,
        make_invoice_line(50, 1, "2024-12-31", 100),
        make_invoice_line(50, 1, "2025-01-01", -100),
        make_invoice_line(50, 2, "2024-12-31", 5, country="BE"),
        *(
            make_invoice_line(51, 1, "2024-05-05", amount)
            for amount in (0.1, 0.2, -0.3)
        ),
        *(
            make_invoice_line(52, n, date(2024, 1, 2) - timedelta(weeks=4 * n), 10)
            for n in range(4)
        ),
        *(
            make_invoice_line(53, n, date(2024, 1, 1) - timedelta(weeks=4 * n), 10)
            for n in range(4)
        ),
        make_invoice_line(52, 9, "2024-02-29", -1, country="IS"),
        make_invoice_line(52, 9, "2024-02-29", -1, country="BE"),
        *(
            make_invoice_line(
                2**63 - 1,
                -n,
                date(2024, 12, 2) - timedelta(weeks=5 * n),
                MAX_AMOUNT,
                account=account,
            )
            for n, account in enumerate(["", "two\nlines", "\U0001f600", "\uffff"])
            for _ in range(12)
        ),
        make_invoice_line(54, 1, "2024-10-10", 70),
        make_invoice_line(54, 1, "2024-10-10", -70, loaded="2024-12-01"),
    ]


def billing_files():
    valid_record = "NL,1,007,5,2025-01-02,10.50,2"
    records = [
        valid_record,
        valid_record,
        HEADER,
        ",,,,,,",
        '"NL","2","say ""hi"", é","6","2024-02-29","-0.5",""',
        "NL,0000000000000000000000009,a\rb,9223372036854775807,0001-01-01,9999999999999999.99,0",
        *(
            f"NL,{invalid},x,5,2025-01-02,1,1"
            for invalid in ["-1", " 1", "1.0", 2**63, "٣"]
        ),
        *(
            f"NL,1,x,5,{invalid},1,1"
            for invalid in ["2025-02-30", "2025-1-2", "02.01.2025", "0000-01-01"]
        ),
        *(
            f"NL,1,x,5,2025-01-02,{invalid},1"
            for invalid in ["1.", ".5", "1.234", "1e3", '"1,5"', 10**16]
        ),
        *(
            f"NL,1,{invalid},5,2025-01-02,1,1"
            for invalid in ['"open', 'in"side', '"a"b', ' "a"', "a,b"]
        ),
        "NL,1,x,5,2025-01-02,1,1\u2028",
        "NL,1,x",
        " ",
        'NL,3,"' + 'long ""text"", ' * 2000 + '",5,2025-01-03,1,1',
    ]
    files = [
        ("EU", "eu_billing_1.csv", "\n".join([HEADER, "", *records])),
        (
            "EU",
            "eu_billing_2.csv",
            f"\r\n\n{HEADER}\r\n{valid_record}\r\n\r\n{valid_record}\r",
        ),
        ("EU", "eu_billing_3.csv", f"{HEADER}\n{valid_record}\n"),
        ("EU", "eu_billing_3.csv", f"{HEADER}\n{valid_record}\n"),
        ("LA", "eu_billing_3.csv", f"{HEADER}\n{valid_record}\n"),
        ("EU", "eu_billing_4.csv", f"{HEADER}\n{valid_record}\n"),
        (
            "APAC",
            "billing",
            'note,"Amount",amount,country,bill_date\nn,1,oops,JP,2025-01-05\n',
        ),
        ("APAC", "billing", 'country,"amount\nJP,1\nJP,2'),
        ("APAC", "billing", "other\nvalue"),
        (
            "APAC",
            "billing",
            "\n" * 1200 + "\n".join(["bill_number", *map(str, range(1801))]),
        ),
        ("LA", "la_billing.csv", ""),
        ("LA", "la_billing.csv", "\n\r\n"),
        ("LA", "la_billing.csv", f"{HEADER}\n\n"),
        ("EU", "eu_BILLING.csv", f"{HEADER}\n{valid_record}\n"),
        ("EU", "eu_BILLING.csv", f"{HEADER}\n{valid_record}\n"),
    ]
    landed_at = datetime(2025, 1, 5)
    return [
        (100 - index, tenant, file_name, landed_at, content)
        for index, (tenant, file_name, content) in enumerate(files)
    ]


def _make_contact(rng):
    country = rng.choice(["NL", "NL", "JP", "nl", " NL", None])
    return rng.randrange(60), rng.choice(["EU", "APAC"]), country


def make_scored_contacts(rng, scoring_dates):
    def sample_count():
        return rng.choice([0, 0, 1, 1, 2, 3, 4, 4, 5, 21, 170, -1, None])

    rows = [
        (
            *_make_contact(rng),
            *(sample_count() for _ in range(8)),
            2,
            rng.choice([0, 0, 1, 1, 3, 3, 9999, None, 7, -1]),
            rng.choice(scoring_dates),
            rng.choice(["v10", "v9", "V9"]),
        )
        for _ in range(240)
    ]
    null_features_row = (
        99,
        "LA",
        "AR",
        *[None] * 9,
        3,
        scoring_dates[0] - timedelta(days=1),
        "w",
    )
    learning_only_row = (
        98,
        "LA",
        None,
        *[1] * 8,
        2,
        2,
        scoring_dates[-1] + timedelta(days=1),
        "w",
    )
    return [*rows, *rows[:15], null_features_row, learning_only_row]


def make_baseline_contacts(rng):
    rows = [
        (
            *_make_contact(rng),
            *(rng.choice([0, 1, 2, 3, 8, None]) for _ in range(4)),
            None,
            2,
            *(
                rng.choice([0.0, -0.0, 0.25, 1 / 3, 1.0, 2.0, math.nan, None])
                for _ in range(3)
            ),
            rng.choice([0.0, 0.05, 1.0, math.inf]),
        )
        for _ in range(120)
    ]
    return [*rows, *rows[:7], (1, "IDLE", "IS", *rows[0][3:])]


def _make_card_features(rng, mean_shift):
    values = [
        round(rng.gauss(mean_shift * (index % 2), 1), 1) for index in range(1, 10)
    ]
    values += [0.5, rng.choice([0.0, -0.0, 9.99, 200.0, 200.01, 900.0])]
    if rng.random() < 0.1:
        values[rng.randrange(11)] = rng.choice([None, math.nan, math.inf, -math.inf])
    return values


def card_transactions(rng):
    labels = [rng.choice([0] * 15 + [1] * 3 + [None, 2]) for _ in range(300)]
    payments = [
        (rng.choice([5, None]), *_make_card_features(rng, 3 * (label == 1)), label)
        for label in labels
    ]
    return [
        (7 * index - 50, *row) for index, row in enumerate(payments + payments[:20])
    ]


def card_feed(rng):
    rows = []
    for txn_id in range(150):
        occurred_at = datetime(2024, 3, 9) + timedelta(
            minutes=rng.randrange(3 * 24 * 60)
        )
        rows.append(
            (
                txn_id,
                occurred_at,
                occurred_at,
                *_make_card_features(rng, rng.choice([0, 0, 0, 4])),
            )
        )
    null_features_time = datetime(2024, 3, 31, 2, 30)
    return [
        *rows,
        *rows[:30],
        *rows[:5],
        (999, null_features_time, null_features_time, *[None] * 11),
    ]


def write_tables(folder, tables):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_edge_case_tables(folder):
    rng = random.Random(7)
    tables = {
        "tenant_config": TENANTS,
        "invoice_lines": invoice_lines(rng),
        "billing_files": billing_files(),
        "engagement_current": make_scored_contacts(
            rng, [date(2025, 1, 2), date(2025, 1, 3)]
        ),
        "engagement_history": make_scored_contacts(
            rng, [date(2024, month, 2) for month in (7, 8, 11)]
        ),
        "engagement_baseline": make_baseline_contacts(rng),
        "card_transactions": card_transactions(rng),
        "card_feed": card_feed(rng),
    }
    return write_tables(folder, tables)


def write_empty_tables(folder):
    return write_tables(folder, {"tenant_config": TENANTS})
