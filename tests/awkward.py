"""Generate a small test warehouse full of edge cases. All data is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    deliver,
    parse_utc_datetime,
    make_rule_sheet,
    make_sale,
    write_warehouse,
)
from tillwatch.sources import schemas

# Market codes and names that need special handling in directory names, SQL and glob patterns.
_EDGE_CASE_COUNTRIES = {
    "XA": "Côte d'Azurine",
    "XB": "A/B=C%20 + D",
    "XC": "007",
    "XD": "Dateless",
    "X/Y": "Isles*[x]{y}?",
    "XE": "Ruleless",
    "XN": "Saleless",
}
_EDGE_CASE_CHECKPOINTS = {
    **dict.fromkeys(["XA", "XC", "X/Y", "XE", "XN", "XR", ""], "2024-03-01"),
    "XB": "2024-06-17",
    "XD": None,
}
_WEIGHTED_MARKETS = ["XA"] * 6 + ["XB", "XC"] * 3 + ["XD", "X/Y", "XE", "XQ", ""]

_TEXT = [
    None,
    "",
    " ",
    "NaN",
    "null",
    "a\x00b",
    "tab\t",
    "x\r\ny",
    "\x85",
    "\xa0",
    "😀",
    "￮",
]
_AMOUNTS = [
    None,
    0,
    0,
    -3,
    "-0.5",
    "0.000000001",
    "0.9",
    "1",
    "1234567890123456.123456789",
]
_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -0.25, 0.75]
_NUMERIC_STRINGS = [
    "-3",
    " -4.5 ",
    "-1e2",
    "-1e999",
    "-.5",
    "5.",
    "+7",
    "-0",
    "-1,5",
    "\t-2",
    "-5\n",
]
_TIMES = [
    None,
    "2024-07-01 00:00:00",
    "2024-10-31 23:59:59.999999",
    "2024-11-01 00:00:00",
]
_EDGE_CASE_VALUES = {
    "transaction_key": [None, 1, 2, -(2**63)],
    "retailer_id": [None, 99, -1],
    "retailer_name": [*_TEXT, "corner shop", "Corner Shp", "CORNER  SHOP!", "Épicerie"],
    "country_code": [None, "xa", "XA ", "XB"],
    "data_grain": [None, "day"],
    "sales_date": [
        None,
        "2021-12-31",
        "2023-05-02",
        "2025-01-15",
        "2025-01-16",
        "2027-02-28",
    ],
    "ean_code": [
        *_TEXT,
        "123",
        "2024-13-45",
        "1.5",
        "2000000000001\n",
        "٢" * 13,
        "2000000000001",
    ],
    "shelf_price_amt": [*_TEXT, *_NUMERIC_STRINGS, "TRUE"],
    "price_start_date": _TEXT
    + [
        "2025-01-15",
        "2025-01-15 00:00:01",
        "01/16/2025",
        "16/01/2025",
        "2099-02-30",
        "2099-1-1",
    ]
    + [
        "0000-01-01",
        "2099-01-01 24:00:00",
        "2099-01-01T00:00:00",
        " 2099-01-01",
        "1500-02-29",
    ],
    **dict.fromkeys(["pos_sales_amt", "pos_unit_sales_qty"], _AMOUNTS),
    **dict.fromkeys(["discount", "pos_volume_sales_qty"], _DOUBLES),
    **dict.fromkeys(["bq_insert_timestamp", "bq_update_timestamp"], _TIMES),
    **dict.fromkeys(["prod_key", "store_key", "retailer_store_id", "mfgr_name"], _TEXT),
    "retailer_prod_id": [None, "77"],
    "promo_description": [*_TEXT, "long " * 4000 + "\x1f"],
    "sales_store_key_reference": [None, "XA_10_0_web_shop", "XA_10_0_", "XA_10_0_WEB"],
    "sales_prod_key_reference": [None, "XA_10_None_0"],
}


def write_edge_case_warehouse(root: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows = [
        _make_edge_case_sale(rng, transaction_key) for transaction_key in range(1500)
    ]
    rows += rng.choices(rows, k=60) + [make_sale(day="2024-06-17", amount=0)] * 500
    for original in rng.choices(rows[:1500], k=80):
        late_insert = {"bq_insert_timestamp": "2024-12-24 10:00:00"}
        rows.append({**original, **late_insert, "pos_sales_amt": rng.choice(_AMOUNTS)})
    rng.shuffle(rows)

    expected_columns = [
        "prod_key",
        "PROD_KEY",
        None,
        "basket",
        "basket",
        "Édition",
        "store_id",
    ]
    warehouse_dir = write_warehouse(
        root,
        daily=rows[:1000],
        monthly=rows[1800:],
        market_profiles=[
            {
                "market": code,
                "country": name,
                "expected_columns": expected_columns[: 7 - index],
            }
            for index, (code, name) in enumerate(_EDGE_CASE_COUNTRIES.items())
        ],
        run_checkpoints=[
            {"market": m, "latest_date": d} for m, d in _EDGE_CASE_CHECKPOINTS.items()
        ],
        retailer_lookup=[
            {
                "market": market,
                "retailer_id": retailer_id,
                "retailer_name": name,
                "key_suffixes": suffixes,
            }
            for market in ("XA", "XB", "XC", "XN")
            for retailer_id, name, suffixes in [
                (10, "Corner Shop", ["web_shop", None, ""]),
                (11, "Corner Shoe", []),
                (12, "ÉPICERIE", None),
            ]
        ],
        rule_matrix=[
            rule_row
            for market in ("XA", "XB", "XC", "XD", "X/Y", "XN", "XZ")
            for rule_row in _make_edge_case_rule_sheet(rng, market)
        ],
        retailer_gap_history=_make_edge_case_history(
            rng, "retailer", ["Corner Shop", "corner shop"]
        ),
        product_gap_history=_make_edge_case_history(rng, "product", ["P0", "P1", "P2"]),
    )
    deliver(root, rows[1000:1800])
    return warehouse_dir


def _make_edge_case_sale(rng: random.Random, transaction_key: int) -> dict:
    market = rng.choice(_WEIGHTED_MARKETS)
    retailer = rng.choice([10, 10, 11])
    product = rng.randrange(9)
    store = rng.randrange(12)
    sales_date = date(2024, 1, 1) + timedelta(days=rng.randrange(365))
    loaded_at = parse_utc_datetime(f"{sales_date} 23:30:00") + timedelta(
        days=rng.choice([0, 1, 1, 2, 90])
    )
    row = make_sale(
        id=transaction_key,
        market=market,
        country_code=market,
        retailer_id=retailer,
        product=f"P{product}",
        retailer_prod_id=str(
            (product + retailer) // 2 if product < 6 else product + 20
        ),
        ean_code=f"200000000000{product}",
        store=f"S{store}",
        retailer_store_id=str(store),
        sales_store_key_reference=f"{market}_{retailer}_{store}",
        day=sales_date,
        amount=rng.choice([10, 10, round(rng.uniform(5, 15), 2)]),
        loaded=loaded_at,
        updated=loaded_at,
    )
    row["sales_prod_key_reference"] = (
        f"{market}_{retailer}_Maker_{row['retailer_prod_id']}"
    )
    for column, values in _EDGE_CASE_VALUES.items():
        if rng.random() < (0.25 if column == "pos_sales_amt" else 0.07):
            row[column] = rng.choice(values)
    return row


def _make_edge_case_rule_sheet(rng: random.Random, market: str) -> list[dict]:
    """Assign checks to random columns of any type, some unknown, with varied spellings of "yes"."""
    column_names = [
        *_EDGE_CASE_VALUES,
        "market",
        "is_promo",
        None,
        "Prod_Key",
        "basket",
    ]
    sample_sizes = {check: rng.choice([1, 2, 4, 6]) for check in schemas.COLUMN_CHECKS}
    columns = {
        check: rng.choices(column_names, k=size) for check, size in sample_sizes.items()
    }
    rows = make_rule_sheet(market, schemas.CHECK_FLAGS, **columns)
    for row in rows:
        for header in [header for header, value in row.items() if value == "yes"]:
            row[header] = rng.choice(["yes"] * 9 + ["YES", "Yes", "y", "yes ", None])
    rows[0]["table_id"] = rng.choice(["pos_daily", "pos_monthly", "no", None])
    rows[1]["check_store_key"] = "yes"
    rng.shuffle(rows)
    return rows


def _make_edge_case_history(
    rng: random.Random, kind: str, names: list[str]
) -> list[dict]:
    rows = []
    for _ in range(300):
        period_end = date(2024, 1, 7) + timedelta(weeks=rng.randrange(52))
        rows.append(
            {
                "country": rng.choice([*_EDGE_CASE_COUNTRIES.values(), "Retired"]),
                f"{kind}_name": rng.choice(names),
                "missing_period": rng.choice(["Week", "Week", "Half-Week", "Month"]),
                "period_start_date": period_end
                - timedelta(days=rng.choice([-2, 3, 7, 7, 21])),
                "period_end_date": period_end,
                "days_missing": 8,
                "error_type": f"Missing {kind.title()} Error",
                "error_columns": f"{kind}_name",
            }
        )
    return rows + rows[:60]
