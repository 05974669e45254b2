"""Small warehouse tables of dirty, edge-case data. All of it is synthetic, including malformed CSV.

Values are sampled from small pools so that ties, duplicates and key matches are common. The data is
skewed: one dealer accounts for over a third of the sales rows, as do the versions of a single sale.
"""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import CSV_HEADER, csv_line, sale, write_tables

# The last two values sort in opposite orders in UTF-8 and UTF-16.
_BRANCHES = [
    "B1",
    "B2",
    "B3",
    "B4",
    "b1",
    " B1",
    "",
    None,
    "B\N{AUTOMOBILE}",
    "B\uffee",
]
_DEALERS = ["D1", "D1", "D1", "D2", "D3", "D4", "d2", "D2 ", " ", "", None]
_MODELS = [
    "Ash-M1",
    "Ash-M2",
    "Elm-M1",
    "Elm--M5",
    "-M3",
    "Oak",
    "Oak\N{EN DASH}M4",
    "",
    None,
]
_DATES = ["T1", "T2", "T3", "T4", "T5", "T6", "T7", "t1", "", None]
_NAMES = [
    "Alder Cars",
    "alder cars",
    "Alder  Cars.",
    "Alder Bars",
    'Birch, "Best" \\ Co',
    "Caf\u00e9 Motors",
    "Cafe\u0301 Motors",
    "Long " * 900,
    "",
    None,
]
_REVENUES = [100, 100, 120, 250, 90_000, 0, -100, 2**31 - 1, -(2**31), None]
_UNITS = [1, 1, 1, 2, 3, 0, -1, -2, None]
_TYPED_DAYS = [
    (1, 3, 2024),
    (29, 2, 2024),
    (15, 8, 2024),
    (31, 12, 2023),
    (5, 6, 2022),
    (1, 1, 2000),
    (29, 2, 2023),
    (1, 13, 2024),
    (31, 12, 1999),
    (1, 1, 2**31 - 1),
    (None, 3, 2024),
    (1, 3, None),
]

# This local time does not exist in the test time zone: it falls in the spring-forward DST gap.
_START = datetime(2024, 3, 10, 2, 15)
_DELAYS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(hours=21, minutes=45),
    timedelta(days=7),
    timedelta(days=90),
    timedelta(days=90, seconds=1),
    timedelta(days=238, hours=-1),
]

_DIMENSIONS = {
    "gold_branch": [
        (7, "B1", "Old Yard"),
        (3, "B1", None),
        (4, "B2", "Old Yard"),
        (5, None, "Nobody"),
        (6, "", ""),
        (2**33, "B9", "Closed Yard"),
    ],
    "gold_dealer": [
        (1, "D1", "Alder Cars"),
        (2, "D2", "ALDER CARS"),
        (3, "D2", "Alder Car"),
        (4, None, "Alder Cars"),
        (5, None, None),
        (6, "D8", "Long " * 900),
        (7, "D9", "Long " * 450 + "Lung " + "Long " * 449),
        (8, "D7", "Caf\u00c9 Motors"),
        (9, "D6", "Cafe\u0301 Motors"),
    ],
    "gold_model": [
        (1, "Ash-M1", "Ash"),
        (2, "Ash-M2", "Wrong"),
        (3, "Elm-M1", None),
        (4, "Ash-M1", "Ash"),
        (5, None, "None"),
        (6, "Yew-M1", "Stale"),
    ],
    "gold_date": [
        (1, "T1", date(2023, 3, 1), "WED", "fair"),
        (2, "T2", date(2024, 3, 1), "Friday", None),
        (300, "T3", date(2024, 3, 1), None, None),
        (301, "T4", date(2024, 3, 28), "Thursday", None),
        (302, "T5", date(2024, 3, 29), "Friday", None),
        (303, "T5", None, None, "double"),
        (2**34, None, date(2024, 4, 2), "Tuesday", None),
    ],
}

_CALENDAR = [
    ("T1", date(2024, 1, 1), "Monday", "new year", _START),
    ("T1", date(2024, 1, 2), "Monday", None, _START),
    ("T2", date(2024, 3, 1), "Friday", None, _START),
    ("T2", None, None, "withdrawn", _START + _DELAYS[1]),
    ("T6", date(2024, 6, 1), "Saturday", "sale", _START),
    ("T6", date(2024, 6, 1), "Saturday", "sale", _START),
    ("T99", date(2025, 1, 1), "Wednesday", None, _START),
    (None, date(2020, 1, 1), "Wednesday", None, _START),
]

_ORDER_TABLES = {
    "lineitem": [
        *[(1, 1, 1, 2.0, 10.0, _START)] * 4,
        (1, 2, None, 0.0, 5.5, None),
        (2, None, 2, None, 1.0, _START),
        (3, 9, 9, -1.0, None, datetime(1995, 2, 1)),
        (9, 3, 1, 3.0, 1.0, _START),
    ],
    "orders": [
        (1, 1, _START, 9.5),
        (2, None, None, 1.0),
        (3, 9, datetime(1995, 1, 1, 23, 59), None),
    ],
    "customer": [(1, " Ann ", "RETAIL"), (2, "Idle", None)],
    "supplier": [(1, "Acme"), (2, None)],
    "part": [(1, "red bolt"), (2, " nut"), (3, None)],
}


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables to `data_dir` and return its path."""
    rng = Random(seed)
    return write_tables(
        data_dir,
        landing_sales=_generate_sales(rng),
        gold_fact=_generate_facts(rng),
        csv_drops=[
            (f"drop{index}.csv", _START + rng.choice(_DELAYS), content)
            for index, content in enumerate(_generate_csv_files())
        ],
        calendar_feed=_CALENDAR,
        **_DIMENSIONS,
        **_ORDER_TABLES,
    )


def _generate_sales(rng: Random) -> list[dict]:
    def random_sale() -> dict:
        day, month, year = rng.choice(_TYPED_DAYS)
        return sale(
            revenue=rng.choice(_REVENUES),
            units_sold=rng.choice(_UNITS),
            sale_day=day,
            sale_month=month,
            sale_year=year,
            branch_name=rng.choice(_NAMES),
            dealer_name=rng.choice(_NAMES),
            product_name=rng.choice(["Ash", "Elm", "", None]),
            batch_no=rng.choice([-1, -1, 2, 7]),
            landed_at=_START + rng.choice(_DELAYS),
        )

    def random_ids(pool_size: int | None) -> dict:
        pools = dict(
            branch_id=_BRANCHES, dealer_id=_DEALERS, model_id=_MODELS, date_id=_DATES
        )
        return {name: rng.choice(pool[:pool_size]) for name, pool in pools.items()}

    sales = [
        random_sale() | random_ids(pool_size)
        for pool_size in (None, 4, 1)
        for _ in range(80)
    ]
    unique_sale = sale(
        branch_id="B5", dealer_id="D5", dealer_name=None, model_id="Fir-M1", batch_no=2
    )
    near_epoch = (
        datetime(1970, 1, 1) + timedelta(seconds=offset) for offset in (-0.5, 1799.6)
    )
    epoch_sales = (sale(batch_no=-1, landed_at=timestamp) for timestamp in near_epoch)
    return [*sales, *rng.choices(sales, k=20), unique_sale, *epoch_sales]


def _generate_facts(rng: Random) -> list[tuple]:
    def random_key(members: list[tuple]) -> int | None:
        # One orphan foreign key equals the surrogate key that the next new member would get.
        keys = [member[0] for member in members]
        return rng.choice([*keys, *keys[:3], None, max(keys) + 1, -300, 2**63 - 1])

    def random_measures() -> tuple:
        ratio = rng.choice([100.0, 0.5, math.nan, math.inf, None])
        return rng.choice(_REVENUES), rng.choice(_UNITS), ratio

    facts = [
        (*random_measures(), *map(random_key, _DIMENSIONS.values())) for _ in range(160)
    ]
    return [*facts, *((*random_measures(), 3, 1, 1, 1) for _ in range(80)), *facts[:10]]


def _generate_csv_files() -> list[str]:
    line = csv_line()
    other_line = csv_line(branch_id="B7", model_id="Fir-M2", revenue=-5)
    valid_lines = [
        line,
        csv_line(revenue=130),
        csv_line(dealer_id="D5", dealer_name='"Birch, ""Best"" \\"'),
        csv_line(branch_id='""', revenue='"007"', units_sold=0, branch_name=" padded "),
        csv_line(date_id="T9", revenue=-(2**31), dealer_name='"' + 'a,""' * 3000 + '"'),
        csv_line(date_id="T8", branch_name="lone\rreturn \N{LINE SEPARATOR}"),
        ",,,,,,,,,,,",
    ]
    malformed_lines = [
        csv_line(dealer_name='stray "quote'),
        csv_line(dealer_name='"unclosed'),
        csv_line(dealer_name='"closed" early', revenue="x"),
        *(
            csv_line(revenue=value)
            for value in (2**31, " 1", "+1", "1.0", "-", "\u0661")
        ),
        line + ",",
        line.rpartition(",")[0],
        line.replace(",", ";"),
        CSV_HEADER,
        " ",
    ]
    reordered_lines = [
        ",".join(reversed(text.split(","))) for text in (CSV_HEADER, line)
    ]
    valid_csv = f"{CSV_HEADER}\r\n{line}\r\n{other_line}\r\n"
    return [
        "\r\n".join(
            [CSV_HEADER, *valid_lines, "", *malformed_lines, *[other_line] * 600, ""]
        ),
        f"\N{BYTE ORDER MARK}{CSV_HEADER.upper()}\n{other_line}",
        f"\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}{CSV_HEADER}\n{other_line}",
        valid_csv,
        valid_csv,
        "",
        CSV_HEADER,
        f"{line}\r\n{other_line}\r\n",
        f"\r\n{valid_csv}",
        "\r\n".join(reordered_lines),
        f"{CSV_HEADER},note\r\n{line},not a number\r\n{line}\r\n",
        f"{CSV_HEADER},Revenue\r\n{line},5\r\n",
        "Date_ID,model_id,dealer_id,branch_id\nT1,Oak,D1,B1\n",
    ]
