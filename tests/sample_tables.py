"""Sample tables for tests. All shops, items, sales and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillgrid.sources.tables import SCHEMAS, table_path
from tillgrid.timeline import Timeline

UPLOAD_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,6)": pa.decimal128(18, 6),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_sale(block=0, shop=1, item=1, price="10", count=1, date="01.01.2022") -> tuple:
    """Build one ``daily_sales`` row."""
    return (date, block, shop, item, None if price is None else Decimal(price), count)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or a DDL string like ``a int, b string``."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


# Nine sales over four months, few enough to compute every feature by hand.
SMALL_TIMELINE = Timeline(months=4, warm_up=1)
SMALL_DATASET = {
    "daily_sales": [
        make_sale(0, 0, 10, "100", 15, "02.01.2022"),
        make_sale(0, 0, 10, "100", 10, "03.01.2022"),
        make_sale(0, 2, 11, "50", 2, "05.01.2022"),
        make_sale(1, 0, 10, "80", 4, "01.02.2022"),
        make_sale(1, 2, 10, "80", -1, "07.02.2022"),
        make_sale(2, 0, 10, "40", 6, "04.03.2022"),
        make_sale(2, 0, 11, "70", 1, "09.03.2022"),
        make_sale(3, 0, 11, "60", 3, "06.04.2022"),
        make_sale(3, 2, 10, "80", 5, "08.04.2022"),
    ],
    "item_catalog": [(10, "Teapot", 0), (11, "Lamp", 1), (12, "Repair", 2)],
    "item_categories": [(0, "Home - Tea-ware"), (1, "Light - LED"), (2, "Service")],
    "shops": [
        (0, '!Umber Mall "North"'),
        (2, 'Olden "River", 2'),
        (57, 'Umber Mall "North"'),
    ],
    "test_pairs": [(0, 0, 10), (1, 0, 12), (2, 2, 10), (3, 2, 12)],
}

_SHOPS = [0, 1, 10, 11, 57, 200, -3]
_ITEMS = [*range(1, 13), 2**63 - 1, -(2**63)]
_EDGE_CASE_DATES = [
    None,
    "",
    "31.02.2023",
    "7.3.23",
    "2023-03-05",
    " 5.3.2023",
    "5.3.2023\n",
    "1.1.0000",
]


def make_edge_case_dataset(seed: int = 0) -> dict[str, list[tuple]]:
    """Build a small retail dataset covering every edge case the table schemas allow."""
    rng = random.Random(seed)
    names = [
        None,
        "",
        " a ",
        'say "hi", \\',
        "two\nlines",
        "cr\r\nlf",
        "é",
        "e\u0301",
        "😀",
        "～",
    ]
    names.append('quote " and \0')
    return {
        "daily_sales": _make_edge_case_sales(rng),
        "item_catalog": [
            (
                item,
                names[i % len(names)],
                rng.choice([0, 0, 1, 2, 3, 4, 5, 6, 900, None]),
            )
            for i, item in enumerate([*_ITEMS[2:], 20, 21, 99])
        ],
        "item_categories": list(
            enumerate(["A - x", "A -\ty-z", "B - x", " C ", None, "", "B -", "a – x"])
        ),
        "shops": [
            (0, "!Ash Lane (old)"),
            (57, "Ash Lane"),
            (1, "  ash\tCourt"),
            (10, None),
            (11, "! Yard"),
            (-3, "!!Elm"),
            (12, ""),
            (13, "ASH-LINE"),
        ],
        "test_pairs": [
            (1000 * shop_index + item_index, shop, item)
            for shop_index, shop in enumerate([*_SHOPS, 61])
            for item_index, item in enumerate([*_ITEMS, 20, 99, 404])
            if rng.random() < 0.8
        ],
        "sales_feed": _make_edge_case_feed(rng),
        "sales_files": list(zip(range(99), ["a.csv", "b.csv"] * 9, _EDGE_CASE_UPLOADS)),
    }


def _make_random_sale(rng: random.Random, block: int, shop: int, item: int) -> tuple:
    date = f"{rng.randint(1, 28)}.{block % 12 + 1:02}.{2022 + block // 12}"
    return make_sale(
        block,
        shop,
        item,
        (
            "0.1"
            if item % 4 == 0
            else rng.choice(["5", "5", "7.25", "99.9", "0", "-2", None])
        ),
        rng.choice([1, 1, 1, 2, 3, 25, -1, 0, None]),
        date if rng.random() < 0.9 else rng.choice(_EDGE_CASE_DATES),
    )


def _make_edge_case_sales(rng: random.Random) -> list[tuple]:
    """Generate sales with intermittent shops and items, an empty block 20 and out-of-range blocks."""
    sales = []
    for block in [-2, *range(20), *range(21, 35), 40]:
        shops = [shop for shop in _SHOPS if rng.random() < 0.85]
        items = [item for item in _ITEMS if rng.random() < 0.9]
        sales += [
            _make_random_sale(rng, block, rng.choice(shops), rng.choice(items))
            for _ in range(40)
        ]
    returns = [make_sale(15, 60, 20, "0.1", -1)] * 3
    net_zero_sales = [
        make_sale(14, 60, 20, "0.1", 3),
        *returns,
        make_sale(16, 60, 20, "0"),
    ]
    zero_mean_price_sales = [
        make_sale(13, 1, 21, "4"),
        make_sale(14, 1, 21, "-4"),
        make_sale(15, 1, 21, None),
    ]
    outlier_sales = [
        make_sale(30, 1, 3, "999999999999.999999", 1),
        make_sale(31, 0, 5, "2", 10**13),
    ]
    boundary_date_sales = [
        make_sale(2**31 - 1, date="31.12.9999"),
        make_sale(-(2**31), date="1.1.0001"),
    ]
    return (
        sales
        + sales[::25]
        + net_zero_sales
        + zero_mean_price_sales
        + outlier_sales
        + boundary_date_sales
    )


def _make_edge_case_feed(rng: random.Random) -> list[tuple]:
    """Generate a sales feed with duplicate and out-of-order events.

    Corrections can move a sale to another month or shop.
    """
    events = [
        (
            sale_id,
            datetime(2024, 3, 31, 2, 30)
            + timedelta(days=sale_id % 9, microseconds=version),
            *_make_random_sale(
                rng,
                rng.choice([20, 26, 33, 34]),
                rng.choice([*_SHOPS, 61]),
                rng.choice([*_ITEMS, 404]),
            ),
        )
        for sale_id in range(40)
        for version in range(rng.randint(1, 3))
    ]
    events += events[::4]
    rng.shuffle(events)
    return events


_EDGE_CASE_UPLOADS = [
    None,
    "",
    UPLOAD_HEADER,
    f"{UPLOAD_HEADER}\n1.2.2023,13,1,2,3.5,1\n\n1.2.2023,13,1,2,,NaN\n1.2.2023,13,1\n",
    f"\ufeff{UPLOAD_HEADER}\r\n31.2.2023,13,1,2,3,1\r\nx,13,1,2,3,one\r\n1.2.2023,13,1,2,3,1\r",
    "item_cnt_day,item_price,item_id,shop_id,date_block_num,date\n-2,9.000001,5,4,3,01.04.2022",
    f"{UPLOAD_HEADER},date\n1.2.2023,13,1,2,3.5,1",
    f"\n{UPLOAD_HEADER}\n1.2.2023,13,1,2,3.5,1",
    f"{UPLOAD_HEADER}\n1.2.2023,1234567890,1,2,3,1\n1.2.2023,1,1,2,1234567890123,1\n \n,,,,,",
]
