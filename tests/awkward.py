"""Edge-case data for every table. All IDs, locations and malformed strings are synthetic."""

import json
import math
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.schemas import ROW_NO, TABLES
from tests.helpers import make_arrow_table, write_tables

EARLY = "2018-03-05 00:00:00"
LATE = "2018-12-01 00:00:00"

EDGE_CASE_IDS = [
    "",
    "\t",
    " padded ",
    "NA",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_IDS += ["back\\", "#1", "\N{PACKAGE}", "Ａ", "é" * 50, "x" * 51]


def order(
    order_id,
    customer="near",
    bought="2018-03-01 10:00",
    delivered="2018-03-04 10:00",
    **rest,
):
    """Build a row for a delivered order."""
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": "delivered",
        "order_purchase_timestamp": bought,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": "2018-03-03",
        "landed_at": EARLY,
        **rest,
    }


def item(order_id, line=1, seller="shop", price=10, freight=2, **rest):
    """Build a fully populated order item row."""
    return {
        "order_id": order_id,
        "order_item_id": line,
        "product_id": "",
        "seller_id": seller,
        "price": price,
        "freight_value": freight,
        "landed_at": EARLY,
        **rest,
    }


def point(zip_code, lat, lng, city="Vila Nova", state="ZZ"):
    """Build a geolocation row."""
    return dict(
        zip(list(TABLES["raw_geolocation"])[1:], (zip_code, lat, lng, city, state))
    )


def reply(request_id, body, attempt=1, status=200, **rest):
    """Build a response log row for one weather API request attempt."""
    return {
        "request_id": request_id,
        "attempt": attempt,
        "latitude": 1.5,
        "longitude": -70.5,
        "start_date": "2018-01-01",
        "end_date": "2018-01-02",
        "logged_at": EARLY,
        "http_status": status,
        "reply_body": body,
        **rest,
    }


def make_daily_body(dates, temperatures, precipitation) -> str:
    """Build a JSON response body with daily date, temperature and precipitation arrays."""
    daily = {
        "time": dates,
        "temperature_2m_mean": temperatures,
        "precipitation_sum": precipitation,
    }
    return json.dumps({"daily": daily})


def with_row_numbers(rows: list[dict], start: int = 1) -> list[dict]:
    """Return the rows with a sequential ``row_no`` added."""
    return [{ROW_NO: row_no, **row} for row_no, row in enumerate(rows, start)]


ORDERS = [
    *[order(order_id) for order_id in EDGE_CASE_IDS],
    order(
        "fraction",
        bought="2018-03-01 10:00:00.000123",
        delivered="2018-03-04 23:59:59.5",
    ),
    order("skipped", bought="2017-10-15 00:59:59"),
    order("repeated", delivered="2018-02-17 23:00:00"),
    order("pacific gap", bought="2018-03-11 02:30", delivered="2018-03-10 23:30"),
    order("reversed", bought="2018-03-09 10:00"),
    order("ancient", bought="1969-12-31 20:00"),
    order("distant", delivered="2031-01-01 00:00"),
    order("at cutoff", bought="2018-01-14 22:00"),
    order("huge"),
    order("two homes", "two homes"),
    order("close homes", "close homes"),
    order("half overflow", "half overflow", delivered="2018-03-06 10:00"),
    order("on the edge", "on the edge"),
    order("empty customer", ""),
    order("no customer", None),
    order("no customer"),
    *[
        order(f"weather {day}", delivered=f"2018-03-0{day} 10:00")
        for day in range(5, 10)
    ],
    # The row kept by deduplication arrives last and moves the order to another month.
    order("moves", bought="2018-06-05 10:00", landed_at=LATE),
    order("moves", bought="2018-02-05 10:00"),
    order("waits 60 days", landed_at="2018-05-04 00:00:00"),
    order("waits 60 days", landed_at="2018-05-04 00:00:00.000001"),
    order("waits 60 days", landed_at="2018-02-26 00:00:00"),
    order("waits 60 days", landed_at="2018-02-25 23:59:59.999999"),
    order("wide 1"),
    order("wide 2"),
]
ITEMS = [
    *[item(order_id) for order_id in dict.fromkeys(row["order_id"] for row in ORDERS)],
    *[item("fraction", 2 + line, seller) for line, seller in enumerate(EDGE_CASE_IDS)],
    item("huge", 2, price="9999999999.99"),
    item("reversed", 2**63 - 1, "refunds", price=-30),
    item("reversed", -1, "no freight", freight=None),
    *[item("wide 1", 10 + n, f"stall {n}") for n in range(60)],
    *[item("wide 2", 10 + n, f"stall {n}") for n in range(40, 90)],
    *[item("two homes", 10 + n, f"stall {n}") for n in (1, 2, 45, 46, 80)],
]
SELLERS = [(-2, "shop", "pole", None), (-1, "", "A", " Ç "), (0, "shop", "B", "later")]
CUSTOMERS = [
    ("near", "A"),
    ("near", "A"),
    ("", ""),
    ("two homes", "A"),
    ("two homes", "B"),
    ("close homes", "A"),
    ("close homes", " A"),
    ("half overflow", "A"),
    ("half overflow", "B"),
    ("on the edge", "edge"),
    *[("lost", zip_code) for zip_code in ("7", "123456", "0799\n", "٠٧٩٩٠")],
]
CITIES = [
    "Vila Nov",
    "ila Nova",
    "Vila Novas",
    "Vlia Nova",
    "Vila\N{PACKAGE}Nova",
    "a",
    "b",
    "ab",
]
CITIES += [
    " Øster \t",
    "  ",
    "NaN",
    "STRAẞE",
    "Ǽrø",
    "Москва",
    "z" * 3000,
    "z" * 2999 + "y",
]
POINTS = [
    point("A", 1.5, -70.5, None, None),
    point("A", 1.5, -70.5),
    point(" A", 1.50000001, -70.5),
    point("B", 2.5, -70.5, state=None),
    point("", 1.25, -70.25),
    point("edge", 1.9999999, -70.5),
    point("pole", 90, 180),
    point("pole", -90, -180),
    point("pole", 90, 180),
    point("invalid", math.inf, 0),
    point("invalid", math.nan, 500),
    *[point("names", 1.75, -70.75, city) for city in CITIES],
]
EDGE_CASE_WEATHER = {
    5: (1.005, 2.675),
    6: (999.995, 0.0),
    7: (math.inf, -0.004),
    8: (math.nan, 1.0),
}
WEATHER = [
    *[
        (1, -71, f"2018-03-{day:02}", *EDGE_CASE_WEATHER.get(day, (25.0, 1.0)))
        for day in range(1, 13)
    ],
    *[(2, -71, date(2018, 3, 1) + timedelta(days), 20.0, 0.0) for days in range(9)],
]
BOUNDS = [(1, -71, math.nan, 25.0, None), (2, -71, 0.0, 10.0, math.nan)]

VALID_BODY = make_daily_body(["2018-01-01", "2018-01-01"], [1, None, 7], [0.5, 2e1])
INVALID_DATES = (
    "2018-02-30",
    "2018-1-1",
    "2018-01-01T00:00",
    "2018-01-01,2018-01-02",
    "",
    None,
    1,
)
BODIES = {
    "ok": [VALID_BODY, f" \n{VALID_BODY}\t", make_daily_body([], [], [])],
    "no_daily": ["{}", '{"daily": null}', '{"Daily": {}}'],
    "malformed": [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            "{'daily': null}",
        ],
        *[
            VALID_BODY[:-1],
            f"{VALID_BODY} trailing",
            f"{VALID_BODY},{VALID_BODY}",
            VALID_BODY + "]}",
        ],
        *['{"daily": 5}', '{"daily": ""}', '{"daily": []}', '{"daily": {}}'],
        *[make_daily_body([day], [1], [1]) for day in INVALID_DATES],
        *[
            make_daily_body(["2018-01-01"], values, [1])
            for values in ([], ["1"], ["NaN"], [True], [[1]], 1)
        ],
    ],
}
REPLIES = [
    *[reply(-n, body) for n, body in enumerate(sum(BODIES.values(), []), start=10)],
    reply(-1, VALID_BODY, attempt=4),
    reply(-2, VALID_BODY, attempt=0),
    reply(-2, None, attempt=2, status=None),
    reply(-3, VALID_BODY, attempt=3, status=399),
    reply(-3, VALID_BODY, attempt=3, status=399),
    reply(-4, "{", attempt=1),
    reply(-4, VALID_BODY, attempt=2),
]

TIMESTAMP_HEADER = "order_purchase_timestamp,order_delivered_customer_date"
PRICES = ("1.", ".5", "+1", "1e2", "1.234", "12345678901", "-0.1")
FILES = {
    "repeated name": [
        None,
        "",
        f"order_id,order_status,order_id,{TIMESTAMP_HEADER}",
        "a,delivered,b,2018-01-01 00:00:00,2018-03-11 02:30:00",
        '"a ""b"", c\nd", delivered ,,"NA",#N/A N/A',
        '"open,delivered',
        'in"side,delivered',
        '"closed"x,delivered',
        "a,delivered,b,,,",
        "only",
        " ",
        '""',
        "a,delivered,b,2018-02-30 00:00:00,2018-01-01 24:00:00",
        "a,delivered,b,2018-1-1 0:0:0,2018-01-01 00:00:00\n",
    ],
    "numbers": [
        "price,freight_value,order_item_id,order_id,product_id,seller_id",
        *[f"{price},,1,o,p,s" for price in PRICES],
        *[f"1,2,{line},o,p,s" for line in ("01", "-1", "1.0", 2**63 - 1, 2**63, "١")],
    ],
    "coordinates": [
        "geolocation_lng,geolocation_lat,geolocation_zip_code_prefix,price",
        *[f"0,{lat},1,free" for lat in ("90", "90.0001", "inf", "NaN", " 1", "1d")],
    ],
    "two kinds": [
        f"seller_zip_code_prefix,seller_id,order_status,{TIMESTAMP_HEADER}",
        "1,s,delivered,soon,",
    ],
    "lacking columns": ["order_status,order_item_id", "delivered,x"],
    "broken header": ['"order_status,order_id', "delivered,a"],
    "no header": ["", None],
}
LINES = [
    {"file_name": name, "line_text": text} for name in FILES for text in FILES[name]
]


def write_sample_dataset(
    folder: Path, orders: list[dict] = (), items: list[dict] = ()
) -> str:
    """Write a dataset with geolocation, market close and weather data for the default ``order``."""
    return write_tables(
        folder,
        raw_orders=with_row_numbers(orders),
        raw_order_items=with_row_numbers(items),
        raw_customers=[("near", "A")],
        raw_geolocation=with_row_numbers([point("A", 1.5, -70.5)]),
        market_closes=[
            ("2018-02-01", 2000.0),
            ("2018-03-02", 2100.0),
            ("2018-03-05", 2110.0),
        ],
        weather_days=WEATHER,
    )


def write_edge_case_dataset(source_dir: str, folder: Path) -> str:
    """Copy the tables in ``source_dir`` to ``folder``, adding the edge-case rows."""
    start_row_no = 2**62
    rows_by_table = {
        "raw_orders": with_row_numbers(ORDERS, start_row_no),
        "raw_order_items": with_row_numbers(ITEMS, start_row_no),
        "raw_sellers": SELLERS,
        "raw_customers": CUSTOMERS,
        "raw_geolocation": with_row_numbers(POINTS, start_row_no),
        "csv_lines": with_row_numbers(LINES, start_row_no),
        "weather_replies": REPLIES,
        "market_closes": [("1969-12-30", 92.06)],
        "weather_days": WEATHER,
        "weather_bounds": BOUNDS,
    }
    for name, rows in rows_by_table.items():
        edge_cases = make_arrow_table(TABLES[name], reversed(rows))
        source_table = pq.read_table(f"{source_dir}/{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([edge_cases, source_table]), folder / f"{name}.parquet"
        )
    return str(folder)
