"""A six-order test dataset whose expected events, state and KPIs can be verified by hand."""

from __future__ import annotations

import csv
from decimal import Decimal
from pathlib import Path

from waybill.schemas import EXPORTS


def _timestamp(day: int, hour: int = 0) -> str:
    return f"2018-01-{day:02} {hour:02}:00:00"


SIX_ORDERS = {
    "raw_orders": [
        (
            "o1",
            "c1",
            "delivered",
            _timestamp(1, 23),
            _timestamp(2, 1),
            _timestamp(4),
            _timestamp(6, 11),
            _timestamp(10),
        ),
        (
            "o2",
            "c2",
            "delivered",
            _timestamp(2, 12),
            _timestamp(2, 12),
            _timestamp(4),
            _timestamp(10, 12),
            _timestamp(10),
        ),
        (
            "o3",
            "c2",
            "delivered",
            _timestamp(2),
            _timestamp(2, 6),
            _timestamp(3),
            _timestamp(6),
            _timestamp(6),
        ),
        (
            "o4",
            "c2",
            "canceled",
            _timestamp(3, 10),
            _timestamp(3, 11),
            None,
            None,
            _timestamp(20),
        ),
        (
            "o5",
            "c2",
            "unavailable",
            _timestamp(3, 10),
            None,
            None,
            None,
            _timestamp(20),
        ),
        (
            "o6",
            "nobody",
            "delivered",
            _timestamp(5, 10),
            _timestamp(5, 9),
            None,
            _timestamp(10, 10),
            None,
        ),
    ],
    "raw_items": [
        ("o1", 1, "p1", "s1", _timestamp(3), Decimal("10.00"), Decimal("2.50")),
        ("o2", 2, "p1", "s2", _timestamp(5), Decimal("7.00"), Decimal("1.00")),
        ("o2", 1, "p2", "s1", _timestamp(3), Decimal("5.00"), None),
        ("o3", 1, "p2", "s2", _timestamp(9), Decimal("1.00"), Decimal("1.00")),
    ],
    "raw_payments": [
        ("o1", "voucher", 1, Decimal("2.50")),
        ("o1", "credit_card", 3, Decimal("10.00")),
    ],
    "raw_reviews": [
        ("r1", "o1", 5, 'said "great",\nthen left', _timestamp(7), _timestamp(8))
    ],
    "raw_customers": [("c1", "u1", "são félix", "AA"), ("c2", "u2", "porto", "BB")],
    "raw_sellers": [("s1", "alto", "AA"), ("s2", "vila", "BB")],
    "raw_products": [("p1", "brinquedos"), ("p2", "sem_tradução")],
    "raw_translations": [("brinquedos", "toys")],
}

EXPECTED_EVENT_COUNT = 25
EXPECTED_FINAL_STATUSES = [
    "EVENT_RECEIVED",
    "DELIVERED",
    "SELLER_DEADLINE_SET",
    "APPROVED",
    "TERMINATED",
    "DELIVERED",
]
EXPECTED_SUMMARY = {
    "total_orders": 6,
    "delivered_orders": 2,
    "shipped_orders": 0,
    "approved_orders": 1,
    "created_orders": 0,
    "avg_delivery_days": 5.5,
    "late_deliveries": 1,
}
EXPECTED_SELLERS = [
    ("SEL-000001", 2, 1, 6.5),
    ("", 1, 0, None),
    ("SEL-000002", 1, 0, 4.0),
]


def write_csv_files(folder: Path) -> str:
    """Write the exports as spreadsheet-style CSV files, with a byte-order mark and CRLF line endings."""
    folder.mkdir(exist_ok=True)
    for name, rows in SIX_ORDERS.items():
        with (folder / f"{name}.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file).writerows([list(EXPORTS[name]), *rows])
    return str(folder)
