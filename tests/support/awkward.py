"""Generate random tables from small pools of edge-case values, so ties and unmatched join keys are common.

All data is synthetic, including the malformed timestamps, payloads and messages.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from waybill import schemas
from waybill.vocabulary import REVIEW_ANSWERED, REVIEW_CREATED, STATUS_BY_EVENT_TYPE

_BLANKS = [None, "", " ", "\t", " "]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2024-02-30 10:00:00",
    "2024-3-1 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01",
]
_AMOUNTS = [
    None,
    Decimal("0.00"),
    Decimal("0.01"),
    Decimal("10.00"),
    Decimal("19.99"),
    Decimal("-5.50"),
]
_TEXTS = [
    None,
    "",
    " padded ",
    "são",
    "são",
    'a "b", c',
    "back\\slash\\",
    "two\nlines\r\n",
    "📦",
    "NaN",
    "#1",
]
_EVENT_TYPES = [*STATUS_BY_EVENT_TYPE, REVIEW_CREATED] * 4 + [
    REVIEW_ANSWERED,
    "order_created",
    "_odd__type ",
    "",
]
_MALFORMED_JSON = [
    None,
    "",
    "{}",
    "[1, 2]",
    "null",
    "7",
    '{"seller_id": "S-',
    '{"seller_id": "S-1"} trailing',
]
_EDGE_CASE_JSON = [
    '{"seller_id": "S-1", "total_price": "n/a", "seller_id": "S-2", "total_price": 3}',
    '{"$ref": 1, "/x": {"a": 1, "a": 2}, "review_score": 10000000000, "total_price": 1e30}',
]


class _RandomValueGenerator(Random):
    def key(self, prefix: str, pool_size: int, blanks: bool = True) -> str | None:
        """Return a random ID from a pool, skewed so the first ID is chosen about a third of the time."""
        if blanks and self.random() < 0.08:
            return self.choice(_BLANKS + [f"{prefix}1 ", f"{prefix.upper()}é"])
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(pool_size)}"

    def maybe(self, value, null_rate: float = 0.15):
        return None if self.random() < null_rate else value

    def time(self, year: int = 2025) -> datetime:
        """Return a timestamp based on six-hour steps; some fall exactly at midnight or in a daylight-saving gap."""
        day = datetime(year, 3, 9) + timedelta(
            days=self.choice([-9, -1, 0, 0, 1, 2, 3, 8, 29, 30, 90, 120])
        )
        return day + timedelta(
            hours=6 * self.randrange(4), minutes=self.choice([0, 0, 150])
        )

    def fine_time(self) -> datetime:
        """Return a timestamp from `time`, occasionally with fractional seconds."""
        return self.time() + timedelta(milliseconds=self.choice([0] * 9 + [750]))

    def time_text(self) -> str | None:
        return (
            self.choice(_INVALID_TIMESTAMPS)
            if self.random() < 0.15
            else str(self.time(2024))
        )

    def payload(self) -> dict:
        amount_choices = [None, 12, 100.0, 0.0, 59.699999999999996, 0.126, -3.5] * 4 + [
            "n/a",
            "12.50",
            True,
        ]
        integer_choices = [None, 1, 2.0, 5] * 4 + [2.5, "3"]
        values = {
            "customer_id": self.key("C-", 5),
            "customer_unique_id": self.key("U-", 30),
            "seller_id": self.choice([self.key("S-", 5)] * 9 + [7]),
            "product_id": self.choice(
                [self.key("P-", 5)] * 9 + [{"product_id": "P-1"}]
            ),
            "customer_city": self.choice(_TEXTS),
            "customer_state": self.choice([None, "AA", "aa", "BB", "unknown"]),
            "seller_state": self.choice([None, "AA", "BB"]),
            "estimated_delivery_date": self.choice(
                [str(self.time())] * 30 + _INVALID_TIMESTAMPS
            ),
            "total_price": self.choice(amount_choices),
            "total_freight": self.choice(amount_choices),
            "item_count": self.choice(integer_choices),
            "payment_type": self.choice([None, "wallet", "voucher"]),
            "payment_value": self.choice(amount_choices),
            "review_score": self.choice(integer_choices),
            "relay": self.choice([{"seller_id": "S-9"}, [1], False]),
        }
        return {key: value for key, value in values.items() if self.random() < 0.7}


def _generate_exports(rng: _RandomValueGenerator) -> dict[str, list[tuple]]:
    statuses = [
        None,
        "",
        "delivered",
        "delivered",
        "canceled",
        "unavailable",
        "Canceled",
    ]
    payment_types = [None, "", "wallet", "voucher", " voucher", "Voucher", "élan"]
    return {
        "raw_orders": [
            (
                rng.choice([f"o{n}", rng.key("o", 40)]),
                rng.key("c", 30),
                rng.choice(statuses),
            )
            + tuple(rng.time_text() for _ in range(5))
            for n in range(50)
        ],
        "raw_items": [
            (
                rng.key("o", 55),
                rng.maybe(rng.randrange(3)),
                rng.key("p", 9),
                rng.key("s", 9),
                rng.time_text(),
            )
            + (rng.choice(_AMOUNTS), rng.choice(_AMOUNTS))
            for _ in range(100)
        ],
        "raw_payments": [
            (
                rng.key("o", 55),
                rng.choice(payment_types),
                rng.maybe(rng.randrange(4)),
                rng.choice(_AMOUNTS),
            )
            for _ in range(70)
        ],
        "raw_reviews": [
            (
                rng.choice([f"r{n}", rng.key("r", 20)]),
                rng.key("o", 55),
                rng.choice([None, 0, 1, 2, 5, 10]),
            )
            + (rng.choice(_TEXTS), rng.time_text(), rng.time_text())
            for n in range(40)
        ],
        "raw_customers": [
            (
                rng.choice([f"c{n}"] * 3 + [rng.key("c", 30)]),
                rng.choice([f"u{n}", rng.key("u", 20)]),
            )
            + (rng.choice(_TEXTS), rng.choice(_TEXTS))
            for n in range(30)
        ],
        "raw_sellers": [
            (rng.choice([f"s{n}", rng.key("s", 8)]), rng.choice(_TEXTS), "AA")
            for n in range(9)
        ],
        "raw_products": [
            (rng.choice([f"p{n}", rng.key("p", 8)]), rng.key("kind", 5))
            for n in range(9)
        ],
        "raw_translations": [
            (rng.key("kind", 4), rng.choice(_TEXTS)) for _ in range(5)
        ],
    }


def _generate_stored_order(rng: _RandomValueGenerator, order_id: str) -> dict:
    timestamps = {
        name: rng.maybe(rng.fine_time())
        for name, dtype in schemas.STORED_ORDER.items()
        if dtype == schemas.TIMESTAMP
    }
    amounts = {
        name: rng.choice(_AMOUNTS)
        for name, dtype in schemas.STORED_ORDER.items()
        if dtype == schemas.MONEY
    }
    return {
        "order_id": order_id,
        "customer_id": rng.maybe("C-stored", 0.5),
        "seller_id": rng.key("S-", 5),
        "status": rng.maybe(rng.choice(list(STATUS_BY_EVENT_TYPE.values()))),
        "payment_type": rng.maybe("bank_slip"),
        "review_score": rng.choice([None, 0, 1, 3, 5, 10]),
        **timestamps,
        **amounts,
    }


def _generate_events(rng: _RandomValueGenerator, num_events: int) -> list[dict]:
    """Generate events with out-of-order timestamps, exact duplicates and conflicting duplicates."""
    events = []
    for seq in sorted(rng.sample(range(1, 10**12, 100), num_events)):
        new_event = {
            "event_id": rng.maybe(f"e{rng.randrange(4 * num_events)}", 0.03),
            "event_time": rng.maybe(rng.fine_time(), 0.03),
            "event_type": rng.maybe(rng.choice(_EVENT_TYPES), 0.03),
            "order_id": rng.key("T-", 40),
            "payload_json": rng.choice(
                [json.dumps(rng.payload())] * 60 + _MALFORMED_JSON + _EDGE_CASE_JSON
            ),
        }
        event = rng.choice(events) if events and rng.random() < 0.1 else new_event
        consumed_at = rng.time() + timedelta(milliseconds=rng.choice([0, 250]))
        events.append({**event, "arrival_seq": seq, "consumed_at": consumed_at})
    return events


def _generate_message(rng: _RandomValueGenerator, event: dict) -> dict:
    fields = {name: event[name] for name in schemas.EVENT if rng.random() < 0.98}
    fields |= rng.choice(
        [{}] * 24
        + [{"payload_json": rng.payload()}] * 6
        + [
            {"order_id": float("nan")},
            {"event_time": rng.choice(_INVALID_TIMESTAMPS)},
            {"payload_json": [1]},
        ]
    )
    body = json.dumps(fields, default=str, ensure_ascii=rng.random() < 0.5)
    body = rng.choice([body] * 80 + [None, "", "[]", body[:-9], body + "}"])
    return {
        "message_seq": event["arrival_seq"],
        "received_at": event["consumed_at"],
        "body": body,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve tables, keyed by table name."""
    rng = _RandomValueGenerator(seed)
    input_templates = [" {}", "{}\n", "\t{} ", "{}", "x{}", " {}"]
    requests = [
        rng.choice(input_templates).format(rng.key("T-", 60, blanks=False))
        for _ in range(60)
    ] + _BLANKS
    return {
        **_generate_exports(rng),
        "stored_orders": [
            _generate_stored_order(rng, f"T-{number}") for number in range(0, 80, 2)
        ],
        "order_events": _generate_events(rng, 400),
        "order_messages": [
            _generate_message(rng, event) for event in _generate_events(rng, 400)
        ],
        "tracking_requests": [
            (-1 - number, rng.time(), text) for number, text in enumerate(requests)
        ],
    }
