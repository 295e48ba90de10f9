"""Tests for column expressions on inputs that Spark's built-in functions handle too leniently."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from waybill.functions import text, times
from waybill.functions.json_text import explode_json_keys
from waybill.functions.payload import with_payload_values
from waybill.schemas import STRING, TIMESTAMP

# Synthetic payloads covering malformed input and valid edge cases.
PAYLOADS = [
    None,
    "",
    "null",
    '"text"',
    '[{"seller_id": "a"}]',
    "{}",
    ' \n{"seller_id" : "\\u00e9\\n", "total_price": 1e2, "item_count": 100.0} ',
    '{"seller_id": "a"} x',
    '{"seller_id": "a"}{"seller_id": "b"}',
    '{"seller_id": "a"},{"seller_id": "b"}',
    '{"seller_id": "a"}]',
    '{"seller_id": "a"},{"_end_of_text": "0"}] x',
    '{"seller_id": "a",}',
    "{'seller_id': 'a'}",
    '{"seller_id": "a", "total_price": 12.',
    '{"seller_id": "a", "note": "cut \\" off',
    '{"seller_id": "a", "seller_id": "b", "total_price": 1, "total_price": "n/a"}',
    '{"seller_id": "a", "seller_id": null, "relay": {"hop": 1, "hop": 2}}',
    '{"seller_id": 7, "total_price": "12.50", "item_count": "1", "estimated_delivery_date": 5}',
    '{"seller_id": {"seller_id": "a"}, "total_price": true, "item_count": [1], "Seller_ID": "b"}',
    '{"seller_id": "", "total_price": 59.699999999999996, "item_count": 1.5, "": false}',
    '{"seller_id": "say \\"x\\": NaN", "total_price": NaN, "item_count": NaN}',
    '{"seller_id": "null", "total_price": -0.005, "item_count": 0.0, "a.b": "{"}',
    '{"seller_id": "a", "total_price": Infinity}',
    '{"seller_id": "7", "total_price": 1234567890123456.785, "item_count": 1E2, "other": NaN}',
    '{"seller_id": "true"}',
    '{"seller_id": false}',
    '{"seller_id": -1.5}',
    '{"seller_id": "[1]"}',
    '{"seller_id": {"a": 1, "a": 2}}',
    '{"estimated_delivery_date": "2025-03-09 02:30:00", "_end_of_text": null}',
    '{"estimated_delivery_date": "2025-02-30 00:00:00"}',
    '{"note": "' + 'long \\" N ' * 20000 + '", "item_count": NaN, "seller_id": "a"}',
]


def test_payload_parsing_matches_strict_python_reference(frame):
    keys = ("seller_id", "total_price", "item_count", "estimated_delivery_date")
    df = frame({"payload_json": STRING}, [(payload,) for payload in PAYLOADS])

    expected = [
        (payload, *(by_hand.payload_value(payload, key) for key in keys))
        for payload in PAYLOADS
    ]
    assert_same_rows(with_payload_values(df, *keys), expected)


def test_explode_json_keys_deduplicates_keys_and_uses_last_value_type(frame):
    json_types = {
        str: "string",
        int: "number",
        Decimal: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    df = frame({"payload": STRING}, [(payload,) for payload in PAYLOADS])

    expected = [
        (payload, key, json_types.get(type(value), "null"))
        for payload in PAYLOADS
        for key, value in (by_hand.parse_json_object(payload) or {}).items()
    ]
    assert_same_rows(explode_json_keys(df, "payload"), expected)


def test_parse_time_requires_valid_timestamp_in_exact_format(frame):
    inputs = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-02-01 23:59:60",
        "",
        None,
    ]
    inputs += [
        "2024-02-01",
        "2024-02-01 10:00:00\n",
        " 2024-02-01 10:00:00",
        "2024-02-01 10:00:00.5",
        "now",
    ]
    parsed = (
        frame({"text": STRING}, [(value,) for value in inputs])
        .select(times.parse_time("text"))
        .collect()
    )

    assert Counter(row[0] for row in parsed) == {
        datetime(2024, 2, 29, 23, 59, 59): 1,
        None: len(inputs) - 1,
    }


def test_time_arithmetic_ignores_daylight_saving(frame):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    after_dst_gap = datetime(2025, 3, 9, 3, 30, 0, 500000)
    df = frame({"a": TIMESTAMP, "b": TIMESTAMP}, [(in_dst_gap, after_dst_gap)])

    actual = df.select(
        times.seconds_between("a", "b"),
        times.seconds_between("b", "a"),
        times.hour_of("a"),
    ).first()
    assert actual == (3600.5, -3600.5, datetime(2025, 3, 9, 2))


def test_text_functions(frame):
    expected = [
        ("SHIPPED_TO_CARRIER", True, "SHIPPED_TO_CARRIER", "Shipped To Carrier"),
        ("RE-ROUTED__by hub_", True, "RE-ROUTED__by hub_", "Re-routed  By hub "),
        ("\té  a \r\n", True, "é  a", "\té  a \r\n"),
        (" \t ", False, "", " \t "),
        (None, False, None, ""),
    ]
    df = frame({"x": STRING}, [row[:1] for row in expected])

    assert_same_rows(
        df.select(
            "x",
            text.is_not_blank("x"),
            text.strip_whitespace("x"),
            text.display_label("x"),
        ),
        expected,
    )
