"""Tests for each audit and report on small boundary-case inputs with hand-computed results.

`at` returns timestamps on 1 January 2026, which is a Thursday.
"""

import math
from datetime import date
from typing import NamedTuple

import pytest

from shoptrail.catalog import JOBS
from shoptrail.functions.time import DAY, HOUR, MICROSECOND, MINUTE, SECOND, WEEK
from tests.comparison import assert_rows
from tests.samples import at, make_event, record, window, write_data_folder

NOON = at("12:00")
TODAY = date(2026, 1, 1)
MONDAY = date(2025, 12, 29)


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]


def bronze(*rows):
    return {"bronze": list(rows)}


def silver(*rows):
    return {"silver": list(rows)}


def topic(*messages):
    """Build topic records from (payload, send time) pairs, with offsets starting at 0."""
    return {
        "topic": [
            record(payload, offset, sent=at(sent_at))
            for offset, (payload, sent_at) in enumerate(messages)
        ]
    }


# Clock skew advances the watermark to exactly 00:05, the end of the first window.
WATERMARK_BOUNDARY = topic(
    (make_event("00:15:00.000999"), "00:01"),
    (make_event("00:04:59.999999", event_id="late"), "00:06"),
    (make_event("00:05", price=20.0), "00:06"),
    (None, "00:06"),
)
# Twenty events spanning 60 seconds minus one microsecond, and twenty spanning exactly 60 seconds.
BURSTS = bronze(
    *(make_event(NOON, user_id=user) for user in ("robot", "ann") for _ in range(19)),
    make_event(NOON + MINUTE - MICROSECOND, user_id="robot", session_id="s2"),
    *[make_event(NOON + MINUTE)] * 2,
)
# Timestamp ties are broken by event ID, and the duplicate purchase is counted once.
TWO_SESSIONS = bronze(
    make_event("00:00", "cart", event_id="b", user_id="device", category="books"),
    make_event("00:00", "view", event_id="a", user_id="device"),
    *[make_event("00:01", "purchase", event_id="c", product_id="P2000", price=2.5)] * 2,
    make_event("00:01", "purchase", event_id=None, user_id=None, price=-1.0),
    make_event("05:00", session_id="s2", user_id=None),
)
# Two returning users: one active on days 0, 6 and 13, the other on days 0 and 28.
RETURNS = bronze(
    *(make_event(NOON + days * DAY) for days in (0, 6, 13)),
    *(make_event(NOON + days * DAY, user_id="bob") for days in (0, 28)),
)
DUPLICATE_WINDOWS = silver(
    window("00:45", "home", 2),
    window("00:45", "home", 2),
    window("00:50", "home", 1, None),
    window("00:50", "home", 4, 40.0),
    window("00:50", None, -1),
)

CASES = {
    "topic_partition_audit": Case(
        {
            "topic": [
                record(b"{}", 5, sent=NOON),
                record(None, 6, sent=NOON),
                record(b"x", 9, sent=NOON - SECOND),
                record(b"", 2**33, partition=1),
            ]
        },
        [(0, 3, 5, 9, 2, 1, 1, 3), (1, 1, 2**33, 2**33, 0, 0, 0, 0)],
    ),
    "ingest_lag_profile": Case(
        WATERMARK_BOUNDARY, [(at("00:00"), 4, 3, 1, 60_000_000, *[60_000_001] * 3)]
    ),
    "payload_schema_drift": Case(
        topic(
            (b'{"price": 1, "Price": {"a": 1}}', "01:00"),
            (b'{"price":1,"price":"1"}', "02:00"),
        ),
        [
            ("price", "number", 1, at("01:00"), at("01:00"), True),
            ("Price", "object", 1, at("01:00"), at("01:00"), False),
            ("price", "string", 1, at("02:00"), at("02:00"), True),
        ],
    ),
    "topic_redelivery_delays": Case(
        topic(
            *(
                (make_event(NOON, event_id="a"), sent_at)
                for sent_at in ("00:00", "00:01", "01:00:00.001")
            )
        ),
        [
            (1, 2, 1, 0.5),
            (10, 2, 1, 0.5),
            (60, 2, 1, 0.5),
            (360, 2, 2, 1.0),
            (1440, 2, 2, 1.0),
        ],
    ),
    "silver_open_windows": Case(
        WATERMARK_BOUNDARY,
        [
            (at("00:05"), at("00:10"), "home", 1, 20.0, at("00:05"), at("00:20")),
            (at("00:15"), at("00:20"), "home", 1, 10.0, at("00:05"), at("00:30")),
        ],
    ),
    "late_event_audit": Case(
        WATERMARK_BOUNDARY,
        [(0, 1, "late", at("00:04:59.999999"), at("00:05"), at("00:05"))],
    ),
    "watermark_delay_tradeoff": Case(
        WATERMARK_BOUNDARY,
        [
            *((minutes, 3, 2, 2, 2 / 3) for minutes in (0, 1, 5)),
            (10, 3, 1, 1, 1 / 3),
            *((minutes, 3, 0, 0, 0.0) for minutes in (30, 60, 360)),
        ],
    ),
    "fast_clock_losses": Case(WATERMARK_BOUNDARY, [(at("00:00"), 3, 1, 1)]),
    "silver_write_delays": Case(
        WATERMARK_BOUNDARY,
        [
            (at("00:05"), 1, at("00:02"), -180),
            (at("00:10"), 1, None, None),
            (at("00:20"), 1, None, None),
        ],
    ),
    "bronze_value_drift": Case(
        bronze(
            make_event(NOON - WEEK, price=20.0),
            make_event(NOON, "cart", price=20.01),
            make_event(NOON, price=50.0),
            make_event(NOON + 8 * DAY),
        ),
        [
            (TODAY, "event_type", 2, 1, 0.5, "cart"),
            (TODAY, "category", 2, 1, 0.0, "home"),
            (TODAY, "price", 2, 1, 1.0, "up to 50"),
        ],
    ),
    "event_id_conflicts": Case(
        bronze(
            *[make_event(NOON, event_id="same")] * 2,
            make_event(NOON, event_id="a"),
            make_event(NOON + MICROSECOND, event_id="a", price=None),
        ),
        [("a", 2, ["event_time", "price"])],
    ),
    "price_outlier_events": Case(
        bronze(
            *(
                make_event(NOON, event_id="a", price=price)
                for price in (0, 2.5, 9, 10, 11, 40, 40.01)
            ),
            *(
                make_event(NOON, product_id="P2000", price=price)
                for price in (1, 1, 1, 900, -1)
            ),
        ),
        [("a", NOON, "P1000", 0.0, 10.0), ("a", NOON, "P1000", 40.01, 10.0)],
    ),
    "bot_user_detection": Case(
        BURSTS, [("robot", 20, NOON + MINUTE - MICROSECOND, 20, 2, 0.5)]
    ),
    "human_traffic_by_category": Case(BURSTS, [("home", 41, 1, 20, 20)]),
    "silver_replay_inflation": Case(
        DUPLICATE_WINDOWS, [("home", 2, 2, 1, 9, 6, 3), (None, 1, 0, 0, -1, -1, 0)]
    ),
    "silver_outage_gaps": Case(
        silver(
            window("00:00", "home", 1),
            window("00:30", None, 0),
            window("01:05", "books", 1),
        ),
        [(at("00:35"), at("01:05"), 6)],
    ),
    "bronze_silver_reconciliation": Case(
        bronze(
            make_event("00:04:59.999999"),
            make_event("00:05"),
            make_event("00:10"),
            make_event(NOON + DAY),
        )
        | silver(
            window("00:00", "home", 1),
            window("00:05", "home", None),
            window(NOON, None, 3),
        ),
        [
            (at("00:00"), "home", 1, 1, 0, "equal"),
            (at("00:05"), "home", 1, 0, -1, "different"),
            (at("00:10"), "home", 1, 0, -1, "bronze_only"),
            (NOON, None, 0, 3, 3, "silver_only"),
        ],
    ),
    "gold_hourly_history": Case(
        DUPLICATE_WINDOWS,
        [
            (at("01:00"), "home", 4, 4),
            (at("02:00"), "home", 5, 9),
            (at("02:00"), None, -1, -1),
        ],
    ),
    "silver_time_rollup": Case(
        DUPLICATE_WINDOWS,
        [
            (grain, start, all_categories, category, 9, 25.0)
            for grain, start in [
                ("hour", at("00:00")),
                ("day", at("00:00")),
                ("total", None),
            ]
            for all_categories, category in [(False, "home"), (True, None)]
        ],
    ),
    "category_traffic_anomalies": Case(
        silver(
            *(window(NOON - 2 * WEEK, category, 14) for category in ("home", "books")),
            window(NOON, "home", 13),
            window(NOON, "books", 12),
            window(NOON, "sports", 99),
        ),
        [("home", NOON, 13, 1.0, math.sqrt(14), 12 / math.sqrt(14))],
    ),
    "session_summary": Case(
        TWO_SESSIONS,
        [
            ("s1", "ann", at("00:00"), at("00:01"), 4, 1, 1, 0, 2, 2, 2.5),
            ("s2", None, at("05:00"), at("05:00"), 1, 1, 0, 0, 0, 1, 0.0),
        ],
    ),
    "user_visits_by_gap": Case(
        bronze(
            make_event("00:00"),
            make_event("00:30", "purchase", session_id="s2"),
            make_event("01:00:00.000001", session_id=None),
        ),
        [
            ("ann", 1, at("00:00"), at("00:30"), 2, 1, 2),
            ("ann", 2, at("01:00:00.000001"), at("01:00:00.000001"), 1, 0, 0),
        ],
    ),
    "concurrent_visits": Case(
        bronze(
            *(make_event(at("10:50") + step * 20 * MINUTE) for step in range(8)),
            *(make_event(time, user_id="bob") for time in ("10:40", "10:50")),
        ),
        [
            (at("10:00"), 2, 2, at("10:50")),
            *((NOON + hours * HOUR, 0, 1, NOON + hours * HOUR) for hours in (-1, 0, 1)),
        ],
    ),
    "landing_category_outcomes": Case(
        TWO_SESSIONS, [(TODAY, "books", 1, 0, 1, 2.5), (TODAY, "home", 1, 1, 0, 0.0)]
    ),
    "event_transition_matrix": Case(
        TWO_SESSIONS,
        [
            ("start", "view", 2, 1.0),
            ("view", "cart", 1, 0.5),
            ("view", "exit", 1, 0.5),
            ("cart", "purchase", 1, 1.0),
            ("purchase", "purchase", 1, 0.5),
            ("purchase", "exit", 1, 0.5),
        ],
    ),
    "top_session_paths": Case(
        TWO_SESSIONS, [(1, "view", 1, 0.5), (2, "view>cart>purchase", 1, 0.5)]
    ),
    "conversion_funnel": Case(
        bronze(
            *(
                make_event(NOON, event_type)
                for event_type in ("purchase", "cart", "view")
            ),
            make_event("01:00", "cart", session_id="s2"),
            make_event("02:00", "view", session_id="s2"),
            make_event("03:00", "purchase", session_id="s2"),
            make_event(NOON + DAY, "cart", session_id="s2"),
        ),
        [(TODAY, "home", 2, 2, 1, 0.5)],
    ),
    "abandoned_carts": Case(
        bronze(
            make_event(NOON, "cart"),
            make_event(NOON - MICROSECOND, "cart", session_id="s2"),
            *(
                make_event(NOON, event_type, session_id="s3")
                for event_type in ("cart", "remove_from_cart")
            ),
            make_event(NOON + WEEK, "purchase", session_id="s4"),
        ),
        [
            ("s1", "P1000", "ann", NOON, 10.0, NOON + WEEK),
            ("s2", "P1000", "ann", NOON - MICROSECOND, 10.0, None),
        ],
    ),
    "purchase_attribution": Case(
        bronze(
            *(
                make_event(time)
                for time in (NOON - WEEK - MICROSECOND, NOON - WEEK, NOON + MICROSECOND)
            ),
            *(make_event(NOON, session_id=session) for session in ("s3", "s2", None)),
            make_event(NOON, "purchase", event_id="a"),
            make_event(NOON, "purchase", event_id="b", user_id=None),
        ),
        [
            ("a", "ann", "P1000", NOON, 4, NOON - WEEK, NOON, "s2"),
            ("b", None, "P1000", NOON, 0, None, None, None),
        ],
    ),
    "daily_category_revenue": Case(
        bronze(
            *[make_event(NOON, "purchase", price=1.0)] * 2,
            make_event(NOON + 6 * DAY, "purchase", user_id=None, price=2.0),
            make_event(NOON + 7 * DAY, "purchase", price=math.inf),
            make_event(NOON + 7 * DAY),
        ),
        [
            (TODAY, "home", 1, 0, 0, 1, 1, 1.0, 1.0),
            (TODAY + 6 * DAY, "home", 1, 0, 0, 1, 0, 2.0, 3.0),
            (TODAY + 7 * DAY, "home", 2, 1, 0, 1, 1, 0.0, 2.0),
        ],
    ),
    "product_price_history": Case(
        bronze(
            *(make_event("01:00", price=price) for price in (5.0, 7.0)),
            make_event("02:00", price=7.0),
            make_event("03:00", price=5.0),
            make_event("04:00", price=0.0),
            make_event("05:00", price=7.0),
        ),
        [
            ("P1000", 1, 7.0, at("01:00"), at("03:00"), 2),
            ("P1000", 2, 5.0, at("03:00"), at("05:00"), 1),
            ("P1000", 3, 7.0, at("05:00"), None, 1),
        ],
    ),
    "top_products_by_category": Case(
        bronze(
            *(make_event(NOON, "purchase", product_id=product) for product in "abcdd"),
            *(make_event(NOON, product_id=product) for product in "ce"),
        ),
        [
            (MONDAY, "home", 1, "d", 2, 0, 20.0),
            (MONDAY, "home", 2, "c", 1, 1, 10.0),
            (MONDAY, "home", 3, "a", 1, 0, 10.0),
            (MONDAY, "home", 4, "b", 1, 0, 10.0),
        ],
    ),
    "co_viewed_products": Case(
        bronze(
            *(
                make_event(None, session_id=products, product_id=product)
                for products in ("abb", "abc", "a", "b")
                for product in products
            )
        ),
        [("a", 1, "b", 2, 0.5), ("b", 1, "a", 2, 0.5)],
    ),
    "frequent_baskets": Case(
        bronze(
            *(
                make_event(None, "cart", session_id=products, product_id=product)
                for products in ("abc", "cba", "abb", "c")
                for product in products
            )
        ),
        [(["a", "b"], 2, 3, 0.75)],
    ),
    "weekly_cohort_retention": Case(
        RETURNS,
        [(MONDAY, 0, 2, 2, 1.0), *((MONDAY, weeks, 2, 1, 0.5) for weeks in (1, 2, 4))],
    ),
    "rolling_active_users": Case(
        RETURNS,
        [
            (TODAY, 2, 2, 2, 2),
            (TODAY + 6 * DAY, 1, 2, 2, 0),
            (TODAY + 13 * DAY, 1, 1, 2, 0),
            (TODAY + 28 * DAY, 1, 1, 2, 0),
        ],
    ),
    "user_rfm_scores": Case(
        bronze(
            *(
                make_event("23:59", "purchase", price=price)
                for price in (0.125, 0.625, 1e9)
            ),
            make_event(at("00:00") + DAY, "purchase", user_id="bob", price=0.76),
        ),
        [("ann", 1, 3, 76, 1, 3, 1), ("bob", 0, 1, 76, 3, 1, 1)],
    ),
    "time_to_first_purchase": Case(
        bronze(
            *(make_event(NOON, user_id=user) for user in ("ann", "bob", "cy")),
            make_event(NOON, category=None),
            make_event(NOON + DAY - MICROSECOND, "purchase"),
            make_event(NOON + 2 * DAY, "purchase", user_id="bob"),
            make_event(NOON + DAY, user_id="di"),
        ),
        [
            ("home", 0, 4, 1, 0, 0.25),
            ("home", 1, 3, 0, 1, 0.25),
            ("home", 2, 2, 1, 1, 0.625),
        ],
    ),
    "identity_components": Case(
        bronze(
            *(
                make_event(None, user_id=user, session_id=session)
                for session, users in {"s1": "cb", "s2": "ba", "": "ad"}.items()
                for user in users
            )
        ),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_rows(JOBS[name](spark, write_data_folder(tmp_path, **tables)), expected)
