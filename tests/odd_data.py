"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import random

from tests.support import T0, line

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# 1386072 and 3000800 collide on the same bit of the visitor bitmap.
USERS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 0, -1, 1386072, 3000800, LONG_MIN, LONG_MAX, None]
ITEMS = [10, 10, 10, 10, 10, *range(11, 18), 0, -5, LONG_MIN, LONG_MAX, None]
CATEGORIES = [1, 1, 2, 3, 4, 5, 6, -(2**31), 2**31 - 1, None]
BEHAVIORS = [
    *["pv"] * 20,
    *["cart", "buy"] * 4,
    "fav",
    "PV",
    " pv",
    "pv\n",
    "pv,pv",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    0,
    1,
    299,
    3600,
    10**10,
    T0 * 1000,
    LONG_MIN,
    LONG_MAX,
]
MAX_VALID_TS = 9_999_999_999

EDGE_CASE_LINES = [
    "",
    "   ",
    ",,,,",
    "user_id,item_id,category_id,behavior,ts",
    f"\ufeff1,10,1,pv,{T0}",
    f"1,10,1,pv,{T0}\r",
    f"1,10,1,pv,{T0}\n",
    f"1, 10,1,pv,{T0}",
    f"١,10,1,pv,{T0}",
    f"1,10,2147483648,pv,{T0}",
    f"1,9223372036854775808,1,pv,{T0}",
    f"1.0,10,1,pv,{T0}",
    f"+-1,10,1,pv,{T0}",
    "1,10,1,pv",
    "1,10,1,pv,1e9",
    f"+001,-0,{'0' * 40}1,pv,+{T0}",
    f"1,10,1,pv,{T0},{'x,' * 5000}",
    f'1,10,1,"pv",{T0}',
    f"1,10,1,浏览,{T0}",
]

EDGE_CASE_PROPS = [
    None,
    "",
    "7",
    "{}",
    '{"k": null}',
    '{"k": "3"}',
    '{"k": 3.0}',
    '{"k": 3e0}',
    '{"k": true}',
    '{"K": 3}',
    '{"a": {"k": 3}}',
    '[{"k": 3}]',
    "{'k': 3}",
    '{"k": 3',
    '{"k": 3} trailing',
    '{"k": 3}]',
    '{"k": 3},{"k": 4}',
    '{"k": 9223372036854775808}',
    '{"k": 9223372036854775807}',
    ' {"a": [1, {"b": "}"}], "k": -3} ',
]


def tables(seed=7):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    events = _events(rng, 900)
    rows = [(*fields, _generate_arrival_time(rng, fields[4])) for fields in events]
    # An event with the maximum valid timestamp arrives early enough to make the last arrivals late.
    rows.append((2, 11, 1, "pv", MAX_VALID_TS, (T0 + 34 * 86400 + 3600) * 10**6))
    log_ids = rng.sample(range(-(10**12), 10**12), len(rows))

    texts = [line(fields) for fields in _events(rng, 300) + events[:50]]
    texts += [*EDGE_CASE_LINES * 2, line((2, 11, 1, "pv", MAX_VALID_TS))]
    rng.shuffle(texts)
    lines = [
        (rng.choice(["a.csv", "A.csv", "ü b.csv"]), 3 * n, t)
        for n, t in enumerate(texts, 1)
    ]
    lines += [("clean.csv", n, line((n, 12, 1, "pv", T0 + n))) for n in range(1, 4)]

    backfill_events = _events(rng, 80) + rng.sample(events, 40)
    return {
        "behavior_log": [(log_id, *row) for log_id, row in zip(log_ids, rows)],
        "behavior_backfill": [(*fields, T0 * 10**6) for fields in backfill_events],
        "log_lines": lines,
        "topic_messages": _generate_messages(rng, [None, *texts[40:], *texts[100:130]]),
        "uv_store": [
            ((T0 + hour * 3600) * 1000, cnt) for hour, cnt in enumerate([None, None, 9])
        ],
        "events": _generate_feed_rows(rng),
    }


def _generate_event_time(rng):
    """Generate an event time, usually on or near a window boundary on one of a sparse set of days."""
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    day = rng.choice([0, 0, 0, 0, 1, 2, 3, 4, 6, 7, 8, 29, 30, 34])
    return (
        T0 + day * 86400 + rng.randrange(-6, 24) * 300 + rng.choice([0, 0, -1, 1, 150])
    )


def _events(rng, count):
    events = [
        (
            *map(rng.choice, (USERS, ITEMS, CATEGORIES, BEHAVIORS)),
            _generate_event_time(rng),
        )
        for _ in range(count)
    ]
    bursts = [
        (user_id, rng.choice(ITEMS), 1, "pv", T0 + 60 + n % 7)
        for user_id, burst_size in ((7, 19), (3, 20), (None, 25))
        for n in range(burst_size)
    ]
    variants = [(8, 100 + n // 4 + n % 2, 2, "pv", T0 + 100 * n) for n in range(20)]
    flash_sale = [(200 + n, 77, 1, "pv", T0 + 4000) for n in range(8)]
    return events + bursts + variants + flash_sale + rng.sample(events, count // 10)


def _generate_arrival_time(rng, ts):
    sent_ts = ts if ts is not None and abs(ts - T0) < 10**7 else T0
    delay_seconds = rng.choice([-40, 0, 0, 0, 0, 5, 70, 700, 4000, 90_000])
    return (sent_ts + delay_seconds) * 10**6 + rng.choice([0, 0, 999_999])


def _derive_append_time(value):
    """Return an append time near the message's trailing timestamp (capped at the last day), if any."""
    last_field = (value or "").rpartition(",")[2]
    ts = min(int(last_field), T0 + 34 * 86400) if last_field.isdecimal() else None
    return _generate_arrival_time(random.Random(value or ""), ts)


def _generate_messages(rng, values):
    next_offsets = {
        ("hotitems", 0): 0,
        ("hotitems", 1): 2**46 - 70,
        ("HotItems", 0): -3,
    }
    messages = []
    for value in values:
        partition = rng.choice(list(next_offsets))
        message = (
            *partition,
            next_offsets[partition],
            None,
            value,
            _derive_append_time(value),
        )
        messages += [message] * rng.choice([1, 1, 1, 1, 3])
        next_offsets[partition] += rng.choice([1, 1, 1, 1, 1, 2, 7])
    messages.append(("hotitems", 1, 2**50, "key", values[1], T0 * 10**6))
    rng.shuffle(messages)
    return messages


def _generate_feed_rows(rng):
    timestamps = [
        None,
        -1,
        -300 * 10**6 - 1,
        *(T0 * 10**6 + n * 150 * 10**6 - n % 2 for n in range(30)),
    ]
    regular_rows = [
        (
            rng.choice(timestamps),
            rng.choice(["view", "view", "View", None]),
            f'{{"k": {n % 8}}}',
        )
        for n in range(200)
    ]
    # Put each edge case on its own day so the top-five cutoff cannot mask a parsing error.
    edge_case_rows = [
        ((T0 + n * 86400) * 10**6, "view", props)
        for n, props in enumerate(EDGE_CASE_PROPS, 1)
    ]
    return regular_rows + edge_case_rows
