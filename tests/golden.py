"""Hand-verified two-hour log with window boundaries, ties, duplicates and a bitmap collision."""

from tests.support import make_event, to_epoch_millis

EVENTS = [
    make_event(1, 10, 0),
    make_event(2, 10, 60),
    make_event(1, 20, 299),
    make_event(3, 20, 300),
    make_event(3, 20, 310, "buy"),
    make_event(4, 30, 600),
    make_event(4, 40, 900),
    make_event(5, 50, 1200),
    make_event(5, 60, 1500),
    make_event(9, 60, 1800, "cart"),
    make_event(2, 20, 3599),
    make_event(1, 10, 3600),
    make_event(1, 10, 3600),
    make_event(6, 70, 3650, "PV"),
    make_event(1386072, 30, 3700),
    make_event(3000800, 30, 3800),
]

FIRST_HOUR = to_epoch_millis(3600)
SECOND_HOUR = to_epoch_millis(7200)

EXPECTED_PAGE_VIEWS = [("pv", FIRST_HOUR, 9), ("pv", SECOND_HOUR, 4)]
EXPECTED_VISITORS = [("uv", FIRST_HOUR, 5), ("uv", SECOND_HOUR, 3)]
EXPECTED_BITMAP_VISITORS = [("uv", FIRST_HOUR, 5), ("uv", SECOND_HOUR, 2)]

# (item, views) in rank order for selected windows.
EXPECTED_RANKINGS = {
    to_epoch_millis(300): [(10, 2), (20, 1)],
    to_epoch_millis(600): [(10, 2), (20, 2)],
    to_epoch_millis(3600): [(20, 3), (10, 2), (30, 1), (40, 1), (50, 1)],
    to_epoch_millis(3900): [(30, 3), (10, 2), (20, 2), (40, 1), (50, 1)],
    to_epoch_millis(7200): [(10, 2), (30, 2)],
}

EXPECTED_FIRST_REPORT = """\
===================================
窗口结束时间：2024-01-01 00:05:00.0
NO 1: 商品ID = 10 热门度 = 2
NO 2: 商品ID = 20 热门度 = 1
===============================

"""
