"""Test estimates against exact results on edge-case rows and data exceeding sketch capacity."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.plans import estimates, sql
from tests.support import ARROW_SCHEMAS, T0, connect_duckdb, write_tables


@pytest.fixture(scope="module")
def busy_tables(tmp_path_factory):
    num_rows = 600_000
    rng = np.random.default_rng(3)
    ts = T0 + rng.integers(-1, 2, num_rows) * 86400 + rng.integers(0, 7200, num_rows)
    columns = [
        np.arange(num_rows),
        rng.integers(0, 200_000, num_rows),
        np.where(
            rng.random(num_rows) < 0.4,
            rng.zipf(1.3, num_rows),
            rng.integers(0, 10**6, num_rows),
        ),
        rng.geometric(0.15, num_rows),
        np.full(num_rows, "pv"),
        ts,
        (ts + rng.lognormal(4, 2, num_rows).astype(int) - 20) * 10**6,
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("busy"))
    events = pa.table(columns, schema=pa.schema(ARROW_SCHEMAS["behavior_log"]))
    pq.write_table(
        events, f"{data_dir}/behavior_log.parquet", row_group_size=num_rows // 8
    )
    return data_dir


@pytest.fixture(params=["odd_tables", "busy_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, statement):
    return connect_duckdb(data_dir).sql(statement).fetchall()


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 3)


def test_hourly_visitors(spark, tables):
    exact = dict(
        run_reference_query(
            tables,
            f"SELECT window_end, uv FROM {sql.build_hourly_traffic_sql(sql.USER_VIEWS)}",
        )
    )
    rows = estimates.uv_approx(spark, tables).collect()
    assert sorted(row.window_end for row in rows) == sorted(exact)
    assert all(
        row.cnt >= 1 and is_close(row.cnt, exact[row.window_end]) for row in rows
    )


def test_weekly_visitors_per_category(spark, tables):
    exact = run_reference_query(
        tables,
        f"""SELECT date_trunc('week', {sql.EVENT_DATE})::DATE, category_id,
                   count(*), count(DISTINCT user_id)
            FROM {sql.USER_VIEWS} WHERE category_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    rows = sorted(estimates.uv_sketch_rollup(spark, tables).collect())
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    assert all(is_close(row.uv, exact_row[3]) for row, exact_row in zip(rows, exact))


def test_heavy_hitters(spark, tables):
    exact = run_reference_query(
        tables,
        f"""SELECT {sql.EVENT_DATE} AS event_date, item_id, count(*) AS cnt,
                   sum(cnt) OVER (PARTITION BY event_date) AS day_views
            FROM {sql.ITEM_VIEWS} GROUP BY 1, 2 QUALIFY cnt * 200 >= day_views""",
    )
    allowed = {(date, item): (cnt, day_views) for date, item, cnt, day_views in exact}
    required = {
        key for key, (cnt, day_views) in allowed.items() if cnt * 100 >= day_views
    }
    actual = {
        row[:2]: row for row in estimates.hot_items_approx(spark, tables).collect()
    }
    assert required <= set(actual) <= set(allowed)
    for key, row in actual.items():
        cnt, day_views = allowed[key]
        assert row.day_views == day_views and abs(row.cnt - cnt) <= ceil(
            0.002 * day_views
        )


def test_delay_quantiles(spark, tables):
    exact = run_reference_query(
        tables,
        f"""SELECT (arrival // 3600 + 1) * 3600000, list(arrival - ts ORDER BY arrival - ts)
            FROM (SELECT ts, epoch_us(received_at) // 1000000 AS arrival FROM behavior_log)
            WHERE {sql.USABLE_TS} GROUP BY ALL ORDER BY 1""",
    )
    rows = sorted(estimates.arrival_delay_quantiles(spark, tables).collect())
    assert [row[:2] for row in rows] == [
        (window_end, len(delays)) for window_end, delays in exact
    ]
    for row, (_, delays) in zip(rows, exact):
        rank_tolerance = 0.002 * len(delays) + 1
        for quantile, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(delays)
                <= max_rank + rank_tolerance
            )


def test_category_overlap(spark, tables):
    top_categories = run_reference_query(
        tables,
        f"""SELECT category_id, list(DISTINCT user_id) FROM {sql.USER_VIEWS}
            WHERE category_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 20""",
    )
    users_by_category = {category: set(viewers) for category, viewers in top_categories}
    rows = sorted(estimates.category_audience_overlap(spark, tables).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(users_by_category), 2))
    for a, b, union_size, intersection_size in rows:
        exact_union_size = len(users_by_category[a] | users_by_category[b])
        assert 0 <= intersection_size <= union_size
        assert is_close(union_size, exact_union_size)
        assert is_close(
            intersection_size,
            len(users_by_category[a] & users_by_category[b]),
            scale=exact_union_size,
        )
