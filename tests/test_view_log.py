import duckdb
import pytest

from tests.compare import assert_same_as_sql, duck_views, spark_rows
from viewrank.operators.holds import in_blocks
from viewrank.plans import reference_sql, view_log


@pytest.mark.parametrize("name", ["restate_top_pages", "top_pages_by_period", "pageview_dedup_report", "lateness_report"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_results_match_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert assert_same_as_sql(getattr(view_log, name)(spark, base), duck_views(base), reference_sql(name)) > 0


def _replayed(base):
    """Every emission by a plain loop over the updates in the order of their arrival."""
    views = duck_views(base).execute(
        """WITH log AS (SELECT DISTINCT * FROM view_log),
        arrived AS (SELECT *, epoch_us(ts) AS us, epoch_us(max(ts) OVER (PARTITION BY "partition" ORDER BY "offset")) AS arrival FROM log),
        users AS (SELECT user_id, arg_max(coalesce(gender, chr(0)), "offset") AS gender FROM user_updates GROUP BY user_id HAVING gender <> chr(0))
        SELECT us, arrival, gender, page_id, user_id, view_time FROM arrived JOIN users USING (user_id)
        WHERE page_id IS NOT NULL AND view_time IS NOT NULL ORDER BY arrival"""
    ).fetchall()
    groups = {}
    for us, at, gender, *view in views:
        for k in range(6):
            start = (us // 10_000_000 - k) * 10_000_000
            if start + 60_000_000 > at - 86_340_000_000:
                groups.setdefault((start, gender), []).append((at, *view))
    out = []
    for (start, gender), updates in groups.items():
        done = 0
        while done < len(updates):
            end = updates[done][0] + 60_000_000
            while done < len(updates) and updates[done][0] < end:
                done += 1
            pages = {}
            for _, page, user, view_time in updates[:done]:
                total, users = pages.get(page, (0, set()))
                pages[page] = (total + view_time, users | {user})
            ranked = sorted(pages.items(), key=lambda p: (-p[1][0], p[0]))[:10]
            out += [(start, gender, end, k + 1, page, total, len(users)) for k, (page, (total, users)) in enumerate(ranked)]
    return sorted(out)


def _emissions(spark, base):
    found = view_log.top_pages_updates_arrival(spark, base)
    micros = found.selectExpr("unix_micros(window_start) s", "gender", "unix_micros(emitted_at) e", "rank", "page_id", "total_view_time", "unique_users")
    return sorted(spark_rows(micros))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_emissions_equal_a_plain_replay(spark, request, which):
    base = request.getfixturevalue(which)
    want = _replayed(base)
    assert want and _emissions(spark, base) == want


def test_many_holds_of_one_window_equal_a_plain_replay(spark, tmp_path):
    """Made-up views: time moves on for five hours, while every other view belongs to the first minute and arrives late."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    seconds = "CASE WHEN i % 2 = 1 THEN i * 7919 % 60 ELSE i * 17 END"
    con.execute(
        f"""COPY (SELECT i AS pageview_id, 1 + i * 31 % 5 AS user_id, 1 + i * i % 47 AS page_id, i * 7907 % 1000 - 200 AS view_time,
        TIMESTAMPTZ '2024-03-09 00:00:00' + to_seconds({seconds}) AS ts, 0::INTEGER AS "partition", i AS "offset" FROM range(1100) t(i))
        TO '{tmp_path}/view_log.parquet'"""
    )
    con.execute(
        f"""COPY (SELECT i AS user_id, 'MALE' AS gender, TIMESTAMPTZ '2024-03-01 00:00:00' AS ts, 0::INTEGER AS "partition", i AS "offset"
        FROM range(1, 6) t(i)) TO '{tmp_path}/user_updates.parquet'"""
    )
    want = _replayed(str(tmp_path))
    assert len({row[2] for row in want if row[0] == want[5000][0]}) > 200
    assert _emissions(spark, str(tmp_path)) == want


def test_a_total_is_not_copied_into_each_hold_it_stands_for(spark):
    spans = [(0, 999), (1, 999), (3, 3), (5, 12), (998, 999)]
    blocks = in_blocks(spark.createDataFrame(spans, "number long, until long").selectExpr("*", "number AS a", "until AS b")).collect()
    for a, b in spans:
        held = [h for r in blocks if (r.a, r.b) == (a, b) for h in range(r.block << r.level, (r.block + 1) << r.level)]
        assert sorted(held) == list(range(a, b + 1))
    assert len(blocks) < 40
