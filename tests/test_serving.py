"""Ordered pages and many read requests answered at once, against a brute-force answer."""

from __future__ import annotations

import datetime as dt
import json
import random

from tripline.operators import serving

D = dt.date
SCHEMA = "date date, passengers int, distance double, max_trip_distance double, uuid string"


def made_up_table(spark, seed=5, days=40, start=D(2023, 12, 20)):
    """A made-up daily table with gaps, repeated days and NULL measures."""
    rng = random.Random(seed)
    rows = []
    for i in range(days):
        if rng.random() < 0.25:
            continue
        for k in range(rng.choice([1, 1, 1, 2, 3])):
            p = rng.choice([None, 5, 10])
            rows.append((start + dt.timedelta(days=i), p, float(i), None if p is None else float(k), f"{rng.getrandbits(64):016x}"))
    return spark.createDataFrame(rows, SCHEMA), rows


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0], r[4], r[1] or 0, r[2] or 0, r[3] or 0))


def test_pages_together_give_every_row_once(spark):
    df, rows = made_up_table(spark)
    size = 7
    seen = []
    for page in range(1, len(rows) // size + 3):
        seen += [r["uuid"] for r in serving.paginate(df, page, size).orderBy("position").collect()]
    assert seen == [r[4] for r in ordered(rows)]


def test_positions_and_all_pages(spark):
    df, rows = made_up_table(spark)
    got = serving.all_pages(df, size=4).orderBy("page", "item").collect()
    assert [r["uuid"] for r in got] == [r[4] for r in ordered(rows)]
    assert all(1 <= r["item"] <= 4 for r in got)
    assert [(r["page"], r["item"]) for r in got[:5]] == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)]


def brute_force_page(rows, start, end, page, size):
    kept = ordered([r for r in rows if start <= r[0] <= end])
    return [r[4] for r in kept[(page - 1) * size: page * size]], len(kept)


def test_many_requests_match_brute_force(spark):
    df, rows = made_up_table(spark)
    rng = random.Random(11)
    reqs = []
    for i in range(60):
        a = D(2023, 12, 1) + dt.timedelta(days=rng.randint(0, 70))
        b = D(2023, 12, 1) + dt.timedelta(days=rng.randint(0, 70))
        reqs.append((i, a, b, rng.choice([1, 2, 3, 9]), rng.choice([1, 3, 10, 100])))
    reqs_df = spark.createDataFrame(reqs, "request_id long, start_date date, end_date date, page long, size long")
    pages = {}
    for r in serving.serve_requests(reqs_df, df).collect():
        pages.setdefault(r["request_id"], []).append((r["item"], r["uuid"]))
    totals = {r["request_id"]: r for r in serving.serve_totals(reqs_df, df).collect()}
    for i, a, b, page, size in reqs:
        want, total = brute_force_page(rows, a, b, page, size)
        got = [u for _, u in sorted(pages.get(i, []))]
        assert got == want, (i, a, b, page, size)
        assert totals[i]["total"] == total
        assert totals[i]["pages"] == (0 if total == 0 else -(-total // size))


def test_page_totals(spark):
    df, rows = made_up_table(spark)
    row = serving.page_totals(df, page=2, size=10).first()
    assert (row["total"], row["page"], row["size"], row["pages"]) == (len(rows), 2, 10, -(-len(rows) // 10))
    empty = serving.page_totals(df.where("false"), page=1, size=10).first()
    assert (empty["total"], empty["pages"]) == (0, 0)


def test_closed_range_and_reversed_range(spark):
    df, rows = made_up_table(spark)
    a, b = D(2023, 12, 25), D(2024, 1, 5)
    assert serving.filter_date_range(df, "2023-12-25", "2024-01-05").count() == len(
        [r for r in rows if a <= r[0] <= b])
    assert serving.filter_date_range(df, "2024-01-05", "2023-12-25").count() == 0


def test_huge_page_is_empty_not_an_overflow(spark):
    df, rows = made_up_table(spark)
    reqs = spark.createDataFrame([(1, D(2023, 1, 1), D(2025, 1, 1), 9_000_000_000_000_000_000, 100)],
                                 "request_id long, start_date date, end_date date, page long, size long")
    assert serving.serve_requests(reqs, df).count() == 0
    row = serving.serve_totals(reqs, df).first()
    assert (row["total"], row["page"]) == (len(rows), 9_000_000_000_000_000_000)


def test_materialized_index_gives_the_same_answers(spark):
    df, rows = made_up_table(spark)
    reqs = spark.createDataFrame(
        [(1, D(2023, 12, 1), D(2024, 2, 1), 2, 3), (2, D(2024, 1, 5), D(2023, 12, 30), 1, 10),
         (3, D(2022, 1, 1), D(2022, 2, 1), 1, 10), (4, D(2023, 12, 25), D(2030, 1, 1), 1, 100)],
        "request_id long, start_date date, end_date date, page long, size long")
    index = serving.page_index(df, materialize=True)
    assert sorted(map(tuple, serving.serve_requests(reqs, df, index=index).collect())) == sorted(
        map(tuple, serving.serve_requests(reqs, df).collect()))
    assert sorted(map(tuple, serving.serve_totals(reqs, df, index=index).collect())) == sorted(
        map(tuple, serving.serve_totals(reqs, df).collect()))


def test_response_bodies_hold_the_whole_page(spark):
    df, rows = made_up_table(spark)
    first, last = min(r[0] for r in rows), max(r[0] for r in rows)
    reqs = [(1, first, last, 2, 5), (2, last, first, 1, 50), (3, first, last, 99, 50), (4, first, first, 1, 1), (5, first, last, 1, 100)]
    asked = spark.createDataFrame(reqs, "request_id long, start_date date, end_date date, page long, size long")
    got = {r.request_id: json.loads(r.body) for r in serving.response_bodies(asked, df).collect()}
    assert set(got) == {r[0] for r in reqs}
    for request, start, end, page, size in reqs:
        kept = ordered([r for r in rows if start <= r[0] <= end])
        items = [{"uuid": r[4], "date": r[0].isoformat(), "distance": r[2], "max_trip_distance": r[3], "passengers": r[1]}
                 for r in kept[(page - 1) * size : page * size]]
        assert got[request] == {"items": items, "total": len(kept), "page": page, "size": size, "pages": -(-len(kept) // size)}
    assert any(item["passengers"] is None for item in got[5]["items"])
    assert all(json.loads(r.body)["items"] == [] for r in serving.response_bodies(asked, df.limit(0)).collect())
