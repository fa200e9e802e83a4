"""Recommendations and buyer forecasts against simple rankings, on sales after the history."""

import datetime as dt

import pytest

from martforge.plans import buyers, recommendations
from tests.oracle import duck

HISTORY = """sale_date < date '2026-12-01' and recorded_at < timestamp '2026-12-01'
and customer_id in (select id from shoppers)"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_recommended_products_are_bought(spark, data_dir, scale):
    path = f"{data_dir}/{scale}"
    con = duck(path)
    rows = recommendations.recommend_products_job(spark, path).collect()
    owned = set(con.sql(f"select distinct customer_id, product_id from sales_transactions where {HISTORY} and product_id in (select id from products)").fetchall())
    active = {r[0] for r in con.sql("select id from products where status = 'active'").fetchall()}
    offers: dict = {}
    for r in sorted(rows):
        assert r.product_id in active and (r.customer_id, r.product_id) not in owned
        found = offers.setdefault(r.customer_id, [])
        assert r.rank == len(found) + 1 and (not found or r.score <= found[-1][1])
        found.append((r.product_id, r.score))
    customers = {c for c, _ in owned}
    assert offers.keys() == customers and all(len({p for p, _ in v}) == 10 for v in offers.values())

    later = set(con.sql("select distinct customer_id, product_id from sales_transactions where sale_date >= date '2026-12-01'").fetchall())
    new = {(c, p) for c, p in later - owned if c in customers}
    popular: dict = {}
    for _, p in owned & {(c, p) for c, p in owned if p in active}:
        popular[p] = popular.get(p, 0) + 1
    ranking = sorted(active, key=lambda p: (-popular.get(p, 0), p))

    def first_ten(customer):
        free = (p for p in ranking if (customer, p) not in owned)
        return {next(free) for _ in range(10)}
    hits = len({c for c, p in new if p in {q for q, _ in offers[c]}})
    simple = len({c for c, p in new if p in first_ten(c)})
    assert hits >= simple / 2


def _tastes(spark) -> tuple:
    """Made up: two groups of customers, each keeping to its own category."""
    day = dt.datetime(2026, 5, 1)
    products = [(i, i % 2, "active") for i in range(60)]
    sales = [(c, p, day.date(), day) for c in range(80) for p in range(60) if p % 2 == c % 2 and (p * 7 + c) % 11 < 2]
    return (spark.createDataFrame(sales, "customer_id long, product_id long, sale_date date, recorded_at timestamp_ntz"),
            spark.createDataFrame([(c,) for c in range(80)], "id long"),
            spark.createDataFrame(products, "id long, category_id long, status string"))


def test_taste_beats_popularity(spark):
    rows = recommendations.recommend_products(*_tastes(spark)).collect()
    assert len(rows) == 800 and all(r.product_id % 2 == r.customer_id % 2 for r in rows)


def test_more_candidates_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TASK_ROWS", 500, raising=False)
    assert recommendations.recommend_products(*_tastes(spark)).rdd.getNumPartitions() > 4


def _area(rows: list) -> float:
    """Area under the ROC curve of (score, bought); ties count half."""
    yes, no = [s for s, b in rows if b], [s for s, b in rows if not b]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_forecast_ranks_as_well_as_basket_counts(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    con = duck(path)
    rows = {r.customer_id: (r.score, r.bought) for r in buyers.predict_next_month_buyers_job(spark, path).collect()}
    bought = {r[0] for r in con.sql("select customer_id from sales_transactions where sale_date between date '2026-12-01' and date '2026-12-31'").fetchall()}
    baskets = dict(con.sql(f"select customer_id, count(distinct basket_id) from sales_transactions where {HISTORY} group by 1").fetchall())
    shoppers = {r[0] for r in con.sql("select id from shoppers").fetchall()}
    assert rows.keys() == shoppers and all(0 <= s <= 1 and b == (c in bought) for c, (s, b) in rows.items())
    assert _area(list(rows.values())) >= _area([(baskets.get(c, 0), c in bought) for c in shoppers]) - 0.05


def test_forecast_without_lessons(spark):
    sales = spark.createDataFrame([], "customer_id long, basket_id long, sale_date date, recorded_at timestamp_ntz")
    people = spark.createDataFrame([(1, None), (2, dt.date(2026, 1, 1))], "id long, registration_date date")
    assert {(r.customer_id, r.bought) for r in buyers.predict_buyers(sales, people).collect()} == {(1, False), (2, False)}
    assert buyers.predict_buyers(sales, people.limit(0)).count() == 0
