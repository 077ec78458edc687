"""Seeding plans, visits, product history and customer jobs against plain loops and reference SQL."""

import os
import random
from collections import Counter

import pytest

from shoplake.functions.variant import allow_repeated_keys, strict_json, strict_variant
from shoplake.plans import decode, history, recommendations, seeding, star, trends, visits
from tests.conftest import assert_same_rows, data_root, duck_for, spark_rows

QUERIES = [
    (seeding.catalog_sync_plan, seeding.CATALOG_SYNC_PLAN_SQL), (visits.browsing_visits, visits.BROWSING_VISITS_SQL),
    (history.product_versions, history.PRODUCT_VERSIONS_SQL),
    (trends.product_trends, trends.PRODUCT_TRENDS_SQL), (trends.purchase_journeys, trends.PURCHASE_JOURNEYS_SQL),
    (decode.page_views, decode.DECODE_PAGE_VIEWS_SQL), (decode.account_events, decode.DECODE_ACCOUNT_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", QUERIES, ids=[job.__name__ for job, _ in QUERIES])
def test_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)


def decided(candidates, existing):
    ids, mails, out = {i for i, _ in existing}, {m for _, m in existing if m is not None}, []
    for no, i, mail in sorted(candidates):
        out.append((no, "id_exists" if i in ids else "email_taken" if mail in mails else "insert"))
        if out[-1][1] == "insert":
            ids.add(i)
            mails |= {mail} - {None}
    return out


@pytest.mark.parametrize("seed", range(3))
def test_account_decisions_equal_a_loop(spark, seed):
    # Made-up accounts that share ids and addresses, in long chains.
    rng = random.Random(seed)
    numbers = rng.sample(range(1000), 120)
    if seed:
        rows = [(n, f"i{rng.randrange(50)}", rng.choice([None, f"m{rng.randrange(50)}"])) for n in numbers]
    else:
        rows = [(n, f"i{n // 2}", f"m{(n + 1) // 2}") for n in range(12)]
    existing = [("i3", "m4"), ("i40", None)]
    got = seeding.insert_decisions(spark.createDataFrame(rows, "seed_no long, id string, email string"),
                                   spark.createDataFrame(existing, "id string, email string"))
    assert sorted((r.seed_no, r.decision) for r in got.collect()) == decided(rows, existing)


def test_visits_of_a_busy_user(spark):
    # Made-up clicks: one user without a rest for days, then gaps of exactly and just over half an hour.
    half = 30 * 60_000
    times = [("busy", t) for t in range(0, 3 * 86_400_000, 700_001)] + [("u", t) for t in (5, 5 + half, 6 + 2 * half, 7 + 3 * half)]
    got = visits.visits(spark.createDataFrame([(u, t, "view_item") for u, t in times] + [(None, 1, "purchase")],
                                              "user_id string, at long, event_name string"))
    assert sorted((r.user_id, r.events, r.views, r.purchases) for r in got.collect()) == [
        ("busy", len(times) - 4, len(times) - 4, 0), ("u", 1, 1, 0), ("u", 1, 1, 0), ("u", 2, 2, 0)]


def test_versions_end_where_the_next_begins(spark, sf_dir):
    # One made-up product with most of the changes, in any order, some delivered twice.
    rows = [(b"a", n, "delete" if n % 50 == 0 else "update_postimage") for n in range(1, 1000)] + [(b"b", 500, "insert"), (b"b", None, "insert")]
    rows += rows[:20] + [(b"a", 3, "update_preimage"), (None, 4, "insert")]
    random.Random(1).shuffle(rows)
    got = history.versions(spark.createDataFrame(rows, "id binary, _sort_by long, _pg_change_type string"))
    want = [(b"a", n, n + 1 if n < 999 else None) for n in range(1, 1000) if n % 50] + [(b"b", 500, None)]
    assert sorted((bytes(r.id), r.valid_from, r.valid_to) for r in got.collect()) == want
    current = history.product_versions(spark, sf_dir).where("valid_to IS NULL").select("product_id", "name", "category", "price_eur")
    assert spark_rows(current) == spark_rows(star.dim_product(spark, sf_dir))


def test_recommendations_beat_best_sellers(spark):
    """Made-up customers of three trades, who view and buy mostly tools of their own trade; some purchases are held out."""
    rng = random.Random(3)
    events, bought, held = [], set(), set()
    for c in range(150):
        for n in range(12):
            trade = c % 3 if rng.random() < 0.9 else rng.randrange(3)
            pair = (f"c{c}", f"t{trade}-{int(12 * rng.random() ** 1.5)}")
            events.append(pair)
            if n % 3 == 0:
                (held if n == 0 else bought).add(pair)
    held -= bought
    frame = lambda pairs: spark.createDataFrame(sorted(pairs), "customer_id string, product_id string")
    views = frame(p for p in events if p not in held)
    offers = recommendations.recommend(recommendations.interactions(views, views.limit(0), frame(bought)), frame(bought)).collect()
    assert {r.rank for r in offers} == {1, 2, 3, 4, 5} and len(offers) == 5 * len({r.customer_id for r in offers})
    assert not {(r.customer_id, r.product_id) for r in offers} & bought
    sold = Counter(p for _, p in bought)
    best = sorted(sold, key=lambda p: -sold[p])
    listed = sum((c, p) in held for c in {r.customer_id for r in offers} for p in [p for p in best if (c, p) not in bought][:5])
    assert sum((r.customer_id, r.product_id) in held for r in offers) > 1.5 * listed


def test_recommendations_of_nothing(spark):
    none = spark.createDataFrame([], "customer_id string, product_id string")
    assert recommendations.recommend(recommendations.interactions(none, none, none), none).count() == 0


def test_json_must_end_with_the_text(spark):
    allow_repeated_keys(spark)
    texts = ['{"a":"1"}', '{"a":"1"}] junk', '{"a":"1"},{"a":"2"}', '{"a":"0","a":"1"}', ' {"a":"1"} ', '{"a":"1"', "", None, "null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    whole = {0, 3, 4}
    assert {r.i for r in df.where(strict_json("t", "a string")["a"] == "1").collect()} == whole
    assert {r.i for r in df.select("i", strict_variant("t").cast("string").alias("v")).where("v IS NOT NULL").collect()} - {8} == whole
