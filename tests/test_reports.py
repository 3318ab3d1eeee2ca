"""Order, session, network and staff reports against SQL on the same tables."""

import random
from datetime import date

import pytest

from tablewright.functions.text import without_accents
from tablewright.operators.hierarchy import all_ancestors
from tablewright.operators.joins import asof_join
from tablewright.operators.selection import group_quantiles
from tablewright.plans import events, orders, purchases, ratings, staff
from tablewright.sources.files import sized_text_files
from tablewright.tables import run_folder
from tests.oracle import duck_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_order_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.c_custkey: (r.c_name, [tuple(o)[:4] + ([tuple(x) for x in o.lines],) for o in r.orders])
           for r in orders.customer_order_documents_job(spark, data_dir, 100_000).collect()}
    plain = lambda name, listed: (name, [tuple(o[:4]) + ([tuple(x) for x in o[4]],) for o in listed])
    assert got == {key: plain(name, listed) for key, name, listed in duck_rows(data_dir, orders.CUSTOMER_ORDER_DOCUMENTS_SQL)[1]}


def test_files_keep_to_their_size(spark):
    lines = ["x" * (i * 37 % 500) for i in range(3000)] + ["y" * 5000]
    out = run_folder(spark, "sized")
    sized_text_files(spark.createDataFrame([(x,) for x in lines], "line string").repartition(3), out, 2000)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(out).select("length").collect()
    assert sorted(r.value for r in spark.read.text(out).select("value").collect()) == sorted(lines)
    assert sorted(f.length for f in files)[-2:][0] <= 2000 and len(files) < 2.5 * sum(len(x) + 1 for x in lines) / 2000


def test_stored_orders_are_compared_without_a_shuffle(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = orders.orders_reconciled_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_customer_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck_rows(data_dir, purchases.CUSTOMERS_PER_PERIOD_SQL)[1])
    got = {r.period: r.customers for r in purchases.customers_per_period_approx_job(spark, data_dir).collect()}
    assert got.keys() == exact.keys() and all(abs(got[p] - n) <= 0.03 * n for p, n in exact.items())


def test_loading_purchases_twice_changes_nothing(spark, sf001):
    summaries = purchases.customer_summaries(spark.read.parquet(f"{sf001}/purchases.parquet"))
    estimates = lambda s: sorted(tuple(r) for r in purchases.customers_per_period(s).collect())
    assert estimates(purchases.merge_summaries(summaries, summaries)) == estimates(summaries)


def test_circles_and_repeated_chains(spark):
    rows = [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5), (6, None), (7, 6), (8, 7), (9, 8), (10, 9), (10, 9)]
    links = {(a, b) for a, b in rows if b}
    pairs = set(links)
    while more := {(a, d) for a, b in pairs for c, d in links if b == c} - pairs:
        pairs |= more
    got = all_ancestors(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()
    assert sorted(tuple(r) for r in got) == sorted(pairs)


def test_one_key_over_many_pieces(spark):
    """Most rows have one key, so its carried values cross piece borders."""
    rng = random.Random(3)
    asks = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(400)])) for i in range(600)]
    known = [(rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(0, 400, 9)]), i) for i in range(60)]
    left = spark.createDataFrame(asks, "id int, key int, at int")
    right = spark.createDataFrame(known, "key int, seen int, tie int")
    for pieces in (1, 3, 16):
        got = asof_join(left, right, "key", "at", "seen", ["tie"], pieces).collect()
        expected = []
        for i, key, at in asks:
            past = [(s, t) for k, s, t in known if None not in (key, at, k, s) and k == key and s <= at]
            expected.append((i, key, at, *(max(past) if past else (None, None))))
        assert sorted(got, key=lambda r: r.id) == expected


def test_quantiles_of_odd_values(spark):
    values = [1e-300, 1e300, -5.0, 0.0, 3.0, 3.0, 3.0, 2.5, 1e-5] * 11 + [7.0]
    got = group_quantiles(spark.createDataFrame([(None, v) for v in values] + [("a", None), ("b", 1.0)], "g string, v double"), "g", "v",
                          {"least": 0.0, "low": 0.01, "half": 0.5, "most": 1.0}).collect()
    ordered = sorted(values)
    assert sorted(got, key=str) == sorted([(None, 100, ordered[0], ordered[0], ordered[49], ordered[99]), ("b", 1, 1.0, 1.0, 1.0, 1.0)], key=str)


def test_search_names_join_spellings(spark):
    titles = spark.createDataFrame(
        [(3, "Élan  Vital "), (1, "elan vital"), (2, "ELAN VITAL"), (4, "elan vital"), (5, "Søren"), (6, "  "), (7, None)], "item_id long, title string"
    )
    found = {tuple(r) for r in ratings.title_search_names(titles).collect()}
    assert found == {("elan vital", 3, 4, 1), ("søren", 1, 1, 5), ("", 1, 1, 6), (None, 1, 1, 7)}


def test_accents_go_from_composed_and_decomposed_letters(spark):
    texts = ["\u00c5se", "A\u030ase", "\ud55c", "\u1112\u1161\u11ab", "\u00f8", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    found = [r[0] for r in df.orderBy("i").select(without_accents("t")).collect()]
    assert found == ["Ase", "Ase", "\ud55c", "\ud55c", "\u00f8", "", None]


def test_exchanged_events_come_in_files_of_limited_size(spark, sf001):
    back = events.events_json_exchange_job(spark, sf001, file_bytes=20_000)
    assert len(back.inputFiles()) > 1 and back.count() == spark.read.parquet(f"{sf001}/events.parquet").count()
