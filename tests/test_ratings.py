import json
import re

import pytest
from tablewright.plans import ratings as r
from tests.oracle import assert_matches

CASES = [
    (r.latest_rating_per_user_title_job, r.LATEST_RATING_PER_USER_TITLE_SQL),
    (r.co_rated_pairs_job, r.CO_RATED_PAIRS_SQL),
    (r.title_pair_similarity_job, r.TITLE_PAIR_SIMILARITY_SQL),
    (r.similar_titles_job, r.SIMILAR_TITLES_SQL),
    (r.title_rating_summary_job, r.TITLE_RATING_SUMMARY_SQL),
    (r.ratings_with_titles_job, r.RATINGS_WITH_TITLES_SQL),
    (r.ratings_with_catalogue_job, r.RATINGS_WITH_CATALOGUE_SQL),
    (r.titles_recommended_per_user_job, r.TITLES_RECOMMENDED_PER_USER_SQL),
    (r.frequent_rating_titles_job, r.FREQUENT_RATING_TITLES_SQL),
    (r.user_rated_titles_list_job, r.USER_RATED_TITLES_LIST_SQL),
    (r.user_rating_history_job, r.USER_RATING_HISTORY_SQL),
    (r.rating_global_stats_job, r.RATING_GLOBAL_STATS_SQL),
    (r.ratings_export_capped_files_job, r.RATINGS_EXPORT_CAPPED_FILES_SQL),
    (r.ratings_kfold_split_job, r.KFOLD_SPLIT_SQL),
    (r.ratings_holdout_per_user_job, r.HOLDOUT_PER_USER_SQL),
    (r.title_name_and_year_job, r.TITLE_NAME_AND_YEAR_SQL),
    (r.titles_by_genre_job, r.TITLES_BY_GENRE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_pairs_of_rare_and_popular_titles(spark, sf01):
    """Pairs of a rare title are shuffled in lists, those of a popular one after they are combined."""
    got = r.title_pair_similarity(r._ratings(spark, sf01), max_items_per_task=20, max_pairs_per_task=20_000)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(item_a#\d+L, \d+\), REPARTITION_BY_NUM", plan)
    assert_matches(got, sf01, r.TITLE_PAIR_SIMILARITY_SQL)


def test_active_users_are_split(spark):
    """Ratings made up for the test: one user with 30 titles, one with 2, one with 1."""
    rows = [(1, i, 1 + i % 5, i) for i in range(30)] + [(2, 4, 5, 1), (2, 9, 3, 1), (3, 4, 1, 1)]
    pairs = r.co_rated_pairs(spark.createDataFrame(rows, "user_id long, item_id long, rating int, rated_at long"), 1)
    want = [(1, a, b, 1 + a % 5, 1 + b % 5) for a in range(30) for b in range(a + 1, 30)] + [(2, 4, 9, 5, 3)]
    assert sorted(map(tuple, pairs.collect())) == want


def test_similar_titles_with_lower_threshold(spark, sf01):
    got = r.similar_titles(r._ratings(spark, sf01), r._titles(spark, sf01), min_score=0.5, min_count=5)
    rows = got.collect()
    assert 0 < len(rows) <= 10
    assert all(row.item_id != 50 and row.score > 0.5 and row.co_raters > 5 for row in rows)
    scores = [(-row.score, -row.co_raters, row.item_id) for row in rows]
    assert scores == sorted(scores)


def test_titles_json_round_trip(spark, odd):
    titles = r._titles(spark, odd)
    got = {row.item_id: json.loads(row.json) for row in r.titles_json_lines_job(spark, odd).collect()}
    for row in titles.collect():
        parsed = got[row.item_id]
        for name, value in row.asDict().items():
            assert parsed.get(name) == (list(value) if isinstance(value, list) else value)


def test_sample_is_stable_and_within_bounds(spark, sf01):
    import math

    full = r._ratings(spark, sf01)
    n = full.count()
    a = r.ratings_sample_job(spark, sf01)
    b = r.ratings_sample(spark.read.parquet(sf01 + "/ratings.parquet").repartition(13))
    got = sorted(a.collect())
    assert got == sorted(b.collect())
    assert abs(len(got) - 0.01 * n) <= 6 * math.sqrt(0.01 * 0.99 * n) + 1


def test_capped_files(spark, sf001):
    from tablewright.tables import folder_files, run_folder

    out = run_folder(spark, "cap-test")
    r._ratings(spark, sf001).write.option("maxRecordsPerFile", 1000).parquet(out)
    for f in folder_files(out, ".parquet"):
        assert spark.read.parquet(f).count() <= 1000


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_predictions_beat_the_mean_of_the_other_folds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    p = r.cross_validated_predictions_job(spark, data_dir).toPandas()
    assert len(p) == r._ratings(spark, data_dir).where("rating IS NOT NULL").count()
    assert p.prediction.between(1, 5).all()
    for fold, rows in p.groupby("fold"):
        mean = p.rating[p.fold != fold].mean()
        rmse = ((rows.prediction - rows.rating) ** 2).mean() ** 0.5
        assert rmse <= 0.95 * ((mean - rows.rating) ** 2).mean() ** 0.5
