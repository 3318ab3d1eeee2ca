"""Rating jobs: current ratings, item-item cosine similarity, splits, samples and title data.

``ratings`` arrives in event order with exact repeats, re-ratings and NULL scores, and
one title holds about a tenth of all rows.  "Effective" ratings keep, per user and title,
the latest non-NULL score (ties to the higher score).
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.parsing import pack_long_int, unpack_long_int
from tablewright.functions.text import without_accents
from tablewright.operators.joins import frequent_key_values, hot_key_join
from tablewright.operators.ordering import expand_folds as generic_expand_folds
from tablewright.operators.ordering import expand_splits as generic_expand_splits
from tablewright.operators.ordering import hash_fraction, holdout_assign, kfold_assign, pieces_for
from tablewright.tables import read_table, run_folder, stored

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]


def split_order() -> list[Column]:
    """Total order of rating rows used by the dataset splits (NULL scores first)."""
    return [
        F.col("rated_at").asc(),
        F.col("user_id").asc(),
        F.col("item_id").asc(),
        F.col("rating").asc_nulls_first(),
    ]


def effective_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the latest non-NULL rating, ties to the higher score."""
    # (rated_at, rating) packed into one ordered number keeps this a hash aggregate.
    latest = F.max(pack_long_int("rated_at", "rating"))
    rated_at, rating = unpack_long_int("m")
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(latest.alias("m"))
        .select("user_id", "item_id", rating.alias("rating"), rated_at.alias("rated_at"))
    )


#: Pairs of titles that one task sums up.
TASK_PAIRS = 2_000_000


def titles_by_user(ratings: DataFrame, max_items_per_task: int = 2000) -> DataFrame:
    """Each user's titles in ascending order and their effective scores, as two arrays.

    A user with more than ``max_items_per_task`` titles has several equal rows in different tasks; row
    ``share`` of ``shares`` stands for the pairs whose first title is at ``share``, ``share + shares`` and so on.
    """
    tasks = pieces_for(ratings, ratings.count())
    known = ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    scores = F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("s")
    lists = effective_ratings(known.repartition(tasks, "user_id")).groupBy("user_id").agg(scores).where(F.size("s") > 1)
    shares = F.least(F.ceil(F.size("s") / F.lit(max_items_per_task)), F.size("s") - 1).cast("int")
    return lists.select(
        "user_id", F.col("s.item_id").alias("items"), F.col("s.rating").alias("scores"), shares.alias("shares"),
        F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"),
    ).repartition(tasks, "user_id", "share")


def _first_titles(lists: DataFrame) -> DataFrame:
    """A row for each first title ``item_a`` of a user's pairs, with its place ``i`` in the user's list."""
    last = F.greatest("share", F.size("items") - 2)
    return lists.withColumn("i", F.explode(F.sequence("share", last, "shares"))).withColumn("item_a", F.get("items", F.col("i")))


def _with_later_titles(firsts: DataFrame) -> DataFrame:
    """Replaces the lists by the part after ``item_a``: one row holds all pairs of a user and a first title."""
    later = [F.slice(c, F.col("i") + 2, F.size(c)).alias(c) for c in ("items", "scores")]
    return firsts.select("user_id", "item_a", F.get("scores", F.col("i")).alias("rating_a"), *later)


def _pairs(later: DataFrame) -> DataFrame:
    kept = [c for c in later.columns if c not in ("items", "scores")]
    return later.select(*kept, "scores", F.posexplode("items").alias("_i", "item_b")).select(
        *kept, "item_b", F.get("scores", F.col("_i")).alias("rating_b")
    )


def co_rated_pairs(ratings: DataFrame, max_items_per_task: int = 2000) -> DataFrame:
    """Every pair of titles ``item_a < item_b`` rated by the same user, with both scores.

    A user with ``n`` titles gives ``n * (n - 1) / 2`` rows; a very active user's pairs are produced by
    ``ceil(n / max_items_per_task)`` tasks instead of one.
    """
    pairs = _pairs(_with_later_titles(_first_titles(titles_by_user(ratings, max_items_per_task))))
    return pairs.select("user_id", "item_a", "item_b", "rating_a", "rating_b")


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """``sum_xy / (sqrt(sum_xx) * sqrt(sum_yy))``; a zero denominator gives 0."""
    den = F.sqrt(sum_xx.cast("double")) * F.sqrt(sum_yy.cast("double"))
    return F.when(den == 0, F.lit(0.0)).otherwise(sum_xy.cast("double") / den)


def _pair_sums(pairs: DataFrame) -> DataFrame:
    xa, xb = F.col("rating_a").cast("long"), F.col("rating_b").cast("long")
    return pairs.groupBy("item_a", "item_b").agg(
        F.sum(xa * xb).alias("sxy"), F.sum(xa * xa).alias("sxx"), F.sum(xb * xb).alias("syy"),
        F.count(F.lit(1)).alias("co_raters"),
    )


def title_pair_similarity(ratings: DataFrame, max_items_per_task: int = 2000, max_pairs_per_task: int = TASK_PAIRS) -> DataFrame:
    """Cosine similarity over co-raters and their count, for every co-rated title pair.

    Pairs travel as lists, one for each user and first title, to the task that sums up all pairs of that
    title.  Titles with more than ``max_pairs_per_task`` pairs are in many lists with the same others, so
    their sums are combined before they travel, and no task gathers them.
    """
    lists = stored(titles_by_user(ratings, max_items_per_task), "titles-by-user")
    firsts = _first_titles(lists)
    load = stored(firsts.groupBy("item_a").agg(F.sum(F.size("items") - F.col("i") - 1).alias("n")), "pairs-by-title")
    total = load.agg(F.sum("n")).first()[0] or 0
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-total // max_pairs_per_task))
    popular = F.broadcast(load.where(F.col("n") > max_pairs_per_task).select("item_a"))  # fewer than tasks
    rare = _with_later_titles(firsts.join(popular, "item_a", "left_anti")).drop("user_id").repartition(tasks, "item_a")
    common = _with_later_titles(firsts.join(popular, "item_a", "left_semi")).drop("user_id")
    sums = _pair_sums(_pairs(rare)).unionAll(_pair_sums(_pairs(common)))
    return sums.select("item_a", "item_b", cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "co_raters")


def similar_titles(ratings: DataFrame, titles: DataFrame, target: int = 50, min_score: float = 0.97,
                   min_count: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` titles most similar to ``target`` (both thresholds strict).

    Only the target's raters are joined, so the work is linear in the ratings instead of
    quadratic per user.
    """
    eff = effective_ratings(ratings)
    tgt = eff.where(F.col("item_id") == target).select("user_id", F.col("rating").alias("a"))
    others = eff.where(F.col("item_id") != target).select("user_id", "item_id", F.col("rating").alias("b"))
    joined = others.join(tgt, "user_id")
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    agg = joined.groupBy("item_id").agg(
        F.sum(a * b).alias("sxy"), F.sum(a * a).alias("sxx"), F.sum(b * b).alias("syy"),
        F.count(F.lit(1)).alias("co_raters"),
    )
    scored = agg.select("item_id", cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "co_raters")
    kept = scored.where((F.col("score") > min_score) & (F.col("co_raters") > min_count))
    named = kept.join(titles.select("item_id", "title"), "item_id")
    return named.orderBy(F.col("score").desc(), F.col("co_raters").desc(), F.col("item_id").asc()).limit(k).select(
        "item_id", "title", "score", "co_raters"
    )


def titles_recommended_per_user(ratings: DataFrame, min_score: float = 0.97, min_count: int = 50,
                                k: int = 10) -> DataFrame:
    """Up to ``k`` unseen titles per user, predicted from the user's scores for similar titles.

    A prediction is the mean of those scores weighted by similarity (both thresholds strict);
    ties go to more similar titles, then to the lower id.
    """
    rated = effective_ratings(ratings).select("user_id", "item_id", "rating")
    close = (F.col("score") > min_score) & (F.col("co_raters") > min_count)
    # A pair has no more raters than either of its titles, so rare titles need no pairs.
    common = rated.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > min_count).select("item_id")
    pairs = stored(title_pair_similarity(ratings.join(common, "item_id", "left_semi")).where(close), "similar-titles")
    both = pairs.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("other"), "score").unionAll(
        pairs.select("item_b", "item_a", "score")
    )
    candidates = rated.join(both, "item_id").groupBy("user_id", F.col("other").alias("item_id")).agg(
        (F.sum(F.col("score") * F.col("rating")) / F.sum("score")).alias("predicted"),
        F.count(F.lit(1)).alias("n_support"),
    )
    unseen = candidates.join(rated, ["user_id", "item_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.round("predicted", 6).desc(), F.desc("n_support"), "item_id")
    ranked = unseen.withColumn("user_rank", F.row_number().over(best)).where(F.col("user_rank") <= k)
    return ranked.select("user_id", "user_rank", "item_id", "predicted", "n_support")


def cross_validated_predictions(ratings: DataFrame, k: int = 5, title_weight: float = 5.0,
                                user_weight: float = 5.0) -> DataFrame:
    """Predict each rating from the other folds: their mean plus the title's and the user's deviation.

    Deviations are drawn towards zero by ``title_weight`` and ``user_weight`` imagined average
    ratings, so rare titles and users say little and unknown ones nothing.  All sums combine
    map-side; no title or user is gathered in one task.
    """
    rows = stored(kfold_test_folds(ratings.where(F.col("rating").isNotNull()), k), "rating-folds")
    others = F.explode(F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col("_test_fold"))).alias("fold")
    title_sums = rows.groupBy("_test_fold", "item_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
    sums = stored(title_sums.select(others, "item_id", "s", "n").groupBy("fold", "item_id").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n")
    ), "title-sums")
    means = {r.fold: r.mean for r in sums.groupBy("fold").agg((F.sum("s") / F.sum("n")).alias("mean")).collect()}
    # A single rating has no other fold to learn from: the middle of the scale stands in for the mean.
    mean = F.array(*[F.lit(means.get(f, 3.0)) for f in range(1, k + 1)])
    bias = (F.col("s") - F.col("n") * F.get(mean, F.col("fold") - 1)) / (F.col("n") + title_weight)
    titles = sums.groupBy("item_id").agg(F.map_from_entries(F.collect_list(F.struct("fold", bias))).alias("title_bias"))
    # One row for each title and user, with a deviation for each fold, so that no rating is copied for the joins.
    known = stored(hot_key_join(rows, titles, "item_id", how="left"), "ratings-with-titles")

    def deviation(fold: int) -> Column:
        rest = F.when(F.col("_test_fold") != fold, F.col("rating") - means.get(fold, 3.0) - F.try_element_at("title_bias", F.lit(fold)))
        return F.try_divide(F.sum(rest), F.count(rest) + F.lit(user_weight))

    users = known.groupBy("user_id").agg(F.array(*[deviation(f) for f in range(1, k + 1)]).alias("user_bias"))
    own, zero = F.col("_test_fold"), F.lit(0.0)
    score = F.get(mean, own - 1) + F.coalesce(F.try_element_at("title_bias", own), zero) + F.coalesce(F.get("user_bias", own - 1), zero)
    return known.join(users, "user_id", "left").select(
        own.alias("fold"), *RATING_COLUMNS, F.greatest(F.lit(1.0), F.least(F.lit(5.0), score)).alias("prediction")
    )


def title_rating_summary(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Raters and mean effective score per title, with its title text (NULL if unknown)."""
    per_item = effective_ratings(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    t = titles.select("item_id", "title")
    return per_item.join(t, "item_id", "left").select("item_id", "title", "n_ratings", "avg_rating")


def ratings_with_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner join of every rating row with its title.

    Titles are a small dimension: Spark broadcasts them by their size, so the hot title never
    shuffles.  :func:`ratings_with_catalogue` is the join for a large title table.
    """
    return ratings.join(titles.select("item_id", "title"), "item_id").select(*RATING_COLUMNS, "title")


def ratings_with_catalogue(ratings: DataFrame, catalogue: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Inner join of every rating row with its record in a catalogue too large to broadcast.

    Titles holding at least ``hot_share`` of the ratings are joined apart from the rest and
    spread over many tasks.
    """
    records = catalogue.select("item_id", "title", "kind")
    return hot_key_join(ratings, records, "item_id", min_share=hot_share).select(*RATING_COLUMNS, "title", "kind")


def frequent_rating_titles(ratings: DataFrame, support: float = 0.01) -> DataFrame:
    """Titles holding at least ``support`` of all rating rows, with exact counts."""
    return frequent_key_values(ratings.select("item_id"), "item_id", support).select("item_id", "n_rows", "share")


def user_rated_titles_list(ratings: DataFrame) -> DataFrame:
    """Per user, the sorted distinct titles rated (NULL scores included)."""
    return ratings.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")).select(
        "user_id", "item_ids", F.size("item_ids").cast("long").alias("n_titles")
    )


def user_rating_history(ratings: DataFrame) -> DataFrame:
    """Per user, non-NULL scores in (rated_at, item_id, rating) order, their sum and count."""
    ev = F.sort_array(F.collect_list(F.struct("rated_at", "item_id", "rating")))
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id")
        .agg(ev.alias("ev"), F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"))
        .select("user_id", F.transform("ev", lambda e: e["rating"]).alias("ratings"), "total", "n")
    )


def rating_global_stats(ratings: DataFrame) -> DataFrame:
    """Count, sum, max, mean and population standard deviation of non-NULL ratings."""
    r = F.col("rating")
    return ratings.where(r.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).cast("long").alias("total"), F.max(r).alias("max_rating"),
        F.avg(r).alias("mean"), F.stddev_pop(r).alias("stddev_pop"),
    )


def ratings_sample(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of rating rows, the same whatever the partitioning.

    Identical rows are counted and their copies numbered, and a seeded hash of content and
    copy number decides on each, so neither file layout nor row order matters.
    """
    copies = ratings.groupBy(*RATING_COLUMNS).count()
    numbered = copies.select(*RATING_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("_copy"))
    key = [F.col(c) for c in (*RATING_COLUMNS, "_copy")]
    return numbered.where(hash_fraction(key, seed) < F.lit(fraction)).select(*RATING_COLUMNS)


def kfold_test_folds(ratings: DataFrame, k: int = 5) -> DataFrame:
    """The rating columns plus ``_test_fold``: row ``p`` of ``N`` is tested in fold ``floor(p * k / N) + 1``."""
    return kfold_assign(ratings.select(*RATING_COLUMNS), k, split_order(), out="_test_fold")


def expand_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """``k`` copies of each row: one per fold, 'test' in its own fold and 'base' elsewhere."""
    return generic_expand_folds(rows, k, test_fold="_test_fold")


def kfold_labels(ratings: DataFrame, k: int = 5) -> DataFrame:
    """``fold, role`` plus the rating columns, ``k`` rows per input row."""
    return expand_folds(kfold_test_folds(ratings, k), k)


HOLDOUT_SPLITS = [("ua", 1, 10), ("ub", 11, 20)]


def holdout_test_splits(ratings: DataFrame, splits=HOLDOUT_SPLITS, max_test: int = 100_000) -> DataFrame:
    """The rating columns plus ``_test_splits``: the splits in which the row is a test row
    (each user's rows ``start..stop`` in split order, the first ``max_test`` overall)."""
    return holdout_assign(ratings.select(*RATING_COLUMNS), "user_id", split_order(), splits, max_test,
                          out="_test_splits")


def expand_splits(rows: DataFrame, splits=HOLDOUT_SPLITS) -> DataFrame:
    """One copy of each row per split, 'test' where the row was chosen and 'base' elsewhere."""
    return generic_expand_splits(rows, [n for n, _, _ in splits], test_splits="_test_splits")


def holdout_labels(ratings: DataFrame, splits=HOLDOUT_SPLITS, max_test: int = 100_000) -> DataFrame:
    """``split, role`` plus the rating columns: two rows per input row for two splits."""
    return expand_splits(holdout_test_splits(ratings, splits, max_test), splits)


def write_split_sets(rows: DataFrame, expand, part_cols: list[str], path: str, n_rows: int) -> None:
    """One Parquet output per split set, each sorted by user_id then item_id.

    The ``n_rows`` labelled rows are range-sorted once; the per-set copies are made afterwards
    inside each task, so the shuffle moves ``n_rows`` rows, not one copy per set.
    """
    ranged = rows.repartitionByRange(pieces_for(rows, n_rows), F.col("user_id"), F.col("item_id"))
    (
        expand(ranged)
        .sortWithinPartitions(*part_cols, "user_id", "item_id")
        .write.mode("errorifexists")
        .partitionBy(*part_cols)
        .parquet(path)
    )


def title_name_and_year(titles: DataFrame) -> DataFrame:
    """Name and four-digit year from titles shaped ``Name (yyyy)``; otherwise year NULL."""
    t = F.rtrim("title")
    pattern = r"(?s)^(.*) \((\d{4})\)\z"
    has_year = t.rlike(pattern)
    return titles.select(
        "item_id",
        F.when(has_year, F.regexp_extract(t, pattern, 1)).otherwise(t).alias("name"),
        F.when(has_year, F.regexp_extract(t, pattern, 2).cast("int")).alias("year"),
    )


def title_search_names(titles: DataFrame) -> DataFrame:
    """Titles whose names differ only in accents, case or spaces, under one plain name to search by.

    Accents are taken off once for each spelling.  A title of nothing but spaces has the empty name.
    """
    spellings = titles.groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.min("item_id").alias("first_item_id"))
    squeezed = F.trim(F.regexp_replace(F.lower(without_accents("title")), " +", " "))
    return spellings.groupBy(squeezed.alias("search_name")).agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_titles"), F.min("first_item_id").alias("first_item_id")
    )


def titles_by_genre(titles: DataFrame) -> DataFrame:
    """Titles per genre; each title counts once per distinct genre of its list."""
    g = titles.select("item_id", F.explode(F.array_distinct("genres")).alias("genre"))
    return g.groupBy("genre").agg(F.count(F.lit(1)).alias("n_titles"))


def titles_json_lines(titles: DataFrame) -> DataFrame:
    """Each title row as one JSON object (NULL fields omitted)."""
    return titles.select("item_id", F.to_json(F.struct(*titles.columns)).alias("json"))


# Jobs over a folder of tables -------------------------------------------------------------

def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", *RATING_COLUMNS)


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def latest_rating_per_user_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return effective_ratings(_ratings(spark, data_dir))


def co_rated_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_rated_pairs(_ratings(spark, data_dir))


def title_pair_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_pair_similarity(_ratings(spark, data_dir))


def similar_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_titles(_ratings(spark, data_dir), _titles(spark, data_dir))


def title_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_rating_summary(_ratings(spark, data_dir), _titles(spark, data_dir))


def ratings_with_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_titles(_ratings(spark, data_dir), _titles(spark, data_dir))


def ratings_with_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_catalogue(_ratings(spark, data_dir), read_table(spark, data_dir, "catalogue"))


def titles_recommended_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles_recommended_per_user(_ratings(spark, data_dir))


def cross_validated_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validated_predictions(_ratings(spark, data_dir))


def frequent_rating_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_rating_titles(_ratings(spark, data_dir))


def user_rated_titles_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rated_titles_list(_ratings(spark, data_dir))


def user_rating_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_history(_ratings(spark, data_dir))


def rating_global_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_global_stats(_ratings(spark, data_dir))


def ratings_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_sample(read_table(spark, data_dir, "ratings"))


def ratings_kfold_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``fold=f/role=test|base`` sets (u1..u5) and returns them read back."""
    out = run_folder(spark, "ratings-kfold")
    ratings = _ratings(spark, data_dir)
    write_split_sets(kfold_test_folds(ratings), expand_folds, ["fold", "role"], out, ratings.count())
    back = spark.read.parquet(out)
    return back.select(F.col("fold").cast("int"), "role", *RATING_COLUMNS)


def ratings_holdout_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes ``split=ua|ub/role=test|base`` sets and returns them read back."""
    out = run_folder(spark, "ratings-holdout")
    ratings = _ratings(spark, data_dir)
    write_split_sets(holdout_test_splits(ratings), expand_splits, ["split", "role"], out, ratings.count())
    back = spark.read.parquet(out)
    return back.select("split", "role", *RATING_COLUMNS)


def ratings_export_capped_files_job(spark: SparkSession, data_dir: str, max_rows: int = 1_000_000) -> DataFrame:
    """Writes the ratings with at most ``max_rows`` rows per file and reads them back."""
    out = run_folder(spark, "ratings-export")
    _ratings(spark, data_dir).write.option("maxRecordsPerFile", max_rows).parquet(out)
    return spark.read.parquet(out).select(*RATING_COLUMNS)


def title_name_and_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_name_and_year(_titles(spark, data_dir))


def title_search_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_search_names(read_table(spark, data_dir, "titles", "item_id", "title"))


def titles_by_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles_by_genre(_titles(spark, data_dir))


def titles_json_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles_json_lines(_titles(spark, data_dir))


# DuckDB statements of the same results -----------------------------------------------------

EFFECTIVE_RATINGS_SQL = """
SELECT user_id, item_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
"""

LATEST_RATING_PER_USER_TITLE_SQL = EFFECTIVE_RATINGS_SQL

CO_RATED_PAIRS_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL})
SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
FROM e a JOIN e b ON a.user_id = b.user_id AND a.item_id < b.item_id
"""

TITLE_PAIR_SIMILARITY_SQL = f"""
WITH p AS ({CO_RATED_PAIRS_SQL})
SELECT item_a, item_b,
  CASE WHEN sqrt(sum(rating_a * rating_a)) * sqrt(sum(rating_b * rating_b)) = 0 THEN 0.0
       ELSE sum(rating_a * rating_b) / (sqrt(sum(rating_a * rating_a)) * sqrt(sum(rating_b * rating_b))) END AS score,
  count(*) AS co_raters
FROM p GROUP BY item_a, item_b
"""

SIMILAR_TITLES_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL}),
t AS (SELECT user_id, rating AS a FROM e WHERE item_id = 50),
s AS (
  SELECT e.item_id, sum(a * rating) / (sqrt(sum(a * a)) * sqrt(sum(rating * rating))) AS score, count(*) AS co_raters
  FROM e JOIN t USING (user_id) WHERE e.item_id <> 50 GROUP BY e.item_id)
SELECT s.item_id, titles.title, s.score, s.co_raters
FROM s JOIN titles USING (item_id)
WHERE s.score > 0.97 AND s.co_raters > 50
ORDER BY s.score DESC, s.co_raters DESC, s.item_id LIMIT 10
"""

TITLE_RATING_SUMMARY_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL})
SELECT e.item_id, titles.title, count(*) AS n_ratings, avg(e.rating) AS avg_rating
FROM e LEFT JOIN titles USING (item_id) GROUP BY e.item_id, titles.title
"""

RATINGS_WITH_TITLES_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.rated_at, t.title FROM ratings r JOIN titles t USING (item_id)
"""

RATINGS_WITH_CATALOGUE_SQL = """
SELECT r.user_id, r.item_id, r.rating, r.rated_at, c.title, c.kind FROM ratings r JOIN catalogue c USING (item_id)
"""

TITLES_RECOMMENDED_PER_USER_SQL = f"""
WITH e AS ({EFFECTIVE_RATINGS_SQL}),
s AS (SELECT * FROM ({TITLE_PAIR_SIMILARITY_SQL}) WHERE score > 0.97 AND co_raters > 50),
b AS (SELECT item_a AS item, item_b AS other, score FROM s UNION ALL SELECT item_b, item_a, score FROM s),
c AS (
  SELECT e.user_id, b.other AS item_id, sum(b.score * e.rating) / sum(b.score) AS predicted, count(*) AS n_support
  FROM e JOIN b ON e.item_id = b.item GROUP BY 1, 2)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 6) DESC, n_support DESC, item_id))::INT
         AS user_rank, item_id, predicted, n_support
FROM c ANTI JOIN e USING (user_id, item_id) QUALIFY user_rank <= 10
"""

FREQUENT_RATING_TITLES_SQL = """
SELECT item_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY item_id HAVING count(*) * 100 >= (SELECT count(*) FROM ratings)
"""

USER_RATED_TITLES_LIST_SQL = """
SELECT user_id, list_sort(list(DISTINCT item_id)) AS item_ids, count(DISTINCT item_id) AS n_titles
FROM ratings GROUP BY user_id
"""

USER_RATING_HISTORY_SQL = """
SELECT user_id, list(rating ORDER BY rated_at, item_id, rating) AS ratings, sum(rating) AS total, count(*) AS n
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""

RATING_GLOBAL_STATS_SQL = """
SELECT count(rating) AS n, sum(rating)::BIGINT AS total, max(rating) AS max_rating, avg(rating) AS mean,
       stddev_pop(rating) AS stddev_pop
FROM ratings WHERE rating IS NOT NULL
"""

RATINGS_EXPORT_CAPPED_FILES_SQL = "SELECT user_id, item_id, rating, rated_at FROM ratings"

KFOLD_SPLIT_SQL = """
WITH n AS (SELECT count(*) AS n FROM ratings),
p AS (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, item_id, rating NULLS FIRST) - 1 AS pos FROM ratings),
f AS (SELECT p.*, (floor(pos * 5 / n.n) + 1)::INT AS test_fold FROM p, n)
SELECT fold::INT AS fold, CASE WHEN fold = test_fold THEN 'test' ELSE 'base' END AS role,
       user_id, item_id, rating, rated_at
FROM f, range(1, 6) AS r(fold)
"""

HOLDOUT_PER_USER_SQL = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id, rating NULLS FIRST) AS un,
         row_number() OVER (ORDER BY rated_at, user_id, item_id, rating NULLS FIRST) AS g
  FROM ratings),
s AS (SELECT * FROM (VALUES ('ua', 1, 10), ('ub', 11, 20)) AS s(split, lo, hi)),
c AS (SELECT s.split, p.g, row_number() OVER (PARTITION BY s.split ORDER BY p.g) AS cn
      FROM p JOIN s ON p.un BETWEEN s.lo AND s.hi)
SELECT s.split, CASE WHEN c.cn <= 100000 THEN 'test' ELSE 'base' END AS role,
       p.user_id, p.item_id, p.rating, p.rated_at
FROM p CROSS JOIN s LEFT JOIN c ON c.split = s.split AND c.g = p.g
"""

TITLE_NAME_AND_YEAR_SQL = """
SELECT item_id,
  CASE WHEN regexp_full_match(rtrim(title), '(?s)(.*) \\((\\d{4})\\)')
       THEN regexp_extract(rtrim(title), '(?s)^(.*) \\((\\d{4})\\)$', 1) ELSE rtrim(title) END AS name,
  CASE WHEN regexp_full_match(rtrim(title), '(?s)(.*) \\((\\d{4})\\)')
       THEN regexp_extract(rtrim(title), '(?s)^(.*) \\((\\d{4})\\)$', 2)::INT END AS year
FROM titles
"""

TITLES_BY_GENRE_SQL = """
SELECT genre, count(*) AS n_titles
FROM (SELECT item_id, unnest(list_distinct(genres)) AS genre FROM titles)
GROUP BY genre
"""

TITLE_SEARCH_NAMES_SQL = """
SELECT trim(regexp_replace(lower(strip_accents(title)), ' +', ' ', 'g')) AS search_name,
       count(DISTINCT title) + max((title IS NULL)::INT) AS n_spellings, count(*) AS n_titles, min(item_id) AS first_item_id
FROM titles GROUP BY 1
"""
