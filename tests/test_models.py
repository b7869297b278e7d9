"""Model jobs: exact results against SQL where they exist, stated laws otherwise."""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, assert_same
from quarry.plans import models
from quarry.sources.tables import read_table

CASES = [
    (models.run_frequent_itemsets, models.FREQUENT_ITEMSETS_SQL),
    (models.run_kmeans_score_fixed_centers, models.KMEANS_SCORE_FIXED_CENTERS_SQL),
    (models.run_linear_regression_amount, models.LINEAR_REGRESSION_AMOUNT_SQL),
    (models.run_prediction_error_metrics, models.PREDICTION_ERROR_METRICS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_job_matches_sql(spark, fn, sql, scale):
    root = data_dir(scale)
    assert_same(fn(spark, root), root, sql)


def test_itemsets_stay_below_four_items(spark, sf001):
    # The SQL above states itemsets up to three items; larger ones would be missed there.
    sizes = [len(r.items) for r in models.run_frequent_itemsets(spark, sf001).collect()]
    assert sizes and max(sizes) <= 3


def test_kmeans_laws(spark, sf001):
    feats = models.visitor_features(read_table(spark, sf001, "page_views"))
    out = models.kmeans_visitors(feats).collect()
    n = feats.count()
    assert sum(r.size for r in out) == n
    centers = [tuple(r.center) for r in sorted(out, key=lambda r: r.cluster)]
    scored = models.score_fixed_centers(feats, centers)
    by_cluster = {r.cluster: r.c for r in scored.groupBy("cluster").count().withColumnRenamed("count", "c").collect()}
    assert all(by_cluster.get(r.cluster, 0) == r.size for r in out)
    total = sum(r.sse for r in out)
    best = min(sum(r.sse for r in models.kmeans_visitors(feats, seed=s, starts=1).collect()) for s in range(10))
    assert total <= 1.05 * best


def test_fixed_center_ties_go_to_lower_index(spark):
    # A made-up visitor exactly between the two centers.
    feats = spark.createDataFrame([("g", [2.5, 2.0, 1.5])], "guid string, f array<double>")
    r = models.score_fixed_centers(feats, [(1.0, 1.0, 1.0), (4.0, 3.0, 2.0)]).first()
    assert r.cluster == 0 and abs(r.sq_dist - 3.5) < 1e-9


def test_decision_tree_beats_majority(spark, sf001, tmp_path):
    slow = read_table(spark, sf001, "slow_log")
    summary, text = models.decision_tree_slow_queries(slow, str(tmp_path / "tree"))
    r = summary.first()
    labels = models.slow_query_features(slow)
    train, test = labels.randomSplit([0.7, 0.3], seed=42)
    majority = 1.0 if train.agg({"label": "avg"}).first()[0] >= 0.5 else 0.0
    base = test.selectExpr(f"avg(CAST(label <> {majority} AS DOUBLE))").first()[0]
    assert r.train_rows + r.test_rows == labels.count()
    assert r.test_error <= base and "DecisionTreeClassificationModel" in text


def test_als_beats_global_mean_and_reloads(spark, sf001):
    scored = models.run_als_ratings(spark, sf001)
    assert models.rmse_ratio(scored) <= 0.9
    reload = models.run_model_save_reload(spark, sf001)
    assert reload.where("before <> after OR before IS NULL").count() == 0
    assert reload.count() == scored.count()


@pytest.fixture(scope="module")
def long_ids(spark, sf001, tmp_path_factory):
    """A data folder whose ratings have user and item ids beyond 32 bits, and its distinct pairs."""
    root = str(tmp_path_factory.mktemp("long_ids"))
    ratings = read_table(spark, sf001, "ratings").where("user_id <= 40")
    more = ratings.withColumns({"user_id": F.col("user_id") + 10**10, "item_id": F.col("item_id") - 10**11})
    ratings.union(more).write.parquet(f"{root}/ratings.parquet")
    return root, {(r.user_id, r.item_id) for r in ratings.union(more).collect()}


def test_ratings_with_long_ids_are_predicted(spark, long_ids):
    root, pairs = long_ids
    scored = models.run_als_ratings(spark, root)
    assert models.rmse_ratio(scored) <= 0.9
    assert sorted((r.user_id, r.item_id) for r in scored.collect()) == sorted(pairs)


def test_long_ids_get_recommendations(spark, long_ids):
    root, pairs = long_ids
    best = [(r.user_id, r.item_id) for r in models.run_item_recommendations(spark, root).collect()]
    users, items = map(set, zip(*pairs))
    assert len(set(best)) == len(best) == 10 * len(users)
    assert {u for u, _ in best} == users and {i for _, i in best} <= items and not pairs & set(best)


def test_model_with_long_ids_reloads(spark, long_ids):
    root, pairs = long_ids
    rows = models.run_model_save_reload(spark, root).collect()
    assert sorted((r.user_id, r.item_id) for r in rows) == sorted(pairs) and all(r.before == r.after for r in rows)


def test_split_is_partition_of_input(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    a = models.train_test_split(ratings, seed=5)
    b = models.train_test_split(ratings, seed=5)
    n = ratings.count()
    assert a.count() == n
    share = a.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 3 * (0.21 / n) ** 0.5
    assert a.drop("split").exceptAll(ratings.select("user_id", "item_id", "rating")).count() == 0
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_fixed_center_total_is_stored(spark, sf001, tmp_path):
    rows = models.run_kmeans_score_fixed_centers(spark, sf001, str(tmp_path / "s")).collect()
    total = spark.read.parquet(str(tmp_path / "s" / "total")).first().total_sq_dist
    assert abs(total - sum(r.sq_dist for r in rows)) < 1e-6 * max(1.0, total)
