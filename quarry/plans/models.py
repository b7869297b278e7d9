"""Model training and scoring with ``pyspark.ml``: itemsets, clusters, trees, factors, metrics.

Features are built with native aggregates; the trainers are Spark's
distributed estimators, so no table is ever gathered on one machine.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.operators.ids import assign_dense_ids
from quarry.operators.recommend import top_new_items
from quarry.operators.samples import row_draw
from quarry.sources.tables import read_table

# Default cluster centers for scoring visitors: (views, urls, days) on a log scale.
DEFAULT_CENTERS = [(1.0, 1.0, 1.0), (4.0, 3.0, 2.0)]
# A statement is slow from this many seconds on.
SLOW_SECONDS = 3.0


# --- frequent itemsets -------------------------------------------------------


def baskets(lines: DataFrame) -> DataFrame:
    """The set of distinct non-null items of every non-null order."""
    return (
        lines.where(F.col("ordernumber").isNotNull() & F.col("itemid").isNotNull())
        .groupBy("ordernumber")
        .agg(F.collect_set("itemid").alias("items"))
    )


def frequent_itemsets(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Itemsets contained in at least ceil(min_support x baskets) baskets (parallel FP-growth)."""
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets(lines))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


# --- visitor clusters ----------------------------------------------------------


def visitor_features(views: DataFrame) -> DataFrame:
    """Per visitor: ln(1 + views), ln(1 + distinct urls), ln(1 + distinct dates)."""
    agg = views.where(F.col("guid").isNotNull()).groupBy("guid").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("url").alias("urls"), F.count_distinct("date").alias("days")
    )
    return agg.select(
        "guid", F.array(F.log1p("views"), F.log1p("urls"), F.log1p("days")).alias("f")
    )


def _sq_dist(f, center) -> F.Column:
    return sum(((f[i] - F.lit(float(c))) * (f[i] - F.lit(float(c))) for i, c in enumerate(center)), F.lit(0.0))


def score_fixed_centers(features: DataFrame, centers: list[tuple[float, ...]]) -> DataFrame:
    """Nearest center (ties to the lower index) and squared distance, as native expressions."""
    dists = F.array(*[_sq_dist(F.col("f"), c) for c in centers])
    best = F.array_min(dists)
    return features.select(
        "guid",
        (F.array_position(dists, best) - 1).cast("int").alias("cluster"),
        best.alias("sq_dist"),
    )


def score_with_total(features: DataFrame, centers: list[tuple[float, ...]]) -> tuple[DataFrame, Observation]:
    """Fixed-center scores plus an observation that holds the total squared error once they are computed."""
    total = Observation()
    scored = score_fixed_centers(features, centers)
    return scored.observe(total, F.sum("sq_dist").alias("total_sq_dist")), total


def kmeans_visitors(features: DataFrame, k: int = 2, max_iter: int = 20, seed: int = 42,
                    starts: int = 5) -> DataFrame:
    """k-means over the visitor features, the best of several starts; per cluster its center, size and error.

    The features are computed once and kept for all starts.
    """
    data = features.select(array_to_vector("f").alias("features")).persist()
    fits = [KMeans(k=k, maxIter=max_iter, seed=seed + i).fit(data) for i in range(starts)]
    model = min(fits, key=lambda fit: fit.summary.trainingCost)
    data.unpersist()
    centers = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    scored = score_fixed_centers(features, centers)
    stats = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("sq_dist").alias("sse"))
    spark = features.sparkSession
    center_rows = spark.createDataFrame(
        [(i, list(c)) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )
    return center_rows.join(stats, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
    )


# --- regression and trees ------------------------------------------------------


def least_squares_no_intercept(df: DataFrame, x: str, y: str) -> DataFrame:
    """w minimizing sum (y - w x)^2, its mean squared error and the row count.

    The one-feature normal equation is solved exactly in one aggregate pass
    (sum xy / sum xx); the error takes a second pass.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    w = rows.select(F.sum(F.col("x") * F.col("y")) / F.sum(F.col("x") * F.col("x"))).scalar()
    return rows.agg(
        F.first(w).alias("weight"),
        F.avg(F.pow(F.col("y") - w * F.col("x"), 2)).alias("mse"),
        F.count(F.lit(1)).alias("rows"),
    )


def slow_query_features(slow: DataFrame) -> DataFrame:
    base = slow.where(F.col("query_time").isNotNull()).select(
        (F.col("query_time") >= SLOW_SECONDS).cast("double").alias("label"),
        F.col("lock_time").cast("double").alias("lock_time"),
        F.col("rows_sent").cast("double").alias("rows_sent"),
        F.col("rows_examined").cast("double").alias("rows_examined"),
        F.length("sql_text").cast("double").alias("sql_length"),
    ).na.fill(0.0)
    return VectorAssembler(
        inputCols=["lock_time", "rows_sent", "rows_examined", "sql_length"], outputCol="features"
    ).transform(base)


def decision_tree_slow_queries(slow: DataFrame, model_path: str, seed: int = 42,
                               min_gain: float = 0.01) -> tuple[DataFrame, str]:
    """Train a Gini tree (depth 5, 32 bins) on 70% of statements; test error on the rest.

    A split must lower Gini impurity by at least ``min_gain``; without that
    floor a depth-5 tree memorizes noise when the features say little about
    the label, and does worse than predicting the majority class.  The model
    is saved to ``model_path`` and the error is computed with the reloaded
    model.  Returns the one-row summary and the tree's description.
    """
    data = slow_query_features(slow)
    train, test = data.randomSplit([0.7, 0.3], seed=seed)
    tree = DecisionTreeClassifier(
        impurity="gini", maxDepth=5, maxBins=32, seed=seed, minInfoGain=min_gain
    ).fit(train)
    tree.write().save(model_path)
    loaded = DecisionTreeClassificationModel.load(model_path)
    spark = slow.sparkSession
    spark.createDataFrame([(loaded.toDebugString,)], "description string").coalesce(1).write.text(
        f"{model_path}_description")
    scored = loaded.transform(test)
    train_rows = train.select(F.count(F.lit(1))).scalar()
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("test_error"),
    ).select(train_rows.alias("train_rows"), "test_rows", "test_error")
    return summary, loaded.toDebugString


# --- factor models -------------------------------------------------------------


def pair_ratings(ratings: DataFrame) -> DataFrame:
    """Mean rating of every distinct (user, item) pair, rows with nulls dropped."""
    return (
        ratings.na.drop(subset=["user_id", "item_id", "rating"])
        .groupBy("user_id", "item_id")
        .agg(F.avg("rating").alias("rating"))
    )


def with_short_ids(pairs: DataFrame) -> DataFrame:
    """``pairs`` with int columns ``u`` and ``i`` for users and items, because ALS takes only 32-bit ids.

    Ids stay as they are if all of their column fit; otherwise each becomes its place among the sorted ids.
    """
    short = {"user_id": "u", "item_id": "i"}
    too_long = pairs.agg(*[F.count_if(F.col(c).try_cast("int").isNull()).alias(c) for c in short]).first()
    for column, name in short.items():
        if too_long[column]:
            ids = pairs.select(column).distinct().withColumn("wanted", F.lit(None).cast("long"))
            places = assign_dense_ids(ids, [column], "wanted", name)
            pairs = pairs.join(places.select(column, F.col(name).cast("int")), column)
        else:
            pairs = pairs.withColumn(name, F.col(column).cast("int"))
    return pairs


def train_als(pairs: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.01, seed: int = 42) -> ALSModel:
    """Explicit-feedback ALS over pairs with short ids."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="i", ratingCol="rating", seed=seed)
    return als.fit(pairs.select("u", "i", "rating"))


def als_predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Predictions for pairs with the short ids that the model was trained on."""
    return model.transform(pairs).select("user_id", "item_id", "rating", F.col("prediction").cast("double"))


def item_recommendations(ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every user, the ``k`` products they haven't rated that a factor model expects them to like best."""
    pairs = with_short_ids(pair_ratings(ratings))
    model = train_als(pairs)

    def factors(table: DataFrame, short: str, column: str) -> DataFrame:
        ids = pairs.select(F.col(short).alias("id"), column).distinct()
        return table.join(ids, "id").select(F.col(column).alias("id"), "features")

    return top_new_items(factors(model.userFactors, "u", "user_id"), factors(model.itemFactors, "i", "item_id"), ratings, k)


def run_item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return item_recommendations(read_table(spark, root, "ratings"))


def train_test_split(ratings: DataFrame, weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Every row of a table read from files tagged 'train' or 'test'; the same seed gives the same split."""
    share = weights[0] / sum(weights)
    return ratings.select("user_id", "item_id", "rating", F.when(row_draw(seed) < share, "train").otherwise("test").alias("split"))


def item_mean_predictions(ratings: DataFrame) -> DataFrame:
    """Each rating row with its item's mean rating as the prediction."""
    rows = ratings.where(F.col("rating").isNotNull())
    means = rows.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    return rows.join(means, "item_id")


def error_metrics(scored: DataFrame) -> DataFrame:
    """Mean squared error, and the share of rows whose prediction rounded to 0.5 misses the rating."""
    rounded = F.round(F.col("prediction") * 2) / 2
    return scored.agg(
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"),
        F.avg((rounded != F.col("rating")).cast("double")).alias("error_rate"),
    )


# --- jobs over a data folder -------------------------------------------------


def run_frequent_itemsets(spark, root):
    return frequent_itemsets(read_table(spark, root, "order_lines"))


def run_kmeans_visitors(spark, root):
    return kmeans_visitors(visitor_features(read_table(spark, root, "page_views")))


def run_kmeans_score_fixed_centers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Scores of all visitors, stored in ``<folder>/scores``; ``<folder>/total`` holds their total squared error."""
    folder = folder or work_path(spark, "center_scores")
    scored, total = score_with_total(visitor_features(read_table(spark, root, "page_views")), DEFAULT_CENTERS)
    scored.write.parquet(f"{folder}/scores")
    spark.createDataFrame([(total.get["total_sq_dist"],)], "total_sq_dist double").write.parquet(f"{folder}/total")
    return spark.read.schema(scored.schema).parquet(f"{folder}/scores")


def run_linear_regression_amount(spark, root):
    return least_squares_no_intercept(read_table(spark, root, "order_lines"), "number", "amount")


def run_decision_tree_slow_queries(spark: SparkSession, root: str) -> DataFrame:
    summary, _ = decision_tree_slow_queries(read_table(spark, root, "slow_log"), work_path(spark, "slow_tree"))
    return summary


def run_als_ratings(spark, root):
    pairs = with_short_ids(pair_ratings(read_table(spark, root, "ratings")))
    return als_predict(train_als(pairs), pairs)


def run_train_test_split(spark, root):
    return train_test_split(read_table(spark, root, "ratings"))


def run_model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    pairs = with_short_ids(pair_ratings(read_table(spark, root, "ratings")))
    model = train_als(pairs)
    path = work_path(spark, "als_model")
    model.write().save(path)
    loaded = ALSModel.load(path)
    before = als_predict(model, pairs).select("user_id", "item_id", F.col("prediction").alias("before"))
    after = als_predict(loaded, pairs).select("user_id", "item_id", F.col("prediction").alias("after"))
    return before.join(after, ["user_id", "item_id"])


def run_prediction_error_metrics(spark, root):
    return error_metrics(item_mean_predictions(read_table(spark, root, "ratings")))


def rmse_ratio(scored: DataFrame) -> float:
    """RMSE of the predictions over RMSE of predicting the global mean rating."""
    r = scored.agg(
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("m"), F.variance("rating").alias("v"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    base = r.v * (r.n - 1) / r.n
    return math.sqrt(r.m) / math.sqrt(base) if base > 0 else 0.0


# --- SQL stating each result (DuckDB dialect), checked by the tests ------------

FREQUENT_ITEMSETS_SQL = """
WITH b AS (SELECT DISTINCT ordernumber, itemid FROM order_lines WHERE ordernumber IS NOT NULL AND itemid IS NOT NULL),
     m AS (SELECT ceil(0.005 * count(DISTINCT ordernumber)) AS k FROM b),
     s1 AS (SELECT itemid AS a, count(*) AS c FROM b GROUP BY 1 HAVING count(*) >= (SELECT k FROM m)),
     s2 AS (SELECT x.itemid AS a, y.itemid AS b2, count(*) AS c FROM b x JOIN b y
              ON x.ordernumber = y.ordernumber AND x.itemid < y.itemid
            WHERE x.itemid IN (SELECT a FROM s1) AND y.itemid IN (SELECT a FROM s1)
            GROUP BY 1, 2 HAVING count(*) >= (SELECT k FROM m)),
     s3 AS (SELECT x.itemid AS a, y.itemid AS b2, z.itemid AS c3, count(*) AS c FROM b x
              JOIN b y ON x.ordernumber = y.ordernumber AND x.itemid < y.itemid
              JOIN b z ON x.ordernumber = z.ordernumber AND y.itemid < z.itemid
            WHERE (x.itemid, y.itemid) IN (SELECT (a, b2) FROM s2)
            GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT k FROM m))
SELECT [a] AS items, c AS freq FROM s1
UNION ALL SELECT [a, b2], c FROM s2
UNION ALL SELECT [a, b2, c3], c FROM s3
"""

KMEANS_SCORE_FIXED_CENTERS_SQL = """
WITH v AS (SELECT guid, ln(1 + count(*)) AS a, ln(1 + count(DISTINCT url)) AS b, ln(1 + count(DISTINCT date)) AS c
           FROM page_views WHERE guid IS NOT NULL GROUP BY guid),
     d AS (SELECT guid, (a - 1) ^ 2 + (b - 1) ^ 2 + (c - 1) ^ 2 AS d0, (a - 4) ^ 2 + (b - 3) ^ 2 + (c - 2) ^ 2 AS d1
           FROM v)
SELECT guid, CAST(CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS INTEGER) AS cluster, least(d0, d1) AS sq_dist FROM d
"""

LINEAR_REGRESSION_AMOUNT_SQL = """
WITH r AS (SELECT CAST(number AS DOUBLE) AS x, amount AS y FROM order_lines WHERE number IS NOT NULL AND amount IS NOT NULL),
     w AS (SELECT sum(x * y) / sum(x * x) AS weight FROM r)
SELECT w.weight, avg((y - w.weight * x) ^ 2) AS mse, count(*) AS rows FROM r, w GROUP BY w.weight
"""

PREDICTION_ERROR_METRICS_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
     m AS (SELECT item_id, avg(rating) AS p FROM r GROUP BY 1)
SELECT avg((r.rating - m.p) ^ 2) AS mse, avg(CASE WHEN round(m.p * 2) / 2 <> r.rating THEN 1.0 ELSE 0.0 END) AS error_rate
FROM r JOIN m ON r.item_id = m.item_id
"""
