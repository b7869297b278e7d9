"""Small worked examples with known answers, built as rows by the tests."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.operators.joins import cogroup
from quarry.plans import extras, files, models, sales, staff

LINES = "ordernumber string, rownum int, itemid string, number int, price double, amount double"


def test_item_peaks_add_up_over_orders(spark):
    # Two orders of lamps peak at 20 and 5; the rug's only order peaks at 8.
    rows = [("o1", 1, "lamp", 2, 10.0, 20.0), ("o1", 2, "lamp", 1, 10.0, 10.0), ("o2", 1, "lamp", 1, 5.0, 5.0), ("o2", 2, "rug", 1, 8.0, 8.0)]
    got = {r.itemid: float(r.peak_total) for r in sales.item_peak_line_total(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {"lamp": 25.0, "rug": 8.0}


def test_mean_skips_missing_salaries(spark):
    emp = spark.createDataFrame([(10, 1200.0), (10, None), (10, 1800.0), (20, 700.0)], "deptno bigint, sal double")
    assert {r.deptno: r.mean_sal for r in extras.mean_salary_by_dept(emp).collect()} == {10: 1500.0, 20: 700.0}


def test_selectivity(spark):
    r = staff.column_selectivity(spark.range(50).select((F.col("id") % 10).alias("v"))).first()
    assert (r.rows, r.distinct_values, r.selectivity) == (50, 10, 0.2)


def test_ages_that_are_no_numbers(spark):
    values = ["41", "n/a", "19", "20 years"]
    log = spark.createDataFrame([("k", "info", "age", i, i, "put", v) for i, v in enumerate(values)],
                                "row_key string, family string, qualifier string, ts bigint, seq bigint, op string, value string")
    r = C.sum_with_rejects(log).first()
    assert (r.total, r.accepted, r.rejects) == (60, 2, ["20 years", "n/a"])


def test_last_digit_buckets(spark):
    df = spark.createDataFrame([("SO10",), ("SO19",), ("SO7",), ("SOX",), (None,)], "k string")
    assert [r[0] for r in df.select(files.last_digit_bucket("k", 4)).collect()] == [0, 1, 3, None, None]


def test_interval_addition(spark):
    from quarry.functions.dates import strict_date

    emp = spark.createDataFrame([(1, "2018-10-31"), (2, "2018-10-32")], "empno bigint, hiredate string")
    got = {r.empno: r.probation_end for r in staff.probation_end_dates(emp, 1).collect()}
    assert str(got[1]) == "2018-11-01" and got[2] is None
    assert emp.select(strict_date("hiredate")).collect()[1][0] is None


def test_cogroup_keeps_keys_of_either_side(spark):
    shops = spark.createDataFrame([(5, "north"), (5, "south"), (9, "east")], "k int, v string")
    vans = spark.createDataFrame([(5, "van"), (6, "truck")], "k int, v string")
    got = {r.k: (sorted(r.left), r.right) for r in cogroup(shops, vans, "k", "v", "v", "left", "right").collect()}
    assert got == {5: (["north", "south"], ["van"]), 6: ([], ["truck"]), 9: (["east"], [])}


def test_itemsets_of_breakfast_baskets(spark):
    # Made-up baskets; at half of four baskets an itemset needs two of them.
    baskets = ["bread butter jam", "bread butter", "tea jam", "tea bread"]
    rows = [(f"o{i}", n, item, 1, 1.0, 1.0) for i, b in enumerate(baskets) for n, item in enumerate(b.split())]
    got = {tuple(r.items): r.freq for r in models.frequent_itemsets(spark.createDataFrame(rows, LINES), 0.5).collect()}
    assert got == {("bread",): 3, ("butter",): 2, ("jam",): 2, ("tea",): 2, ("bread", "butter"): 2}


def test_kmeans_on_two_far_pairs(spark):
    feats = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [0.0, 3.0]), ("c", [50.0, 10.0]), ("d", [54.0, 10.0])], "guid string, f array<double>")
    out = sorted(models.kmeans_visitors(feats).collect(), key=lambda r: r.center[0])
    assert [list(r.center) for r in out] == [[0.0, 2.0], [52.0, 10.0]] and sum(r.sse for r in out) == pytest.approx(10.0)
    probe = spark.createDataFrame([("p", [40.0, 0.0])], "guid string, f array<double>")
    assert models.score_fixed_centers(probe, [tuple(r.center) for r in out]).first().cluster == 1
