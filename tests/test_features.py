"""Student features and column reports against values worked out by hand."""

import math

from tillfold.operators import features as FE

SCORES = "student_id long, score_math double, score_english double, score_physics double"


def by_id(df, *columns):
    return {r["student_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_income_bands(spark):
    texts = ["4999999", "5,000,000 VND", "10.000.000", "10000001", "11.6 triệu", "7500000.0", "unknown", None]
    got = by_id(FE.with_income_level(spark.createDataFrame(list(enumerate(texts)), "student_id long, family_income string")), "family_income", "Income_Level")
    assert [got[i] for i in range(8)] == [
        (4999999, "Low"), (5000000, "Medium"), (10000000, "Medium"), (10000001, "High"),
        (116, "Low"), (75000000, "High"), (0, "Low"), (0, "Low"),
    ]


def test_age_bands(spark):
    texts = ["19", " 19.5 ", "22", "-22.1", "25", "100", "100.5", "twenty", None, "1e3"]
    got = by_id(FE.with_age_group(spark.createDataFrame(list(enumerate(texts)), "student_id long, age string")), "age", "age_group")
    assert [got[i] for i in range(10)] == [
        (19.0, "Teen"), (19.5, "Young Adult"), (22.0, "Young Adult"), (22.1, "Adult"), (25.0, "Adult"),
        (100.0, "Other"), (100.5, None), (0.0, "Teen"), (0.0, "Teen"), (0.0, "Teen"),
    ]


def test_attendance_bands(spark):
    texts = ["69.99", "70%", "84.99", "85.5 %", "100", "101%", "8.5.1", None]
    got = by_id(FE.with_attendance_category(spark.createDataFrame(list(enumerate(texts)), "student_id long, attendance string")), "attendance", "Attendance_Category")
    assert [got[i] for i in range(8)] == [
        (69.99, "Low"), (70.0, "Medium"), (84.99, "Medium"), (85.5, "High"), (100.0, "High"), (101.0, None), (0.0, "Low"), (0.0, "Low"),
    ]


def test_averages_index_and_excellence(spark):
    # 0.375 / 3 = 0.125 is a tie and goes to the even 0.12; 25.5 / 3 is just excellent.
    rows = [(0, 0.375, None, 0.0), (1, 8.5, 8.5, 8.5), (2, 8.5, 8.5, 8.25), (3, 10.0, 5.0, 0.25), (4, None, None, None)]
    df = FE.with_is_excellent(FE.with_performance_index(FE.with_average_score(spark.createDataFrame(rows, SCORES))))
    got = by_id(df, "score_english", "average_score", "Performance_Index", "Is_Excellent")
    assert got == {0: (0.0, 0.12, 0.15, 0), 1: (8.5, 8.5, 8.5, 1), 2: (8.5, 8.42, 8.43, 0), 3: (5.0, 5.08, 5.58, 0), 4: (0.0, 0.0, 0.0, 0)}


def test_scaling_keeps_or_clears_constant_columns(spark):
    rows = [(0, 2.0, 5.0, 0.0), (1, 4.0, 5.0, 1.0), (2, None, None, 3.0)]
    df = spark.createDataFrame(rows, SCORES)
    assert by_id(FE.minmax_scale(df, ["score_english", "score_physics", "absent"]), "score_english", "score_physics") == {
        0: (5.0, 0.0), 1: (5.0, 0.3333), 2: (None, 1.0)}
    assert by_id(FE.normalize_scores(df), *FE.SCORES) == {0: (0.0, 0.0, 0.0), 1: (1.0, 0.0, 0.33), 2: (None, 0.0, 1.0)}


def test_income_z_scores(spark):
    def scores(texts):
        df = spark.createDataFrame(list(enumerate(texts)), "student_id long, family_income string")
        got = by_id(FE.zscore_income(df), "family_income")
        return [got[i][0] for i in range(len(texts))]

    assert scores(["1", "3 VND", "7.500.000", None]) == [-1 / math.sqrt(2), 1 / math.sqrt(2), None, None]
    assert scores(["5", "5", None]) == [0.0, 0.0, 0.0]
    assert scores(["5", None]) == [None, None]
