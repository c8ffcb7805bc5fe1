"""Rule checks against rows worked out by hand."""

import time

from tillfold.operators import validation as V
from tillfold.operators.validation import Rule

SCHEMA = "student_id long, age string, status string"
ROWS = [
    (0, " 21 ", "FT"), (1, "17", "FULL-TIME"), (2, "30", " ft"), (3, "30.5", "FT"), (4, "twenty", "FT"),
    (5, None, "PT"), (6, "1e3", "PT"), (7, "20", None), (8, "20", "left"),
]
RULES = [
    Rule(1, "absent", min_value=5.0),
    Rule(2, "age", min_value=17.0, max_value=30.0),
    Rule(3, "status", mapping=(("FT", "Full-time"), ("PT", "Part-time")), allowed=("full-time", "Part-Time")),
]


def test_each_rule_kind(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    mapped = {r.student_id: r.status for r in V.rule_mapping(df, RULES).collect()}
    assert mapped == {0: "Full-time", 1: "FULL-TIME", 2: " ft", 3: "Full-time", 4: "Full-time", 5: "Part-time", 6: "Part-time", 7: None, 8: "left"}
    assert {r.student_id: r.age for r in V.rule_range(df, RULES).collect()} == {0: 21.0, 1: 17.0, 2: 30.0, 7: 20.0, 8: 20.0}
    assert {r.student_id: r.status for r in V.rule_allowed_values(df, RULES).collect()} == {1: "FULL-TIME"}


def test_first_failing_rule_is_named_and_the_rest_kept(spark):
    checked = V.check_rules(spark.createDataFrame(ROWS, SCHEMA), RULES)
    assert {r.student_id: r.rejected_by for r in checked.collect()} == {0: None, 1: None, 2: 3, 3: 2, 4: 2, 5: 2, 6: 2, 7: 3, 8: 3}


def test_mappings_of_one_column_follow_each_other(spark):
    rules = [Rule(1, "status", mapping=(("a", "b"), ("a", "z"))), Rule(2, "status", mapping=(("b", "c"),), allowed=("c",))]
    got = V.check_rules(spark.createDataFrame([(0, "", "a"), (1, "", "b"), (2, "", "z")], SCHEMA), rules)
    assert {r.student_id: (r.status, r.rejected_by) for r in got.collect()} == {0: ("c", None), 1: ("c", None), 2: ("z", 2)}


def test_two_hundred_rules_stay_cheap(spark):
    rules = [Rule(i, "age", min_value=float(i % 17), max_value=30.0, mapping=((f"x{i}", "20"),)) for i in range(200)]
    began = time.time()
    assert V.apply_rules(spark.createDataFrame(ROWS, SCHEMA), rules).count() == 5
    assert time.time() - began < 60
