"""Jobs over student records and their validation specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tillfold.operators import features as FE
from tillfold.operators import validation as V
from tillfold.operators.profiling import category_counts, column_stats
from tillfold.session import new_work_path, read_table, write_and_reload, write_counts, write_report

FEATURE_COLUMNS = (
    "student_id",
    "family_income",
    "Income_Level",
    "age",
    "age_group",
    "score_math",
    "score_english",
    "score_physics",
    "average_score",
    "Performance_Index",
    "Is_Excellent",
    "attendance",
    "Attendance_Category",
    "status",
    "major",
)


def students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_records")


def rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored specs; a missing spec table is an error, not a warning."""
    path = f"{tables_dir.rstrip('/')}/rule_specs.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"validation spec table not found: {path}") from err


def student_rules(spark: SparkSession, tables_dir: str, target: str = "student_records") -> list[V.Rule]:
    return V.load_rules(rule_table(spark, tables_dir), target)


def mapped_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.rule_mapping(students(spark, tables_dir), student_rules(spark, tables_dir))


def ranged_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.rule_range(students(spark, tables_dir), student_rules(spark, tables_dir))


def allowed_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.rule_allowed_values(students(spark, tables_dir), student_rules(spark, tables_dir))


def validated_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students that pass every spec; reports how many."""
    return _passing(V.check_rules(students(spark, tables_dir), student_rules(spark, tables_dir)), "apply_rules")


def _passing(checked: DataFrame, job: str) -> DataFrame:
    """Rows that no rule rejects; reports the rows kept and rejected."""
    kept = F.col(V.REJECTED_BY).isNull()
    counts = checked.agg(F.count_if(kept), F.count_if(~kept)).first()
    write_counts(checked.sparkSession, job, rows_kept=counts[0], rows_rejected=counts[1])
    return checked.where(kept).drop(V.REJECTED_BY)


def validated_student_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Specs first, then every derived feature on the surviving rows; reports how many survive."""
    checked = V.check_rules(students(spark, tables_dir), student_rules(spark, tables_dir))
    return FE.student_features(_passing(checked, "student_validation_run")).select(*FEATURE_COLUMNS)


def student_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every derived feature on all raw records, nothing dropped."""
    return FE.student_features(students(spark, tables_dir)).select(*FEATURE_COLUMNS)


def income_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.with_income_level(students(spark, tables_dir)).select("student_id", "family_income", "Income_Level")


def age_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.with_age_group(students(spark, tables_dir)).select("student_id", "age", "age_group")


def average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.with_average_score(students(spark, tables_dir)).select(
        "student_id", "score_math", "score_english", "score_physics", "average_score"
    )


def performance_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.with_performance_index(students(spark, tables_dir)).select("student_id", "Performance_Index")


def excellence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.with_is_excellent(FE.with_average_score(students(spark, tables_dir))).select(
        "student_id", "average_score", "Is_Excellent"
    )


def attendance_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.with_attendance_category(students(spark, tables_dir)).select(
        "student_id", "attendance", "Attendance_Category"
    )


def scaled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.minmax_scale(students(spark, tables_dir), ["score_english", "score_physics"]).select(
        "student_id", "score_english", "score_physics"
    )


def normalized_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.normalize_scores(students(spark, tables_dir)).select("student_id", *FE.SCORES)


def income_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.zscore_income(students(spark, tables_dir)).select("student_id", "family_income")


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = FE.student_features(students(spark, tables_dir))
    return category_counts(
        labelled,
        {
            "Income_Level": FE.INCOME_LABELS,
            "age_group": FE.AGE_LABELS,
            "Is_Excellent": ("0", "1"),
            "Attendance_Category": FE.ATTENDANCE_LABELS,
        },
    )


def score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_stats(students(spark, tables_dir), FE.SCORES)


def invoice_rule_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines checked against the invoice specs; ``rejected_by`` holds
    the first failing rule, null for passing rows."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return V.check_rules(lines, student_rules(spark, tables_dir, "invoice_lines"))


def passing_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that pass the invoice specs. The others are written to the report
    ``quarantine`` with the rule that rejected them, and both are counted."""
    checked = write_and_reload(invoice_rule_results(spark, tables_dir), new_work_path(spark, "checked-lines"))
    write_report(checked.where(F.col(V.REJECTED_BY).isNotNull()), "invoice_rule_check", "quarantine")
    return _passing(checked, "invoice_rule_check")
