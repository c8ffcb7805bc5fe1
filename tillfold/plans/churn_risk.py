"""Which customers are likely to stop buying: learned from who stopped in the last 90 days."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.operators.sales_reports import timed_lines
from tillfold.operators.segmentation import stratified_split
from tillfold.plans.invoice_jobs import invoice_lines
from tillfold.session import new_work_path, write_and_reload, write_report

HORIZON_DAYS = 90
SIGNALS = ("quiet", "overdue", "lines", "days", "spent", "lately", "known")
RESULT = ("CustomerID", "as_of", "part", "Recency", "Frequency", "Monetary", "lost", "risk")


def snapshot(lines: DataFrame, as_of: Column) -> DataFrame:
    """Per customer with lines up to ``as_of``: what was known then, and whether any line follows."""
    past = F.col("time") <= as_of

    def seen(value: Column) -> Column:
        return F.when(past, value)

    def days_to(time: str) -> Column:
        return F.extract(F.lit("DAY"), as_of - F.col(time)).cast("long")

    recent = past & (F.col("time") > as_of - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS"))
    known = lines.groupBy("CustomerID").agg(
        F.max(seen(F.col("time"))).alias("last"),
        F.min(seen(F.col("time"))).alias("first"),
        F.count_if(past).alias("Frequency"),
        F.coalesce(F.sum(seen(F.col("TotalAmount"))), F.lit(0.0)).alias("Monetary"),
        F.count_if(recent).alias("recent"),
        F.count_distinct(seen(F.to_date("time"))).alias("active_days"),
        (F.max("time") <= as_of).alias("lost"),
    ).where("Frequency > 0")
    known = known.withColumns({"as_of": as_of, "Recency": days_to("last"), "age": days_to("first")})
    usual_pause = (F.col("age") - F.col("Recency") + 1) / F.col("active_days")
    return known.withColumns({
        "quiet": F.log1p("Recency"),
        "overdue": F.log1p(F.col("Recency") / usual_pause),
        "lines": F.log1p("Frequency"),
        "days": F.log1p("active_days"),
        "spent": F.log1p(F.greatest("Monetary", F.lit(0.0))),
        "lately": F.log1p("recent"),
        "known": F.log1p("age"),
    })


def churn_risk(lines: DataFrame, model_path: str, job: str = "churn_risk_run") -> DataFrame:
    """Every customer at two times: 90 days before the end of the data, where it is known who bought
    again, and at the end. ``risk`` is the estimated chance of no line in the following 90 days.

    The model is fitted on the 'train' part of the earlier snapshot and saved at ``model_path``; its
    accuracy on the 'test' part is reported. Copies, guests and lines without a time are left out.
    """
    spark = lines.sparkSession
    rows = timed_lines(lines.dropDuplicates()).where("CustomerID IS NOT NULL").select("CustomerID", "time", "TotalAmount")
    rows = write_and_reload(rows, new_work_path(spark, "customer-lines"))
    end = F.lit(rows.agg(F.max("time")).first()[0]).cast("timestamp_ntz")
    before = stratified_split(snapshot(rows, end - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")), label="lost")
    before = write_and_reload(before, new_work_path(spark, "snapshot"))
    now = snapshot(rows, end).withColumns({"lost": F.lit(None).cast("boolean"), "part": F.lit("now")})
    both = before.unionByName(now.select(before.columns))

    train = before.where("part = 'train'").withColumn("label", F.col("lost").cast("double"))
    classes = train.agg(F.count("*").alias("n"), F.avg("label").alias("share")).first()
    if not classes.n or classes.share in (0.0, 1.0):  # nothing to tell apart
        return both.withColumn("risk", F.lit(0.5 if classes.share is None else classes.share)).select(*RESULT)
    stages = [
        VectorAssembler(inputCols=list(SIGNALS), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.01),
    ]
    Pipeline(stages=stages).fit(train).write().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(both).withColumn("risk", vector_to_array("probability")[1])
    right = (F.col("risk") >= 0.5) == F.col("lost")
    write_report(scored.where("part = 'test'").agg(F.count("*").alias("customers"), F.avg(right.cast("double")).alias("accuracy")), job, "held_out")
    return scored.select(*RESULT)


def churn_risk_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk that each customer stops buying, with a model fitted to the customers who did."""
    return churn_risk(invoice_lines(spark, tables_dir), new_work_path(spark, "churn-model"))
