"""Models learnt from the audit trail with Spark ML.

* Load duration: a linear model of log(seconds) on log(rows) and the
  destination table, trained on successful loads before a cut-off date.
* Task failure: a logistic model of failure on the earlier outcomes of the
  same file and the table's failure rate in the training period; earlier
  outcomes are running counts computed with the two-level ordered scan, so a
  file with a long history never becomes one window partition.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions import paths
from loadwright.functions.ordered import prefix_sum
from loadwright.operators.history import EVENT_ORDER, file_history
from loadwright.sources.tables import LoaderTables

CUTOFF = "2025-07-01"
# Table names are hashed to this many features, so the model does not grow with them.
TABLE_FEATURES = 1 << 14


def load_duration_model(t: LoaderTables, cutoff: str = CUTOFF) -> DataFrame:
    """Predict the duration of every successful load after ``cutoff`` from earlier ones."""
    h = file_history(t).where(
        (F.col("status") == "success") & (F.col("duration_seconds") > 0) & F.col("event_time").isNotNull()
    )
    h = h.withColumns(
        {
            "log_rows": F.log1p(F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("double")),
            "table_key": F.coalesce(F.concat_ws(".", "schema", "destination_table"), F.lit("")),
            "label": F.log(F.col("duration_seconds")),
            "_train": F.col("event_time") < F.lit(cutoff).cast("timestamp_ntz"),
        }
    )
    train = h.where("_train")
    test = h.where(~F.col("_train"))
    stages = [
        FeatureHasher(inputCols=["table_key"], outputCol="table_vec", numFeatures=TABLE_FEATURES),
        VectorAssembler(inputCols=["log_rows", "table_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select(
        "log_path",
        "line_no",
        F.col("duration_seconds").alias("actual_seconds"),
        F.exp("prediction").alias("predicted_seconds"),
    )


def _failure_features(t: LoaderTables) -> DataFrame:
    h = file_history(t).where(F.col("event_time").isNotNull())
    h = h.withColumns(
        {
            "failed": F.col("status") == "error",
            "_day": F.to_date("event_time"),
            "file_name": paths.base_name(F.col("file")),
        }
    )
    keys = ["file"]
    h = prefix_sum(h, keys, EVENT_ORDER, "_day", F.lit(1), "prev_loads", inclusive=False)
    h = prefix_sum(h, keys, EVENT_ORDER, "_day", F.col("failed").cast("int"), "prev_fails", inclusive=False)
    return h.withColumns(
        {
            "file_rate": (F.col("prev_fails") + F.lit(0.5)) / (F.col("prev_loads") + F.lit(1.0)),
            "has_history": (F.col("prev_loads") > 0).cast("double"),
            "log_prev": F.log1p(F.col("prev_loads").cast("double")),
            "label": F.col("failed").cast("double"),
        }
    )


def task_failure_model(t: LoaderTables, cutoff: str = CUTOFF) -> DataFrame:
    """Score every load after ``cutoff`` for its risk of failing."""
    h = _failure_features(t)
    is_train = F.col("event_time") < F.lit(cutoff).cast("timestamp_ntz")
    train = h.where(is_train)
    table_rate = train.groupBy("destination_table").agg(
        ((F.sum("label") + F.lit(0.5)) / (F.count(F.lit(1)) + F.lit(1.0))).alias("table_rate")
    )
    prior = train.agg(F.avg("label").alias("_p")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    h = h.join(table_rate, "destination_table", "left").withColumn(
        "table_rate", F.coalesce("table_rate", F.lit(prior))
    )
    assembler = VectorAssembler(
        inputCols=["file_rate", "has_history", "log_prev", "table_rate"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(h.where(is_train))
    scored = model.transform(h.where(~is_train))
    return scored.select(
        "log_path",
        "line_no",
        F.col("failed"),
        vector_to_array("probability")[1].alias("score"),
    )
