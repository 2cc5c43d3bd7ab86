"""Learning failure categories from on-call triage labels, and text-model backends.

The classifier is a Spark ML pipeline (tokenizer, hashed term counts, multinomial
logistic regression) over the incident's error text, its flags and the rule
category, so it learns where triage disagrees with the rules. Training and
scoring are distributed; nothing is collected but the model coefficients.

A *backend* is any ``DataFrame -> DataFrame`` that adds ``model_category`` (for
classification) or ``model_fix`` (for fix suggestions). ``classify_incidents``
and ``suggest_fixes`` validate what a backend returns and fall back to the
rules, so a model can never store a label outside the ten categories.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from runsight.operators.incidents import FAILURE_CATEGORIES, FIX_TEMPLATES, rule_category

log = logging.getLogger(__name__)

HOLDOUT_PREFIXES = ("e", "f")


def normalise_labels(labels: DataFrame) -> DataFrame:
    """The current triage label per statement, normalised to a category name.

    Text is trimmed, lower-cased and inner blanks become underscores. The latest
    ``labeled_at`` wins, of equal ones the first by name. Statements whose
    current label is none of the ten categories are dropped.
    """
    text = F.regexp_replace(F.col("failure_category"), r"^\s+|\s+$", "")
    named = labels.select("query_id", "labeled_at", F.regexp_replace(F.lower(text), r"\s+", "_").alias("label"))
    w = Window.partitionBy("query_id").orderBy(F.col("labeled_at").desc_nulls_last(), F.col("label").asc_nulls_last())
    latest = named.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return latest.select("query_id", "label").filter(F.col("label").isin(FAILURE_CATEGORIES))


def feature_text() -> Column:
    """The text the classifier reads: rule category, status, flags and error message."""
    flags = F.concat_ws(
        " ",
        F.concat(F.lit("rule_"), rule_category()),
        F.concat(F.lit("status_"), F.coalesce(F.lower(F.col("execution_status")), F.lit("none"))),
        F.when(F.col("slow_run_flag").isNotNull(), F.concat(F.lit("flag_"), F.col("slow_run_flag"))),
        F.when(F.col("has_spill") == F.lit(True), F.lit("flag_spill")),
        F.when(F.col("had_queue_wait") == F.lit(True), F.lit("flag_queue")),
    )
    return F.concat_ws(" ", flags, F.lower(F.coalesce(F.col("error_message"), F.lit(""))))


def is_holdout(incident_id: Column) -> Column:
    return F.substring(incident_id, 1, 1).isin(*HOLDOUT_PREFIXES)


def train(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Fit the pipeline on rows with ``text`` and ``label``."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=features),
            LogisticRegression(featuresCol="features", labelCol="label_idx", maxIter=100, regParam=0.01,
                               family="multinomial"),
        ]
    )
    fitted = pipeline.fit(labelled)
    labels = fitted.stages[0].labels
    return PipelineModel(stages=fitted.stages + [IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)])


def predict(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Adds ``predicted_category`` (always one of the ten, falling back to the rules)."""
    scored = model.transform(incidents.withColumn("text", feature_text()))
    pred = F.col("predicted_category")
    return scored.withColumn(
        "predicted_category", F.when(pred.isin(FAILURE_CATEGORIES), pred).otherwise(rule_category())
    ).drop("text", "tokens", "features", "rawPrediction", "probability", "prediction", "label_idx")


def train_incident_classifier(incidents: DataFrame, labels: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Train on labelled incidents outside the hold-out and score every incident.

    Returns the model, ``(query_id, predicted_category)`` for all incidents, and
    a one-row hold-out report ``(holdout_rows, correct, accuracy)``.
    """
    labelled = incidents.join(normalise_labels(labels), "query_id").withColumn("text", feature_text())
    model = train(labelled.filter(~is_holdout(F.col("incident_id"))))
    predictions = predict(model, incidents)
    held = predict(model, labelled.drop("text").filter(is_holdout(F.col("incident_id"))))
    report = held.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.count_if(F.col("predicted_category") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("holdout_rows")).cast("double"))
    return model, predictions.select("query_id", "predicted_category"), report


def model_classifier(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """A classification backend from a fitted pipeline: adds ``model_category``."""

    def backend(df: DataFrame) -> DataFrame:
        return predict(model, df).withColumnRenamed("predicted_category", "model_category")

    return backend


def pandas_fix_backend(generate: Callable[[pd.DataFrame], pd.Series]) -> Callable[[DataFrame], DataFrame]:
    """Wrap a batch text generator as a fix backend.

    ``generate`` receives a pandas frame with ``prompt`` and the incident columns
    for one Arrow batch and returns one text per row. It runs inside
    ``mapInPandas`` on the executors, batch by batch.
    """

    def backend(df: DataFrame) -> DataFrame:
        schema = StructType(df.schema.fields + [StructField("model_fix", StringType(), True)])

        def run(batches):
            for pdf in batches:
                pdf = pdf.copy()
                pdf["model_fix"] = generate(pdf).astype(object)
                yield pdf

        return df.mapInPandas(run, schema)

    return backend


def template_generator(pdf: pd.DataFrame) -> pd.Series:
    """A small deterministic stand-in for a text model: the category's advice, made specific.

    Names the model and warehouse from the incident; used when no model is supplied.
    """
    def one(row) -> str | None:
        cat = row.get("failure_category")
        if cat is None or cat not in FIX_TEMPLATES:
            return None
        model = row.get("dbt_model_name") or "the model"
        wh = row.get("warehouse_name") or "its warehouse"
        return f"For {model} on {wh}: {FIX_TEMPLATES[cat]}"

    return pdf.apply(one, axis=1)
