"""Reports that look for causes: what errors have in common, since when a model is slow, who fills a warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runsight.functions.tags import is_monitored, parse_tag
from runsight.operators.staging import latest_record, micros_between, ts

BLANKS = " \t\n\r\f\x0b"
SECOND = 1_000_000
EPOCH = "1970-01-01 00:00:00"


def error_signature(message: Column) -> Column:
    """The wording of an error message without what differs between its occurrences.

    It comes from the first line that isn't blank, or from the next one if the
    first is a heading that ends in a colon. Quoted texts, and words that hold
    a digit, an underscore or a dot within them, become ``*``. A blank message
    has none.
    """
    lines = F.filter(F.transform(F.split(message, r"\r\n|\r|\n"), lambda x: F.btrim(x, F.lit(BLANKS))), lambda x: x != "")
    first, second = F.get(lines, F.lit(0)), F.get(lines, F.lit(1))
    line = F.when(first.endswith(":"), F.coalesce(second, first)).otherwise(first)
    unquoted = F.regexp_replace(F.lower(line), r"'[^']*'", "*")
    general = F.regexp_replace(unquoted, r"(?<!\S)(?=\S*(?:[0-9_]|\.\S))\S+", "*")
    return F.btrim(F.regexp_replace(general, r"\s+", " "))


def group_error_messages(staged: DataFrame, new_since) -> DataFrame:
    """Failed statements by the wording of their error: how many, in how many models, since when."""
    failed = staged.filter(F.col("execution_status") == "FAIL")
    return (
        failed.groupBy(error_signature(F.col("error_message")).alias("signature"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.countDistinct("dbt_model_name").alias("models"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
        .withColumn("is_new", F.col("first_seen") >= ts(new_since))
    )


def score_failure_categories(incidents: DataFrame, labels: DataFrame) -> DataFrame:
    """How often each assigned failure category meets each category that engineers gave the same statements.

    ``labels`` holds one ``label`` per ``query_id``. ``share`` is the part of
    the category's labelled incidents.
    """
    pairs = incidents.join(labels, "query_id").groupBy("failure_category", "label").agg(F.count(F.lit(1)).alias("incidents"))
    return pairs.withColumn("share", F.col("incidents") / F.sum("incidents").over(Window.partitionBy("failure_category")))


def find_slowdown_onset(daily: DataFrame, least_days: int = 3, slower: float = 1.25) -> DataFrame:
    """The day that best splits each model's daily median durations in two levels.

    ``daily`` has one row per ``dbt_model_name`` and ``run_date`` with the
    median ``seconds``. Levels are logarithms, so a doubling weighs the same for
    short and long models. Each part has at least ``least_days`` days; the split
    with the smallest squared distance from the parts' means wins, the earliest
    of equal ones. Models with too few days or the same level on all drop out.
    """
    model = Window.partitionBy("dbt_model_name")
    earlier = model.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the overall mean keep the sums of squares small and exact.
    levels = daily.withColumn("log", F.ln("seconds")).withColumn("mean", F.avg("log").over(model))
    summed = levels.withColumn("level", F.col("log") - F.col("mean")).withColumns(
        {
            "days": F.count("log").over(model),
            "spread": F.max("log").over(model) - F.min("log").over(model),
            "total": F.sum(F.col("level") * F.col("level")).over(model),
            "days_before": F.count("log").over(earlier),
            "sum_before": F.sum("level").over(earlier),
        }
    )
    days_after = F.col("days") - F.col("days_before")
    before, after = F.col("sum_before") / F.col("days_before"), -F.col("sum_before") / days_after
    splits = summed.filter((F.col("days_before") >= least_days) & (days_after >= least_days) & (F.col("spread") > 0)).select(
        "dbt_model_name",
        "run_date",
        F.exp(F.col("mean") + before).alias("seconds_before"),
        F.exp(F.col("mean") + after).alias("seconds_after"),
        ((before * before * F.col("days_before") + after * after * days_after) / F.col("total")).alias("explained_share"),
    )
    # Rounding makes sums equal that differ by the order of additions only.
    rank = F.struct(F.round("explained_share", 11), -F.unix_date("run_date"))
    best = splits.groupBy("dbt_model_name").agg(F.max_by(F.struct("*"), rank).alias("best"))
    return best.select(
        "dbt_model_name",
        F.col("best.run_date").alias("changed_on"),
        "best.seconds_before",
        "best.seconds_after",
        "best.explained_share",
        (F.col("best.seconds_after") > slower * F.col("best.seconds_before")).alias("is_slower"),
    )


def _micros(time: Column) -> Column:
    return micros_between(ts(EPOCH), time)


def _sliced(spans: DataFrame, seconds: int) -> DataFrame:
    """Cut spans (``begin`` up to, not including, ``end``, in microseconds) at multiples of ``seconds``, numbered ``slice``."""
    width = seconds * SECOND
    numbers = F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))
    return spans.filter("begin < end").withColumn("slice", F.explode(numbers)).withColumns(
        {"begin": F.greatest("begin", F.col("slice") * width), "end": F.least("end", (F.col("slice") + 1) * width)}
    )


def warehouse_busy_time(history: DataFrame) -> DataFrame:
    """How long each warehouse worked in each clock hour, on how many statements at once, and the project's part.

    All statements of the log count, each with its final record, from the end of
    their wait in the queue. Starts and ends are summed per instant before an
    hour's instants are put in order, so a busy hour stays small.
    """
    final = latest_record(history.select("query_id", "warehouse_name", "start_time", "end_time", "queued_overload_time", "query_tag"))
    spans = final.filter(F.col("warehouse_name").isNotNull()).select(
        "warehouse_name",
        (_micros(F.col("start_time")) + F.coalesce("queued_overload_time", F.lit(0)) * 1000).alias("begin"),
        _micros(F.col("end_time")).alias("end"),
        F.coalesce(is_monitored(parse_tag(F.col("query_tag"))), F.lit(False)).cast("long").alias("project"),
    )
    edges = F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.col("project").alias("project_change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), (-F.col("project")).alias("project_change")),
    )
    instants = (
        _sliced(spans, 3600)
        .select("warehouse_name", "slice", F.explode(edges).alias("edge"))
        .groupBy("warehouse_name", "slice", "edge.at")
        .agg(F.sum("edge.change").alias("change"), F.sum("edge.project_change").alias("project_change"))
    )
    hour = Window.partitionBy("warehouse_name", "slice").orderBy("at")
    running = instants.select(
        "warehouse_name",
        "slice",
        F.sum("change").over(hour).alias("statements"),
        F.sum("project_change").over(hour).alias("project"),
        (F.lead("at").over(hour) - F.col("at")).alias("time"),
    )
    return running.groupBy("warehouse_name", "slice").agg(
        (F.sum(F.when(F.col("statements") > 0, F.col("time"))) / SECOND).alias("busy_seconds"),
        (F.sum(F.col("statements") * F.col("time")) / SECOND).alias("statement_seconds"),
        (F.sum(F.col("project") * F.col("time")) / SECOND).alias("project_seconds"),
        F.max("statements").alias("peak_statements"),
    ).select(
        "warehouse_name",
        (ts(EPOCH) + F.make_dt_interval(hours=F.col("slice").cast("int"))).alias("run_hour"),
        "busy_seconds",
        "statement_seconds",
        "project_seconds",
        "peak_statements",
    )


def queue_blockers(staged: DataFrame) -> DataFrame:
    """Per warehouse and model: how many statements waited in the queue while the model's ran, and for how long.

    A wait counts once for each statement that runs during it. Waits and runs
    are cut into minutes and meet by warehouse and minute, so a statement is
    paired only with those that were there at about the same time.
    """
    queued = (F.coalesce("queued_overload_seconds", F.lit(0)) * SECOND).cast("long")
    start = _micros(F.col("start_time"))
    placed = staged.filter(F.col("warehouse_name").isNotNull())
    waits = placed.filter("had_queue_wait").select("query_id", "warehouse_name", start.alias("begin"), (start + queued).alias("end"))
    runs = placed.select("warehouse_name", "dbt_model_name", (start + queued).alias("begin"), _micros(F.col("end_time")).alias("end"))
    waiting = _sliced(waits, 60).withColumnsRenamed({"begin": "wait_begin", "end": "wait_end"})
    overlap = F.least("end", "wait_end") - F.greatest("begin", "wait_begin")
    return (
        _sliced(runs, 60)
        .join(waiting, ["warehouse_name", "slice"])
        .withColumn("overlap", overlap)
        .filter("overlap > 0")
        .groupBy("warehouse_name", "dbt_model_name")
        .agg(F.countDistinct("query_id").alias("blocked_statements"), (F.sum("overlap") / SECOND).alias("blocked_seconds"))
    )
