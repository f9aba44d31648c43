"""Predictive jobs on the clean table: breach risk at opening time and weekly team forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions import is_finished, parse_ticket_time
from deskpulse.operators.reports import finished

CATEGORICAL = ("priority", "category", "assignment_group", "open_weekday", "open_hour")


def opening_features(clean: DataFrame) -> DataFrame:
    """What is known when a ticket opens: its labels and its opening weekday and hour."""
    opened = parse_ticket_time("opened_at")
    return clean.withColumn("_opened", opened).filter(F.col("_opened").isNotNull()).select(
        "sys_id",
        "priority",
        "category",
        "assignment_group",
        ((F.dayofweek("_opened") + 5) % 7 + 1).cast("string").alias("open_weekday"),
        F.hour("_opened").cast("string").alias("open_hour"),
        "sla_breached_recalc",
    )


def training_rows(clean: DataFrame) -> DataFrame:
    """Finished tickets with a known outcome, labelled 1.0 when they breached."""
    rows = opening_features(finished(clean)).filter(F.col("sla_breached_recalc").isNotNull())
    return rows.withColumn("label", (F.col("sla_breached_recalc") == "Yes").cast("double"))


def held_out(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Mark one fold of tickets, chosen by a hash of the key, as held out for evaluation."""
    return rows.withColumn("held_out", F.pmod(F.xxhash64("sys_id"), F.lit(folds)) == 0)


def breach_risk_pipeline(reg: float = 0.01) -> Pipeline:
    """One-hot encoded opening features into a regularised logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_breach_risk(clean: DataFrame, reg: float = 0.01) -> tuple[PipelineModel, DataFrame]:
    """Train the breach-risk model; return it and its held-out quality, one row per metric.

    Metrics: area under the ROC curve, accuracy at probability 0.5, the
    held-out breach rate (the accuracy of always answering the majority
    class is max(rate, 1 - rate)), and the row counts used.
    """
    rows = held_out(training_rows(clean))
    train = rows.filter(~F.col("held_out"))
    model = breach_risk_pipeline(reg).fit(train)
    scored = model.transform(rows.filter(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("breach_rate"),
        F.count(F.lit(1)).cast("double").alias("test_rows"),
    )
    train_rows = train.agg(F.count(F.lit(1)).cast("double").alias("train_rows"))
    longform = stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("auc").alias("metric"), F.lit(float(auc)).alias("value")),
                F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
                F.struct(F.lit("breach_rate").alias("metric"), F.col("breach_rate").alias("value")),
                F.struct(F.lit("test_rows").alias("metric"), F.col("test_rows").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    train_line = train_rows.select(F.lit("train_rows").alias("metric"), F.col("train_rows").alias("value"))
    return model, longform.unionByName(train_line)


def breach_risk(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Unfinished tickets with the probability that they breach, riskiest first."""
    scored = model.transform(opening_features(clean.filter(~F.coalesce(is_finished(), F.lit(False)))))
    risk = F.get(vector_to_array("probability"), F.lit(1)).alias("breach_risk")
    return scored.select("sys_id", "priority", "assignment_group", risk).orderBy(F.col("breach_risk").desc(), "sys_id")


def weekly_team_history(clean: DataFrame) -> DataFrame:
    """Tickets opened and mean recomputed hours per team and ISO week."""
    opened = parse_ticket_time("opened_at")
    src = clean.withColumn("_opened", opened).filter(F.col("_opened").isNotNull())
    return src.groupBy(
        "assignment_group", F.date_trunc("week", F.col("_opened")).cast("date").alias("week_start")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("tickets"),
        F.avg("calc_resolution_hrs").alias("mean_hours"),
    )


def resolution_hours_forecast(clean: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast tickets and mean hours per team for the `horizon` weeks after the data.

    Each team gets a least-squares linear trend over its weekly history,
    fitted in closed form from sums (one aggregation, no per-team model
    object); weeks without tickets count as zero volume.  Forecasts of
    volume are floored at zero.
    """
    hist = weekly_team_history(clean)
    span = hist.agg(F.min("week_start").alias("_lo"), F.max("week_start").alias("_hi"))
    # The data's first and last week: two values, fetched once.
    lo, hi = span.first()
    if lo is None:
        return clean.sparkSession.createDataFrame(
            [], "assignment_group string, week_start date, forecast_tickets double, forecast_mean_hours double"
        )
    total_weeks = (hi - lo).days // 7 + 1
    xi = F.floor(F.datediff("week_start", F.lit(lo)) / 7).cast("double")
    h = hist.withColumn("x", xi)
    fit = h.groupBy("assignment_group").agg(
        F.sum("tickets").alias("sy"),
        F.sum(F.col("x") * F.col("tickets")).alias("sxy"),
        F.count("mean_hours").alias("m"),
        F.sum("x").alias("mx"),
        F.sum(F.when(F.col("mean_hours").isNotNull(), F.col("x") * F.col("x"))).alias("mxx"),
        F.sum("mean_hours").alias("my"),
        F.sum(F.col("x") * F.col("mean_hours")).alias("mxy"),
        F.sum(F.when(F.col("mean_hours").isNotNull(), F.col("x"))).alias("mxh"),
    )
    n = float(total_weeks)
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    den = n * sxx - sx * sx
    vol_slope = F.when(F.lit(den) != 0, (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(den)).otherwise(0.0)
    vol_icpt = (F.col("sy") - vol_slope * F.lit(sx)) / F.lit(n)
    hden = F.col("m") * F.col("mxx") - F.col("mxh") * F.col("mxh")
    hrs_slope = F.when(hden != 0, (F.col("m") * F.col("mxy") - F.col("mxh") * F.col("my")) / hden).otherwise(0.0)
    hrs_icpt = F.when(F.col("m") > 0, (F.col("my") - hrs_slope * F.col("mxh")) / F.col("m"))
    coef = fit.select(
        "assignment_group",
        vol_slope.alias("vs"), vol_icpt.alias("vi"), hrs_slope.alias("hs"), hrs_icpt.alias("hi"),
    )
    ahead = coef.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    future_x = F.lit(float(total_weeks - 1)) + F.col("k")
    return ahead.select(
        "assignment_group",
        F.date_add(F.lit(hi), (F.col("k") * 7).cast("int")).alias("week_start"),
        F.greatest(F.lit(0.0), F.col("vi") + F.col("vs") * future_x).alias("forecast_tickets"),
        (F.col("hi") + F.col("hs") * future_x).alias("forecast_mean_hours"),
    ).orderBy("assignment_group", "week_start")
