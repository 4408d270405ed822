"""Learned models over the clean layoff table.

* ``industry_imputation``: a back-off frequency model.  A row's industry is
  predicted as the most frequent training industry of the same company, else
  of the same location and country, else of the country, else overall (ties
  go to the smallest label).  Companies usually keep one industry, so the
  company level carries most of the accuracy; each level is one grouped
  count, so training is a handful of aggregations.
* ``shutdown_risk``: a Spark ML logistic regression on what is known of a
  company up to a day, for the chance of a full shutdown in the year after.
* ``monthly_forecast``: a recent level times a seasonal factor per series
  (overall and per country), both from all months.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.text import CI_AI, ci
from tidyspark.operators.grouping import group_collated
from tidyspark.plans.reports import monthly_totals

HOLDOUT_DAYS = (7, 14, 21, 28)


def _is_holdout(date_col: str = "date"):
    return F.coalesce(F.dayofmonth(date_col).isin(*HOLDOUT_DAYS), F.lit(False))


def _most_frequent(train: DataFrame, keys: list[str], collation: str | None) -> DataFrame:
    """Most frequent industry per key (ties: smallest label), keys collated."""
    counts = group_collated(train, [*keys, "industry"], {"_n": ("count", "*")}, collation)
    w = Window.partitionBy(*[ci(k, collation) if k != "industry" else F.col(k) for k in keys]).orderBy(
        F.col("_n").desc(), F.col("industry")
    )
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*keys, "industry")


def industry_imputation(clean: DataFrame, collation: str | None = CI_AI) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns (predictions, model table, holdout accuracy).

    The model table holds every level's most frequent industry (level,
    company, location, country, industry), so it can be saved and applied
    to new rows with the same back-off.

    Predictions cover holdout rows (labelled rows dated on days 7, 14, 21 or
    28, never used in training) and rows whose industry is NULL.
    """
    labelled = clean.where(F.col("industry").isNotNull())
    train = labelled.where(~_is_holdout())
    levels = [["company"], ["location", "country"], ["country"], []]
    tables = []
    for i, keys in enumerate(levels):
        if keys:
            top = _most_frequent(train, keys, collation)
        else:
            top = group_collated(train, ["industry"], {"_n": ("count", "*")}, collation).orderBy(
                F.col("_n").desc(), "industry"
            ).limit(1).select("industry")
        tables.append((keys, top.withColumnRenamed("industry", f"_p{i}")))
    targets = clean.where(F.col("industry").isNull() | (F.col("industry").isNotNull() & _is_holdout())).select(
        "company", "location", "country", "date", F.col("industry").alias("true_industry"),
        (F.col("industry").isNotNull()).alias("is_holdout"),
    )
    scored = targets
    for i, (keys, top) in enumerate(tables):
        if keys:
            renamed = top.withColumnsRenamed({k: f"_{k}{i}" for k in keys})
            cond = [ci(scored[k], collation).eqNullSafe(ci(renamed[f"_{k}{i}"], collation)) for k in keys]
            scored = scored.join(renamed, cond, "left").drop(*[f"_{k}{i}" for k in keys])
        else:
            # the overall most frequent label is a single value
            overall_label = top.first()
            scored = scored.withColumn(f"_p{i}", F.lit(overall_label[0] if overall_label else None).cast("string"))
    predicted = F.coalesce(*[F.col(f"_p{i}") for i in range(len(levels))])
    predictions = scored.select("company", "location", "date", "true_industry", "is_holdout",
                                predicted.alias("predicted_industry"))
    baseline = _most_frequent(train, ["country"], collation).withColumnRenamed("industry", "_base")
    overall_row = tables[-1][1].first()
    overall_label = F.lit(overall_row[0] if overall_row else None).cast("string")
    hold = clean.where(F.col("industry").isNotNull() & _is_holdout()).select("company", "location", "date", "country",
                                                                            F.col("industry").alias("true_industry"))
    with_base = hold.join(baseline, ci(hold["country"], collation).eqNullSafe(ci(baseline["country"], collation)), "left") \
        .drop(baseline["country"]).withColumn("_base", F.coalesce("_base", overall_label))
    model_hits = predictions.where("is_holdout").select(
        (ci("predicted_industry", collation) == ci("true_industry", collation)).alias("_hit")
    )
    accuracy = model_hits.agg(F.avg(F.col("_hit").cast("double")).alias("accuracy")).select(
        F.lit("model").alias("predictor"), "accuracy"
    ).unionByName(
        with_base.agg(
            F.avg((ci("_base", collation) == ci("true_industry", collation)).cast("double")).alias("accuracy")
        ).select(F.lit("country_majority_baseline").alias("predictor"), "accuracy")
    )
    model = None
    for i, (keys, top) in enumerate(tables):
        level = "_".join(keys) or "overall"
        part = top.select(
            F.lit(level).alias("level"),
            *[(F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in ("company", "location", "country")],
            F.col(f"_p{i}").alias("industry"),
        )
        model = part if model is None else model.unionByName(part)
    return predictions, model, accuracy


def company_features(clean: DataFrame, until: datetime.date, outcome_days: int = 365) -> DataFrame:
    """One row per company group: what its events up to ``until`` tell, and the outcome after.

    ``label`` is 1 when the company has a full shutdown in the ``outcome_days``
    after ``until``; no feature sees those days.  Stage, country and industry
    are those of the latest event that names them.
    """
    day = F.lit(until)
    seen, shut = F.col("date") <= day, F.col("percentage_laid_off") == 1
    ahead = (F.col("date") > day) & (F.col("date") <= F.date_add(day, outcome_days))
    names = ["stage", "country", "industry"]
    rows = clean.select(
        "company",
        F.when(seen, 1).alias("_event"),
        F.when(seen, F.col("total_laid_off")).alias("_off"),
        F.when(seen, F.col("funds_raised_millions")).alias("_funds"),
        F.when(seen, F.col("date")).alias("_day"),
        F.when(seen & shut, 1).alias("_shut"),
        F.when(ahead & shut, 1).alias("_later"),
        *[F.when(seen & F.col(c).isNotNull(), F.struct("date", c)).alias(f"_{c}") for c in names],
    )
    g = group_collated(
        rows,
        ["company"],
        {
            "events": ("count", "_event"),
            "total": ("sum", "_off"),
            "funds": ("max", "_funds"),
            "last_day": ("max", "_day"),
            "shutdowns": ("count", "_shut"),
            "later": ("count", "_later"),
            **{c: ("max", f"_{c}") for c in names},
        },
    )

    def log_of(c: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))

    return g.select(
        "company", "events", "shutdowns",
        *[F.coalesce(F.col(c)[c], F.lit("Unknown")).alias(c) for c in names],
        log_of("funds").alias("log_funds"),
        F.col("funds").isNull().cast("double").alias("funds_missing"),
        log_of("events").alias("log_events"),
        log_of("total").alias("log_total"),
        log_of("shutdowns").alias("log_shutdowns"),
        F.coalesce(F.datediff(day, "last_day") / 365, F.lit(10.0)).alias("years_quiet"),
        (F.col("later") > 0).cast("double").alias("label"),
    )


def shutdown_risk(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns the risk of a full shutdown within a year per company, and a one-row evaluation.

    The model learns from what was known two years before the last event and
    the shutdowns of the year after; it is tested one year later, on shutdowns
    it never saw, and then scores every company as of the last event.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # one date; events dated in the future are mistakes
    last = clean.where(F.col("date") <= F.current_date()).agg(F.max("date")).first()[0] or datetime.date.today()
    year = datetime.timedelta(days=365)
    train, test, now = (company_features(clean, last - back * year) for back in (2, 1, 0))
    if train.where("events > 0").select("label").distinct().count() < 2:  # nothing to learn from
        unknown = now.select("company", F.lit(None).cast("double").alias("risk"), (F.col("shutdowns") > 0).alias("had_shutdown"))
        return unknown, clean.sparkSession.createDataFrame([(None,)], "test_auc double")
    cats = ["stage", "country", "industry"]
    numbers = ["log_funds", "funds_missing", "log_events", "log_total", "log_shutdowns", "years_quiet"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + numbers, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(train.where("events > 0"))
    scored = model.transform(now).select(
        "company", vector_to_array("probability")[1].alias("risk"), (F.col("shutdowns") > 0).alias("had_shutdown")
    )
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test.where("events > 0")))
    evaluation = clean.sparkSession.createDataFrame([(float(auc),)], "test_auc double")
    return scored, evaluation


def monthly_forecast(clean: DataFrame, horizon: int = 6, half_life: float = 3.0) -> DataFrame:
    """Forecast people laid off per month for ``horizon`` months, overall and per country.

    A month's share of the 13 months around it gives each calendar month a
    seasonal factor, drawn towards 1 while few years are known.  The forecast
    is the mean of all months without their season, a month's weight halving
    every ``half_life`` months, times the factor of the month to come.  Months
    without rows count as zero; events dated in the future are left out.
    """
    past = clean.where(F.col("date") <= F.current_date())
    per_country = monthly_totals(past, ("country",)).select(F.lit("country").alias("level"), "country", "month",
                                                            "total_off")
    overall = monthly_totals(past).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("country"),
                                          "month", "total_off")
    key = ["level", "country"]
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    series = per_country.unionByName(overall).select(
        *key, number.alias("_t"), F.coalesce("total_off", F.lit(0)).cast("double").alias("_off")
    )
    last = series.agg(F.max("_t").alias("_last"))
    spans = series.groupBy(*key).agg(F.min("_t").alias("_first")).join(F.broadcast(last))
    # every month of every series, those to come without a value
    months = spans.select(*key, "_last", F.explode(F.sequence("_first", F.col("_last") + horizon)).alias("_t"))
    blank = months.select(*key, "_t", "_last", F.when(F.col("_t") <= F.col("_last"), 0.0).alias("_off"))
    filled = blank.unionByName(series, allowMissingColumns=True).groupBy(*key, "_t").agg(
        F.max("_last").alias("_last"), F.sum("_off").alias("_off")
    )
    around = F.avg("_off").over(Window.partitionBy(*key).orderBy("_t").rowsBetween(-6, 6))
    share = F.when(F.col("_off").isNotNull() & (around > 0), F.col("_off") / around)
    same_month = Window.partitionBy(*key, F.col("_t") % 12)
    drawn = 4.0
    season = (F.coalesce(F.sum("_share").over(same_month), F.lit(0.0)) + drawn) / (
        F.count("_share").over(same_month) + drawn)
    seasonal = filled.withColumn("_share", share).withColumn("_season", season)
    weight = F.when(F.col("_off").isNotNull(), F.pow(F.lit(0.5), (F.col("_last") - F.col("_t")) / half_life))
    whole = Window.partitionBy(*key)
    level = F.sum(weight * F.col("_off") / F.col("_season")).over(whole) / F.sum(weight).over(whole)
    month = F.format_string("%04d-%02d", F.floor(F.col("_t") / 12).cast("int"), F.col("_t") % 12 + 1)
    return seasonal.withColumn("_level", level).where(F.col("_t") > F.col("_last")).select(
        *key, month.alias("month"), (F.col("_level") * F.col("_season")).alias("forecast_laid_off")
    )
