"""Donor retention model: a new prospect rating that estimates each donor's probability of giving again in a year."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import project
from giftferry.plans.giving.lines import GIVING_TYPES, OUTRIGHT, get_ledger_lines
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions, Settings
from giftferry.sources.snapshot import Snapshot, shared

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100
SCORE_DECIMALS = 6
# Number of score bins used by the quality report.
SCORE_BANDS = 1_000

# Donor features, aggregated over the fiscal years before a cutoff. ``age`` is 1 for the year ending at the cutoff.
FEATURES = {
    "log_days_since_last": "ln(1 + min(datediff(cutoff, last_at)) FILTER (WHERE age > 0))",
    "years_since_last": "min(datediff(cutoff, last_at)) FILTER (WHERE age > 0) / 365.25D",
    "log_years_since_first": "ln(max(age))",
    "log_lines": "ln(sum(lines) FILTER (WHERE age > 0))",
    "log_recent_lines": "ln(1 + sum(lines * pow(0.5D, age)) FILTER (WHERE age > 0))",
    "log_amount": "ln(1 + sum(amount) FILTER (WHERE age > 0))",
    "share_of_years_given": "count_if(age > 0) / max(age)",
    "recent_years_given": "count_if(age BETWEEN 1 AND 5)",
    "gave_last_year": "count_if(age = 1)",
    "paid_pledge_last_year": "count_if(age = 1 AND paid_pledge)",
}


def scoring_cutoff(settings: Settings) -> datetime:
    """Return the start of the holdout year, which is the last complete fiscal year at the as-of time."""
    years_back = 1 if settings.as_of.month >= settings.fiscal_year_start_month else 2
    return datetime(
        settings.as_of.year - years_back, settings.fiscal_year_start_month, 1
    )


@shared
def donor_histories(db: Snapshot) -> DataFrame:
    """Compute the features and ``gave_again`` label for each cutoff and each donor who gave before it.

    ``years_back`` is 0 for the scoring cutoff. The ledger is pre-aggregated to one row per donor and fiscal year.
    """
    cutoff = scoring_cutoff(db.settings)
    fiscal_year = F.expr(
        f"year(gifteffdat) - int(month(gifteffdat) < {cutoff.month}) AS fiscal_year"
    )
    yearly_giving_df = (
        get_ledger_lines(db, *GIVING_TYPES)
        .filter("giftid IS NOT NULL AND gifteffdat IS NOT NULL AND giftamount > 0")
        .groupBy(F.col("giftid").alias("donor_id"), fiscal_year)
        .agg(
            F.count("*").alias("lines"),
            F.sum("giftamount").alias("amount"),
            F.max("gifteffdat").alias("last_at"),
            F.bool_or(F.col("gifttype") != OUTRIGHT).alias("paid_pledge"),
        )
    )
    years_back_expr = (
        f"explode(sequence(0, {db.settings.retention_training_years})) AS years_back"
    )
    giving_by_cutoff_df = yearly_giving_df.selectExpr("*", years_back_expr).selectExpr(
        "*",
        f"{cutoff.year} - years_back - fiscal_year AS age",
        f"make_date({cutoff.year} - years_back, {cutoff.month}, 1) AS cutoff",
    )
    return (
        giving_by_cutoff_df.filter("age >= 0")
        .groupBy("donor_id", "years_back")
        .agg(
            F.expr("sum(lines) FILTER (WHERE age > 0) AS past_lines"),
            F.expr("max(last_at) FILTER (WHERE age > 0) AS last_gift_at"),
            F.expr("bool_or(age = 0) AS gave_again"),
            *(
                F.expr(f"if(max(age) > 0, double({expr}), NULL) AS {name}")
                for name, expr in FEATURES.items()
            ),
        )
        .filter("past_lines IS NOT NULL")
    )


def fit_retention_model(history_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the earlier cutoffs, whose labels all predate the scoring cutoff.

    Two low-weight synthetic rows, one per class, keep the fit well defined when there is little or no history.
    """
    train_df = history_df.filter("years_back > 0").selectExpr(
        *FEATURES, "double(gave_again) AS label", "1D AS weight"
    )
    prior_df = history_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in FEATURES),
        "double(id) AS label",
        "0.01D AS weight",
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-4
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df.unionByName(prior_df))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The retention model stopped after %s iterations without converging",
            MAX_ITERATIONS,
        )
    return model


def score_donors(model: PipelineModel, history_df: DataFrame) -> DataFrame:
    """Predict each donor's probability of giving again, as of the scoring cutoff.

    Only the coefficients are sent to the executors. ``transform`` would serialize the whole model, whose training
    summary references the session, and a session is not serializable once it has collected control totals.
    """
    lr_model = model.stages[-1]
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, lr_model.coefficients.toArray())
    )
    score = F.round(1 / (1 + F.exp(-(sum(terms) + lr_model.intercept))), SCORE_DECIMALS)
    holdout_df = history_df.filter("years_back = 0")
    return project(
        holdout_df, "donor_id", "past_lines", "last_gift_at", "gave_again", score=score
    )


def evaluate_holdout(scores_df: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: donor count, retention rate, mean score and area under the ROC curve."""
    bins_df = scores_df.groupBy(F.expr(f"floor(score * {SCORE_BANDS}) AS band")).agg(
        F.expr("double(count_if(gave_again)) AS gave"),
        F.expr("double(count_if(NOT gave_again)) AS lapsed"),
        F.expr("sum(score) AS score"),
    )
    # Mann-Whitney U: for each retained donor, count the lapsed donors in lower bins plus half of those in the same bin.
    u_stat = """aggregate(array_sort(collect_list(struct(band, gave, lapsed))), struct(0D AS below, 0D AS wins),
                        (seen, b) -> struct(seen.below + b.lapsed AS below,
                                            seen.wins + b.gave * (seen.below + b.lapsed / 2) AS wins)).wins"""
    return bins_df.selectExpr(
        "bigint(sum(gave + lapsed)) AS donors",
        "sum(gave) / sum(gave + lapsed) AS share_gave_again",
        "sum(score) / sum(gave + lapsed) AS mean_score",
        f"try_divide({u_stat}, sum(gave) * sum(lapsed)) AS area_under_roc",
    )


def donor_retention_model(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Score each donor's probability of giving in the last complete fiscal year, using only data from earlier years.

    The model is saved to ``model``, and ``reports/quality`` evaluates the scores against the actual outcomes.
    """
    with Job("donor_retention_model", spark, source_dir, options) as job:
        job.stage(donor_histories)
        model = fit_retention_model(donor_histories(job.db))
        job.in_background(model.save, job.path("model"))
        scores_df = job.write_table(score_donors(model, donor_histories(job.db)))
        job.report("quality", evaluate_holdout(scores_df))
        return scores_df
