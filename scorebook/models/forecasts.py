"""T20 forecasts, trained on matches before a cutoff date and applied to the remaining matches.

Many innings reach the same match state, so training rows are aggregated by state and weighted by count.
This produces the same fit, while each iteration scans a table that barely grows with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.analytics.scorecards import compute_running_scores
from scorebook.functions.cricket import (
    INNINGS_KEY,
    T20_OVERS,
    is_match_team,
    is_ball,
    is_wicket,
)
from scorebook.functions.numbers import sum_or_zero
from scorebook.sources.scratch import truncate_lineage

TRAIN_UNTIL = "2020-01-01"
HALFWAY_OVER = 10

# Just enough regularization to keep the coefficients finite when there are few training matches.
REG_PARAM = 1e-3


def _select_t20_matches(headers: DataFrame, train_until: str) -> DataFrame:
    is_training = F.col("match_date") < F.lit(train_until).cast("date")
    t20_matches = headers.filter("match_type = 'T20' AND match_date IS NOT NULL")
    return t20_matches.select(
        F.col("match_number").alias("match_id"),
        "winner",
        is_training.alias("is_training"),
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    states: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit on rows with a ``label`` and a ``count`` weight, and return the linear predictor as a column expression."""
    training = states.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )
    model = estimator.setWeightCol("count").setRegParam(REG_PARAM).fit(training)
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(
            features, model.coefficients.toArray(), strict=True
        )
    )
    return sum(terms, F.lit(model.intercept))


def _build_chase_states(
    headers: DataFrame, deliveries: DataFrame, train_until: str
) -> DataFrame:
    """Return the chase state at the start of each over, for matches that have a winner."""
    overs = compute_running_scores(
        deliveries.filter("innings_no IN (1, 2)"), F.min("team_name").alias("batting")
    )
    overs = overs.withColumn(
        "chaser", F.min("batting").over(Window.partitionBy(*INNINGS_KEY))
    )
    decided_matches = _select_t20_matches(
        headers.filter(is_match_team("winner")), train_until
    )
    chases = overs.filter("innings_no = 2 AND target IS NOT NULL").join(
        decided_matches, "match_id"
    )
    return chases.selectExpr(
        "match_id",
        "over_no",
        "target - (score - over_runs) AS runs_needed",
        "wickets - over_wickets AS wickets_down",
        "winner = chaser AS chase_won",
        "is_training",
    )


def _chase_features() -> list[Column]:
    """Build chase features. The mean of future runs scales with overs left, and the spread with its square root."""
    sqrt_overs_left = F.sqrt(F.greatest(T20_OVERS - F.col("over_no"), F.lit(1)))
    wickets = F.col("wickets_down")
    return [
        F.col("runs_needed") / sqrt_overs_left,
        sqrt_overs_left,
        wickets,
        wickets * sqrt_overs_left,
        wickets * wickets * sqrt_overs_left,
    ]


def predict_chase_win_probability(
    headers: DataFrame, deliveries: DataFrame, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Predict the chasing team's win probability before each over, or 0.5 if the training data lacks either class."""
    examples = truncate_lineage(_build_chase_states(headers, deliveries, train_until))
    label = F.col("chase_won").cast("double").alias("label")
    grouped_states = examples.filter("is_training").groupBy(
        "over_no", "runs_needed", "wickets_down", label
    )
    training = truncate_lineage(grouped_states.count())
    win_probability = F.lit(0.5)
    if training.select(F.min("label") < F.max("label")).first()[0]:
        win_probability = 1 / (
            1
            + F.exp(
                -_fit_linear_predictor(
                    LogisticRegression(), training, _chase_features()
                )
            )
        )
    return (
        examples.filter("NOT is_training")
        .drop("is_training")
        .withColumn("win_probability", win_probability)
    )


def forecast_first_innings_scores(
    headers: DataFrame, deliveries: DataFrame, train_until: str = TRAIN_UNTIL
) -> DataFrame:
    """Predict the first-innings total after ten overs. Without training data, double the ten-over score."""
    is_first_half = F.col("over_no") < HALFWAY_OVER
    innings = (
        deliveries.filter("innings_no = 1")
        .groupBy("match_id")
        .agg(
            sum_or_zero("total", is_ball() & is_first_half).alias("runs_at_ten"),
            F.count_if(is_wicket() & is_first_half).alias("wickets_at_ten"),
            sum_or_zero("total", is_ball()).alias("final_score"),
            F.bool_or(~is_first_half).alias("went_on"),
        )
    )
    examples = truncate_lineage(
        innings.filter("went_on").join(
            _select_t20_matches(headers, train_until), "match_id"
        )
    )

    runs = F.col("runs_at_ten")
    wickets = F.col("wickets_at_ten")
    training = examples.filter("is_training")
    forecast = runs * 2.0
    if not training.isEmpty():
        aggregations = F.avg("final_score").alias("label"), F.count("*").alias("count")
        features = [runs, wickets, wickets * wickets, runs * wickets]
        forecast = _fit_linear_predictor(
            LinearRegression(solver="normal"),
            training.groupBy(runs, wickets).agg(*aggregations),
            features,
        )
    holdout = examples.filter("NOT is_training")
    return holdout.select(
        "match_id", runs, wickets, "final_score", forecast.alias("predicted_score")
    )
