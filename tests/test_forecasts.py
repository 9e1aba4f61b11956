"""Test forecasts for row coverage, accuracy on held-out matches and absence of target leakage."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import avg, col, lit, log, when

from scorebook.operators.models import forecasts, queries
from scorebook.plain_sql import statement
from scorebook.sources.tables import Tables
from tests.support import assert_equals_sql, sql_to_pandas, get_executed_plan

PREDICTIONS = {
    "chase_win_probability": ("win_probability", "held_out_chase_states"),
    "first_innings_forecast": ("forecast_runs", "held_out_first_innings"),
    "match_winner_forecast": ("team1_win_probability", "held_out_results"),
    "boundary_probability": ("boundary_probability", "held_out_boundaries"),
}


def mean(df, column) -> float:
    return df.agg(avg(column)).first()[0]


def brier_score(df, probability_col: str, label_col: str) -> float:
    return mean(df, (col(probability_col) - col(label_col).cast("int")) ** 2)


def is_in_range(prediction_col: str):
    value = col(prediction_col)
    return (
        value.between(col("halfway_runs"), 1e6)
        if prediction_col == "forecast_runs"
        else (value > 0) & (value < 1)
    )


@pytest.mark.parametrize("name", PREDICTIONS)
def test_every_held_out_row_gets_a_prediction(spark, odd_dir, name):
    prediction_col, reference_query = PREDICTIONS[name]
    scored_df = getattr(queries, name)(spark, odd_dir)
    assert_equals_sql(
        scored_df.where(is_in_range(prediction_col)).drop(prediction_col),
        odd_dir,
        statement(reference_query),
    )


def test_chase_accuracy(spark, large_dir):
    assert (
        brier_score(
            queries.chase_win_probability(spark, large_dir),
            "win_probability",
            "chase_won",
        )
        <= 0.18
    )


def test_winner_accuracy(spark, large_dir):
    assert (
        brier_score(
            queries.match_winner_forecast(spark, large_dir),
            "team1_win_probability",
            "team1_won",
        )
        <= 0.235
    )


def test_first_innings_accuracy(spark, large_dir):
    scored_pdf = queries.first_innings_forecast(spark, large_dir).toPandas()
    rmse = ((scored_pdf.forecast_runs - scored_pdf.final_runs) ** 2).mean() ** 0.5
    assert rmse <= 0.8 * scored_pdf.final_runs.std(ddof=0)


def test_boundary_accuracy(spark, large_dir):
    def log_loss(probability):
        return -log(when(col("is_boundary"), probability).otherwise(1 - probability))

    training_base_rate = sql_to_pandas(
        large_dir,
        """SELECT avg((batsman_runs IN (4, 6))::INT) FROM deliveries JOIN cricket_matches USING (match_id)
           WHERE match_date < DATE '2023-01-01'""",
    ).iloc[0, 0]
    excess_loss = log_loss(col("boundary_probability")) - 0.99 * log_loss(
        lit(training_base_rate)
    )
    assert mean(queries.boundary_probability(spark, large_dir), excess_loss) <= 0


def assert_same_predictions(
    left_df, right_df, keys: list[str], prediction_col: str
) -> None:
    left, right = (
        {row[:-1]: row[-1] for row in df.select(*keys, prediction_col).collect()}
        for df in (left_df, right_df)
    )
    assert left and left == pytest.approx(right, abs=1e-6)


@pytest.mark.parametrize(
    "forecast, keys, known",
    [
        (forecasts.chase_win_probability, ["match_id", "over_no"], "over_no < 10"),
        (forecasts.first_innings_forecast, ["match_id"], "true"),
        (forecasts.boundary_probability, ["delivery_id"], "true"),
    ],
)
def test_future_deliveries_do_not_leak_into_forecast(
    spark, odd_dir, forecast, keys, known
):
    matches_df, deliveries_df = Tables(spark, odd_dir).warehouse
    last_day_ids = [
        row.match_id
        for row in matches_df.where(col("match_date") == date(2025, 3, 2)).collect()
    ]
    inning = 1 if forecast is forecasts.first_innings_forecast else 2
    is_future = (
        col("match_id").isin(last_day_ids)
        & (col("inning") == inning)
        & (col("over_no") >= 10)
    )
    perturbed_df = deliveries_df.withColumns(
        {
            runs_col: col(runs_col) + when(is_future, 4).otherwise(0)
            for runs_col in ("total_runs", "batsman_runs")
        }
    )
    before_df, after_df = (
        forecast(matches_df, df).where(known) for df in (deliveries_df, perturbed_df)
    )
    assert_same_predictions(
        before_df, after_df, keys, PREDICTIONS[forecast.__name__][0]
    )


def test_same_day_results_do_not_leak_into_winner_forecast(spark, odd_dir):
    matches_df = Tables(spark, odd_dir).matches
    loser = when(col("winner") == col("team1"), col("team2")).when(
        col("winner") == col("team2"), col("team1")
    )
    flipped_df = matches_df.withColumn(
        "winner",
        when(col("match_date") == date(2025, 3, 2), loser).otherwise(col("winner")),
    )
    before_df, after_df = map(forecasts.match_winner_forecast, (matches_df, flipped_df))
    assert_same_predictions(before_df, after_df, ["match_id"], "team1_win_probability")


@pytest.mark.parametrize("name", PREDICTIONS)
def test_forecasts_fall_back_when_training_set_is_empty(spark, odd_dir, name):
    tables = Tables(spark, odd_dir).warehouse[
        : 1 if name == "match_winner_forecast" else 2
    ]
    scored_df = getattr(forecasts, name)(*tables, cutoff=date(1990, 1, 1))
    assert (
        mean(scored_df, is_in_range(PREDICTIONS[name][0]).eqNullSafe(True).cast("int"))
        == 1
    )


def test_single_class_training_data_yields_valid_probabilities(spark, odd_dir):
    matches_df = Tables(spark, odd_dir).matches.withColumn("winner", col("team1"))
    assert (
        0.5
        < mean(forecasts.match_winner_forecast(matches_df), "team1_win_probability")
        < 1
    )


def test_boundary_scoring_joins_once_on_match_id_without_shuffling_by_player(
    spark, odd_dir, as_if_large
):
    plan = get_executed_plan(queries.boundary_probability(spark, odd_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan) == [
        "match_id",
        "match_id",
    ]
    assert plan.count("Exchange") == 2
