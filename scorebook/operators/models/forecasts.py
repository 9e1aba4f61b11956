"""Forecast models that are trained on matches before a cutoff date and score matches on or after it."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    sqrt,
    struct,
    try_element_at,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from scorebook.distributed.joins import join_skewed, join_salted
from scorebook.distributed.ordering import before, cumulative_window
from scorebook.functions import measures
from scorebook.functions.arithmetic import (
    all_not_null,
    logit,
    alias_columns,
    null_to_zero,
    sum_columns,
    total,
)
from scorebook.operators.analysis.careers import match_dates
from scorebook.operators.analysis.innings import first_innings_scores
from scorebook.operators.models.regression import (
    to_probability,
    fit_probability,
    fit_quantity,
)
from scorebook.sources.scratch import materialize, materialize_with_metrics

CUTOFF = date(2023, 1, 1)
HALFWAY_OVER = 10
PAR_RUNS_PER_BALL = 1.25
BOUNDARY_FACTORS = ("over_no", "batter", "bowler")

# Pseudo-count of matches (half wins, half losses) added to each team's record to smooth small samples.
PRIOR_MATCHES = 10


def _split(rows: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets at ``cutoff``. Matches with a null date are excluded from both."""
    return rows.filter(col("match_date") < cutoff), rows.filter(
        col("match_date") >= cutoff
    )


def chase_win_probability(
    matches: DataFrame, deliveries: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the chasing team's win probability after each over from runs needed, balls left and wickets lost.

    The uncertainty of a chase grows with the square root of the balls left, so features are scaled by that factor.
    """
    decided_matches = matches.filter(col("result_type").isin("runs", "wickets"))
    running_window = cumulative_window(
        Window.partitionBy("match_id").orderBy("over_no")
    )
    states = materialize(
        deliveries.filter((col("inning") == 2) & col("over_no").isNotNull())
        .groupBy("match_id", "over_no")
        .agg(total("total_runs").alias("runs"), F.sum("is_wicket").alias("wickets"))
        .join(
            decided_matches.join(first_innings_scores(deliveries), "match_id"),
            "match_id",
        )
        .select(
            "match_id",
            "match_date",
            "over_no",
            (col("first_innings_score") + 1 - F.sum("runs").over(running_window)).alias(
                "runs_needed"
            ),
            F.sum("wickets").over(running_window).alias("wickets"),
            (col("result_type") == "wickets").alias("chase_won"),
        )
    )
    balls_left = greatest(
        measures.BALLS_PER_INNINGS - measures.BALLS_PER_OVER * (col("over_no") + 1.0),
        lit(0),
    )
    scale = sqrt(balls_left + 3)
    wicket_fraction = (
        least("wickets", lit(measures.WICKETS_PER_INNINGS))
        / measures.WICKETS_PER_INNINGS
    )
    runs_above_par = PAR_RUNS_PER_BALL * balls_left * (1 - wicket_fraction**2) - col(
        "runs_needed"
    )
    features = [
        runs_above_par / scale,
        balls_left / scale,
        wicket_fraction * balls_left / scale,
        wicket_fraction**2,
        (col("runs_needed") <= 0).cast("int"),
    ]
    train_df, test_df = _split(states, cutoff)
    probability = fit_probability(train_df, features, col("chase_won"))
    return test_df.drop("match_date").withColumn("win_probability", probability)


def first_innings_forecast(
    matches: DataFrame, deliveries: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the first innings total from the runs, wickets, boundaries and dot balls in the first ten overs."""
    in_first_half = col("over_no").between(0, HALFWAY_OVER - 1)
    innings = materialize(
        deliveries.filter(col("inning") == 1)
        .groupBy("match_id")
        .agg(
            total(when(in_first_half, col("total_runs"))).alias("halfway_runs"),
            total(when(in_first_half, col("is_wicket"))).alias("halfway_wickets"),
            total("total_runs").alias("final_runs"),
            count_if(in_first_half & measures.is_boundary()).alias("boundaries"),
            count_if(in_first_half & (col("total_runs") == 0)).alias("dots"),
            F.max("over_no").alias("last_over"),
        )
        .filter(col("last_over") >= HALFWAY_OVER)
        .join(match_dates(matches.filter(measures.is_decided_on_field())), "match_id")
    )
    runs = col("halfway_runs")
    wickets = col("halfway_wickets")
    train_df, test_df = _split(innings, cutoff)
    remaining_runs = fit_quantity(
        train_df,
        [runs, wickets, wickets**2, col("boundaries"), col("dots")],
        col("final_runs") - runs,
    )
    forecast = runs + greatest(remaining_runs, lit(0.0))
    return test_df.select(
        "match_id", runs, wickets, "final_runs", forecast.alias("forecast_runs")
    )


def _compute_prior_form(matches: DataFrame) -> DataFrame:
    """Compute win log-odds per team and match date, over all earlier dates and over the preceding three years.

    The windows run over daily aggregates, which limits each team's partition to one row per calendar day.
    """
    team_window = Window.partitionBy("team").orderBy(unix_date("match_date"))

    def log_odds(window: WindowSpec) -> Column:
        wins, losses = (
            null_to_zero(F.sum(column).over(window)) + PRIOR_MATCHES / 2
            for column in ("won", "lost")
        )
        return log(wins / losses)

    is_winner = col("team") == col("winner")
    form = struct(
        log_odds(before(team_window)).alias("ever"),
        log_odds(team_window.rangeBetween(-3 * 365, -1)).alias("lately"),
    )
    return (
        matches.withColumn("team", explode(array("team1", "team2")))
        .groupBy("team", "match_date")
        .agg(count_if(is_winner).alias("won"), count_if(~is_winner).alias("lost"))
        .select("team", "match_date", form.alias("form"))
    )


def match_winner_forecast(matches: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict team1's win probability at the toss from both teams' results on earlier dates and the toss outcome."""
    decided_matches = matches.filter(
        measures.has_distinct_teams()
        & measures.has_valid_winner()
        & col("match_date").isNotNull()
    )
    form = materialize(_compute_prior_form(decided_matches))
    enriched = decided_matches
    for side in ("team1", "team2"):
        enriched = enriched.join(
            form.withColumnsRenamed({"team": side, "form": f"{side}_form"}),
            [side, "match_date"],
        )
    toss_winner = col("toss_winner")
    toss_sign = (
        when(toss_winner == col("team1"), 1)
        .when(toss_winner == col("team2"), -1)
        .otherwise(0)
    )
    decision = lower("toss_decision")
    chasing_sign = toss_sign * when(decision == "field", 1).when(
        decision == "bat", -1
    ).otherwise(0)
    form_diffs = {
        span: col(f"team1_form.{span}") - col(f"team2_form.{span}")
        for span in ("ever", "lately")
    }
    features = {**form_diffs, "toss": toss_sign, "chasing": chasing_sign}
    examples = enriched.select(
        "match_id",
        "match_date",
        (col("winner") == col("team1")).alias("team1_won"),
        *alias_columns(features),
    )
    train_df, test_df = _split(materialize(examples), cutoff)
    probability = fit_probability(
        train_df, [col(name) for name in features], col("team1_won"), penalty=1e-2
    )
    return test_df.select(
        "match_id", "team1_won", probability.alias("team1_win_probability")
    )


def _factor_values() -> dict[str, Column]:
    return {factor: col(factor).cast("string") for factor in BOUNDARY_FACTORS}


def _count_boundaries_by_factor(balls: DataFrame) -> DataFrame:
    """Count deliveries (``balls``) and boundaries (``hits``) per match, ``factor`` and ``value`` in a single scan."""
    factors = [
        struct(lit(name).alias("factor"), value.alias("value"))
        for name, value in _factor_values().items()
    ]
    unpivoted = balls.select("match_id", "is_boundary", inline(array(*factors)))
    counts = {"balls": count("*"), "hits": count_if("is_boundary")}
    return unpivoted.groupBy("match_id", "factor", "value").agg(*alias_columns(counts))


def _compute_boundary_lifts(factor_counts: DataFrame) -> tuple[DataFrame, float]:
    """Return the ``lift`` in boundary log-odds per ``factor`` and ``value``, and the overall boundary rate.

    Each value's rate is shrunk towards the overall rate using a pseudo-count of average deliveries. The pseudo-count
    is estimated per factor from the overdispersion of its values (empirical Bayes).
    """
    totals, metrics = materialize_with_metrics(
        factor_counts.groupBy("factor", "value").agg(*sum_columns(["balls", "hits"])),
        share=(total("hits") + 0.5) / (total("balls") + 1),
    )
    base_rate = metrics["share"]
    hits = col("hits")
    balls = col("balls")
    overdispersion = F.sum(
        (hits - balls * base_rate) ** 2 / (balls * base_rate * (1 - base_rate))
    ) - count("*")
    pseudo_count = greatest(F.sum(balls) / greatest(overdispersion, lit(1)), lit(1))
    priors = totals.groupBy("factor").agg(pseudo_count.alias("imagined"))
    lift = logit(
        (hits + col("imagined") * base_rate) / (balls + col("imagined"))
    ) - logit(lit(base_rate))
    return (
        materialize(
            join_skewed(totals, priors, "factor").select(
                "factor", "value", lift.alias("lift")
            )
        ),
        base_rate,
    )


def boundary_probability(
    matches: DataFrame, deliveries: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each delivery's probability of a four or six using naive Bayes on its over, batter and bowler.

    Training only requires counts. Lifts are collected into small per-match maps, so deliveries are joined once on
    match id rather than on potentially skewed player keys. Null and unseen values get zero lift.
    """
    balls = deliveries.filter(all_not_null("batsman_runs")).withColumn(
        "is_boundary", measures.is_boundary()
    )
    factor_counts = materialize(_count_boundaries_by_factor(balls))
    train_df, test_df = (
        factor_counts.join(split, "match_id", "left_semi")
        for split in _split(matches, cutoff)
    )
    lifts, base_rate = _compute_boundary_lifts(train_df)

    join_key = struct("factor", "value").alias("role")
    match_lifts = join_salted(
        test_df.select("match_id", join_key),
        lifts.select(join_key, "lift"),
        "role",
        col("match_id"),
    )
    entry = when(all_not_null("role.value"), struct("role.value", "lift"))
    lookups = {
        f"{factor}_lifts": map_from_entries(
            collect_list(when(col("role.factor") == factor, entry))
        )
        for factor in BOUNDARY_FACTORS
    }
    enriched = balls.join(
        materialize(match_lifts.groupBy("match_id").agg(*alias_columns(lookups))),
        "match_id",
    )
    lift_cols = [
        null_to_zero(try_element_at(f"{factor}_lifts", value))
        for factor, value in _factor_values().items()
    ]
    probability = to_probability(sum(lift_cols, logit(lit(base_rate))))
    return enriched.select(
        "delivery_id", "is_boundary", probability.alias("boundary_probability")
    )
