"""Tests for iterative ratings, validated against dense, single-machine solutions of the same equations."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from scorebook.operators.models import player_networks, queries, team_ratings
from scorebook.plain_sql import expand_includes
from tests.support import assert_rows_equal, deliveries, matches, sql_to_pandas


def fit_bradley_terry(matches_pdf: pd.DataFrame) -> pd.Series:
    teams = sorted({*matches_pdf.team1, *matches_pdf.team2})
    pair_counts = (
        pd.crosstab(matches_pdf.team1, matches_pdf.team2)
        .reindex(index=teams, columns=teams, fill_value=0)
        .to_numpy()
    )
    wins = matches_pdf.winner.value_counts().reindex(teams, fill_value=0).to_numpy()
    strength = np.ones(len(teams))
    for _ in range(50_000):
        strength = (wins + 5) / (
            10 / (strength + 1)
            + ((pair_counts + pair_counts.T) / np.add.outer(strength, strength)).sum(
                axis=1
            )
        )
    return pd.Series(strength, teams)


def test_team_strengths_match_bradley_terry_reference(spark, data_dir):
    matches_pdf = sql_to_pandas(
        data_dir,
        "FROM cricket_matches WHERE team1 <> team2 AND winner IN (team1, team2)",
    )
    actual = queries.team_strength_ratings(spark, data_dir).toPandas().set_index("team")
    assert actual.strength.to_dict() == pytest.approx(
        fit_bradley_terry(matches_pdf).to_dict(), rel=0.005
    )
    assert (
        actual.match_count.to_dict()
        == pd.concat([matches_pdf.team1, matches_pdf.team2]).value_counts().to_dict()
    )
    assert (
        actual.wins[actual.wins > 0].to_dict()
        == matches_pdf.winner.value_counts().to_dict()
    )


def test_team_strengths_handle_one_sided_results_and_disconnected_leagues(spark):
    results = (
        [("A", "B")] * 400 + [("B", "C")] * 300 + [("C", "D")] * 500 + [("X", "Y")]
    )
    match_rows = [
        {"team1": winner, "team2": loser, "winner": winner} for winner, loser in results
    ]
    actual = dict(
        team_ratings.team_strength_ratings(matches(spark, *match_rows))
        .select("team", "strength")
        .collect()
    )
    assert actual == pytest.approx(
        fit_bradley_terry(pd.DataFrame(match_rows)).to_dict(), rel=0.005
    )


def test_yearly_ratings_match_elo_reference(spark, data_dir):
    matches_pdf = sql_to_pandas(
        data_dir,
        """SELECT year(match_date) AS year, team1, team2, winner FROM cricket_matches
           WHERE team1 <> team2 AND match_date IS NOT NULL AND (winner IN (team1, team2) OR result_type = 'tie')""",
    )
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for year, year_pdf in matches_pdf.groupby("year"):
        residuals_by_team = defaultdict(list)
        for match in year_pdf.itertuples():
            for team, opponent in (
                (match.team1, match.team2),
                (match.team2, match.team1),
            ):
                score = {team: 1.0, opponent: 0.0}.get(match.winner, 0.5)
                residuals_by_team[team].append(
                    score - 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                )
        for team, residuals in residuals_by_team.items():
            expected[team, year] = pytest.approx(
                (
                    len(residuals),
                    ratings[team],
                    ratings[team] + 200 * np.mean(residuals),
                ),
                rel=1e-12,
            )
            ratings[team] += 200 * np.mean(residuals)
    actual = queries.team_ratings_by_year(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_contest_rank_matches_pagerank_reference(spark, data_dir):
    matchups_pdf = sql_to_pandas(
        data_dir,
        expand_includes(
            """SELECT batter, bowler, count(*) FILTER (bowlers_wicket) AS wickets,
                      count(*) FILTER (batsman_runs IN (4, 6)) AS hits
               FROM {{scored_deliveries}} WHERE batter <> bowler GROUP BY ALL"""
        ),
    )
    players = pd.Index(sorted({*matchups_pdf.batter, *matchups_pdf.bowler}))
    batter_idx = players.get_indexer(matchups_pdf.batter)
    bowler_idx = players.get_indexer(matchups_pdf.bowler)
    num_players = len(players)
    transition_matrix = np.zeros((num_players, num_players))
    np.add.at(transition_matrix, (batter_idx, bowler_idx), matchups_pdf.wickets)
    np.add.at(transition_matrix, (bowler_idx, batter_idx), matchups_pdf.hits)
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_players) - 0.85 * transition_matrix.T,
        np.full(num_players, 0.15 / num_players),
    )
    actual = dict(queries.player_contest_rank(spark, data_dir).collect())
    assert actual == pytest.approx(dict(zip(players, expected)), rel=0.005)
    assert sum(actual.values()) == pytest.approx(1)


def test_adjusted_rates_match_ridge_regression_reference(spark, data_dir):
    deliveries_pdf = sql_to_pandas(
        data_dir, "SELECT batter, bowler, batsman_runs::DOUBLE AS runs FROM deliveries"
    ).dropna()
    player_stats = pd.concat(
        {
            role: deliveries_pdf.groupby(role).runs.agg(["count", "mean"])
            for role in ("batter", "bowler")
        }
    )
    pair_counts = pd.crosstab(deliveries_pdf.batter, deliveries_pdf.bowler).to_numpy()
    normal_matrix = np.diag(player_stats["count"] + 120.0)
    (
        normal_matrix[: len(pair_counts), len(pair_counts) :],
        normal_matrix[len(pair_counts) :, : len(pair_counts)],
    ) = (pair_counts, pair_counts.T)
    global_mean = deliveries_pdf.runs.mean()
    expected_rates = global_mean + np.linalg.solve(
        normal_matrix, player_stats["count"] * (player_stats["mean"] - global_mean)
    )
    actual = (
        queries.adjusted_player_rates(spark, data_dir)
        .toPandas()
        .set_index(["role", "player"])
    )
    assert len(actual) == len(player_stats)
    actual = actual.loc[player_stats.index]
    assert actual[["ball_count", "raw_rate"]].to_numpy() == pytest.approx(
        player_stats.to_numpy()
    )
    assert actual.adjusted_rate.to_numpy() == pytest.approx(expected_rates, rel=0.0025)


def test_ratings_are_empty_without_valid_input_rows(spark):
    for rating_fn in (
        team_ratings.team_strength_ratings,
        team_ratings.team_ratings_by_year,
    ):
        assert_rows_equal(
            rating_fn(matches(spark, {"team1": "A", "team2": "A", "winner": "A"}))
        )
    for rating_fn in (
        player_networks.player_contest_rank,
        player_networks.adjusted_player_rates,
        player_networks.batting_partner_groups,
    ):
        assert_rows_equal(rating_fn(deliveries(spark, {})))
