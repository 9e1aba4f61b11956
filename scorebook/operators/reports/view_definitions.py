"""Spark SQL definitions of the sixteen reports, because persistent views can only be stored as SQL text.

Each view returns the same rows as its DataFrame report. Before any join, deliveries are pre-aggregated per match
by batter, by bowler or by innings. A query that reads multiple views computes each aggregate only once.
``{matches}`` and ``{deliveries}`` are placeholders for the two tables.
"""

from collections.abc import Iterable

from scorebook.functions.measures import (
    BALLS_PER_OVER,
    DEATH_OVERS,
    ILLEGAL_EXTRAS,
    NON_BOWLER_DISMISSALS,
    POWERPLAY,
    Phase,
)
from scorebook.operators.reports.teams import (
    POINTS_FOR_SHARE,
    POINTS_FOR_WIN,
    SHARED_RESULTS,
)
from scorebook.operators.reports.venues import MIN_MATCHES

_IS_LEGAL_BALL = f"(extra_type IS NULL OR extra_type NOT IN {ILLEGAL_EXTRAS})"
_BOUNDARY_SUMS = {
    "fours": "count_if(batsman_runs = 4)",
    "sixes": "count_if(batsman_runs = 6)",
}
_BATTING_SUMS = {"runs": "sum(batsman_runs)", "balls": "count(*)"}
_BOWLING_SUMS = {
    "wickets": f"count_if(is_wicket = 1 AND dismissal_kind NOT IN {NON_BOWLER_DISMISSALS})",
    "balls": f"count_if({_IS_LEGAL_BALL})",
}
_MATCH_SUMS = {
    "batter": _BATTING_SUMS | _BOUNDARY_SUMS,
    "bowler": _BOWLING_SUMS | {"off_the_bat": "sum(bigint(total_runs) - extra_runs)"},
}
_PHASE_SUMS = {
    "batter": _BATTING_SUMS | {"dismissals": "count_if(player_dismissed = batter)"},
    "bowler": _BOWLING_SUMS
    | {
        "charged": f"sum(bigint(batsman_runs) + if({_IS_LEGAL_BALL}, 0, extra_runs))",
        "sent": "count(*)",
    },
}
_BALL_COUNT_COLUMNS = {"batter": "balls", "bowler": "sent"}
_TEAM_APPEARANCES_SQL = (
    "(SELECT explode(array(team1, team2)) AS team, * FROM {matches})"
)


def _ratio_sql(
    numerator: str, denominator: str, multiplier: int = 1, places: int = 2
) -> str:
    """Build ``arithmetic.ratio`` in SQL: round half away from zero with integer math; null if the denominator is 0."""
    scale = 10**places
    return f"(({numerator} * {2 * multiplier * scale} + if({numerator} < 0, -1, 1) * {denominator}) div nullif(2 * {denominator}, 0)) / {scale}"


def _per_over_sql(runs_col: str) -> str:
    return _ratio_sql(runs_col, "balls", BALLS_PER_OVER)


def _aggregate_sql(source: str, group_keys: str, sum_exprs: dict[str, str]) -> str:
    """Build an aggregate subquery that has the same plan in every view, so Spark can reuse its shuffle.

    The ``inline`` generator keeps each view's predicate pushdown and column pruning out of the aggregation.
    """
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in sum_exprs.items())
    return f"(SELECT inline(array(struct(*))) FROM (SELECT {group_keys}, {select_list} FROM {source} GROUP BY {group_keys}))"


def _restrict_to_phase(phase: Phase, sum_exprs: dict[str, str]) -> dict[str, str]:
    """Filter each aggregate to the phase's overs and prefix its alias with the phase name."""
    predicate = f"over_no >= {phase.first_over} AND over_no <= {phase.last_over}"
    return {
        f"{phase.name}_{name}": f"{expr} FILTER (WHERE {predicate})"
        for name, expr in sum_exprs.items()
    }


def _player_sums(role: str) -> dict[str, str]:
    return (
        _MATCH_SUMS[role]
        | _restrict_to_phase(POWERPLAY, _PHASE_SUMS[role])
        | _restrict_to_phase(DEATH_OVERS, _PHASE_SUMS[role])
    )


def _player_match_totals_sql(role: str) -> str:
    return _aggregate_sql("{deliveries}", f"match_id, {role}", _player_sums(role))


def _career_totals_sql(role: str) -> str:
    """Build a subquery of each player's match counts and totals in the given role, overall and per phase."""
    phase_match_counts = {
        f"{phase.name}_played": f"count_if({phase.name}_{_BALL_COUNT_COLUMNS[role]} > 0)"
        for phase in (POWERPLAY, DEATH_OVERS)
    }
    sum_exprs = {name: f"sum({name})" for name in _player_sums(role)}
    return _aggregate_sql(
        _player_match_totals_sql(role),
        role,
        {"matches_played": "count(*)"} | phase_match_counts | sum_exprs,
    )


def _phase_totals_sql(role: str, phase: Phase) -> str:
    select_list = ", ".join(
        f"{phase.name}_{name} AS {name}" for name in _PHASE_SUMS[role]
    )
    return f"(SELECT {role}, {phase.name}_played AS matches_played, {select_list} FROM {_career_totals_sql(role)})"


def _season_totals_sql(
    per_match_sql: str, group_keys: str, sum_cols: Iterable[str]
) -> str:
    select_list = ", ".join(
        [
            group_keys,
            "count(*) AS matches_played",
            *[f"sum({name}) AS {name}" for name in sum_cols],
        ]
    )
    return f"(SELECT {select_list} FROM {per_match_sql} JOIN {{matches}} USING (match_id) GROUP BY {group_keys})"


def _season_leaders_sql(role: str, order_by: str) -> str:
    rank_expr = f"row_number() OVER (PARTITION BY season ORDER BY {order_by}, {role} NULLS LAST)"
    totals_sql = _season_totals_sql(
        _player_match_totals_sql(role), f"season, {role}", _MATCH_SUMS[role]
    )
    return f"(SELECT *, {rank_expr} AS place FROM {totals_sql}) WHERE place = 1"


def _phase_batting_sql(phase: Phase, min_runs: int) -> str:
    return f"""
        SELECT batter, matches_played, runs AS {phase.name}_runs, balls AS {phase.name}_balls_faced,
               {_ratio_sql("runs", "balls", 100)} AS {phase.name}_strike_rate, dismissals,
               {_ratio_sql("runs", "dismissals")} AS {phase.name}_average
        FROM {_phase_totals_sql("batter", phase)} WHERE runs >= {min_runs} ORDER BY 3 DESC, 1"""


def _phase_bowling_sql(phase: Phase, min_wickets: int) -> str:
    return f"""
        SELECT bowler, matches_played, wickets AS {phase.name}_wickets, balls AS {phase.name}_balls_bowled,
               charged AS {phase.name}_runs_conceded, {_per_over_sql("charged")} AS {phase.name}_economy,
               {_ratio_sql("charged", "wickets")} AS {phase.name}_bowling_average,
               {_ratio_sql("balls", "wickets")} AS {phase.name}_strike_rate
        FROM {_phase_totals_sql("bowler", phase)} WHERE wickets >= {min_wickets} ORDER BY 3 DESC, 1"""


_SCORING_SUMS = {
    "runs": "sum(total_runs)",
    "balls": f"count_if({_IS_LEGAL_BALL})",
    **_BOUNDARY_SUMS,
}
_INNINGS_SQL = _aggregate_sql(
    "{deliveries}",
    "match_id, inning, batting_team, bowling_team",
    _SCORING_SUMS
    | _restrict_to_phase(
        POWERPLAY,
        {"runs": "sum(total_runs)", "wickets": "sum(is_wicket)", "sent": "count(*)"},
    ),
)
_MATCH_SCORING_SQL = f"""(
    SELECT match_id, sum(runs) AS runs, sum(balls) AS balls, sum(fours) AS fours, sum(sixes) AS sixes
    FROM {_INNINGS_SQL} GROUP BY match_id)"""
_INNINGS_SCORES_SQL = f"""(
    SELECT match_id, sum(if(inning = 1, runs, NULL)) AS opening, sum(if(inning = 2, runs, NULL)) AS reply,
           collect_set(if(inning = 2, batting_team, NULL)) AS chasers
    FROM {_INNINGS_SQL} WHERE inning IN (1, 2) GROUP BY match_id)"""

VIEW_DEFINITIONS = {
    "vw_team_performance": f"""
        SELECT team, played AS matches_played, won AS matches_won, played - won AS matches_lost,
               {_ratio_sql("won", "played", 100)} AS win_percentage
        FROM (SELECT team, count_if(slot < 2) AS played, count_if(slot = 2 AND team IS NOT NULL) AS won
              FROM (SELECT posexplode(array(team1, team2, winner)) AS (slot, team) FROM {{matches}}) GROUP BY team)
        WHERE played > 0 ORDER BY 5 DESC, 1""",
    "vw_toss_impact": f"""
        SELECT *, {_ratio_sql("toss_winner_wins", "total_matches", 100)} AS toss_winner_win_percentage
        FROM (SELECT toss_decision, count(*) AS total_matches, count_if(toss_winner = winner) AS toss_winner_wins
              FROM {{matches}} GROUP BY ALL)""",
    "vw_orange_cap": f"""
        SELECT batter, matches_played, runs AS total_runs, fours, sixes, {_ratio_sql("runs", "balls", 100)} AS strike_rate
        FROM {_career_totals_sql("batter")} WHERE runs >= 1000 ORDER BY 3 DESC, 1""",
    "vw_purple_cap": f"""
        SELECT bowler, matches_played, wickets, {_per_over_sql("off_the_bat")} AS economy_rate
        FROM {_career_totals_sql("bowler")} WHERE wickets >= 50 ORDER BY 3 DESC, 1""",
    "vw_venue_insights": f"""
        SELECT venue, city, hosted AS total_matches, defended AS won_batting_first, chased AS won_chasing,
               {_ratio_sql("defended", "hosted", 100)} AS bat_first_win_pct,
               {_ratio_sql("chased", "hosted", 100)} AS chase_win_pct,
               nvl2(venue || city, mean_opening, NULL) AS avg_1st_innings_score,
               nvl2(venue || city, mean_reply, NULL) AS avg_2nd_innings_score
        FROM (SELECT venue, city, count(*) AS hosted,
                     count_if(result_type = 'runs') AS defended, count_if(result_type = 'wickets') AS chased,
                     {_ratio_sql("sum(opening)", "count(opening)", places=1)} AS mean_opening,
                     {_ratio_sql("sum(reply)", "count(reply)", places=1)} AS mean_reply
              FROM {{matches}} LEFT JOIN {_INNINGS_SCORES_SQL} USING (match_id) GROUP BY venue, city)
        WHERE hosted >= {MIN_MATCHES} ORDER BY 3 DESC, 1, 2""",
    "vw_season_trends": f"""
        SELECT season, matches_played AS total_matches, runs AS total_runs, fours AS total_fours, sixes AS total_sixes,
               {_per_over_sql("runs")} AS season_run_rate
        FROM {_season_totals_sql(_MATCH_SCORING_SQL, "season", _SCORING_SUMS)} ORDER BY 1 NULLS LAST""",
    "vw_finals_summary": f"""
        SELECT team, reached AS finals_reached, won AS finals_won, reached - won AS finals_lost,
               {_ratio_sql("won", "reached", 100)} AS win_percentage
        FROM (SELECT team, count(*) AS reached, count_if(team = winner) AS won
              FROM {_TEAM_APPEARANCES_SQL} WHERE stage = 'Final' GROUP BY team)
        ORDER BY 2 DESC, 3 DESC, 1""",
    "vw_champion_league_positions": f"""
        WITH records AS (
            SELECT season, team, count_if(team = winner) AS wins,
                   {POINTS_FOR_WIN} * count_if(team = winner) + {POINTS_FOR_SHARE} * count_if(
                       (team = winner) IS NOT TRUE AND (winner IS NULL OR result_type IN {SHARED_RESULTS})) AS points
            FROM {_TEAM_APPEARANCES_SQL} WHERE stage IS NULL GROUP BY season, team)
        SELECT season, team AS champion, bigint(place) AS champion_league_position, points AS champion_points,
               wins AS champion_wins
        FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY -points, -wins, team NULLS LAST) AS place
              FROM records)
        JOIN (SELECT season, winner AS team FROM {{matches}} WHERE stage = 'Final') USING (season, team)
        ORDER BY 1 DESC, 3""",
    "vw_orange_cap_by_season": f"""
        SELECT season, batter AS orange_cap_winner, runs AS total_runs, matches_played,
               {_ratio_sql("runs", "balls", 100)} AS strike_rate
        FROM {_season_leaders_sql("batter", "runs DESC")} ORDER BY 1 DESC NULLS FIRST""",
    "vw_purple_cap_by_season": f"""
        SELECT season, bowler AS purple_cap_winner, wickets, matches_played, {_per_over_sql("off_the_bat")} AS economy_rate
        FROM {_season_leaders_sql("bowler", "wickets DESC, " + _per_over_sql("off_the_bat") + " NULLS LAST")}
        ORDER BY 1 DESC NULLS FIRST""",
    "vw_finals_target_analysis": f"""
        SELECT season, match_date, opening AS first_innings_score, opening + 1 AS target_set,
               reply AS second_innings_score, winner, result_type, result_margin,
               if(array_contains(chasers, winner), 'Chased', 'Defended') AS chase_status
        FROM {{matches}} JOIN {_INNINGS_SCORES_SQL} USING (match_id)
        WHERE stage = 'Final' ORDER BY season DESC NULLS FIRST, match_id""",
    "vw_highest_powerplay_scores": f"""
        SELECT season, match_date, scores.*, venue, city
        FROM (SELECT match_id, inning, batting_team, bowling_team, powerplay_runs, powerplay_wickets
              FROM {_INNINGS_SQL} WHERE powerplay_sent > 0) scores
        JOIN {{matches}} USING (match_id) ORDER BY 7 DESC NULLS FIRST, 3, 4""",
    "vw_powerplay_batting_stats": _phase_batting_sql(POWERPLAY, min_runs=300),
    "vw_powerplay_bowling_stats": _phase_bowling_sql(POWERPLAY, min_wickets=15),
    "vw_death_overs_batting_stats": _phase_batting_sql(DEATH_OVERS, min_runs=300),
    "vw_death_overs_bowling_stats": _phase_bowling_sql(DEATH_OVERS, min_wickets=20),
}
