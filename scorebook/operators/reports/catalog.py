"""Catalog of the sixteen reports published to SQL clients and exported to dashboards."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from scorebook.functions.measures import in_seasons
from scorebook.operators.reports import finals, players, scoring, teams, venues

# Takes matches, deliveries and a flag that restricts the deliveries to those matches.
Report = Callable[[DataFrame, DataFrame, bool], DataFrame]


def _wrap_match_report(report: Callable[..., DataFrame]) -> Report:
    return lambda matches, deliveries, is_filtered: report(matches)


def _wrap_delivery_report(report: Callable[..., DataFrame]) -> Report:
    return lambda matches, deliveries, is_filtered: report(
        deliveries, within=matches if is_filtered else None
    )


def _wrap_match_delivery_report(report: Callable[..., DataFrame]) -> Report:
    return lambda matches, deliveries, is_filtered: report(matches, deliveries)


REPORT_VIEWS: dict[str, Report] = {
    "vw_team_performance": _wrap_match_report(teams.team_performance),
    "vw_toss_impact": _wrap_match_report(teams.toss_impact),
    "vw_orange_cap": _wrap_delivery_report(players.orange_cap),
    "vw_purple_cap": _wrap_delivery_report(players.purple_cap),
    "vw_venue_insights": _wrap_match_delivery_report(venues.venue_insights),
    "vw_season_trends": _wrap_match_delivery_report(scoring.season_trends),
    "vw_finals_summary": _wrap_match_report(finals.finals_summary),
    "vw_champion_league_positions": _wrap_match_report(
        finals.champion_league_positions
    ),
    "vw_orange_cap_by_season": _wrap_match_delivery_report(
        players.orange_cap_by_season
    ),
    "vw_purple_cap_by_season": _wrap_match_delivery_report(
        players.purple_cap_by_season
    ),
    "vw_finals_target_analysis": _wrap_match_delivery_report(
        finals.finals_target_analysis
    ),
    "vw_highest_powerplay_scores": _wrap_match_delivery_report(
        scoring.highest_phase_scores
    ),
    "vw_powerplay_batting_stats": _wrap_delivery_report(
        players.powerplay_batting_stats
    ),
    "vw_powerplay_bowling_stats": _wrap_delivery_report(
        players.powerplay_bowling_stats
    ),
    "vw_death_overs_batting_stats": _wrap_delivery_report(
        players.death_overs_batting_stats
    ),
    "vw_death_overs_bowling_stats": _wrap_delivery_report(
        players.death_overs_bowling_stats
    ),
}


def build_report(
    view: str,
    matches: DataFrame,
    deliveries: DataFrame,
    seasons: Iterable[str] | None = None,
) -> DataFrame:
    """Build a report by view name. The optional ``seasons`` filter applies even if the report has no season column."""
    is_filtered = seasons is not None
    return REPORT_VIEWS[view](
        matches.filter(in_seasons(seasons)) if is_filtered else matches,
        deliveries,
        is_filtered,
    )
