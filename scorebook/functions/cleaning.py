"""Column expressions that flatten a parsed match document into warehouse columns.

Functions that produce multiple columns return them already named. A JSON null is always treated as a missing key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    get,
    length,
    lit,
    map_keys,
    octet_length,
    substring_index,
    when,
)

UNKNOWN_CITY = "Unknown"
FIELDER_SEPARATOR = ", "


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def digits_to_number(text: Column, number_type: str) -> Column:
    """Cast a string of ASCII digits to ``number_type``. Return null for any other string or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(number_type))


def first_date_text(info: Column) -> Column:
    return blank_to_null(get(info["dates"], 0))


def match_date(info: Column) -> Column:
    """Parse the first listed date. Return null unless it is a valid calendar date in yyyy-MM-dd format."""
    date_text = first_date_text(info)
    return when(
        date_text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_text.try_cast("date"),
    )


def season(info: Column) -> Column:
    """Return the year of the first date, falling back to the season label (e.g. '2007/08') for undated matches."""
    return coalesce(substring_index(first_date_text(info), "-", 1), info["season"])


def date_and_season(info: Column) -> list[Column]:
    return [match_date(info).alias("match_date"), season(info).alias("season")]


def listed_teams(info: Column) -> dict[str, Column]:
    """Return the raw team names of a match, keyed by target column in the match table."""
    return {
        "team1": get(info["teams"], 0),
        "team2": get(info["teams"], 1),
        "toss_winner": info["toss"]["winner"],
        "winner": info["outcome"]["winner"],
    }


def match_outcome(info: Column) -> list[Column]:
    """Return the result type and margin columns.

    A margin takes precedence over a stated result. A winner with neither is a 'normal' (awarded) win.
    """
    outcome = info["outcome"]
    margins = {unit: outcome["by"][unit] for unit in ("runs", "wickets")}
    result_type = coalesce(
        *[when(margin.isNotNull(), unit) for unit, margin in margins.items()],
        outcome["result"],
        when(outcome["winner"] != "", "normal"),
        lit("no result"),
    )
    return [
        result_type.alias("result_type"),
        coalesce(*margins.values()).alias("result_margin"),
    ]


def player_of_match(info: Column) -> Column:
    return get(info["player_of_match"], 0)


def fill_city(city: Column, venue: Column, rules: Column) -> Column:
    """Fill a missing city from the first rule whose ``venue_text`` is a substring of the venue."""
    inferred_city = get(
        F.filter(rules, lambda rule: venue.contains(rule["venue_text"])), 0
    )["city"]
    return coalesce(
        blank_to_null(city),
        when(venue != "", coalesce(inferred_city, lit(UNKNOWN_CITY))),
        city,
    )


def event_fields(info: Column) -> list[Column]:
    event = info["event"]
    raw_match_no = event["match_number"]
    match_no = when(raw_match_no.rlike(r"\A-?[0-9]+\z"), raw_match_no.try_cast("int"))
    return [match_no.alias("match_no"), event["stage"].alias("stage")]


def bowling_side(batting_team: Column, team1: Column, team2: Column) -> Column:
    """Return ``team2`` when ``team1`` is batting, and ``team1`` in every other case."""
    return when(batting_team.eqNullSafe(team1), team2).otherwise(team1)


def delivery_runs(delivery: Column) -> dict[str, Column]:
    """Return the run columns, defaulting to 0. The total comes from the source and is never recomputed."""
    source_keys = {
        "batsman_runs": "batter",
        "extra_runs": "extras",
        "total_runs": "total",
    }
    return {
        name: coalesce(delivery["runs"][key], lit(0))
        for name, key in source_keys.items()
    }


def extra_type(delivery: Column) -> Column:
    """Return the first type of extra listed for the delivery."""
    return get(map_keys(delivery["extras"]), 0)


def fielder_names(wicket: Column) -> Column:
    """Join fielder names in order. Return null if there are no fielders, or an empty string if none is named."""
    names = wicket["fielders"]["name"]
    return when(
        array_size(names) > 0, array_join(array_remove(names, ""), FIELDER_SEPARATOR)
    )


def first_wicket(delivery: Column) -> dict[str, Column]:
    """Return the wicket flag and the details of the first listed dismissal."""
    wicket = get(delivery["wickets"], 0)
    return {
        "is_wicket": when(array_size(delivery["wickets"]) > 0, 1).otherwise(0),
        "dismissal_kind": wicket["kind"],
        "player_dismissed": wicket["player_out"],
        "fielder": fielder_names(wicket),
    }


def ball_details(delivery: Column) -> dict[str, Column]:
    """Return all columns derived from the delivery struct alone."""
    return {
        **{role: delivery[role] for role in ("batter", "bowler", "non_striker")},
        **delivery_runs(delivery),
        **first_wicket(delivery),
        "extra_type": extra_type(delivery),
    }


def longer_than(text: Column, limit: int) -> Column:
    """Check whether the text exceeds ``limit`` characters. Byte length is checked first because it is cheaper."""
    return text.isNotNull() & (octet_length(text) > limit) & (length(text) > limit)
