"""Shared cricket scoring rules, defined as column expressions over the delivery and match tables."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from scorebook.functions.arithmetic import ColumnOrName, ratio

BALLS_PER_OVER = 6
BALLS_PER_INNINGS = 120
WICKETS_PER_INNINGS = 10

# Extras that make a delivery illegal, so that it is bowled again.
ILLEGAL_EXTRAS = ("wides", "noballs")

# Dismissals that are not credited to the bowler.
NON_BOWLER_DISMISSALS = ("run out", "retired hurt", "obstructing the field")


class Phase(NamedTuple):
    """A named, inclusive range of overs. Over numbers are zero-based."""

    name: str
    first_over: int
    last_over: int

    def holds_ball(self) -> Column:
        return col("over_no").between(self.first_over, self.last_over)


POWERPLAY = Phase("powerplay", 0, 5)
MIDDLE_OVERS = Phase("middle", 6, 14)
DEATH_OVERS = Phase("death", 15, 19)
PHASES = (POWERPLAY, MIDDLE_OVERS, DEATH_OVERS)


def phase_name() -> Column:
    return coalesce(*[when(phase.holds_ball(), phase.name) for phase in PHASES])


def in_regular_innings() -> Column:
    """Check whether the row belongs to innings 1 or 2. Higher numbers are tie-breaking super overs."""
    return col("inning").isin(1, 2)


def is_legal_ball() -> Column:
    extra_type = col("extra_type")
    return extra_type.isNull() | ~extra_type.isin(*ILLEGAL_EXTRAS)


def is_bowlers_wicket() -> Column:
    """Check whether the dismissal is credited to the bowler.

    Any non-null kind outside ``NON_BOWLER_DISMISSALS`` counts, including 'retired out'.
    """
    return (col("is_wicket") == 1) & ~col("dismissal_kind").isin(*NON_BOWLER_DISMISSALS)


def is_boundary() -> Column:
    return col("batsman_runs").isin(4, 6)


def in_seasons(seasons: Iterable[str]) -> Column:
    return col("season").isin(list(seasons))


def is_final() -> Column:
    return col("stage") == "Final"


def is_league_match() -> Column:
    return col("stage").isNull()


def is_decided_on_field() -> Column:
    """Check whether the match was decided on the field rather than abandoned or awarded."""
    return col("result_type").isin("runs", "wickets", "tie")


def has_distinct_teams() -> Column:
    """Check whether both team names are non-null and different."""
    return col("team1") != col("team2")


def has_valid_winner() -> Column:
    winner = col("winner")
    return (winner == col("team1")) | (winner == col("team2"))


def legal_balls() -> Column:
    return count_if(is_legal_ball())


def bowler_wickets() -> Column:
    return count_if(is_bowlers_wicket())


def fours() -> Column:
    return count_if(col("batsman_runs") == 4)


def sixes() -> Column:
    return count_if(col("batsman_runs") == 6)


def dismissals() -> Column:
    """Count dismissals of the striker. A run out of the non-striker is not counted for either batter."""
    return count_if(col("player_dismissed") == col("batter"))


def runs_off_the_bat() -> Column:
    """Sum runs conceded, excluding all extras. Used by the career and season bowling tables."""
    return F.sum(col("total_runs").cast("long") - col("extra_runs"))


def runs_charged() -> Column:
    """Sum runs conceded, including extras on wides and no-balls. Used by the phase tables."""
    charged_extras = when(is_legal_ball(), 0).otherwise(col("extra_runs"))
    return F.sum(col("batsman_runs").cast("long") + charged_extras)


def in_inning(inning: int, value: Column) -> Column:
    """Return ``value`` for rows in the given innings and null otherwise. Used to pivot innings into columns."""
    return when(col("inning") == inning, value)


def runs_per_over(runs: ColumnOrName, balls: ColumnOrName) -> Column:
    """Compute a team's run rate or a bowler's economy rate."""
    return ratio(runs, balls, per=BALLS_PER_OVER)


def strike_rate(runs: ColumnOrName, balls_faced: ColumnOrName) -> Column:
    return ratio(runs, balls_faced, per=100)
