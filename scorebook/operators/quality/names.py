"""Canonical name resolution for teams and venues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    when,
)

from scorebook.distributed.graphs import connected_components, resolve_pointer_chains
from scorebook.distributed.joins import join_skewed
from scorebook.sources.scratch import materialize


def resolve_alias_chains(team_aliases: DataFrame) -> DataFrame:
    """Resolve each old team name transitively to its current name, or to null if the chain leads into a cycle."""
    chains = resolve_pointer_chains(
        team_aliases.select(
            col("old_name").alias("source"), col("new_name").alias("target")
        )
    )
    is_resolved = col("ended")
    return chains.select(
        col("source").alias("old_name"),
        when(is_resolved, col("target")).alias("current_name"),
        when(is_resolved, col("steps")).alias("rename_count"),
        (~is_resolved).alias("in_loop"),
    )


def normalise_venue(venue: Column) -> Column:
    """Lowercase a venue name and keep only the letters and digits before the first comma."""
    return regexp_replace(lower(substring_index(venue, ",", 1)), r"[^\p{L}\p{Nd}]", "")


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build graph edges that connect all normalised names at edit distance 1.

    Each name generates patterns with a wildcard substituted or inserted at each position. Two names share a pattern
    if and only if they are one edit apart, so each is linked to the alphabetically first name with that pattern.
    """
    name, position = col("form"), col("gap")
    suffix = substr(name, position + col("skipped") + 1)
    patterns = (
        names.select(name, explode(sequence(lit(0), length(name))).alias("gap"))
        .withColumn("skipped", explode(array(lit(0), lit(1))))
        .select(
            name.alias("source"),
            concat(left(name, position), lit("*"), suffix).alias("pattern"),
        )
    )
    targets = patterns.groupBy("pattern").agg(
        F.min("source").alias("target"), F.max("source").alias("last")
    )
    return join_skewed(
        patterns, targets.filter(col("target") != col("last")), "pattern"
    ).select("source", "target")


def merge_venue_spellings(matches: DataFrame) -> DataFrame:
    """Map each venue to the most frequent spelling in its group.

    Venues are grouped if their normalised names are equal or connected by a chain of single edits.
    """
    counts = (
        matches.dropna(subset=["venue"])
        .groupBy("venue")
        .agg(count("*").alias("match_count"))
    )
    name = normalise_venue(col("venue"))
    # Keep venues without letters or digits separate, using a key that cannot collide with a normalised name.
    venues = materialize(
        counts.withColumn(
            "form", when(name != "", name).otherwise(concat(lit(","), "venue"))
        )
    )
    names = venues.filter(~col("form").startswith(",")).select("form").distinct()
    grouped = materialize(
        connected_components(venues, "form", _build_one_edit_edges(names))
    )
    groups = grouped.groupBy("component").agg(
        F.min(struct(-col("match_count"), "venue"))["venue"].alias("canonical_venue"),
        F.sum("match_count").alias("group_matches"),
    )
    return join_skewed(grouped, groups, "component").select(
        "venue", "match_count", "canonical_venue", "group_matches"
    )
