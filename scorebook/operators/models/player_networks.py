"""Player metrics derived from the graphs of batter-bowler matchups and batting partnerships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least

from scorebook.distributed import graphs, linear
from scorebook.distributed.joins import join_skewed
from scorebook.functions import measures
from scorebook.functions.arithmetic import all_not_null, alias_columns
from scorebook.sources.scratch import materialize, materialize_with_metrics


def _build_node_lookup(
    nodes: DataFrame, player_col: str, node_col: str, *extra_cols: str
) -> DataFrame:
    """Build a lookup from player name (aliased as ``player_col``) to node id (aliased as ``node_col``)."""
    return nodes.select(
        col("player").alias(player_col), col("node").alias(node_col), *extra_cols
    )


def player_contest_rank(deliveries: DataFrame) -> DataFrame:
    """Run PageRank on the matchup graph: wickets weight batter-to-bowler edges, and boundaries the reverse edges."""
    matchups = materialize(
        deliveries.filter(col("batter") != col("bowler"))
        .groupBy("batter", "bowler")
        .agg(
            measures.bowler_wickets().alias("wickets"),
            count_if(measures.is_boundary()).alias("boundaries"),
        )
    )
    edges = matchups.select("batter", "bowler", "wickets").union(
        matchups.select("bowler", "batter", "boundaries")
    )
    edges = edges.toDF("player", "victor", "weight")
    players = graphs.assign_node_ids(
        edges.groupBy("player").agg(F.sum("weight").alias("defeats"))
    )
    transitions = (
        edges.filter(col("weight") > 0)
        .join(_build_node_lookup(players, "player", "source", "defeats"), "player")
        .join(_build_node_lookup(players, "victor", "target"), "victor")
        .withColumn("chance", col("weight") / col("defeats"))
    )
    return graphs.page_rank(players, transitions).select("player", "score")


def _fit_ridge_effects(
    matchups: DataFrame, players: DataFrame, tolerance: float
) -> DataFrame:
    """Fit the ridge regression and return each player's effect as (node, value).

    Batter effects have a closed form given the bowler effects. Eliminating them leaves a bowler-only system (the
    Schur complement), which converges in far fewer iterations than the joint system.
    """
    batters, bowlers = (
        players.filter(col("role") == role) for role in ("batter", "bowler")
    )
    edges = materialize(
        matchups.join(
            _build_node_lookup(batters, "batter", "batter_no", "diagonal"), "batter"
        )
        .join(_build_node_lookup(bowlers, "bowler", "bowler_no"), "bowler")
        .select("batter_no", "bowler_no", "balls", "diagonal")
    )
    to_batters = edges.selectExpr(
        "bowler_no AS source", "batter_no AS target", "-balls / diagonal AS weight"
    )
    to_bowlers = edges.selectExpr(
        "batter_no AS source", "bowler_no AS target", "balls AS weight"
    )

    def apply_coupling(effects: DataFrame) -> DataFrame:
        batter_effects = materialize(
            linear.sum_by_node(linear.times(to_batters, effects))
        )
        return linear.times(to_bowlers, batter_effects)

    unadjusted = batters.selectExpr(
        "node", "surplus / diagonal AS value", "ball_count / diagonal AS trust"
    )
    opponent_terms = join_skewed(
        to_bowlers, unadjusted.withColumnRenamed("node", "source"), "source"
    )
    opponent_terms = opponent_terms.groupBy(col("target").alias("node")).agg(
        expr("sum(weight * value) AS explained"), expr("sum(weight * trust) AS coupled")
    )
    equations = bowlers.join(opponent_terms, "node").selectExpr(
        "node",
        "diagonal",
        "surplus - explained AS constant",
        "diagonal - coupled AS margin",
    )
    bowler_effects = linear.solve(
        materialize(equations), apply_coupling, tolerance
    ).selectExpr("node", "solution AS value")
    return bowler_effects.union(
        linear.sum_by_node(
            unadjusted.drop("trust").union(linear.times(to_batters, bowler_effects))
        )
    )


def adjusted_player_rates(
    deliveries: DataFrame, shrinkage: float = 120.0, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each batter's and bowler's runs per ball against an average opponent.

    A ridge regression models each delivery's runs as the overall mean plus batter and bowler effects. ``shrinkage``
    acts as a pseudo-count of average deliveries per player. Effects are solved to within ``tolerance`` times the mean.
    """
    matchups, metrics = materialize_with_metrics(
        deliveries.filter(all_not_null("batter", "bowler", "batsman_runs"))
        .groupBy("batter", "bowler")
        .agg(count("*").alias("balls"), F.sum("batsman_runs").alias("runs")),
        mean=F.sum("runs") / F.sum("balls"),
    )
    mean = metrics["mean"] or 0.0
    balls = F.sum("balls")
    runs = F.sum("runs")
    aggs = {
        "ball_count": balls,
        "raw_rate": runs / balls,
        "surplus": runs - mean * balls,
        "diagonal": balls + shrinkage,
    }
    unpivoted = matchups.unpivot(
        ["balls", "runs"], ["batter", "bowler"], "role", "player"
    )
    players = graphs.assign_node_ids(
        unpivoted.groupBy("role", "player").agg(*alias_columns(aggs))
    )
    effects = players.join(
        _fit_ridge_effects(matchups, players, max(tolerance * abs(mean), 1e-9)), "node"
    )
    return effects.select(
        "role",
        "player",
        "ball_count",
        "raw_rate",
        (mean + col("value")).alias("adjusted_rate"),
    )


def batting_partner_groups(deliveries: DataFrame) -> DataFrame:
    """Find the connected components of the partnership graph, each named after its alphabetically first player."""
    player_cols = ("batter", "non_striker")
    edges = materialize(
        deliveries.select(
            least(*player_cols).alias("source"), greatest(*player_cols).alias("target")
        )
        .dropna()
        .distinct()
    )
    partner_count = count_if(col("source") != col("target"))
    players = (
        graphs.symmetrize_edges(edges)
        .groupBy(col("source").alias("player"))
        .agg(partner_count.alias("partner_count"))
    )
    members = materialize(
        graphs.connected_components(materialize(players), "player", edges)
    )
    groups = members.groupBy("component").agg(
        F.min("player").alias("group_name"), count("*").alias("group_size")
    )
    return join_skewed(members, groups, "component").select(
        "player", "group_name", "group_size", "partner_count"
    )
