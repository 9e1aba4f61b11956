"""Reports on the largest wins and closest finishes. Ties at the row limit are broken by lowest match id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_first


def largest_wins(matches: DataFrame, result_type: str, limit: int = 5) -> DataFrame:
    """Return the matches won by the most 'runs' or 'wickets'. Null margins sort first."""
    wins = matches.filter(col("result_type") == result_type)
    return wins.orderBy(desc_nulls_first("result_margin"), "match_id").limit(limit)


def close_finishes(matches: DataFrame, max_runs: int = 3, limit: int = 10) -> DataFrame:
    """Return matches won by at most ``max_runs`` runs or by one wicket."""
    result_type = col("result_type")
    margin = col("result_margin")
    is_close = ((result_type == "runs") & (margin <= max_runs)) | (
        (result_type == "wickets") & (margin == 1)
    )
    return (
        matches.filter(is_close)
        .orderBy("match_id")
        .limit(limit)
        .select("winner", result_type, margin, "venue")
    )
