"""Create, load, audit and delete from the warehouse, the store that holds the match and delivery tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, lit

from scorebook.distributed.concurrency import run_concurrently
from scorebook.distributed.joins import union_all
from scorebook.functions.arithmetic import total
from scorebook.operators.quality.integrity import require_integrity
from scorebook.schemas import DELIVERY_TABLE, MATCH_TABLE, WAREHOUSE_SCHEMAS
from scorebook.sources.store import Store, Snapshot, distinct_match_ids


def read_warehouse(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return snapshot.read(MATCH_TABLE), snapshot.read(DELIVERY_TABLE)


def reset_warehouse(warehouse: Store) -> Snapshot:
    """Recreate both tables empty with their fixed schemas, creating the warehouse if it does not exist."""
    draft = warehouse.draft()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        draft.create(name, schema, replace_existing=True)
    return draft.publish()


def load_warehouse(
    warehouse: Store, matches: DataFrame, deliveries: DataFrame
) -> Snapshot:
    """Overwrite both tables with the given rows in one snapshot, without cleaning or integrity checks."""
    draft = warehouse.draft()
    run_concurrently(
        warehouse.spark,
        [
            lambda: draft.replace(
                MATCH_TABLE, matches.to(WAREHOUSE_SCHEMAS[MATCH_TABLE])
            ),
            lambda: draft.replace(
                DELIVERY_TABLE, deliveries.to(WAREHOUSE_SCHEMAS[DELIVERY_TABLE])
            ),
        ],
    )
    return draft.publish()


def import_warehouse(
    warehouse: Store, matches: DataFrame, deliveries: DataFrame
) -> Snapshot:
    """Validate external data, then call ``load_warehouse``. Raises ``IntegrityError`` on a constraint violation."""
    require_integrity(
        matches.to(WAREHOUSE_SCHEMAS[MATCH_TABLE]),
        deliveries.to(WAREHOUSE_SCHEMAS[DELIVERY_TABLE]),
    )
    return load_warehouse(warehouse, matches, deliveries)


def init_warehouse_from_parquet(warehouse: Store, paths: dict[str, str]) -> Snapshot:
    """Initialise the warehouse from existing Parquet tables, which are referenced in place and never modified."""
    draft = warehouse.draft()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        draft.adopt(name, paths[name], schema)
    return draft.publish()


def delete_matches(warehouse: Store, removal_requests: DataFrame) -> Snapshot:
    """Delete every requested ``match_id`` from both tables. Null, unknown and duplicate IDs are tolerated."""
    match_ids = distinct_match_ids(removal_requests)
    draft = warehouse.draft()

    def delete_from_table(table_name: str) -> None:
        draft.rewrite_keys(
            table_name, match_ids, lambda rows_to_delete: rows_to_delete.limit(0)
        )

    run_concurrently(
        warehouse.spark,
        [
            lambda: delete_from_table(MATCH_TABLE),
            lambda: delete_from_table(DELIVERY_TABLE),
        ],
    )
    return draft.publish()


def load_audit(
    snapshot: Snapshot, table_names: tuple[str, ...] = tuple(WAREHOUSE_SCHEMAS)
) -> DataFrame:
    """Return the row count and distinct match count of each given table, computed from the published files."""
    return union_all(
        snapshot.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            countDistinct("match_id").alias("match_count"),
        )
        for name in table_names
    )


def summarise_published_matches(snapshot: Snapshot, how: str = "left") -> DataFrame:
    """Join each published match to aggregate statistics for its deliveries.

    With ``how='full'``, the match IDs of orphaned deliveries are also included, with ``has_match`` set to false.
    """
    matches, deliveries = read_warehouse(snapshot)
    delivery_stats = deliveries.groupBy("match_id").agg(
        count("*").alias("delivery_count"),
        total("total_runs").alias("total_runs"),
        total("is_wicket").alias("wickets"),
        F.min("delivery_id").alias("first_delivery_id"),
        F.max("delivery_id").alias("last_delivery_id"),
    )
    match_summary = matches.withColumn("has_match", lit(True)).join(
        delivery_stats, "match_id", how
    )
    return match_summary.fillna(
        {"has_match": False, "delivery_count": 0, "total_runs": 0, "wickets": 0}
    )
