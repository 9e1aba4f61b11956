"""Full refresh of both warehouse tables from the raw store.

Readers see the old tables until the new ones are complete and valid. Each completed step is checkpointed in the
warehouse, so an interrupted refresh resumes where it stopped, provided its inputs have not changed.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame

from scorebook.distributed.concurrency import run_concurrently
from scorebook.distributed.sizing import repartition_if_small
from scorebook.operators.documents import loading
from scorebook.operators.documents.rules import CleaningRules
from scorebook.operators.quality.integrity import require_integrity
from scorebook.schemas import DELIVERY_TABLE, MATCH_TABLE, RAW_TABLE
from scorebook.sources.store import Draft, Store, Table, Snapshot

REJECTED_DOCUMENTS_TABLE = "rejected_documents"


class _RebuildCheckpoints:
    """Step checkpoints for one refresh, keyed by a hash of its inputs and the version it replaces."""

    def __init__(self, draft: Draft, source: Snapshot, rules: CleaningRules):
        inputs_json = json.dumps([asdict(source.tables[RAW_TABLE]), rules.checksums()])
        self._draft = draft
        self._notes = (
            draft.store.root
            / f"_progress/{draft.base.number}-{hashlib.sha256(inputs_json.encode()).hexdigest()}"
        )
        self._own_working_folders: list[str] = []

    def _once(self, name: str, build_df: Callable[[], DataFrame]) -> tuple[Table, bool]:
        """Return the step's table and whether this call wrote it. Reuse a checkpoint if its files are intact."""
        store = self._draft.store
        checkpoint_file = self._notes / f"{name}.json"
        saved_table = (
            Table.from_json(json.loads(checkpoint_file.read_text()))
            if checkpoint_file.exists()
            else None
        )
        if saved_table and all(
            (store.root / part.folder).data_files() == part.files
            for part in saved_table.parts
        ):
            return saved_table, False
        table = store.write(name, build_df())
        if not saved_table:
            checkpoint_file.publish_text(json.dumps(asdict(table)))
        return table, True

    def table(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write or reuse an output table and add it to the warehouse draft."""
        self._draft.tables[name], _ = self._once(name, build_df)
        return self._draft.read(name)

    def working_table(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write or reuse an intermediate table that is needed only until the refresh is published."""
        table, newly_written = self._once(f"working_{name}", build_df)
        if newly_written:
            self._own_working_folders += [part.folder for part in table.parts]
        return self._draft.store.scan(table)

    def release(self) -> None:
        """Schedule the intermediate tables written by this run for deletion when Spark exits."""
        for folder in self._own_working_folders:
            (self._draft.store.root / folder).remove_when_spark_exits()


def rebuild_warehouse(
    raw_store: Store, warehouse: Store, rules: CleaningRules
) -> Snapshot:
    """Rebuild both tables by cleaning and flattening the raw documents and assigning delivery IDs.

    A document that fails to parse or exceeds a column length limit is quarantined in full with its rejection
    reason. Raises ``IntegrityError`` without publishing if the new tables violate a constraint.
    """
    source = raw_store.version()
    raw_docs = repartition_if_small(source.read(RAW_TABLE), "match_id")
    draft = warehouse.draft()
    checkpoints = _RebuildCheckpoints(draft, source, rules)

    parsed_docs = checkpoints.working_table(
        "parsed", lambda: loading.parse_for_load(raw_docs, rules)
    )
    validation_results = checkpoints.working_table(
        "verdicts",
        lambda: loading.validate_documents(parsed_docs, rules, enforce_limits=True),
    )
    matches, delivery_offsets, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: checkpoints.table(
                MATCH_TABLE, lambda: loading.select_match_rows(validation_results)
            ),
            lambda: checkpoints.working_table(
                "numbering",
                lambda: loading.compute_delivery_offsets(validation_results),
            ),
            lambda: checkpoints.table(
                REJECTED_DOCUMENTS_TABLE,
                lambda: loading.build_quarantine_rows(parsed_docs, validation_results),
            ),
        ],
    )
    deliveries = checkpoints.table(
        DELIVERY_TABLE,
        lambda: loading.build_delivery_rows(parsed_docs, delivery_offsets),
    )

    require_integrity(matches, deliveries)
    snapshot = draft.publish(raw_store=str(raw_store.root), raw_version=source.number)
    checkpoints.release()
    return snapshot
