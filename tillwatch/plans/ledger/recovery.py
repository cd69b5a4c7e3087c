"""Replay quarantined payment messages once they can be decoded."""

from uuid import uuid4

from pyspark.sql.functions import lit

from tillwatch.plans.ledger.payments import PaymentTable
from tillwatch.plans.ledger.rollup import RollupTable, as_partials
from tillwatch.sources.files import write_dataset
from tillwatch.sources.loads import Load
from tillwatch.sources.payment_messages import (
    Registry,
    decode_payments,
    extract_valid_payments,
)
from tillwatch.sources.quarantine import Quarantine

_MERGED_MARKER = "_MERGED"


def replay_quarantine(
    quarantine: Quarantine,
    registry: Registry,
    table: PaymentTable,
    rollup: RollupTable | None = None,
) -> int:
    """Reprocess quarantined messages, merge the valid ones exactly once and return their count.

    A message retains its log position, so it replaces an earlier version of its payment but never
    a later one. Its row is marked ``recovered``. Only affected date partitions are touched, and
    only messages that still fail to decode remain in quarantine.

    Recovered rows are staged before merging, so if a replay is interrupted at any point, the next
    run completes it with the same rows.
    """
    replays = quarantine.replays

    def merge_replay(replay_id: str) -> int:
        recovered = table.spark.read.parquet(str(replays / replay_id))
        if count := recovered.count():
            table.merge(recovered.withColumn("recovered", lit(True)), Load(replay_id))
            if rollup:
                rollup.merge(as_partials(recovered), Load(replay_id))
            quarantine.release(recovered)
        (replays / replay_id / _MERGED_MARKER).touch()
        return count

    resumed_count = sum(
        map(
            merge_replay,
            set(replays.names()).difference(replays.folders_holding(_MERGED_MARKER)),
        )
    )
    replay_id = f"replay-{uuid4().hex}"
    valid_payments = extract_valid_payments(
        decode_payments(quarantine.read(), registry)
    )
    write_dataset(valid_payments.write, replays, replay_id)
    return resumed_count + merge_replay(replay_id)
