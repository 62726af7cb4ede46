"""Run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from keepbook.sources import files
from keepbook.sources.ledger import Ledger


def run_available_now(
    stream: DataFrame,
    store: Ledger,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` on each micro-batch until all available input is processed.

    The handler's changes to the store are committed atomically with the batch ID, so they are
    applied exactly once even if Spark replays the batch after a failure.
    """
    last_batch_key = f"last batch of {name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != store.notes.get(last_batch_key):
            handler(batch_df, batch_id)
            store.notes[last_batch_key] = batch_id
            store.commit()

    checkpoint_dir = files.join(store.folder, "_checkpoints", name)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    writer.foreachBatch(process_batch_once).start().awaitTermination()
