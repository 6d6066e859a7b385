"""Write a stream to a ``TableStore``, committing each micro-batch exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from trialweave.sources.store import TableStore
from trialweave.workspace import new_shared_path

BATCH_BYTES = 256 * 2**30

# By default the file source ignores files more than a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "100000d"


def source_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file source options that limit micro-batch size and never skip late-arriving files."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return {"maxFileAge": _UNLIMITED_FILE_AGE, **limit}


def commit_available_batches(
    stream_df: DataFrame,
    store: TableStore,
    transform_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    output_mode: str = "append",
) -> None:
    """Apply ``transform_batch`` to each available micro-batch, commit the results to the store, then stop.

    After a failure Spark replays the last batch, which is skipped if it was already committed.
    The stream's checkpoint and state are kept inside the store's folder, so they stay in sync with its tables.

    A stream from ``state.create_stateful_session`` must fully evaluate each batch exactly once to advance its state,
    even a skipped batch. Its batches are therefore materialized first and passed to ``transform_batch`` in the store's
    session.
    """
    is_first_batch = True

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        if stream_df.sparkSession is not store.spark:
            batch_df.write.parquet(path := new_shared_path(store.spark, "batch"))
            batch_df = store.spark.read.schema(batch_df.schema).parquet(path)
        if not (is_first_batch and store.has_commit(f"batch-{batch_id}")):
            store.commit(f"batch-{batch_id}", transform_batch(batch_df))
        is_first_batch = False

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{store.folder}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
