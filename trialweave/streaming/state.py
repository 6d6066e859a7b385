"""State store configuration and deduplication for streams with unbounded state.

Keys are stored in RocksDB on the executors' disks and a batch uploads only its changelog to the stream's checkpoint,
so the cost per batch does not grow with history. A lost executor's state is restored from the checkpoint. The number
of state partitions is fixed by ``spark.sql.shuffle.partitions`` when the stream first runs.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

STATE_SETTINGS = {
    # The default state store holds all keys on the JVM heap.
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All state stores on an executor share one fixed-size cache.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

JOIN_SETTINGS = {
    # Use one state store per partition instead of four. The format is fixed on a stream's first run.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # The row count is only used in progress metrics, and tracking it costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session and apply ``STATE_SETTINGS`` as defaults. The original session is not modified."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    _set_defaults(session, STATE_SETTINGS)
    return session


def tune_for_join(session: SparkSession) -> None:
    """Apply ``JOIN_SETTINGS`` as defaults to a session from ``create_stateful_session``, if it uses RocksDB.

    A stream-stream join writes two state entries per row, so state store operations dominate its cost.
    """
    if (
        session.conf.get(_STATE_STORE_PROVIDER_KEY)
        == STATE_SETTINGS[_STATE_STORE_PROVIDER_KEY]
    ):
        _set_defaults(session, JOIN_SETTINGS)


def dedupe_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key in the batch where it first appears, dropping duplicates however late they arrive.

    The row kept within a batch is arbitrary, so rows that share a key should be identical.
    """
    return dedupe_locally(stream_df, keys).dropDuplicates(list(keys))


def dedupe_locally(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key within each Arrow record batch, without a shuffle.

    This limits skew: stateful operators have no partial aggregation and adaptive query execution is disabled for
    them, so all rows of a hot key would otherwise be shuffled to one task.
    """
    return stream_df.mapInArrow(
        partial(_keep_first_per_key, list(keys)), stream_df.schema
    )


def _set_defaults(session: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if session.conf.get(key, None) is None:
            session.conf.set(key, value)


def _keep_first_per_key(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(
            [*batch.select(keys).columns, np.arange(batch.num_rows)], [*keys, "_place"]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_place", "min")]
        )
        yield batch.take(first_indices["_place_min"].combine_chunks())
