"""Read records from delimited files in parallel, even when quoted fields contain line breaks.

Spark's CSV source reads a multiline file in a single task, because a line break mid-file may or may not end a record.
Here each split is first probed for its effect on the quote state. Usually an even number of quotes preserves the
state and an odd number flips it, so a prefix sum of these parities determines whether each split starts inside a
quoted field. A stray quote, as in ``5" disk``, can instead force the state regardless of earlier splits, which resets
the sum.

Only one row per split is shuffled. Files are read twice, or once if they fit in a single split.
"""

import codecs
import math
import re
import sys
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialweave.operators.partitioning import n_cores
from trialweave.sources.filesystem import FileSystem, storage_in_task
from trialweave.sources.landing import LandingFolder, Workload
from trialweave.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The default split size is the total bytes divided by the core count, clamped to this range.
SPLIT_BYTES = (2**20, 32 * 2**20)

# Compressed files are not seekable, so each is streamed by a single task.
_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|zst)$"

_BLOCK_BYTES, _PEEK_BYTES = 2**20, 2**12
_LINE_BREAK = re.compile(rb"[\r\n]")


class RecordScan:
    """Record reader for a UTF-8 file or ``LandingFolder``, using the record boundaries of Python's ``csv`` module.

    A record ends at CR or LF, unless ``multi_line`` is set and a quoted field is open. A field is quoted only if its
    first character is a quote. Empty lines and a leading BOM are skipped, and invalid bytes are replaced with U+FFFD.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sep: str,
        multi_line: bool = True,
        split_bytes: int | None = None,
    ):
        if len(sep.encode()) != 1 or sep in '"\r\n':
            raise ValueError(
                "the separator must be one ASCII character other than a quote or a line break"
            )
        self._uri = FileSystem(spark, str(path)).uri(str(path))
        self._multi_line = multi_line
        self._pattern = _record_pattern(sep) if multi_line else re.compile(rb"[^\r\n]+")
        self._files = materialize(
            LandingFolder(spark, path).listing().filter(F.col("length") > 0)
        )
        self._workload = Workload.of(self._files)
        min_bytes, max_bytes = SPLIT_BYTES
        self._split_bytes = split_bytes or min(
            max(self._workload.n_bytes // n_cores(spark), min_bytes), max_bytes
        )

    def records(self) -> DataFrame:
        """Return each ``record`` with its ``file_path``, byte ``offset`` and whether it ``is_first`` in the file."""
        split_size = F.when(
            F.col("location").rlike(_COMPRESSED_FILE_PATTERN), F.col("length")
        ).otherwise(self._split_bytes)
        splits = self._files.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.col("length") - 1, split_size))
        )
        splits = splits.withColumn(
            "stop", F.least(F.col("start") + split_size, "length")
        )
        needs_probe = self._multi_line and self._workload.largest > self._split_bytes
        splits_with_state = (
            self._with_entry_states(splits)
            if needs_probe
            else splits.withColumn("inside", F.lit(False))
        )
        return self._read(
            splits_with_state.repartition(self._workload.n_tasks), first_only=False
        )

    def first_record(self) -> DataFrame:
        """Return the first record of the first file that has one, reading no more of each file than needed."""
        whole_file_splits = self._files.withColumns(
            {"start": F.lit(0), "stop": F.col("length"), "inside": F.lit(False)}
        )
        return (
            self._read(
                whole_file_splits.sortWithinPartitions("file_path"), first_only=True
            )
            .orderBy("file_path")
            .limit(1)
        )

    def _with_entry_states(self, splits: DataFrame) -> DataFrame:
        """Add an ``inside`` flag: whether the split's first line starts inside a quoted field."""
        schema = splits.withColumns({"opens": F.lit(0), "keeps": F.lit(0)}).schema
        probe_fn = partial(_probe_quote_state, self._uri, self._pattern)
        probed_df = splits.repartition(self._workload.n_tasks).mapInArrow(
            probe_fn, schema
        )
        running_window = Window.partitionBy("location").orderBy("start")
        opens_quote = F.col("opens")
        keeps_quote_open = F.col("keeps")
        flip_counts = probed_df.withColumn(
            "reversals", F.count_if(opens_quote > keeps_quote_open).over(running_window)
        )
        reset_offset = F.last(
            F.when(opens_quote == keeps_quote_open, opens_quote - F.col("reversals")),
            ignorenulls=True,
        ).over(running_window)
        end_states = flip_counts.withColumn(
            "ends_inside", (F.zeroifnull(reset_offset) + F.col("reversals")) % 2 == 1
        )
        return end_states.select(
            *splits.columns,
            F.lag("ends_inside", default=False).over(running_window).alias("inside"),
        )

    def _read(self, splits: DataFrame, first_only: bool) -> DataFrame:
        read_fn = partial(_read_splits, self._uri, self._pattern, first_only)
        records = splits.mapInArrow(
            read_fn, "file_path string, offset long, is_first boolean, record binary"
        )
        return records.withColumn(
            "record", F.make_valid_utf8(F.col("record").cast("string"))
        )


def _record_pattern(sep: str) -> re.Pattern:
    """Compile a regex for one record: unquoted text, quoted fields and stray quotes, up to a line break.

    An unterminated quoted field extends to the end of the input.
    """
    return re.compile(
        rb'(?:[^"\r\n]++|(?<![^%s\r\n])"(?:[^"]++|"")*+"?|")++'
        % re.escape(sep.encode())
    )


def _probe_quote_state(
    uri: str, pattern: re.Pattern, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag whether each split ends in a quoted field if it starts outside one (``opens``) or inside one (``keeps``)."""

    def ends_inside_quotes(lines: bytes) -> int:
        return int(
            any(
                last_match.end() == len(lines)
                for last_match in deque(pattern.finditer(lines), maxlen=1)
            )
        )

    fs, _ = storage_in_task(uri)
    for batch in batches:
        opens_quote, keeps_quote_open = [], []
        for split in batch.to_pylist():
            lines = (
                b""
                if split["stop"] == split["length"]
                else _read_split_lines(fs, split)
            )
            opens_quote.append(ends_inside_quotes(lines))
            keeps_quote_open.append(ends_inside_quotes(b'"' + lines))
        batch_with_opens = batch.append_column(
            "opens", pa.array(opens_quote, pa.int32())
        )
        yield batch_with_opens.append_column(
            "keeps", pa.array(keeps_quote_open, pa.int32())
        )


def _read_split_lines(fs: pa.fs.FileSystem, split: dict) -> bytes:
    """Read the lines that start within a split."""
    with fs.open_input_file(split["location"]) as file:
        start = _find_line_start(
            file, _find_content_start(file), split["start"], split["stop"]
        )
        if start >= split["stop"]:
            return b""
        return file.read_at(
            _find_line_start(file, start, split["stop"], split["length"]) - start, start
        )


def _read_splits(
    uri: str, pattern: re.Pattern, first_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, _ = storage_in_task(uri)
    for split in (split for batch in batches for split in batch.to_pylist()):
        for records in _read_split(fs, pattern, split):
            yield records[:1] if first_only else records
            if first_only:
                return


def _read_split(
    fs: pa.fs.FileSystem, pattern: re.Pattern, split: dict
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start within a split, reading past its end if needed to complete the last one."""
    is_compressed = re.search(_COMPRESSED_FILE_PATTERN, split["location"])
    open_file = partial(
        fs.open_input_stream if is_compressed else fs.open_input_file, split["location"]
    )
    with open_file() as file:
        content_start = _find_content_start(file)
    with open_file() as file:
        if is_compressed:
            start, stop = len(file.read(content_start)), math.inf
        else:
            start, stop = (
                _find_line_start(file, content_start, split["start"], split["stop"]),
                split["stop"],
            )
            file.seek(start)
        # If the split starts inside a quoted field, prepend a quote as a placeholder for the start of that record,
        # which is emitted by an earlier split.
        buffer = b'"' * split["inside"]
        buffer_offset, block = start - len(buffer), True
        while (
            block
            and (
                buffer_offset if buffer_offset >= start else buffer_offset + len(buffer)
            )
            < stop
        ):
            buffer += (
                block := file.read(max(min(_BLOCK_BYTES, stop - start), len(buffer)))
            )
            matches = list(pattern.finditer(buffer))
            n_consumed = (
                matches.pop().start()
                if block and matches and matches[-1].end() == len(buffer)
                else len(buffer)
            )
            if records := {
                buffer_offset + match.start(): match[0]
                for match in matches
                if start <= buffer_offset + match.start() < stop
            }:
                columns = (
                    [split["file_path"]] * len(records),
                    [*records],
                    [offset == content_start for offset in records],
                    [*records.values()],
                )
                yield pa.record_batch(
                    list(columns), names=["file_path", "offset", "is_first", "record"]
                )
            buffer, buffer_offset = buffer[n_consumed:], buffer_offset + n_consumed


def _find_content_start(file: pa.NativeFile) -> int:
    """Return the offset of the first record in a newly opened file, skipping any BOM and leading line breaks."""
    block = file.read(_PEEK_BYTES)
    offset = len(block)
    content = block.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
    while block and not content:
        block = file.read(_PEEK_BYTES)
        offset = offset + len(block)
        content = block.lstrip(b"\r\n")
    return offset - len(content)


def _find_line_start(
    file: pa.NativeFile, min_offset: int, start: int, stop: int
) -> int:
    """Return the first line start at or after ``start`` and ``min_offset``, or ``stop`` if there is none."""
    if start <= min_offset:
        return min_offset
    offset, read_size = start - 1, _PEEK_BYTES
    while offset < stop:
        if match := _LINE_BREAK.search(
            file.read_at(min(read_size, stop - offset), offset)
        ):
            return offset + match.end()
        offset = offset + read_size
        read_size = min(2 * read_size, _BLOCK_BYTES)
    return stop
