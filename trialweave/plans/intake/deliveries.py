"""Resolve a job's raw input files from a landing folder if given, otherwise from the data folder's archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialweave.functions.encoding import LATIN1, WINDOWS_1252
from trialweave.plans.reporting import logger
from trialweave.sources.archive import RestoredArchive
from trialweave.sources.landing import LandingFolder
from trialweave.sources.lines import Files
from trialweave.sources.tables import Tables


def get_input_files(tables: Tables, file_kind: str, landing_dir: str | None) -> Files:
    """Return the landing folder if given, otherwise the ``feed``, ``sheet``, ``ignore`` or ``codes`` archive."""
    if landing_dir is not None:
        return LandingFolder(tables.spark, landing_dir)
    if file_kind == "feed":
        return tables.feed_files
    if file_kind == "sheet":
        return tables.sheet_files
    return tables.list_files.filter(F.col("list_kind") == file_kind)


def get_landing_folder(
    tables: Tables, file_kind: str, landing_dir: str | None
) -> LandingFolder:
    """Return the result of ``get_input_files`` as a landing folder, unpacking the archive first if needed."""
    files = get_input_files(tables, file_kind, landing_dir)
    return files if isinstance(files, LandingFolder) else RestoredArchive(files)


def log_encoding_fallbacks(parsed_df: DataFrame) -> None:
    """Log a warning for each feed file that fell back to latin1, fetching paths one partition at a time."""
    fallback_paths_df = (
        parsed_df.filter(F.col("read_as") == LATIN1).select("file_path").distinct()
    )
    for (path,) in fallback_paths_df.toLocalIterator():
        logger.warning("%s is not %s and was read as %s", path, WINDOWS_1252, LATIN1)
