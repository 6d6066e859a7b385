"""Log previews of job results without collecting entire tables."""

import logging

from pyspark.sql import DataFrame

PREVIEW_ROWS = 20

logger = logging.getLogger("trialweave")


def preview(title: str, df: DataFrame, level: int = logging.INFO) -> None:
    """Log the first rows of ``df``, if it is not empty. The calling job writes the full table."""
    if not logger.isEnabledFor(level):
        return
    rows = df.take(PREVIEW_ROWS + 1)
    if rows:
        lines = ["\t".join(map(str, row)) for row in (df.columns, *rows[:PREVIEW_ROWS])]
        logger.log(
            level,
            "%s\n%s%s",
            title,
            "\n".join(lines),
            "\n..." if len(rows) > PREVIEW_ROWS else "",
        )
