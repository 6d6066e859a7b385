"""Column names shared by readers and jobs, and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# A row's position in its source. Used only for ordering; values may have gaps.
ROW_ORDER = "row_ord"

# Maps feed download headers to column names.
FEED_HEADERS = {
    "ID": "raw_id",
    "Title": "title",
    "Drugs": "drugs",
    "Type": "trial_type",
    "Ctl": "ctl",
    "MA": "ma",
    "Posted": "posted_at",
}
REQUIRED_FEED_HEADERS = ("ID", "Drugs", "Type", "Ctl", "MA")
FEED_COLUMNS = tuple(FEED_HEADERS.values())
FLAG_COLUMNS = ("ctl", "ma")

# Maps catalog sheet headers to column names.
SHEET_HEADERS = {
    "Page": "page",
    "Compound Name": "compound_name",
    "Clinical name": "clinical_name",
    "Other names": "other_names",
    "Clinical provider": "clinical_provider",
    "Drug Status": "drug_status",
    "Pubchem": "pubchem",
    "Drugbank": "drugbank",
    "Affinity Type": "affinity_type",
    "Affinity (nM)": "affinity_nm",
    "Human Target": "human_target",
    "Viral Bait": "viral_bait",
    "Mechanism": "mechanism",
    "References": "refs",
    "Biochemical provider": "biochemical_provider",
    "Promising": "promising",
    "Notes": "notes",
}
REQUIRED_SHEET_HEADERS = (
    "Page",
    "Compound Name",
    "Clinical name",
    "Other names",
    "Drug Status",
)
SHEET_COLUMNS = tuple(SHEET_HEADERS.values())
NAME_LIST_COLUMNS = ("clinical_name", "other_names")

# Columns of a cached response from the name-to-identifier service.
REGISTRY_COLUMNS = ("lookup_name", "cid", "hit_rank")

# Placeholder that curators enter for a missing value.
NULL_PLACEHOLDER = "-"


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnError`` if ``df`` lacks any of ``columns``, listing all that are missing."""
    actual_columns = df.columns
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnError(
            f"{table_name} lacks required column(s) {', '.join(missing_columns)}; it has {', '.join(actual_columns)}"
        )
