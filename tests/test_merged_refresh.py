"""Test publishing from the merged tables as input files arrive incrementally. The files are synthetic."""

from datetime import datetime, timezone

from tests import awkward
from tests.support import (
    to_multiset,
    rows,
    run_sql,
    run_reference_sql,
    utc,
    write_tables,
)
from trialweave.jobs import load_reference_sql
from trialweave.plans.intake.merges import merge_feed_files, merge_sheet_exports
from trialweave.plans.publishing.refresh import refresh_catalog, refresh_merged_catalog

FEED_HEADER = "ID\tDrugs\tType\tCtl\tMA\tPosted\n"
SHEET_HEADER = "\n\n\nPage,Compound Name,Clinical name,Other names,Drug Status\n"


def test_merged_refresh_matches_plain_refresh_of_merged_tables(
    spark, awkward_dir, tmp_path
):
    def run_merge(job):
        columns, records = run_sql(awkward_dir, load_reference_sql(job))
        return [dict(zip(columns, row)) for row in records]

    min_timestamp = datetime.min.replace(tzinfo=timezone.utc)
    trials = sorted(
        run_merge(merge_feed_files),
        key=lambda row: (row["posted_at"] or min_timestamp, row["trial_id"]),
    )
    tables = {
        "trials": trials,
        "compounds": run_merge(merge_sheet_exports),
        "corrections": awkward.TABLES["corrections"],
    }
    expected = run_reference_sql(refresh_catalog, write_tables(tmp_path, **tables))
    assert rows(
        refresh_merged_catalog(spark, awkward_dir, whole_lists=True)
    ) == to_multiset(*(row[1:] for row in expected))


def test_trial_revision_is_applied_and_not_reverted_by_late_arriving_file(
    spark, tmp_path
):
    trials = [{"raw_id": "T1", "drugs": "Alphavir", "posted_at": utc("2020-03-01")}]
    data_dir = write_tables(
        tmp_path / "in", trials=trials, compounds=[{"compound_name": "Alphavir"}]
    )
    feeds = tmp_path / "feeds"
    sheets = tmp_path / "sheets"
    feeds.mkdir()
    sheets.mkdir()
    (sheets / "new.csv").write_text(SHEET_HEADER + "1,Betamab,,,Approved\n")

    for filename, drug, month in [
        ("revised.txt", "Betamab", "05"),
        ("late.txt", "Alphavir", "04"),
    ]:
        (feeds / filename).write_text(
            FEED_HEADER + f"T1\t{drug}\t\tY\tN\t2020-{month}-01T00:00:00Z\n"
        )
        catalog = refresh_merged_catalog(
            spark, data_dir, tmp_path / "out", str(feeds), str(sheets), whole_lists=True
        )
        assert rows(
            catalog, "compound_name", "drug_status", "trials_html"
        ) == to_multiset(
            ("Alphavir", "", None), ("Betamab", "Covid trial, Approved", "T1")
        )
