"""Run every job on generated, edge-case and empty datasets, and compare with its reference SQL if it has any."""

import os
import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, rows, run_sql
from trialweave.jobs import all_jobs, load_reference_sql
from trialweave.workspace import checkpoint, materialize

DATA_SETS = ("generated", "awkward", "empty")

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir):
    generated = (
        {"generated": f"{os.environ['TEST_DATA_DIR']}/sf0.01"}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return {**generated, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def unscalable_stores(spark):
    """Record physical plans that contain an unscalable operator whenever a DataFrame is checkpointed or written."""
    unscalable_plans = []
    dataframe_cls = type(spark.range(0))

    def inspect_plan(df):
        if UNSCALABLE_OPERATORS.search(plan := get_physical_plan(df)):
            unscalable_plans.append(plan)
        return df

    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(inspect_plan(df)),
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: original_write(inspect_plan(df))),
        )
        yield unscalable_plans


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, unscalable_stores):
    """Run the selected test cases concurrently, since query planning dominates runtime on such small tables."""

    def run_job(name, data_set):
        result_df = all_jobs()[name](spark, folders[data_set])
        return result_df.columns, rows(result_df), get_physical_plan(result_df)

    selected = [
        item
        for item in request.session.items
        if item.function is test_job_gives_its_stated_result
    ]
    cases = [
        item.callspec.params
        for item in selected
        if item.callspec.params["data_set"] in folders
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data_set"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", all_jobs())
def test_job_gives_its_stated_result(outcomes, folders, name, data_set):
    if data_set not in folders:
        pytest.skip("TEST_DATA_DIR is not set")
    columns, actual_rows, plan = outcomes[name, data_set].result()
    assert not UNSCALABLE_OPERATORS.search(plan)
    query = load_reference_sql(all_jobs()[name])
    if query is None:
        assert bool(actual_rows) == (data_set != "empty")
    else:
        expected_columns, expected_rows = run_sql(folders[data_set], query)
        assert columns == expected_columns
        assert (
            list(actual_rows - expected_rows)[:5],
            list(expected_rows - actual_rows)[:5],
        ) == ([], [])


def test_checkpoint_and_write_plans_have_no_unscalable_operators(
    spark, outcomes, unscalable_stores
):
    wait(outcomes.values())
    assert unscalable_stores == []
    for persist_fn in (checkpoint, materialize):
        persist_fn(
            spark.range(2).crossJoin(spark.range(2).select(F.col("id").alias("other")))
        )
    assert len(unscalable_stores) == 2
