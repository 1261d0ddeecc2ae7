"""Check that every job with a SQL definition returns exactly the same result as that SQL."""

from contextvars import ContextVar
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from forecourt import jobs
from forecourt.definitions import list_definition_names, render_sql_definition
from forecourt.runtime.threads import try_map_concurrently
from tests.networks import empty_network, random_dirty_network, write_network
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, settings

DEFINED_JOBS = sorted(list_definition_names() & set(jobs.__all__))

UNSCALABLE_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)

# Physical plans of all DataFrames written by the job in the current context. Streaming
# micro-batches run outside this context and always start from an ExistingRDD node.
written_plans = ContextVar("written_plans", default=None)
original_write_parquet = DataFrameWriter.parquet


def physical_plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def write_and_note_plan(writer, *arguments, **options):
    plan = physical_plan(writer._df)
    if written_plans.get() is None:
        assert not [node for node in UNSCALABLE_STEPS[:-1] if node in plan]
    else:
        written_plans.get().append(plan)
    original_write_parquet(writer, *arguments, **options)


@pytest.fixture(scope="module", params=["typical", "tangled", "empty"])
def case(request, spark, data_root, tmp_path_factory):
    """Run the selected jobs concurrently and return the input directory and their results."""
    if request.param == "typical":
        data_dir, options = str(data_root / "sf0.001"), {}
    elif request.param == "tangled":
        data_dir = write_network(
            tmp_path_factory.mktemp("tangled"), random_dirty_network(seed=1)
        )
        options = LARGE_SCALE_CONF
    else:
        data_dir, options = (
            write_network(tmp_path_factory.mktemp("empty"), empty_network()),
            {},
        )

    def run_job(name):
        written_plans.set([])
        result = getattr(jobs, name)(spark, data_dir)
        return (
            "\n".join([*written_plans.get(), physical_plan(result)]),
            result.toArrow(),
        )

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = {test.callspec.params["job"] for test in module_tests}
    with settings(spark, options), patch.object(
        DataFrameWriter, "parquet", write_and_note_plan
    ):
        return data_dir, try_map_concurrently(spark, run_job, selected_jobs)


@pytest.mark.parametrize("job", DEFINED_JOBS)
def test_job_matches_sql_definition(case, job):
    data_dir, futures = case
    plan, rows = futures[job].result()
    assert_matches_sql(rows, render_sql_definition(job), data_dir)
    assert not [node for node in UNSCALABLE_STEPS if node in plan]
