"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from demarc.plans.addresses import locating
from demarc.plans.boundaries import quality, topology
from demarc.plans.downloads import loading
from demarc.plans.maps import delivery
from demarc.plans.registers import audits, cleaning, postal_codes

JVM_ONLY_JOBS = [
    cleaning.postal_directory_pattern_states,
    postal_codes.locality_postal_codes,
    postal_codes.postal_district_weights,
    audits.unmapped_features,
    loading.workbook_links,
    loading.register_file_audit,
    quality.feature_measures,
    delivery.state_map_raster,
    locating.locate_addresses,
    locating.snap_stray_addresses,
]
ARROW_JOBS = [topology.state_exclaves]


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_plans(spark, action):
    """Return the physical plans of all queries run by ``action``, including checkpoints and scratch table writes."""

    def await_status_store():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore()

    spark.range(1).collect()
    first_id = await_status_store().executionsList().last().executionId() + 1
    action()
    executions = (
        await_status_store().execution(n)
        for n in range(
            first_id, await_status_store().executionsList().last().executionId() + 1
        )
    )
    return "\n".join(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


@pytest.mark.parametrize(
    "job", JVM_ONLY_JOBS + ARROW_JOBS, ids=lambda job: job.__name__
)
def test_plans_use_only_expected_operators_and_equi_joins(spark, data_dir, job):
    plans = capture_plans(spark, lambda: job(spark, data_dir).collect())
    assert "Scan parquet" in plans and not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop", plans
    )
    assert ("InArrow" in plans) == (job in ARROW_JOBS)


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    assert "EqualTo(adressierbar,Ja)" in executed_plan(
        cleaning.read_directory(spark, data_dir)
    )
    columns = re.findall(
        r"ReadSchema: struct<(.*)>",
        executed_plan(audits.municipality_code_reconciliation(spark, data_dir)),
    )
    assert columns == [
        "g_id:string",
        "municipality_code:string",
        "gemeindekennziffer:string",
    ]


def test_workbook_links_and_locality_postal_codes_do_not_shuffle(spark, data_dir):
    assert "Exchange" not in executed_plan(loading.workbook_links(spark, data_dir))
    assert "Exchange" not in executed_plan(
        postal_codes.locality_postal_codes(spark, data_dir)
    )
