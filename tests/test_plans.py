"""Test query plan and scratch storage properties that matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import AS_OF, at, conformed_payments, payment
from tillwatch.catalog import QUERIES
from tillwatch.plans.audit.archives import filter_recent_payments
from tillwatch.plans.ledger.rollup import as_partials
from tillwatch.sources.loads import Load
from tillwatch.sources.workspace import materialize, scratch, get_shared_root
from tillwatch.streaming.repeats import DistinctPayments
from tillwatch.warehouse import Warehouse


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    payments_df = conformed_payments(spark, [payment()])
    for batch_id in range(2):
        warehouse.payments.append(payments_df, Load("test", batch_id))
    warehouse.rollup.append(as_partials(payments_df), Load("test"))
    warehouse.archives.add_starter()
    return warehouse


def test_id_filters_are_pushed_down_to_scan(warehouse, plan):
    assert "EqualTo(merchant_id,bakery)" in plan(warehouse.merchant_stats("bakery"))
    assert "EqualTo(user_id,ann)" in plan(warehouse.risk_scores("ann"))
    assert "EqualTo(user_id,ann)" in plan(warehouse.user_history("ann"))


def test_recent_payments_filter_prunes_partitions_even_before_compaction(
    warehouse, plan
):
    scans = re.findall(
        "PartitionFilters: .*",
        plan(filter_recent_payments(warehouse.payments.read(), AS_OF, 60)),
    )
    assert len(scans) == 2 and all(">= 2026-03-04" in scan for scan in scans)


@pytest.mark.parametrize(
    "name",
    [
        "user_window_features",
        "trailing_payment_features",
        "threshold_sweep",
        "risk_at_payment_time",
        "health_gauge_series",
        "freshness_lag",
        "realtime_throughput",
    ],
)
def test_temporal_joins_prune_columns_and_avoid_cross_joins_and_python_udfs(
    spark, snapshots, plan, name
):
    plan_text = plan(QUERIES[name](spark, str(snapshots["awkward"])))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert "location:string" not in plan_text


def test_checkpoints_use_shared_directory_and_scratch_is_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch(spark) as save:
        scratch_df = save(spark.range(3))
        materialized_df = materialize(scratch_df, "kept")
    files = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (scratch_df, materialized_df)
    ]
    assert all(file.is_relative_to(checkpoint_dir) for file in files)
    assert [file.exists() for file in files] == [False, True]


def test_get_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("name", ["merchant_stats_lookups", "risk_score_lookups"])
def test_batch_lookups_filter_to_requested_keys_before_ranking(
    spark, snapshots, plan, name
):
    plan_tree = plan(QUERIES[name](spark, str(snapshots["awkward"]))).partition("\n\n")[
        0
    ]
    above_join, _, below_join = plan_tree.partition("LeftSemi")
    assert "Window" in above_join and "Aggregate" in above_join
    assert below_join and not re.search(
        "Window|Aggregate", below_join.partition("Scan")[0]
    )


def test_deduplication_prunes_partitions_and_pushes_down_time_filter(
    spark, tmp_path, plan
):
    table = DistinctPayments(spark, tmp_path)
    payments = [payment(), payment(time=at(1440))]
    table.append(conformed_payments(spark, payments), Load("test"))
    with table.unseen(conformed_payments(spark, payments[:1])) as new_df:
        plan_text = plan(new_df)
    assert re.search("PartitionFilters: .*2026-03-03", plan_text)
    assert f"LessThanOrEqual(timestamp_ms,{payments[0]['timestamp_ms']})" in plan_text
