"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

from nametrail.operators import decode
from nametrail.plans import production
from nametrail.sources.extract import tracked_logs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_gets_the_address_filter(spark, sf001):
    from nametrail.sources.tables import Sources

    src = Sources(spark, sf001)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(tracked_logs(src.logs, src.catalog))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    pushed = scan[scan.index("PushedFilters:"):]
    assert "In(address" in pushed and "GreaterThanOrEqual(block_timestamp" in pushed, scan


def test_production_plans_have_no_cartesian_or_single_partition_steps(spark, sf001):
    p = production.Production(spark, sf001)
    for df in (p.registry, p.resolvers, p.resolutions, p.reverse_records):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython"):
            assert bad not in plan, bad


def test_resolvers_read_the_logs_once_per_kind_of_record(spark, sf001):
    plan = _plan(production.Production(spark, sf001).resolvers)
    assert plan.count("chain_logs.parquet") <= 5, plan


def test_active_names_need_no_prices(spark, sf001):
    p = production.Production(spark, sf001)
    p.active_names()
    assert "ticks" not in vars(p) and "priced" not in vars(p)
