"""Check physical plans for anti-patterns that work locally but fail at cluster scale."""

import re

import pytest

from starload.cli import discover_queries
from starload.session import overridden

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if re.search("quality|reports|models", query.__module__)
}


@pytest.fixture
def plan_of(spark, snapshots, capsys):
    def explain(name: str) -> str:
        result = READ_ONLY_QUERIES[name](spark, snapshots["awkward"])
        # Disable automatic broadcast joins so that only explicit broadcasts appear in the plan.
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with overridden(spark, settings):
            result.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_is_distributed_and_jvm_only(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    broadcast_queries = {
        "seasonal_id_mislabel_audit",
        "source_warehouse_reconciliation",
        "seasonal_shape_clusters",
    }
    broadcast_queries |= {
        "label_sector_suggestion"
    }  # Counts its votes before broadcasting them
    assert ("BroadcastExchange" in plan) == (name in broadcast_queries)
    assert ("note:string" in plan) == (name == "source_column_profile")


@pytest.mark.parametrize("name", ["file_preview"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(name))


def test_each_field_is_parsed_once(plan_of):
    plan = plan_of("conflicting_values")
    assert (plan.count("regexp_extract("), plan.count("RLIKE(")) == (1, 3)


def test_all_raking_iterations_share_one_shuffle(plan_of):
    plan = plan_of("adjusted_sales_raking")
    assert (
        len(re.findall(r"Exchange hashpartitioning\(id_naics#\d+, sales_year", plan))
        == 1
    )
