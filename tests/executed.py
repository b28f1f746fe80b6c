"""Helpers for inspecting a job's executed plans, including those that checkpoints truncate from the final plan."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession


def capture_executed_plans(job: Callable, *args) -> list:
    """Run a job and return the physical plans of its checkpoints and final result."""
    dataframe_cls = type(SparkSession.active().range(0))
    plans = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
        job(*args).checkpoint()
    return plans


def count_joined_rows(job: Callable, *args) -> int:
    """Return the total number of output rows across all joins in a job."""
    joins = (
        node
        for plan in capture_executed_plans(job, *args)
        for node in _walk_plan(plan)
        if "Join" in node.nodeName()
    )
    return sum(join.metrics().apply("numOutputRows").value() for join in joins)


def count_shuffled_rows(job: Callable, *args) -> int:
    """Return the total number of shuffle records written by a job."""
    nodes = (
        node for plan in capture_executed_plans(job, *args) for node in _walk_plan(plan)
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def count_shuffled_bytes(job: Callable, *args) -> int:
    """Return the total number of uncompressed bytes shuffled by a job."""
    nodes = (
        node for plan in capture_executed_plans(job, *args) for node in _walk_plan(plan)
    )
    return sum(
        node.metrics().apply("dataSize").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


def measure_pre_shuffle_memory(job: Callable, *args) -> int:
    """Sum the peak memory of a job's sorts and hash tables before the first shuffle."""
    nodes = (
        node for plan in capture_executed_plans(job, *args) for node in _walk_plan(plan)
    )
    memory_nodes = (node for node in nodes if node.metrics().contains("peakMemory"))
    pre_shuffle_nodes = (
        node
        for node in memory_nodes
        if all(subplan.nodeName() != "Exchange" for subplan in _walk_plan(node))
    )
    return sum(node.metrics().apply("peakMemory").value() for node in pre_shuffle_nodes)


def _walk_plan(plan) -> Iterator:
    yield plan
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    else:
        children = plan.children()
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index))
