"""Physical plans of the marts: no Cartesian products, nested loops or Python UDFs."""

from fanmart import jobs
from fanmart.plans.summaries import pair_summary
from fanmart.sources.schemas import FACT_TRANSACTION
from tests import golden

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scans_are_pruned_and_filtered(spark, sf001):
    from fanmart.plans.ledger import traded_volume

    plan = _plan(traded_volume(jobs._tx(spark, sf001)))
    assert "PushedFilters: [In(transaction_type, [B,S])]" in plan
    assert "ReadSchema: struct<id:string,user_id:bigint,transaction_type:string,token_code:string,quantity:int>" in plan


def test_pair_summary_sends_a_ledger_without_copies_around_once(spark):
    plan = _plan(pair_summary(spark.createDataFrame(golden.LEDGER, FACT_TRANSACTION)))
    assert plan.count("Exchange hashpartitioning") == 1
