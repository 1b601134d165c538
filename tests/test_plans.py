"""Physical-plan properties the jobs rely on at scale: pushdown, pruning, shuffle counts, no global windows."""

from __future__ import annotations

import re

from keelson.plans import model_quality as Q
from keelson.plans import passengers as P
from keelson.plans import shoppers as S


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filter_reaches_the_scan(spark, small_dir):
    text = _formatted(P.filter_known_port(spark, small_dir))
    assert re.search(r"PushedFilters: \[IsNotNull\(embarked\)\]", text)
    assert "Exchange" not in text


def test_current_state_reads_only_needed_columns(spark, small_dir):
    text = _formatted(P.voyage_summary(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"passenger_id", "voyage_id", "survived", "age", "boarded_at", "fare", "loaded_at"}
    # One shuffle for the latest load per passenger, one for the voyage groups.
    assert text.count("Exchange (") == 2


def test_supplied_assignment_has_no_join_and_at_most_one_shuffle(spark, small_dir):
    # The de-duplicated shoppers are materialized first, so the assignment itself
    # is a projection and an explode over them: no join with the centers.
    text = _formatted(S.supplied_assignments(spark, small_dir))
    assert text.count("Exchange (") <= 1
    assert "Join" not in text


def test_ranking_has_no_global_window(spark, small_dir):
    text = _formatted(P.fare_ranking(spark, small_dir))
    assert "Window" not in text


def test_auc_windows_are_partitioned(spark, small_dir):
    text = _formatted(Q.model_roc_auc(spark, small_dir))
    for args in re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", text, re.S):
        assert "model_id" in args


def test_hot_voyage_is_combined_before_its_shuffle(spark, small_dir):
    text = _formatted(Q.metrics_by_voyage(spark, small_dir))
    exchange = re.search(r"Exchange\nInput \[.*?\]\nArguments: hashpartitioning\(model_id#\d+, voyage_id#\d+L?, \d+\)", text)
    assert exchange, "no exchange on (model_id, voyage_id)"
    # The aggregation feeding that exchange is the partial (map-side) one.
    before = text[: exchange.start()]
    last_agg = before.rfind("HashAggregate")
    assert last_agg >= 0 and "partial_count" in before[last_agg:]
