"""Tests for the physical plan properties that the corpus operators rely on to scale."""

import re

import pytest

import corpus_pipeline
from termselect.llm import queries, rows
from tests.comparing import settings
from tests.llm import tables


def nodes(plan, name):
    return re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_plan_has_no_shuffle_and_at_most_one_udf_evaluation(
    spark, data_dir, plan_of, name
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = plan_of(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    assert not nodes(plan, "Exchange") and len(nodes(plan, "ArrowEvalPython")) <= 1


def test_url_verdicts_prunes_html_column(spark, data_dir, plan_of):
    plan = plan_of(queries.url_verdicts(spark, data_dir))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<page_id:bigint,url:string>"]


@pytest.mark.parametrize("query", [queries.line_dedup, queries.simhash_groups])
def test_shuffle_join_fallback_matches_broadcast_result(
    spark, data_dir, plan_of, monkeypatch, query
):
    expected = tables.collect_sorted(query(spark, data_dir))
    monkeypatch.setattr(rows, "MAX_LOOKUP_BYTES", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffled_df = query(spark, data_dir)
        assert "Broadcast" not in plan_of(shuffled_df)
        assert tables.collect_sorted(shuffled_df) == expected
