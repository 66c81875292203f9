"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from termselect.operators.scoring import chi_square_scores
from termselect.operators.shuffles import (
    join_aggregate,
    prefilter_by_keys,
    sparse_left_join,
)
from termselect.queries import get_query_catalogue
from termselect.queries.inputs import DataSet
from termselect.sources.json_lines import parse_reviews
from termselect.sources.stored_tables import KeyedTable
from tests.comparing import rows_of, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def nodes(plan, node_name):
    return re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "top_terms",
        "top_phrases",
        "top_terms_by_product",
        "top_terms_by_reviewer_count",
        "top_terms_many_labellings",
        "yearly_term_drift",
        "hashed_term_scores",
        "global_chi_square_terms",
        "adjusted_rating_terms",
        "selection_stability",
        "stop_list_effect",
        "stop_word_hits",
        "vocabulary_profile",
        "vocabulary_growth",
        "approx_vocabulary_size",
        "corpus_totals",
        "word_count",
    ],
)
def test_text_is_tokenized_once_in_jvm(spark, odd_dir, plan_of, name):
    df = get_query_catalogue()[name](spark, odd_dir)
    df.collect()
    tree, details = plan_of(df).split("\n\n", 1)
    executed_ids = set(re.findall(r"\((\d+)\)", tree.split("== Initial Plan ==")[0]))
    plan_nodes = re.findall(
        r"^\((\d+)\) (.*?)(?=\n\n)", details, re.MULTILINE | re.DOTALL
    )
    final_plan = "\n".join(
        node for node_id, node in plan_nodes if node_id in executed_ids
    )
    assert final_plan.count("regexp_extract_all") == 1
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", final_plan
    )


@pytest.mark.parametrize("name", ["tokenize_reviews", "document_terms"])
def test_row_level_transformations_do_not_shuffle(spark, odd_dir, plan_of, name):
    plan = plan_of(get_query_catalogue()[name](spark, odd_dir))
    assert not nodes(plan, "Exchange") and plan.count("regexp_extract_all") == 1


def test_selection_prunes_columns_and_applies_top_n_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(get_query_catalogue()["top_terms"](spark, odd_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<category:string,review_text:string>"
    ]
    assert all(
        "Not(EqualTo(category,))" in line
        for line in re.findall("PushedFilters.*", plan)
    )
    assert "row_number(), 75, Partial" in plan and "partial_count" in plan


def test_category_counts_read_only_category_column(spark, odd_dir, plan_of):
    plan = plan_of(DataSet(spark, odd_dir).counts.categories)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<category:string>"]


def test_small_category_table_is_broadcast_with_auto_broadcast_disabled(
    spark, odd_dir, plan_of
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(get_query_catalogue()["top_terms"](spark, odd_dir))
    assert nodes(plan, "BroadcastHashJoin") and len(nodes(plan, "Exchange")) == 3


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", ["top_terms", "term_examples"])
def test_large_category_table_avoids_broadcast_and_window_by_term(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(get_query_catalogue()[name](spark, odd_dir))
    assert "Broadcast" not in plan and "windowspecdefinition(term" not in plan


def test_filter_pushdown_does_not_duplicate_json_parsing_or_scoring(
    spark, odd_dir, plan_of
):
    dataset = DataSet(spark, odd_dir)
    reviews_df = parse_reviews(dataset.table("review_lines")).where("text != ''")
    assert plan_of(reviews_df).count("from_json") == 1
    scores_df = chi_square_scores(dataset.counts)
    assert len(plan_of(scores_df.where("chi2 > 10"))) < 1.1 * len(plan_of(scores_df))


def test_join_aggregate_splits_skewed_partition(spark, plan_of):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id, 0) AS key", "id"
    )
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        joined_df = join_aggregate(
            df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 100_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["tokenize_reviews", "dictionary_coverage", "stop_word_hits"]
)
def test_text_is_tokenized_once_with_large_word_lists(spark, odd_dir, plan_of, name):
    assert (
        plan_of(get_query_catalogue()[name](spark, odd_dir)).count("regexp_extract_all")
        == 1
    )


def test_small_batch_lookup_filters_large_state_before_shuffle(
    spark, tmp_path, plan_of
):
    state = KeyedTable(spark, str(tmp_path), "id BIGINT, value BIGINT", ["id"])
    state.replace(0, spark.range(100_000).selectExpr("id", "2 * id AS value"))
    with settings(spark, NO_BROADCAST_CONF):
        matched_df = state.lookup(spark.range(7, 9), before=1)
        plan = plan_of(matched_df)
    assert sorted(rows_of(matched_df)) == [(7, 14), (8, 16)]
    assert re.search(r"PushedFilters: \[.*In\(id, \[\d,\d\]\)", plan)
    join_to_scan_plan = plan[
        plan.index("BroadcastHashJoin LeftSemi") : plan.index("Scan parquet")
    ]
    assert join_to_scan_plan and "Exchange" not in join_to_scan_plan


def test_prefilter_with_many_keys_drops_most_unmatched_rows(spark):
    filtered_df = prefilter_by_keys(
        spark.range(1_000_000), spark.range(0, 1_000_000, 10)
    )
    assert (
        filtered_df.where("id % 10 = 0").count() == 100_000
        and filtered_df.count() < 103_000
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_unlabelled_documents_bypass_join_to_large_label_table(spark, odd_dir, plan_of):
    plan = plan_of(get_query_catalogue()["top_terms_many_labellings"](spark, odd_dir))
    assert "BroadcastHashJoin LeftAnti" in plan and "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.usefixtures("nothing_is_small")
def test_sparse_left_join_matches_left_join_on_null_and_duplicate_keys(spark):
    df = spark.range(60).selectExpr("nullif(id % 20, 0) AS key", "id % 40 AS own")
    lookup_df = spark.range(12).selectExpr(
        "nullif(id % 5 * 6, 0) AS key", "nullif(id, 7) AS other"
    )
    joined_df = sparse_left_join(df, lookup_df, "key")
    expected_df = df.join(lookup_df, "key", "left")
    assert joined_df.columns == expected_df.columns
    assert sorted(rows_of(joined_df), key=repr) == sorted(
        rows_of(expected_df), key=repr
    )
