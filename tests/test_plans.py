"""Tests for the query plans that jobs rely on at scale, and the fallback plans used above each size limit."""

import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from hearsay import Dataset, catalog
from hearsay.plans import graphs, limits
from hearsay.plans.groups import digest, with_running_totals, top_n_per_group
from hearsay.plans.joins import long_tail_join, lookup_join
from hearsay.plans.scratch import create_scratch_folder, scratch_scope
from hearsay.session import temporary_settings
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.rows import create_df

NO_BROADCAST_CONF = {
    limits.BROADCAST_BYTES.key: "0",
    limits.HOT_KEY_ROWS.key: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def large_scale(spark):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_uses_single_pruned_scan_without_shuffle_or_python_udfs(
    spark, awkward_dir, plan_of
):
    dataset = Dataset(spark, awkward_dir)
    plan = plan_of(
        dataset.lexicon.score(dataset.campaigns.follow(dataset.table("posts"))).select(
            "post_id", "score"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "In(lang, [en,es,fr,pt])" in plan
    assert "ReadSchema: struct<post_id:bigint,lang:string,text:string>" in plan


def test_filtering_on_score_tokenizes_only_once(spark, awkward_dir, plan_of):
    dataset = Dataset(spark, awkward_dir)
    filtered_df = dataset.lexicon.score(dataset.table("posts")).filter(
        "score > 0 and neutrals > 1"
    )
    assert (
        plan_of(filtered_df.select(explode("positive_words"))).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["reputation_report", "classify_words", "lexicon_edit_impact", "phrase_matches"],
)
def test_word_lookup_tables_are_not_copied_per_row(spark, awkward_dir, plan_of, name):
    plan = plan_of(catalog.queries()[name](spark, awkward_dir))
    assert plan.count("transform(array(Subquery") == plan.count("array(Subquery") > 0


def test_report_scans_posts_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(catalog.queries()["reputation_report"](spark, awkward_dir)).count(
            "posts.parquet"
        )
        == 1
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(5000).withColumn("key", col("id") % 2)
    assert re.search(
        r"row_number\(\), 1000, Partial",
        plan_of(top_n_per_group(df, ["key"], ["id"], 1000)),
    )


def test_lookup_join_broadcasts_only_small_tables(spark, plan_of):
    fact_df = spark.range(100)
    lookup_df = spark.range(10)
    with temporary_settings(
        spark, NO_BROADCAST_CONF | {limits.BROADCAST_BYTES.key: "80"}
    ):
        assert "Broadcast" in plan_of(lookup_join(fact_df, lookup_df, ["id"]))
        assert "Broadcast" not in plan_of(
            lookup_join(fact_df, lookup_df.withColumn("text", lit("x")), ["id"])
        )


def test_lookup_join_distributes_skewed_key_across_partitions(spark, large_scale):
    skewed_key = when(col("id") % 10 == 0, col("id")).otherwise(7)
    fact_df = spark.range(0, 3000, numPartitions=60).withColumn("id", skewed_key)
    lookup_df = spark.range(2000).withColumn("value", col("id") * 2)
    joined_df = lookup_join(fact_df, lookup_df, ["id"], "left")
    assert_results_equal(joined_df, fact_df.join(lookup_df, "id", "left"))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert max(partition_sizes.values()) < 1200


@pytest.mark.parametrize(
    "room", [0, 100, 10_000], ids=["none fits", "some fit", "all fit"]
)
def test_long_tail_join_matches_inner_join(spark, room):
    fact_df = spark.range(1, 500).select(
        expr("nullif(500 div id, 7)").alias("key"), "id"
    )
    lookup_df = fact_df.filter("key != 3").groupBy("key").count()
    with temporary_settings(
        spark, NO_BROADCAST_CONF | {limits.BROADCAST_BYTES.key: str(room)}
    ):
        assert_results_equal(
            long_tail_join(fact_df, lookup_df, ["key"], "count"),
            fact_df.join(lookup_df, "key"),
        )


def test_digest_depends_only_on_distinct_rows(spark):
    def hash_rows(*rows):
        return digest(create_df(spark, "a string, b string", rows))

    assert (
        hash_rows(("x", None), ("y", "z"))
        == hash_rows(("y", "z"), ("x", None), ("x", None))
        != hash_rows((None, "x"), ("y", "z"))
    )


def test_running_totals_across_partitions(spark, large_scale):
    groups = {"hot": range(500), "small": range(3), "z": range(1)}
    df = create_df(
        spark,
        "key string, n long",
        [(key, n) for key, values in groups.items() for n in values],
    )
    expected = {
        (key, n, total)
        for key, values in groups.items()
        for n, total in zip(values, accumulate(values))
    }
    assert (
        set(
            collect_sorted_rows(with_running_totals(df, ["key"], ["n"], total=col("n")))
        )
        == expected
    )


def test_find_tree_roots_on_deep_chain_and_wide_star(spark, large_scale):
    chain, star = range(1, 140), range(1001, 1100)
    edges_df = create_df(
        spark,
        "node long, parent long",
        [(n, n - 1) for n in chain] + [(n, 1000) for n in star],
    )
    assert set(collect_sorted_rows(graphs.find_tree_roots(edges_df))) == {
        (n, 0, n) for n in chain
    } | {(n, 1000, 1) for n in star}


def test_connected_components_on_long_chain_star_and_pair(spark, large_scale):
    chain = random.Random(1).sample(range(200), 200)
    star = range(1000, 1100)
    pair = (-1, -2)
    edges = [*zip(chain, chain[1:]), *((star[-1], n) for n in star[:-1]), pair]
    components_df = graphs.connected_components(
        create_df(spark, "a long, b long", edges)
    )
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == sorted(map(sorted, (chain, star, pair)))


@pytest.mark.parametrize(
    "name",
    [
        "stream_lexicon_refresh",
        "stream_complaint_replies",
        "keyword_suggestions",
        "history_rescore",
        "repost_spread",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, large_scale, name
):
    assert_results_equal(
        catalog.queries()[name](spark, awkward_dir),
        run_sql(awkward_dir, catalog.sql_for(name)),
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_scratch_scope_deletes_only_its_own_folders_on_exit(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
