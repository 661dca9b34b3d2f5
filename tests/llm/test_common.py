"""Tests for shared Spark utilities and for how every operator handles empty tables and extra columns."""

import random
from pathlib import Path

import pytest

from stockcast.llm import queries
from stockcast.llm.common.components import connected_components
from stockcast.llm.common.prefix_sums import with_prefix_sums
from stockcast.llm.common.staging import run_staged, save
from stockcast.sources.folders import local_path
from tests.llm.support import components, table
from tests.support.compare import collect_rows

REPORTS = {
    queries.benchmark_decontamination: "documents",
    queries.minhash_near_dedup: "documents",
    queries.chat_perspectives: "conversations",
    queries.source_mix: "documents",
    queries.suffix_array_dedup: "documents",
    queries.language_model_scores: "documents",
    queries.substring_dedup: "documents",
    queries.quality_scores: "documents",
    queries.language_identification: "documents",
    queries.embedding_near_dedup: "embeddings",
}


def test_connected_components_handles_shuffled_path_star_and_cycles(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, edges, "node bigint, other bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_prefix_sums_accumulate_across_range_partitions(spark):
    sizes = {"hot": 900, None: 90, "small": 1}
    df = table(
        spark,
        [(group, i) for group, size in sizes.items() for i in range(size)],
        "name string, at int",
    )
    actual = with_prefix_sums(df, ["name"], ["at"], before="at").collect()
    expected = {
        (name, i, sum(range(i))) for name, size in sizes.items() for i in range(size)
    }
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def input_files(df) -> list[Path]:
    return [Path(local_path(file)) for file in df.inputFiles()]


def test_run_staged_keeps_only_input_and_final_output(spark):
    files_read = []

    def double_ids(df):
        intermediate_df = save(df.selectExpr("2 * id AS id"))
        files_read.extend(input_files(df) + input_files(intermediate_df))
        return intermediate_df

    input_df = save(spark.range(5))
    result_df = run_staged(input_df, [double_ids] * 3)
    assert sorted(row["id"] for row in result_df.collect()) == [0, 8, 16, 24, 32]
    assert (
        {file for file in files_read if file.exists()}
        == set(input_files(input_df))
        < set(files_read)
    )


def test_failed_step_cleans_up_only_its_own_staging_tables(spark):
    files_written = []

    def save_and_fail(df):
        files_written.extend(input_files(save(df)))
        raise RuntimeError("stopped")

    input_df = save(spark.range(5))
    with pytest.raises(RuntimeError, match="stopped"):
        run_staged(input_df, [save_and_fail])
    assert save(input_df).count() == 5
    assert files_written and not any(
        file.parent.parent.exists() for file in files_written
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_preserves_row_count_for_edge_case_and_empty_tables(
    spark, odd_corpus, empty_corpus, report
):
    result_df = report(spark, odd_corpus)
    empty_result_df = report(spark, empty_corpus)
    rows = collect_rows(result_df)
    assert (
        len(rows)
        == spark.read.parquet(f"{odd_corpus}/{REPORTS[report]}.parquet").count()
    )
    nullable_columns = {
        "doc_id",
        "vec_id",
        "conv_id",
        "group_id",
        "component_id",
        "source",
    }
    assert not any("extra" in row.values() for row in rows)
    assert {
        name for row in rows for name, value in row.items() if value is None
    } <= nullable_columns
    assert (empty_result_df.count(), empty_result_df.dtypes) == (0, result_df.dtypes)
