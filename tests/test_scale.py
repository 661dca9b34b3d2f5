"""Scalability tests covering shuffle counts, data skew and task retries."""

import re
from decimal import Decimal
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stockcast import cluster
from stockcast.operators import (
    aliases,
    audit,
    cleaning,
    items,
    layout,
    panel,
    profile,
    ranking,
    revisions,
)
from stockcast.plans import stages
from stockcast.plans.outputs import LINES, PANEL, OutputFolder
from stockcast.plans.revised_ledgers import RevisedLedgerTable
from stockcast.queries import accuracy, forecasts, planning, profiles, sales
from stockcast.queries.profiles_sql import REVENUE_PARETO
from stockcast.settings import Settings
from stockcast.sources.tables import read_table
from stockcast.streaming.job import read_table_stream
from stockcast.streaming.sales import MonthlyTotalsJob
from tests.support.builders import HEADER, make_df
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.workbook_lines import workbook_lines

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Lower the AQE thresholds so Spark splits skewed partitions at a few thousand rows instead of gigabytes.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


def make_skewed_df(spark):
    """Return a DataFrame of 30,000 rows, a third of which share one key."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'hot', concat('key ', id % 300)) AS key"
    )


@pytest.mark.parametrize(
    "query",
    [
        sales.monthly_panel,
        profiles.seasonal_component,
        forecasts.next_year_forecast_report,
        forecasts.best_model_forecast,
        accuracy.backtest_report,
        accuracy.model_metrics_report,
        accuracy.rolling_origin_backtest,
        planning.inventory_plan,
    ],
)
def test_series_queries_scan_lines_once_without_extra_shuffles(
    spark, sample_tables, final_plan, query
):
    plan = final_plan(query(spark, sample_tables))
    plan_above_scan, _ = re.split(
        r"FileScan parquet \[item#\d+,sold_at#\d+,pieces#\d+[^\n]*", plan
    )
    assert plan_above_scan.count("Exchange hashpartitioning") == 2


def test_each_model_search_runs_once_per_item(spark, sample_tables, final_plan):
    plan = final_plan(accuracy.model_metrics_report(spark, sample_tables))
    assert plan.count("ArrowEvalPython") == 2


@pytest.mark.parametrize(("in_sample", "searches"), [(True, 2), (False, 3)])
def test_monthly_run_uses_one_python_worker_per_task(
    spark, tmp_path, final_plan, monkeypatch, in_sample, searches
):
    plans = []

    def explain_and_checkpoint(df):
        plans.append(final_plan(df))
        return cluster.checkpoint(df)

    monkeypatch.setattr(stages, "checkpoint", explain_and_checkpoint)
    monthly_df = spark.range(60).selectExpr(
        "'A' AS item",
        "add_months(DATE '2016-01-01', int(id)) AS year_month",
        "double(id % 7) AS pieces",
        "CAST(id AS decimal(28,2)) AS amount",
    )
    folder = OutputFolder(spark, str(tmp_path))
    folder.write(PANEL, panel.with_calendar_parts(monthly_df))
    stages.predictive_analysis(
        make_df(spark, [], "price_exceptions"), folder, Settings(in_sample=in_sample)
    )
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1] * searches


def test_workbook_parsing_does_not_shuffle(spark, odd_tables, final_plan):
    validated_df = cleaning.decode_and_validate_workbooks(
        read_table(spark, odd_tables, "ledger_workbooks")
    )
    plan = final_plan(cleaning.clean_lines(validated_df))
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1


def test_canonicalize_items_splits_skewed_partitions(spark, configure, final_plan):
    configure(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    lines_df = make_skewed_df(spark).withColumnRenamed("key", "description")
    aliases_df = lines_df.selectExpr(
        "description AS spelling", "upper(description) AS canonical"
    )
    assert "skew=true" in final_plan(aliases.canonicalize_items(lines_df, aliases_df))


def test_resolve_alias_chains_splits_skewed_partitions(
    spark, configure, final_plan, monkeypatch
):
    configure(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    plans = []

    def explain_and_checkpoint(df):
        plans.append(final_plan(df))
        return cluster.checkpoint(df)

    monkeypatch.setattr(aliases, "checkpoint", explain_and_checkpoint)
    aliases_df = make_skewed_df(spark).selectExpr(
        "md5(string(id)) AS spelling", "key AS canonical"
    )
    aliases.resolve_alias_chains(aliases_df.union(spark.sql("SELECT 'hot', 'end'")))
    assert len(plans) == 2 and all("skew=true" in plan for plan in plans)


def test_large_sheet_is_distributed_across_partitions_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    grid_df = spark.range(1, 200_001).select(
        F.lit("huge.xlsx").alias("source_file"),
        F.expr("int(id) AS row_idx"),
        F.lit(HEADER).alias("cells"),
    )
    cropped_df = layout.crop_to_header(grid_df, layout.locate_header(grid_df)).filter(
        "row_idx > 0"
    )
    partition_sizes = [
        row["count"]
        for row in cropped_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 199_999 and max(partition_sizes) < 60_000


def test_overlapping_ledgers_splits_skewed_partitions(
    spark, configure, final_plan, monkeypatch
):
    configure(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    lines_df = make_skewed_df(spark).selectExpr(
        "key AS item",
        "TIMESTAMP_NTZ '2020-01-01' AS sold_at",
        "sold_at AS received_at",
        "1D AS cases",
        "1D AS pieces",
        "1.00 AS amount",
        "md5(string(id)) AS source_file",
    )

    def assert_skew_join_and_checkpoint(df):
        assert "skew=true" in final_plan(df)
        return cluster.checkpoint(df)

    monkeypatch.setattr(audit, "checkpoint", assert_skew_join_and_checkpoint)
    assert "skew=true" in final_plan(
        audit.overlapping_ledgers(cluster.checkpoint(lines_df))
    )


def test_item_id_and_revision_joins_split_skewed_partitions(
    spark, configure, final_plan
):
    configure(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    lines_df = make_skewed_df(spark).selectExpr(
        "key AS description", "key AS source_file", "int(id) AS row_idx"
    )
    mapping_df = lines_df.selectExpr(
        "description", "upper(description) AS item"
    ).distinct()
    assert "skew=true" in final_plan(
        items.attach_item_ids(lines_df, make_df(spark, [], "item_aliases"), mapping_df)
    )
    withdrawn_df = make_df(
        spark,
        [(number, f"key {number}", None, []) for number in range(50)],
        "ledger_revisions",
    )
    assert "skew=true" in final_plan(
        revisions.merge_revisions(lines_df, revisions.latest_revisions(withdrawn_df))
    )


def get_max_shuffle_rows(df) -> int:
    """Return the row count of the largest shuffle. The DataFrame must already have been collected."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    )


def test_lines_of_unrevised_files_are_not_shuffled(spark, configure, tmp_path):
    configure(NO_BROADCAST_CONF)
    lines_df = make_skewed_df(spark).selectExpr(
        "key AS item", "key AS source_file", "int(id) AS row_idx"
    )
    ledgers = RevisedLedgerTable(str(tmp_path), lines_df)
    ledgers.apply(make_df(spark, [(1, "key 1", None, [])], "ledger_revisions"))
    merged_df = ledgers.lines()
    affected_df = revisions.affected_items(lines_df, ledgers.in_force())
    assert sorted(row.row_idx for row in merged_df.collect()) == [
        n for n in range(30_000) if n % 300 != 1
    ]
    assert affected_df.collect() == [("key 1",)]
    assert (
        get_max_shuffle_rows(merged_df) < 500
        and get_max_shuffle_rows(affected_df) < 500
    )


def test_hash_collision_with_revised_file_does_not_drop_lines(spark, monkeypatch):
    monkeypatch.setattr(revisions, "_MARK_WORDS", 1)
    names = [None, *(f"file {n}" for n in range(200))]
    lines_df = make_df(
        spark, [(name, name) for name in names] * 2, "item string, source_file string"
    )
    withdrawn_df = make_df(
        spark,
        [(n, name, None, []) for n, name in enumerate(names[:40])],
        "ledger_revisions",
    )
    assert sorted(
        row.item for row in revisions.apply_revisions(lines_df, withdrawn_df).collect()
    ) == sorted(names[40:] * 2)
    assert {
        row.item for row in revisions.affected_items(lines_df, withdrawn_df).collect()
    } == set(names[:40])


def test_ranks_and_running_totals_continue_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "task_count", lambda session: 8)
    df = spark.range(6_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 97 - 20) * 1.25 AS amount"
    )
    ranked_df = ranking.with_running_total(df, [F.desc("amount"), "id"], "amount")
    result = sorted(ranked_df.collect(), key=lambda row: (-row.amount, row.id))
    assert [row.rank for row in result] == list(range(1, 6_001))
    assert [row.running_total for row in result] == list(
        accumulate(row.amount for row in result)
    )
    assert {row.grand_total for row in result} == {
        sum((row.amount for row in result), Decimal(0))
    }

    partition_sizes_df = (
        ranking.with_rank(df, ["amount", "id"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 1_500


def test_long_alias_chain_resolves_in_logarithmic_iterations(spark, monkeypatch):
    checkpoint_calls = []

    def count_and_checkpoint(df):
        checkpoint_calls.append(df)
        return cluster.checkpoint(df)

    monkeypatch.setattr(aliases, "checkpoint", count_and_checkpoint)
    chain_df = spark.range(1_000).selectExpr(
        "string(id) AS spelling", "string(id + 1) AS canonical"
    )
    resolved = aliases.resolve_alias_chains(chain_df).collect()
    assert set(resolved) == {(str(n), "1000", 1_000 - n, False) for n in range(1_000)}
    assert len(checkpoint_calls) <= 11


def test_task_retries_do_not_change_results(spark, odd_tables, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    workbooks_df = read_table(spark, odd_tables, "ledger_workbooks").repartition(3)
    folder = OutputFolder(spark, str(tmp_path))
    stages.extract_and_transform(
        inject_task_failure(workbooks_df),
        read_table(spark, odd_tables, "item_aliases"),
        folder,
    )
    assert_same_rows(
        collect_rows(folder.read(LINES)), workbook_lines(spark, odd_tables)
    )

    revenue_df = profile.item_revenue(
        inject_task_failure(read_table(spark, odd_tables, "ledger_lines"))
    )
    assert_matches_sql(
        profile.pareto(inject_task_failure(revenue_df)), REVENUE_PARETO, odd_tables
    )


def test_streaming_batches_run_with_aqe_enabled(spark, odd_tables, tmp_path):
    aqe_settings = []

    class AqeRecordingJob(MonthlyTotalsJob):
        def add_batch(self, batch_df, label):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

    input_dir = str(tmp_path / "inbox")
    read_table(spark, odd_tables, "ledger_lines").write.parquet(input_dir)
    AqeRecordingJob(spark, str(tmp_path / "job")).catch_up(
        read_table_stream(spark, input_dir, "ledger_lines")
    )
    assert aqe_settings == ["true"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=cluster.CHECKPOINT_SETTING):
        cluster.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
