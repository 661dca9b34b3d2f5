"""Orchestrate the monthly run, from workbook ingestion to publishing the dashboard tables."""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame

from stockcast.plans import outputs, stages
from stockcast.plans.charts import write_chart_points
from stockcast.plans.journal import RunJournal
from stockcast.plans.outputs import OutputFolder
from stockcast.settings import Settings
from stockcast.sources.planner_lists import PlannerLists
from stockcast.sources.targets import Target
from stockcast.sources.workbooks import list_workbooks, read_workbooks

log = logging.getLogger(__name__)


def run_refresh(
    workbook_folder: str,
    folder: OutputFolder,
    target: Target,
    planner_lists: PlannerLists,
    settings: Settings = Settings(),
) -> None:
    """Run the four stages in order, stopping at the first failure.

    A retry skips completed stages unless a workbook, planner list or setting has changed.
    After a successful run, the next call starts again from the first stage.
    """
    spark = folder.spark

    def run_predictive_stage() -> None:
        stages.predictive_analysis(planner_lists.price_exceptions, folder, settings)
        write_chart_points(folder, settings.calendar)

    stage_runners = {
        "extract_and_transform": lambda: stages.extract_and_transform(
            read_workbooks(spark, workbook_folder, settings.unfinished_endings),
            planner_lists.aliases,
            folder,
            settings,
        ),
        "descriptive_analysis": lambda: stages.descriptive_analysis(
            folder.read(outputs.LINES), planner_lists.excluded_items, folder, settings
        ),
        "predictive_analysis": run_predictive_stage,
        "load_to_database": lambda: stages.load_to_database(folder, target, settings),
    }
    journal = RunJournal(spark, folder.path)
    files = list_workbooks(spark, workbook_folder, settings.unfinished_endings)
    attempt = journal.begin(
        _fingerprint_inputs(files, planner_lists, settings), stage_runners
    )
    for stage, run_stage in stage_runners.items():
        if stage in attempt.finished:
            log.info("Run %d: %s had finished already", attempt.run, stage)
            continue
        log.info("Run %d, attempt %d: %s", attempt.run, attempt.number, stage)
        run_stage()
        journal.record(attempt, stage)


def _fingerprint_inputs(
    files: DataFrame, planner_lists: PlannerLists, settings: Settings
) -> str:
    """Hash the file listing, planner lists and settings. The result is independent of row order."""
    inputs = (
        files,
        planner_lists.aliases,
        planner_lists.excluded_items,
        planner_lists.price_exceptions,
    )
    row_hashes = (
        df.selectExpr(f"xxhash64({index}, to_json(struct(*))) AS hash")
        for index, df in enumerate(inputs)
    )
    checksum = (
        reduce(DataFrame.union, row_hashes)
        .selectExpr("sum(CAST(hash AS decimal(20)))")
        .first()[0]
    )
    return hashlib.sha256(f"{checksum} {settings}".encode()).hexdigest()
