"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import suppress

import pytest
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from brandledger.session import build_session
from brandledger.sources.stored_table import StoredTable
from tests.awkward_tables import generate_edge_case_rows
from tests.support import PowerCut, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:+UseTransparentHugePages",
        # A zone far from UTC with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture
def spark_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterward."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(spark_conf: Callable[[dict[str, str]], None]) -> None:
    """Disable partition coalescing and auto-broadcast joins so small tables run like large ones."""
    spark_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def rows_moved(
    spark: SparkSession,
) -> Callable[[Callable[[], object]], tuple[int, int]]:
    """Run an action and return the number of rows its tasks read from and wrote to files."""
    context = spark._jsc.sc()

    def get_stage_data(stage_id: int) -> JavaObject | None:
        try:
            return context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
            return None

    def measure_io(action: Callable[[], object]) -> tuple[int, int]:
        marker_stage_id = context.dagScheduler().nextStageId()
        spark.range(1).collect()
        action()
        context.listenerBus().waitUntilEmpty()
        stage_ids = range(marker_stage_id + 1, context.dagScheduler().nextStageId())
        stages = [
            stage for stage in map(get_stage_data, stage_ids) if stage is not None
        ]
        # In a long session, the status store evicts skipped stages (which did no I/O) first, then
        # the oldest completed stages.
        assert (
            get_stage_data(marker_stage_id) is not None
        ), "Spark has forgotten stages that ran"
        return sum(s.inputRecords() for s in stages), sum(
            s.outputRecords() for s in stages
        )

    return measure_io


@pytest.fixture
def cut_power(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Make the next commit to a table fail, just before or just after it takes effect."""
    original_commit = StoredTable._commit

    def inject_failure(
        folder_part: str = "", *, after_commit: bool, unless: str | None = None
    ) -> None:
        def failing_commit(table: StoredTable, *args: object) -> None:
            should_fail = folder_part in table.folder and not (
                unless and unless in table.folder
            )
            if after_commit or not should_fail:
                original_commit(table, *args)
            if should_fail:
                monkeypatch.setattr(StoredTable, "_commit", original_commit)
                raise PowerCut

        monkeypatch.setattr(StoredTable, "_commit", failing_commit)

    return inject_failure


@pytest.fixture
def stop_after(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[int, Callable[[], object]], None]:
    """Run an action and abort it if it attempts more than the given number of commits."""
    original_commit = StoredTable._commit

    def run_with_commit_limit(max_commits: int, action: Callable[[], object]) -> None:
        remaining_commits = iter(range(max_commits))

        def limited_commit(*args: object) -> None:
            if next(remaining_commits, None) is None:
                raise PowerCut
            original_commit(*args)

        with monkeypatch.context() as patch, suppress(PowerCut):
            patch.setattr(StoredTable, "_commit", limited_commit)
            action()

    return run_with_commit_limit
