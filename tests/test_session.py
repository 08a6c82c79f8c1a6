"""Tests for the shared folder, session defaults and concurrent actions."""

from types import SimpleNamespace

import pytest

from shelflift.errors import ConfigurationError
from shelflift.session import (
    SHARED_FOLDER_SETTING,
    apply_default_settings,
    create_scratch_folder,
    shared_folder,
    scoped_temp_folder,
    run_concurrently,
)
from shelflift.sources import files
from shelflift.sources.raw import Sources
from shelflift.sources.schemas import SALES
from shelflift.sources.warehouse import Warehouse


def _make_fake_cluster_session(settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_folder_setting():
    assert (
        shared_folder(
            _make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ConfigurationError, match=SHARED_FOLDER_SETTING):
        shared_folder(_make_fake_cluster_session({}))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert first.startswith(shared_folder(spark))


def test_scoped_temp_folder_is_deleted_on_exit(spark):
    with scoped_temp_folder(spark) as folder:
        files.write_bytes(spark, f"{folder}/content", b"x")
    assert not files.exists(spark, folder)


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        files.make_temporary_folder(spark, str(tmp_path.parent), tmp_path.name)


def test_defaults_do_not_override_session_settings(spark):
    setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session = spark.newSession()
    session.conf.set(setting, "false")
    assert apply_default_settings(session).conf.get(setting) == "false"
    assert apply_default_settings(spark.newSession()).conf.get(setting) == "true"


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_read_and_write_leave_session_conf_unchanged(spark, empty_dir, warehouse_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    Warehouse(session, warehouse_dir).table(SALES).replace(
        Sources(session, empty_dir).sales
    )
    assert session.conf.getAll == conf_before
