"""Tests for publishing outputs: versioning, tables, upserts and the shared directory."""

import itertools
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.types import StructType

from caskline.session import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from caskline.sources.editions import VersionStore
from caskline.sources.keyed_table import MergeOnReadTable
from caskline.sources.outputs import JdbcConfig, OutputStore
from tests.support import assert_same_rows


@pytest.fixture
def outputs(spark):
    return OutputStore.of(spark, None)


def create_failing_df(spark):
    return spark.range(100).selectExpr(
        "IF(id = 99, raise_error('lost half-way'), id) AS id"
    )


@pytest.mark.parametrize("name", ["notes.csv", "notes.tsv"])
def test_delimited_output_round_trips_arbitrary_text(spark, outputs, name):
    fragments = [
        "",
        " ",
        "a",
        '"',
        ",",
        "\t",
        "\r",
        "\n",
        "\\",
        "#",
        "é",
        "\ufeff",
        "\x00",
    ]
    texts = [None, *map("".join, itertools.product(fragments, repeat=3))]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    published_df = outputs.replace(
        name, spark.createDataFrame(rows, "first string, place int, last string")
    )
    assert_same_rows(published_df.collect(), rows)


def test_delimited_output_round_trips_numbers_and_dates(spark, outputs):
    df = spark.sql(
        """SELECT 0.1D + 0.2D AS sum, 1e-300D AS tiny,
                  0.000001BD AS micro, 123456789012345678901234567890.123456BD AS huge,
                  DATE '0001-01-01' AS first_day, DATE '9999-12-31' AS last_day, false AS flag, date(NULL) AS never"""
    )
    assert_same_rows(outputs.replace("values.csv", df).collect(), df.collect())


def test_failed_write_keeps_previous_version_current(spark, outputs):
    outputs.replace("numbers.csv", spark.range(3))
    with pytest.raises(Exception, match="lost half-way"):
        outputs.replace("numbers.csv", create_failing_df(spark))
    assert outputs.read("numbers.csv").count() == 3
    outputs.replace("numbers.csv", spark.range(2))
    assert outputs.read("numbers.csv").count() == 2


def test_reading_unpublished_output_raises_with_output_name(outputs):
    with pytest.raises(FileNotFoundError, match="numbers.csv"):
        outputs.read("numbers.csv")


def test_replace_table_overwrites_schema_and_keeps_data_on_failure(spark, outputs):
    outputs.replace_table("report", spark.range(3))
    outputs.replace_table("report", spark.sql("SELECT ' é ' AS name"))
    with pytest.raises(Exception, match="lost half-way"):
        outputs.replace_table("report", create_failing_df(spark))
    assert [
        row.asDict() for row in spark.table(outputs.table_prefix + "report").collect()
    ] == [{"name": " é "}]


def test_replace_table_supports_relative_path_with_spaces(spark, outputs, tmp_path):
    relative_store = OutputStore(
        spark, os.path.relpath(tmp_path / "week 32"), outputs.table_prefix
    )
    for row_count in (3, 2):
        assert (
            relative_store.replace_table("report", spark.range(row_count)).count()
            == relative_store.read("report").count()
            == row_count
        )


def test_replace_table_never_drops_managed_table(spark, outputs):
    spark.range(3).write.saveAsTable(outputs.table_prefix + "report")
    with pytest.raises(RuntimeError, match="not a published table"):
        outputs.replace_table("report", spark.range(1))
    assert spark.table(outputs.table_prefix + "report").count() == 3


@pytest.mark.parametrize("copies", [1, 2], ids=["clean copy", "task committed twice"])
def test_replace_table_overwrites_jdbc_table_and_verifies_row_count(
    spark, tmp_path, monkeypatch, copies
):
    # No database is needed: Spark's JDBC calls are mocked, and the URL and password are dummy values.
    jdbc_config = JdbcConfig("jdbc:example://nowhere/reports", {"password": "made-up"})
    written_tables = {}

    def fake_jdbc_write(writer, url, table, mode, properties):
        assert (url, mode, properties) == (
            jdbc_config.url,
            "overwrite",
            jdbc_config.properties,
        )
        written_tables[table] = writer._df.collect() * copies

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda _, url, table, properties: spark.createDataFrame(written_tables[table]),
    )
    outputs = OutputStore(spark, str(tmp_path), "weekly.", jdbc_config)
    assert "made-up" not in repr(outputs)
    if copies == 1:
        assert outputs.replace_table("report", spark.range(3)).count() == 3
        assert list(written_tables) == ["weekly.report"]
    else:
        with pytest.raises(RuntimeError, match="6 rows instead of 3"):
            outputs.replace_table("report", spark.range(3))


@pytest.mark.parametrize("merge_after", [2, 20])
def test_upsert_inserts_updates_and_deletes_keys(spark, tmp_path, merge_after):
    def create_df(values):
        return spark.sql(
            f"SELECT int(key), value FROM VALUES {values} AS t (key, value)"
        )

    schema = StructType.fromDDL("key int, value string")
    table = MergeOnReadTable(
        VersionStore(spark, str(tmp_path)), schema, ["key"], merge_after=merge_after
    )
    assert table.read().collect() == []
    table.replace(create_df("(1, 'a'), (1, 'b'), (2, 'c'), (3, 'd'), (NULL, 'e')"))
    table.upsert(create_df("(1, 'f'), (NULL, 'g'), (4, 'h')"), load="week-1")
    for _ in range(2):
        table.upsert(create_df("(4, 'i')"), touched=create_df("(2, ''), (4, '')"))
    assert_same_rows(
        table.read().collect(), [(1, "f"), (3, "d"), (4, "i"), (None, "g")]
    )
    assert table.has_load("week-1") and not table.has_load("week")


def test_version_label_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionStore(spark, str(tmp_path)).upcoming("../elsewhere")


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    assert first != second and first.startswith(get_shared_dir(spark) + "/")


def test_shared_dir_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_cluster_session({}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
