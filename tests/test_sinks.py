"""Test table sinks, ranking sinks, Kafka messages and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from footfall.session import settings
from footfall.sinks.boards import RANKING_SCHEMA, RankingSink
from footfall.sinks.tables import BatchTable, KeyedTable
from footfall.sources.topics import from_kafka_records, parse_kafka_servers
from footfall.storage import new_shared_folder
from footfall.streaming.ingest import publish_log
from footfall.streaming.job import StreamJob
from tests.support import StreamInputDir, to_multiset


def make_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(key, value)"
    )


def test_batch_commit_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key bigint, value bigint")
    assert table.read().collect() == []
    assert table.commit(make_key_value_df(spark, (1, 1)), 0)
    assert not table.commit(make_key_value_df(spark, (2, 2)), 0)
    assert table.commit(make_key_value_df(spark, (3, 3)), 1)
    assert to_multiset(table.read()) == to_multiset([(1, 1), (3, 3)])


def test_failed_batch_is_not_visible_to_readers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.commit(spark.range(2), 0)
    with pytest.raises(Exception, match="lost task"):
        table.commit(
            spark.range(8).filter("assert_true(id < 7, 'lost task') IS NULL"), 1
        )
    assert list(table.batch_ids()) == [0]
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(
        [(0, 0), (1, 0)]
    )


def test_keyed_table_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "GENERATION", 2)
    table = KeyedTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], F.col("key") % 2
    )
    table.upsert(make_key_value_df(spark, (1, 10), (2, 20), (4, 40)), 0)
    table.upsert(make_key_value_df(spark, (2, 21), (3, 30)), 5)
    table.upsert(make_key_value_df(spark, (3, 31)), 6)
    table.upsert(make_key_value_df(spark, (5, 50)), 7)

    def get_scanned_partitions(key):
        files = table.read(
            matching=make_key_value_df(spark, (key, 0)).select("key")
        ).inputFiles()
        return {tuple(map(int, re.findall(r"=(\d+)", path))) for path in files}

    assert to_multiset(table.read()) == to_multiset(
        [(1, 10), (2, 21), (3, 31), (4, 40), (5, 50)]
    )
    assert to_multiset(table.read(before=5)) == to_multiset([(1, 10), (2, 20), (4, 40)])
    assert to_multiset(
        table.read(matching=make_key_value_df(spark, (2, 0)).select("key"))
    ) == to_multiset([(2, 21)])
    assert (get_scanned_partitions(1), get_scanned_partitions(2)) == (
        {(6, 1), (7, 1)},
        {(0, 0), (5, 0)},
    )


def test_ranking_sink_reads_only_day_partitions_of_requested_windows(spark, tmp_path):
    sink = RankingSink(spark, str(tmp_path))
    ranking = spark.createDataFrame(
        [(1, 10, 5, 1), (86_400_001, 11, 4, 1)], RANKING_SCHEMA
    )
    assert sink.add(ranking, 0) and not sink.add(ranking, 0)
    second_day = sink.read(windows=ranking.filter("item_id = 11"))
    assert to_multiset(second_day) == to_multiset([(86_400_001, 11, 4, 1)])
    assert ["/part=1/" in path for path in second_day.inputFiles()] == [True]


def test_ranking_sink_changelog_contains_only_changed_rows(spark, tmp_path):
    sink = RankingSink(spark, str(tmp_path))
    initial_rows = [(1, 10, 5, 1), (1, 11, 4, 2), (1, 12, 1, 3), (2, 10, 9, 1)]
    sink.seed(spark.createDataFrame(initial_rows, RANKING_SCHEMA))
    updated_ranking = spark.createDataFrame(
        [(1, 10, 5, 1), (1, 12, 5, 2)], RANKING_SCHEMA
    )

    assert sink.revise(updated_ranking, 0)
    assert not sink.revise(updated_ranking, 0)
    assert to_multiset(sink.read()) == to_multiset(
        [(1, 10, 5, 1), (1, 12, 5, 2), (2, 10, 9, 1)]
    )
    assert to_multiset(sink.changelog.read()) == to_multiset(
        [(False, 1, 11, 4, 2), (False, 1, 12, 1, 3), (True, 1, 12, 5, 2)]
    )


def test_publish_log_sends_keyless_messages_to_kafka_writer(
    spark, tmp_path, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((options, to_multiset(writer._df))),
    )
    input_dir = StreamInputDir(tmp_path / "in")
    input_dir.add_lines(["a", "", "a"])
    publish_log(
        StreamJob(spark, input_dir.path, str(tmp_path / "out")), "clicks", "broker:9092"
    )

    ((options, messages),) = save_calls
    assert (options["format"], options["kafka.bootstrap.servers"]) == (
        "kafka",
        "broker:9092",
    )
    assert messages == to_multiset([("clicks", None, text) for text in ("a", "", "a")])


def test_converts_kafka_records_to_topic_messages(spark):
    records = spark.sql(
        """SELECT binary(NULL) AS key, binary('浏览') AS value, 'clicks' AS topic, 3 AS partition,
                  7L AS offset, timestamp(NULL) AS timestamp"""
    )
    assert to_multiset(from_kafka_records(records)) == to_multiset(
        [("clicks", 3, 7, None, "浏览", None)]
    )
    assert parse_kafka_servers("kafka://a:1,b:2") == "a:1,b:2"
    assert parse_kafka_servers("hdfs://cluster/topic") is None


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_on_cluster_requires_checkpoint_dir():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert new_shared_folder(configured_session, "job").startswith(
        "hdfs://cluster/shared/footfall/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(make_fake_cluster_session({}), "job")


def test_settings_are_restored(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    preset_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(preset_key)
    with settings(spark, {unset_key: "5", preset_key: "99"}):
        assert (spark.conf.get(unset_key), spark.conf.get(preset_key)) == ("5", "99")
    assert (spark.conf.get(unset_key, None), spark.conf.get(preset_key)) == (
        None,
        original_value,
    )
