"""Tests for persisted tables, scratch storage, text input, sinks and topics."""

import datetime
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkwake.session import overridden
from linkwake.sources import schemas
from linkwake.sources.files import list_folder
from linkwake.sources.inputs import read_lines, read_table
from linkwake.sources.scratch import disposable_scratch, materialize, shared_folder
from linkwake.sources.sinks import ClientSink, write_to_sink
from linkwake.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    aggregate_by_key,
    keep_latest_by_key,
)
from linkwake.sources.topics import decode_messages, encode_messages, generate_messages
from linkwake.streaming.upserts import fetch_store_sink_stream
from tests.comparing import sql_rows


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            "first",
        )
    assert table.read().collect() == []
    table.append(spark.range(2), "first")
    assert table.append(spark.range(5), "first").count() == 2
    table.append(spark.range(7, 8), "another")
    assert list(table.parts()) == ["first", "another"]
    assert sorted(table.read().collect()) == [(0,), (1,), (7,)]


def test_upsert_keeps_highest_version_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key INT, version INT, value STRING",
        keep_latest_by_key(["key"], ["version"]),
    )
    table.COMPACT_AFTER = 2
    batches = [
        "(1, 5, 'new'), (1, 4, 'old')",
        "(2, 1, 'first')",
        "(1, 3, 'late')",
        "(2, 1, CAST(NULL AS STRING))",
    ]
    for batch_id, values in enumerate(batches):
        table.upsert(
            spark.sql(f"VALUES {values} AS t(key, version, value)"), f"write-{batch_id}"
        )
    assert (
        sorted(table.read().collect())
        == sorted(table.compact().collect())
        == [(1, 5, "new"), (2, 1, None)]
    )
    assert table.read_unmerged().count() == 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key BIGINT, value BIGINT", keep_latest_by_key(["key"])
    )
    table.COMPACT_AFTER = 3
    table.upsert(
        spark.range(50_000).selectExpr("id AS key", "xxhash64(id) AS value"), "large"
    )
    large_files = set(table.read_unmerged().inputFiles())
    for batch_id in range(6):
        table.upsert(
            spark.range(10).selectExpr("id AS key", f"{batch_id}L AS value"),
            f"small-{batch_id}",
        )
        assert (
            len({Path(file).parent for file in table.read_unmerged().inputFiles()}) <= 3
        )
    assert table.compact().filter("value = 5").count() == 10
    assert table.read_unmerged().count() == 50_010 and large_files < set(
        table.read_unmerged().inputFiles()
    )


def test_rewind_rolls_back_compacted_upserts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "total BIGINT", aggregate_by_key([], F.sum)
    )
    for name, amount in {"a": 1, "b": 10, "c": 100}.items():
        table.upsert(spark.range(amount, amount + 1).toDF("total"), name)
        table.compact()
    table.rewind("b")
    table.upsert(spark.range(20, 21).toDF("total"), "b")
    assert table.read().collect() == [(21,)]


def test_replayed_upsert_is_idempotent_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "total BIGINT", aggregate_by_key([], F.sum)
    )
    for name in ("a", "b", "b"):
        table.upsert(spark.range(5).toDF("total"), name)
        table.compact()
    assert table.read().collect() == [(20,)]


def test_daily_table_overwrites_only_partitions_in_input(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "value INT, day DATE", "day")
    first_day = datetime.date(2024, 3, 4)
    second_day = datetime.date(2024, 3, 5)
    for rows in ([(1, first_day), (2, second_day), (3, second_day)], [(4, second_day)]):
        table.replace_days(spark.createDataFrame(rows, "value INT, day DATE"))
    assert sorted(table.read().collect()) == [(1, first_day), (4, second_day)]


def test_disposable_scratch_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with disposable_scratch(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert all(
            file.is_relative_to(urlparse(shared_folder(spark)).path) and file.exists()
            for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_shared_folder_uses_configured_checkpoint_dir():
    checkpoint_dirs = ["hdfs://cluster/elsewhere/1234"]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=lambda path: checkpoint_dirs.append(f"{path}/5678"),
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://cluster/shared"}
    )
    assert (
        shared_folder(session) == shared_folder(session) == "hdfs://cluster/shared/5678"
    )
    assert len(checkpoint_dirs) == 2


def test_text_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 401)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]) + "\n")
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert sorted(read_lines(spark, str(tmp_path)).collect()) == list(
            enumerate(lines, 1)
        )


def test_text_lines_are_preserved_when_split_size_changes(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 901))
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines = read_lines(spark, str(tmp_path))
    assert not any(file.endswith(".txt") for file in lines.inputFiles())
    assert sorted(lines.collect()) == [
        (line_no, str(line_no)) for line_no in range(1, 901)
    ]


def test_fetch_results_round_trip_through_message_encoding(spark, odd_dir):
    fetch_log = read_table(spark, odd_dir, "fetch_log")
    messages = encode_messages(fetch_log).select(F.col("value").cast("binary"))
    assert sorted(
        decode_messages(messages, schemas.FETCH_LOG_SCHEMA).collect()
    ) == sorted(fetch_log.collect())


def test_generate_messages_resumes_from_checkpoint(spark, tmp_path):
    for _ in range(3):
        writer = generate_messages(spark, count=5, per_batch=2).writeStream.trigger(
            availableNow=True
        )
        writer.start(
            str(tmp_path / "out"),
            "text",
            checkpointLocation=str(tmp_path / "checkpoint"),
        ).awaitTermination()
    assert sorted(spark.read.text(str(tmp_path / "out")).collect()) == [
        (f"message {i}",) for i in range(5)
    ]


def test_sink_is_closed_but_not_flushed_on_write_failure():
    calls = []
    sink = SimpleNamespace(
        open=calls.append,
        write=lambda df: 1 / 0,
        flush=lambda: calls.append("flush"),
        close=lambda: calls.append("close"),
    )
    with pytest.raises(ZeroDivisionError):
        write_to_sink(sink, None, "first")
    assert calls == ["first", "close"]


def test_fetch_store_stream_uses_custom_sink_and_transform(spark, odd_dir, tmp_path):
    class FileClient(list):
        put = list.append
        close = list.clear

        def flush(self):
            (tmp_path / f"{uuid4()}.json").write_text(
                "\n".join(json.dumps(row.asDict()) for row in self)
            )

    sink = ClientSink(
        FileClient,
        lambda: spark.read.json(
            str(tmp_path), "seq BIGINT, uri STRING, failed BOOLEAN"
        ),
    )
    stored_df = fetch_store_sink_stream(
        spark,
        odd_dir,
        sink=sink,
        to_stored=lambda fetches: fetches.selectExpr("seq", "uri", "NOT ok AS failed"),
    )
    assert sorted(stored_df.collect()) == sql_rows(
        odd_dir, "SELECT seq, uri, NOT ok FROM fetch_log"
    )


def test_list_folder_returns_sorted_non_hidden_names(spark, tmp_path):
    assert (
        list_folder(spark, str(tmp_path))
        == list_folder(spark, str(tmp_path / "absent"))
        == []
    )
    for name in (
        "day=2024-01-01",
        "a b, 100%",
        "_staging",
        ".hidden",
        "000000001-x@-5",
    ):
        (tmp_path / name).mkdir()
    assert list_folder(spark, str(tmp_path)) == [
        "000000001-x@-5",
        "a b, 100%",
        "day=2024-01-01",
    ]
