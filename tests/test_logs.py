"""Test file-backed message logs, Kafka column mappings and Kafka consumer options."""

import pytest

from tests.builders import NOON, make_df
from tests.compare import sorted_rows
from tillwatch.schemas import BINARY, INT, LONG, MESSAGE, TIMESTAMP, record
from tillwatch.sources.loads import Load
from tillwatch.sources.logs import FolderLog, from_kafka, open_log, to_kafka

OUTGOING_SCHEMA = record(msg_key=BINARY, msg_value=BINARY, serial=LONG)


def make_outgoing_df(spark, *serials: int):
    rows = [
        {"msg_key": b"ann", "msg_value": b"value", "serial": serial}
        for serial in serials
    ]
    return make_df(spark, rows, OUTGOING_SCHEMA)


def test_offsets_follow_sequence_order_and_increase_across_loads(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    assert log.append(make_outgoing_df(spark, 900, -5, 40), Load("first"), "serial")
    assert log.append(make_outgoing_df(spark), Load("nothing"), "serial")
    assert log.append(make_outgoing_df(spark, 2, 1), Load("second"), "serial")
    assert not log.append(make_outgoing_df(spark, 3), Load("first"), "serial")

    stored_rows = sorted_rows(
        log.read(serial=LONG), "log_offset", "serial", "log_partition"
    )
    offsets, serials, partitions = zip(*stored_rows)
    assert serials == (-5, 40, 900, 1, 2)
    assert (len(set(offsets)), offsets[0], len(set(partitions))) == (5, 0, 1)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_offsets_are_contiguous_regardless_of_task_count(spark, tmp_path, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    log = FolderLog(session, str(tmp_path), partitions=3)
    keys_df = session.range(0, 400, numPartitions=32).selectExpr(
        "binary(string(id)) AS msg_key"
    )
    for batch_id in range(2):
        log.append(
            keys_df.withColumn("msg_value", keys_df["msg_key"]),
            Load("alerts", batch_id),
        )
    assert sorted_rows(log.read(), "log_offset") == [(offset,) for offset in range(800)]
    assert adaptive == "false" or len(log.read().inputFiles()) == 2 * 3


@pytest.mark.parametrize("keys", [1, 400])
def test_large_load_is_distributed_across_tasks(spark, tmp_path, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    # Simulate a large load, whose shuffle partitions are too big for AQE to coalesce.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = (
        f"binary(string(id % {keys})) AS msg_key",
        "binary(string(id)) AS msg_value",
    )
    messages_df = session.range(1600).selectExpr(*columns)
    log = FolderLog(session, str(tmp_path), partitions=3)
    log.append(messages_df, Load("refill"))

    stored_df = log.read()
    assert max(
        sorted_rows(stored_df.groupBy("_metadata.file_path").count(), "count")
    ) < (200,)
    assert sorted_rows(stored_df, "msg_key", "msg_value") == sorted_rows(messages_df)
    assert sorted_rows(stored_df, "log_offset") == [(offset,) for offset in range(1600)]
    assert stored_df.select("msg_key", "log_partition").distinct().count() == keys


def test_from_kafka_maps_records_to_message_schema(spark):
    schema = record(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    kafka_df = make_df(
        spark, [dict(zip(schema.names, (b"k", b"v", 3, 41, NOON)))], schema
    )
    assert from_kafka(kafka_df).schema == MESSAGE
    assert sorted_rows(from_kafka(kafka_df)) == [(NOON, 3, 41, b"k", b"v")]


def test_to_kafka_maps_extra_columns_and_load_id_to_headers(spark):
    load = Load("scoring", 4)
    header = {"key": "load", "value": b"scoring-4"}
    assert sorted_rows(to_kafka(make_outgoing_df(spark, 7), load)) == [
        (b"ann", b"value", [{"key": "serial", "value": b"7"}, header])
    ]
    assert sorted_rows(
        to_kafka(make_outgoing_df(spark, 7).drop("serial"), load), "headers"
    ) == [([header],)]


def test_open_log_parses_paths_and_kafka_uris(spark, tmp_path):
    assert open_log(spark, str(tmp_path), 3) == FolderLog(spark, str(tmp_path), 3)
    uri = "kafka://one:9092,two:9092/payments?kafka.security.protocol=SSL"
    topic = open_log(spark, uri, 12, from_latest=True)
    assert "maxOffsetsPerTrigger" in topic.consumer_options()
    assert topic.consumer_options(whole_backlog=True) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "payments",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError, match="topic"):
        open_log(spark, "kafka://one:9092", 12)
