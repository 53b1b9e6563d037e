"""Tests for stores, versioned tables and the shared workspace."""

import uuid
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pollwright.errors import ConfigurationError
from pollwright.plans.configuration import Configuration
from pollwright.queries.connectors import external_store_connectors, sink_save_modes
from pollwright.registry.documents import read_endpoints
from pollwright.sources.state import open_state
from pollwright.sources.stores import FolderStore, open_store
from pollwright.sources.transports import ReplayTransport
from pollwright.sources.verification import copy_and_verify
from pollwright.sources.versioned import (
    KeyedTable,
    RunningAggregateTable,
    SnapshotTable,
)
from pollwright.workspace import (
    glob_paths,
    materialize,
    get_shared_folder,
    temporary_tables,
)
from tests.brute_force import catalogue
from tests.brute_force.basics import NOW, Tables
from tests.stand_ins import install_fake_connectors
from tests.support import assert_same_rows, make_df


@pytest.fixture
def database() -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the test JVM."""
    return f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"


def make_key_value_df(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))} AS rows(key, value)")


def test_all_datasets_round_trip_through_stores(spark, odd_dir, database):
    stores = {name: open_store(database, name) for name in ("videos", "albums")}
    tables = Tables(odd_dir)
    connectors = {
        "endpoints": "json",
        "poll_state": "json",
        "videos": "jdbc",
        "albums": "jdbc",
    }
    expected = [
        (name, connector, *[len(getattr(tables, name))] * 2, True)
        for name, connector in connectors.items()
    ]
    expected.append(("messages", "text", *[len(tables.endpoints)] * 2, True))
    assert_same_rows(external_store_connectors(spark, odd_dir, stores), expected)


def test_verification_detects_lossy_store(spark, tmp_path):
    lossy_store = FolderStore(tmp_path, "rows", "csv")
    assert_same_rows(
        copy_and_verify(make_key_value_df(spark, (" a ", 1)), lossy_store),
        [("csv", 1, 1, False)],
    )


def test_jdbc_sink_respects_save_modes(spark, odd_dir, database):
    expected = catalogue.sink_save_modes(Tables(odd_dir))
    assert_same_rows(sink_save_modes(spark, odd_dir, address=database), expected)


def test_partitioned_jdbc_read_infers_bounds(spark, database):
    open_store(database, "numbers").write(spark.range(100).toDF("N"), "Append")
    df = open_store(database, "numbers", partitionColumn="N", numPartitions=4).read(
        spark
    )
    partition_sizes = (
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count().collect()
    )
    assert len(partition_sizes) == 4
    assert sum(size for _, size in partition_sizes) == 100


def test_keyed_jdbc_append_does_not_duplicate_rows(spark, database):
    target = open_store(database, "numbers", key=["id"])
    for batch_id, row_count in enumerate((3, 0, 5)):
        target.append(spark.range(row_count), batch_id)
    assert_same_rows(target.read(spark), [(n,) for n in range(5)])


def test_jdbc_to_jdbc_job_reports_input_row_count(spark, database, tmp_path):
    open_store(database, "numbers").write(spark.range(5), "Append")
    target = {"address": database, "table": "squares", "mode": "Overwrite"}
    steps = [
        {
            "name": "read_table",
            "params": {"address": database, "table": "numbers"},
            "view": "n",
        },
        {
            "name": "sql",
            "params": {"sql": "SELECT id * id AS square FROM n WHERE id > 2"},
        },
        {"name": "write_table", "params": target},
    ]
    job = Configuration({"squares": {"steps": steps}}).job("squares")
    reports = job.run(spark, str(tmp_path), tick_count=2, first_tick=NOW)
    assert [report.input_rows for report in reports] == [5, 5]
    assert_same_rows(job.target.read(spark), [(9,), (16,)])


def test_extra_options_are_passed_to_writer(spark, tmp_path):
    open_store(str(tmp_path), "rows", format="csv", sep="|").write(
        make_key_value_df(spark, ("a", 1)), "append"
    )
    assert [file.read_text() for file in tmp_path.glob("rows/*.csv")] == ["a|1\n"]


def test_kafka_address_configures_kafka_connector():
    kafka_store = open_store(
        "kafka://a:9092,b:9092", "answers", **{"kafka.acks": "all"}
    )
    assert kafka_store.source == "kafka"
    assert kafka_store.options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "answers",
        "topic": "answers",
        "kafka.acks": "all",
    }


def test_stream_consumes_previously_published_rows(spark, tmp_path, monkeypatch):
    install_fake_connectors(spark, monkeypatch)
    (tmp_path / "answers").mkdir()
    make_key_value_df(spark, ("a", 1), ("b", 2)).write.parquet(f"{tmp_path}/rows")
    topic_params = {"address": f"kafka://{tmp_path}", "table": "answers"}
    folder_params = {"address": str(tmp_path)}
    producer_steps = [
        ("read_table", folder_params | {"table": "rows"}),
        ("publish", topic_params),
    ]
    consumer_steps = [
        ("read_stream", topic_params | {"schema": "key string"}),
        ("append_table", folder_params | {"table": "out"}),
    ]
    for name, steps in {"send": producer_steps, "receive": consumer_steps}.items():
        job_config = {
            "steps": [{"name": step, "params": params} for step, params in steps]
        }
        Configuration({name: job_config}).job(name).run(
            spark, f"{tmp_path}/{name}", first_tick=NOW
        )
    expected = [("a", '{"key":"a","value":1}'), ("b", '{"key":"b","value":2}')]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("key", "value"), expected
    )


def test_read_endpoints_includes_additional_metrics_fields_from_json(spark, tmp_path):
    (tmp_path / "docs").write_text('{"id":"e","metrics2":"a:$","note":1,"Note":2}')
    endpoints_df = read_endpoints(spark, FolderStore(tmp_path, "docs", "json"))
    assert_same_rows(endpoints_df.select("id", "metrics2"), [("e", "a:$")])


def test_replay_transport_materializes_only_responses_matching_url_templates(spark):
    reachable_urls = ["h/a", "h/b/1", "h/b/2/x", "h/c/page?at=7", "p7"]
    responses = [
        {"method": "GET", "url": url}
        for url in [*reachable_urls[:4], "h/ab", "h/d/1", "g/a"]
    ]
    responses += [{"method": "POST", "url": reachable_urls[4]}]
    url_templates = ["h/a", "h/b/:key_n", "h/c/page?at={syncValue::N::1::0}", None]
    endpoints = [{"method": "GET", "url": url} for url in url_templates] + [
        {"method": "POST", "url": "p{x}"}
    ]
    transport = ReplayTransport(make_df(spark, "responses", responses))
    filtered_transport = transport.narrowed(
        make_df(spark, "endpoints", endpoints), unfilled=True
    ).reusable()
    assert_same_rows(
        filtered_transport.responses.select("url"), [(url,) for url in reachable_urls]
    )


def test_keyed_table_retains_bounded_number_of_versions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], merge_every=2
    )
    for batch_id in range(10):
        table.upsert(make_key_value_df(spark, (batch_id, batch_id)), batch_id)
        assert len(list(tmp_path.glob("*/batch_id=*"))) <= 4
    assert table.read().count() == 10


def test_document_store_state_updates_only_advanced_ids(spark, tmp_path, monkeypatch):
    install_fake_connectors(spark, monkeypatch)
    state = open_state(address="es://h:9200", table=str(tmp_path))
    for execute_time, advanced_expr in ((1, "true"), (2, "id = 'a'")):
        state_df = spark.sql(
            f"SELECT explode(array('a', 'b')) id, {execute_time}L execute_time, '-' sync_value"
        )
        state.save(state_df.selectExpr("*", f"{advanced_expr} AS advanced"), NOW)
    assert_same_rows(state.before(spark, NOW), [("a", 2, "-"), ("b", 1, "-")])


def test_snapshot_table_ignores_partially_written_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "table", "key string, value int")
    assert table.read().count() == 0
    table.write(make_key_value_df(spark, ("a", 1)), 9)
    uncommitted_dir = tmp_path / "table" / "batch_id=10"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off on purpose")
    assert_same_rows(table.read(), [("a", 1)])
    table.write(make_key_value_df(spark, ("a", 2)), 10)
    assert_same_rows(table.read(), [("a", 2)])


def test_keyed_table_matches_reference_dict_across_compactions_and_replays(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], merge_every=3
    )
    expected_states = [{}]
    for batch_id in range(6):
        updates, deleted_key = {
            batch_id % 4: batch_id,
            (batch_id + 1) % 4: -batch_id,
        }, (batch_id + 3) % 4
        for _ in range(2):
            table.upsert(
                make_key_value_df(spark, *updates.items()),
                batch_id,
                make_key_value_df(spark, (deleted_key, 0)),
            )
        expected_states.append(
            {
                k: v
                for k, v in (expected_states[-1] | updates).items()
                if k != deleted_key
            }
        )
        assert_same_rows(table.read(), expected_states[-1].items())
    assert_same_rows(table.read(before=3), expected_states[3].items())
    snapshot_names = sorted(folder.name for folder in (tmp_path / "whole").iterdir())
    assert snapshot_names == ["batch_id=0", "batch_id=3"]


def test_running_totals_count_each_batch_once_across_compactions_and_replays(
    spark, tmp_path
):
    schema = "key int, value bigint"
    aggregations = {"value": F.sum}
    table = RunningAggregateTable(
        spark, str(tmp_path), schema, ["key"], aggregations, merge_every=3
    )
    for batch_id in (0, 0, 1, 2, 3, 3, 4, 4):
        table.upsert(make_key_value_df(spark, (batch_id % 2, 10**batch_id)), batch_id)
    assert_same_rows(table.read(), [(0, 10101), (1, 1010)])


def test_read_partitions_scans_only_requested_partitions(spark, tmp_path):
    store = FolderStore(tmp_path, "rows", partition_by=["key"])
    store.append(make_key_value_df(spark, (1, 10), (2, 20), (11, 30)), batch=0)
    pruned_df = store.read_partitions(spark, "key int, value int", [1, 3])
    assert_same_rows(pruned_df, [(1, 10)])
    assert len(pruned_df.inputFiles()) == 1


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    outer_df = materialize(spark.range(1))
    with temporary_tables(spark):
        inner_files = materialize(spark.range(1)).inputFiles()
    assert outer_df.count() == 1
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in inner_files)
    assert inner_files and not any(glob_paths(spark, file) for file in inner_files)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
