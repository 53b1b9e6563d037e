"""Tests for job side outputs, including that reruns and multiple writers cause no data loss."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pollwright.plans.configuration import Configuration
from pollwright.queries import (
    fetching,
    jobs,
    monitoring,
    registry,
    reports,
    scheduling,
    streams,
)
from pollwright.queries.common import SNAPSHOT_JOBS, JobRun
from pollwright.sources.tables import load
from tests.brute_force import polling
from tests.brute_force.basics import Tables, enabled, is_root
from tests.odd_tables import NOW, NOW_MS
from tests.support import append_table_file, assert_same_rows, collect_rows, settings


def test_poll_log_job_writes_expected_lines(spark, odd_dir, tmp_path):
    jobs.poll_log_job(spark, odd_dir, output=str(tmp_path))
    actual = "".join(
        file.read_bytes().decode() for file in tmp_path.rglob("part-*.txt")
    )
    expected = "".join(f"{line}\n" for _, line in polling.poll_log_job(Tables(odd_dir)))
    assert Counter(actual.split("\n")) == Counter(expected.split("\n"))


def test_every_flat_poll_row_is_published_or_reported_as_failed(
    spark, odd_dir, odd_tables, tmp_path
):
    published_df = jobs.flat_poll_job(spark, odd_dir, output=str(tmp_path)).select(
        "doc_id", "url"
    )
    failures_df = spark.read.parquet(f"{tmp_path}/flat_poll_job/failures").where(
        "reason IS NOT NULL"
    )
    expected = [(row["doc_id"], row.get("url")) for row in odd_tables["endpoints"]]
    assert_same_rows(published_df.union(failures_df.select("doc_id", "url")), expected)


def test_every_enabled_root_is_archived_or_reported_as_failed(spark, odd_dir, tmp_path):
    archived_df = jobs.poll_archive_job(spark, odd_dir, output=str(tmp_path)).select(
        "endpoint_id"
    )
    unsent_df = spark.read.parquet(f"{tmp_path}/poll_archive_job/failures").where(
        "url IS NULL"
    )
    root_ids = [
        (row.id,) for row in Tables(odd_dir).endpoints if enabled(row) and is_root(row)
    ]
    assert_same_rows(archived_df.union(unsent_df.select("id")), root_ids)
    assert "bad cursor" in {row.reason for row in unsent_df.collect()}


def test_subsecond_ticks_archive_unique_poll_ids(spark, tmp_path):
    append_table_file(
        tmp_path,
        "endpoints",
        [{"doc_id": 1, "id": "e", "url": "p{syncValue::N::1::0}"}],
    )
    for table in ("responses", "poll_state"):
        append_table_file(tmp_path, table, [])
    run = JobRun(spark, SNAPSHOT_JOBS, "poll_archive_job", str(tmp_path), str(tmp_path))
    run.job.run(spark, f"{tmp_path}/checkpoint", 5, timedelta(seconds=0.5), NOW)
    polls_df = (
        load(spark, run.folder, "polls").dropDuplicates(["poll_id"]).orderBy("poll_id")
    )
    assert [poll.url for poll in polls_df.collect()] == ["p1", "p2", "p3", "p4", "p5"]
    assert len(list(tmp_path.glob("poll_archive_job/state/*"))) == 3


def test_state_cleanup_writes_only_retained_rows(spark, odd_dir, tmp_path):
    outcomes_df = scheduling.poll_state_cleanup(spark, odd_dir, output=str(tmp_path))
    (batch_dir,) = tmp_path.glob(f"*/batch_id={NOW_MS}")
    retained_rows = [row[:-1] for row in collect_rows(outcomes_df) if row[-1] == "kept"]
    assert 0 < len(retained_rows) < outcomes_df.count()
    assert_same_rows(spark.read.parquet(str(batch_dir)), retained_rows)


def test_rollup_overwrites_only_affected_date_partitions(spark, tmp_path):
    def run_rollup(name: str, *days_and_loads: tuple[int, int]) -> None:
        base_poll = {"endpoint_id": "e", "url": "http://h/stats/nodes", "status": 200}
        polls = [
            base_poll
            | {
                "poll_id": n,
                "polled_at": NOW + timedelta(day),
                "body": f'[{{"ip":"a","load":{n}}}]',
            }
            for day, n in days_and_loads
        ]
        append_table_file(tmp_path / name, "polls", polls)
        monitoring.node_metric_rollup(
            spark, f"{tmp_path}/{name}", output=f"{tmp_path}/out"
        )

    run_rollup("first", (0, 1), (1, 2))
    run_rollup("second", (1, 3))
    (table_dir,) = (tmp_path / "out").iterdir()
    assert_same_rows(
        spark.read.parquet(str(table_dir)).select("max_value"), [(1.0,), (3.0,)]
    )


@pytest.mark.parametrize("layout", [{}, {"partition_by": ["line"]}])
def test_streams_with_separate_checkpoints_append_to_same_table(
    spark, tmp_path, layout
):
    for checkpoint_id, line_id in enumerate((1, 2, 2)):
        if not (tmp_path / str(line_id)).exists():
            append_table_file(
                tmp_path / str(line_id),
                "feed_lines",
                [{"line_id": line_id, "line": "x"}],
            )
        source = {"address": f"{tmp_path}/{line_id}", "table": "feed_lines.parquet"}
        steps = [
            {"name": "read_stream", "params": source | {"schema": "feed_lines"}},
            {
                "name": "append_table",
                "params": {"address": str(tmp_path), "table": "all", **layout},
            },
        ]
        job = Configuration({"copy": {"steps": steps}}).job("copy")
        job.run(spark, f"{tmp_path}/checkpoint{checkpoint_id}")
    assert_same_rows(job.target.read(spark, "line_id bigint"), [(1,), (2,), (2,)])


def test_stream_rejects_tables_from_another_checkpoint(spark, odd_dir, tmp_path):
    streams.stream_score_upsert(spark, odd_dir, str(tmp_path))
    (tmp_path / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_score_upsert(spark, odd_dir, str(tmp_path))


def test_report_reruns_reflect_new_input(spark, tmp_path):
    for table in ("responses", "poll_state"):
        append_table_file(tmp_path, table, [])
    for run_id in (1, 2):
        append_table_file(
            tmp_path, "endpoints", [{"doc_id": run_id, "id": f"e{run_id}"}]
        )
        edit = {"edit_id": run_id, "edited_at": NOW, "op": "save", "id": "e1"}
        append_table_file(
            tmp_path, "endpoint_edits", [edit | {"doc": json.dumps({"ip": run_id})}]
        )
        merged_df, violations_df, failures_df = (
            query(spark, str(tmp_path), output=f"{tmp_path}/out")
            for query in (
                registry.endpoint_edit_merge,
                registry.endpoint_validation,
                fetching.fetch_failures,
            )
        )
        assert merged_df.where("id = 'e1'").first().ip == str(run_id)
        assert violations_df.count() == failures_df.count() == run_id


@pytest.mark.parametrize(
    "query", [scheduling.advance_poll_state, streams.stream_score_upsert]
)
def test_commits_do_not_require_hadoop_success_markers(spark, odd_dir, query):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        rows_without_markers = collect_rows(query(spark, odd_dir))
    assert rows_without_markers
    assert_same_rows(query(spark, odd_dir), rows_without_markers)


def test_sql_step_preserves_existing_temp_view(spark, odd_dir):
    spark.range(7).createOrReplaceTempView("videos")
    try:
        assert "video_id" in reports.sql_changed_videos(spark, odd_dir).columns
        assert spark.table("videos").count() == 7
    finally:
        spark.catalog.dropTempView("videos")


def test_retraining_risk_model_adds_version_to_same_directory(
    spark, sample_dir, tmp_path
):
    first_df, second_df = (
        monitoring.health_risk_model(spark, sample_dir, output=str(tmp_path))
        for _ in "12"
    )
    assert first_df.count() == second_df.count() > 0
    assert len(list(tmp_path.rglob("version=*"))) == 2


def test_additional_metrics_columns_are_evaluated(spark, tmp_path):
    endpoint_df = spark.sql(
        "SELECT 1L doc_id, 'e' id, 'u' url, 'a:$[0]' metrics, 'b:$[1]' metrics2"
    )
    endpoint_df.write.parquet(f"{tmp_path}/endpoints.parquet")
    append_table_file(
        tmp_path,
        "responses",
        [{"method": "GET", "url": "u", "status": 200, "body": "[5,6]"}],
    )
    result_df = jobs.flat_poll_job(spark, str(tmp_path))
    assert_same_rows(result_df.select("metrics"), [([("a", "5"), ("b", "6")],)])
