"""Tests for job definitions, the SQL step, tick execution and replay, and the CLI."""

import json
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from pollwright import cli
from pollwright.plans.configuration import Configuration, JobDefinitionError
from pollwright.plans.launcher import launch
from pollwright.queries.common import SCHEDULED_JOBS, SNAPSHOT_JOBS, JobRun
from pollwright.queries.reports import (
    sql_changed_videos,
    sql_saved_jobs,
    sql_user_statement,
)
from pollwright.queries.streams import stream_failure_windows
from tests.odd_tables import NOW, NOW_MS
from tests.support import (
    append_table_file,
    assert_same_rows,
    crash_after_writes,
    settings,
)

SOURCE = {
    "name": "read_table",
    "params": {"address": "${data}", "table": "videos.parquet"},
}
TARGET = {"address": "${data}", "table": "${job}"}


def step(name: str, **params) -> dict:
    return {"name": name, "params": params}


def configuration(data_dir, **jobs: list[dict]) -> Configuration:
    return Configuration(
        {name: {"steps": steps} for name, steps in jobs.items()},
        {"data": str(data_dir)},
    )


@pytest.fixture
def videos_dir(spark, tmp_path):
    append_table_file(
        tmp_path, "videos", [{"video_id": f"v{n}", "episode": n} for n in range(3)]
    )
    return tmp_path


@pytest.fixture
def paged_dir(spark, tmp_path):
    """Create two root endpoints: a paginated one that fails on page 2 and one with no response."""
    paged_fields = {
        "url": "http://h/{syncValue::PAGE::1::0}",
        "metrics": "key_records:$",
        "output": "o",
    }
    endpoints = [
        {"doc_id": 1, "id": "paged", **paged_fields},
        {"doc_id": 2, "id": "lost", "url": "x"},
    ]
    append_table_file(tmp_path, "endpoints", endpoints)
    append_table_file(tmp_path, "poll_state", [])
    base_response = {
        "method": "GET",
        "recorded_at": NOW,
        "body": '[{"date":"20240131","n":1},7]',
    }
    responses = [
        {
            "response_id": n,
            "url": f"http://h/{n}",
            "status": 500 if n == 2 else 200,
            **base_response,
        }
        for n in (1, 2, 3)
    ]
    append_table_file(tmp_path, "responses", responses)
    return tmp_path


@pytest.mark.parametrize(
    ("steps", "fault"),
    [
        ([], "names no source"),
        ([step("log_lines")], "names no source"),
        (
            [step("read_table", table="t")],
            r"step 1 \(read_table\): missing parameter 'address'",
        ),
        (
            [SOURCE, step("write_table", address="a", mode="Append")],
            "missing parameter 'table'",
        ),
        ([SOURCE, step("write_table", **TARGET)], r"step 2 \(write_table\): .* 'mode'"),
        ([SOURCE, step("write_table", mode="Merge", **TARGET)], "unknown mode 'Merge'"),
        ([SOURCE, step("sql")], "missing parameter 'sql'"),
        ([SOURCE, step("sql", sql=[" "])], "missing parameter 'sql'"),
        ([SOURCE, step("sql", sql_file="absent.sql")], "absent.sql"),
        ([SOURCE, step("poll")], "missing parameter 'state'"),
        (
            [SOURCE, step("poll", state={"address": "a"})],
            "missing parameter 'state.table'",
        ),
        ([SOURCE, step("poll", state=TARGET, levels=-1)], "levels must be"),
        (
            [SOURCE, step("fetch", failures={"table": "t"})],
            "missing parameter 'failures.address'",
        ),
        ([SOURCE, step("fetch", http={"retries": -1})], "must not be negative"),
        ([SOURCE, step("extract_metrics", wide=True)], "wide"),
        (
            [SOURCE, step("publish", address="${nowhere}", table="t")],
            "missing setting 'nowhere'",
        ),
        ([SOURCE, step("read_stream", **TARGET)], "only the first step"),
        ([SOURCE, step("polish")], "unknown step"),
        ([{"include": "nothing"}], "includes 'nothing'"),
    ],
)
def test_definition_error_reports_job_name_and_cause(steps, fault):
    with pytest.raises(JobDefinitionError, match=f"job 'faulty'.*{fault}"):
        configuration("/nowhere", faulty=steps).job("faulty")


def test_sql_parameters_are_bound_not_interpolated(spark, odd_dir):
    sql_injection = "x' OR true --"
    result_df = sql_user_statement(
        spark, odd_dir, ["SELECT :word AS a,", ":now AS b"], word=sql_injection
    )
    assert_same_rows(result_df, [(sql_injection, NOW)])


def test_adjacent_time_ranges_do_not_overlap(spark, odd_dir):
    bounds = ["2023-01-01T00:00:00Z", "2024-01-25T00:00:00Z", "2025-01-01T00:00:00Z"]
    first_rows, second_rows, all_rows = (
        sql_changed_videos(
            spark, odd_dir, since=bounds[start], until=bounds[end]
        ).collect()
        for start, end in ((0, 1), (1, 2), (0, 2))
    )
    assert (
        first_rows
        and second_rows
        and sorted(first_rows + second_rows) == sorted(all_rows)
    )


def test_json_lines_are_parsed_with_inferred_schema(spark, tmp_path):
    append_table_file(
        tmp_path,
        "feed_lines",
        [{"line": line} for line in ('{"n":1}', '{"n":2.5}', "?")],
    )
    steps = [
        step("read_table", address="${data}", table="feed_lines.parquet"),
        step("parse_json", column="line") | {"view": "lines"},
        step("sql", sql="SELECT sum(record.n) FROM lines"),
    ]
    assert_same_rows(
        configuration(tmp_path, total=steps).job("total").evaluate(spark, NOW), [(3.5,)]
    )


def test_temp_views_are_isolated_between_jobs(spark, videos_dir):
    sql_step = step("sql", sql="SELECT video_id FROM private")
    config = configuration(
        videos_dir,
        own=[SOURCE | {"view": "private"}, sql_step],
        other=[SOURCE, sql_step],
    )
    assert config.job("own").evaluate(spark, NOW).count() == 3
    with pytest.raises(AnalysisException, match="private"):
        config.job("other").evaluate(spark, NOW)


def test_response_column_name_is_configurable(spark, paged_dir):
    plain_endpoint = {
        "doc_id": 3,
        "id": "plain",
        "url": "http://h/1",
        "metrics": "last:$[1]",
    }
    append_table_file(paged_dir, "endpoints", [plain_endpoint])
    steps = [
        step("read_endpoints", address="${data}", table="endpoints.parquet"),
        step(
            "fetch",
            into="page",
            responses={"address": "${data}", "table": "responses.parquet"},
        ),
        step("extract_metrics", column="page"),
    ]
    metrics_df = configuration(paged_dir, flat=steps).job("flat").evaluate(spark, NOW)
    assert_same_rows(
        metrics_df.selectExpr("name", "value", "right(page, 2)"), [("last", "7", "7]")]
    )


def test_launched_jobs_do_not_affect_each_other(spark, videos_dir):
    def make_steps(
        predicate: str, query: str = "SELECT video_id FROM picked"
    ) -> list[dict]:
        source = step("read_table", where=predicate, **SOURCE["params"]) | {
            "view": "picked"
        }
        return [
            source,
            step("sql", sql=query),
            step("write_table", mode="Append", **TARGET),
        ]

    jobs = {
        "low": make_steps("episode < 2"),
        "high": make_steps("episode = 2"),
        "unlisted": make_steps("true"),
    }
    jobs |= {
        "failing": make_steps("true", "SELECT nonsense FROM picked"),
        "refused": make_steps("true")[1:],
    }
    job_names = ["low", "high", "failing", "refused"]
    results = launch(
        spark,
        configuration(videos_dir, **jobs),
        job_names,
        f"{videos_dir}/checkpoints",
        tick_count=1,
    )
    assert [result.outcome for result in results] == [
        "done",
        "done",
        "failed",
        "refused",
    ]
    assert [result.ticks[0].input_rows for result in results[:2]] == [2, 1]
    assert_same_rows(results[0].job.target.read(spark), [("v0",), ("v1",)])
    assert_same_rows(results[1].job.target.read(spark), [("v2",)])
    assert not any(
        (videos_dir / name).exists() for name in ("unlisted", "failing", "refused")
    )


def test_running_job_rereads_source_on_each_tick(spark, videos_dir):
    count_step = step("sql", sql="SELECT :now AS at, count(*) AS size FROM listed")
    steps = [SOURCE | {"view": "listed"}, count_step, step("append_table", **TARGET)]
    job = configuration(videos_dir, sizes=steps).job("sizes")
    started_at = datetime.now(UTC)
    query = job.start(spark, f"{videos_dir}/checkpoint", timedelta(milliseconds=200))

    def wait_for_ticks(tick_count: int) -> None:
        target_count = len(query.recentProgress) + tick_count
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < target_count and time.monotonic() < deadline:
            query.awaitTermination(0.1)

    try:
        wait_for_ticks(1)
        append_table_file(videos_dir, "videos", [{"video_id": "new"}])
        wait_for_ticks(2)
    finally:
        query.stop()
    ticks = job.target.read(spark).orderBy("at").toArrow().to_pylist()
    assert (ticks[0]["size"], ticks[-1]["size"]) == (3, 4)
    assert started_at <= ticks[0]["at"] < ticks[-1]["at"] <= datetime.now(UTC)


@pytest.mark.parametrize("writes", [1, 4])
def test_replayed_tick_does_not_advance_cursors_twice(spark, paged_dir, writes):
    run = JobRun(spark, SCHEDULED_JOBS, "scheduled_poll_stream", str(paged_dir)).tick(
        NOW
    )
    with crash_after_writes(writes), pytest.raises(StreamingQueryException):
        run.tick(NOW)
    run.tick(NOW, count=2)

    summary_df = spark.read.parquet(f"{run.folder}/summary").where("id = 'paged'")
    assert_same_rows(
        summary_df.select("next_cursor", "records"), [("1", 1), ("2", 0), ("3", 1)]
    )
    assert_same_rows(run.read_target("url string"), [("http://h/1",), ("http://h/3",)])
    last_tick_ms = NOW_MS + 20_000
    state_df = spark.read.parquet(f"{run.folder}/state/batch_id={last_tick_ms}").drop(
        "advanced"
    )
    assert_same_rows(
        state_df, [("paged", last_tick_ms, "3"), ("lost", last_tick_ms, "-")]
    )


def test_failed_page_is_retried_when_enabled(spark, paged_dir):
    responses_config = {"address": "${data}", "table": "responses.parquet"}
    summary_config = {"address": "${data}", "table": "summary"}
    steps = [
        step(
            "read_endpoints",
            address="${data}",
            table="endpoints.parquet",
            where="id = 'paged'",
        ),
        step(
            "poll",
            state=TARGET,
            responses=responses_config,
            summary=summary_config,
            retry_failed=True,
        ),
    ]
    job = configuration(paged_dir, retrying=steps).job("retrying")
    job.run(spark, f"{paged_dir}/checkpoint", tick_count=3, first_tick=NOW)
    cursors_df = spark.read.parquet(f"{paged_dir}/summary").select("next_cursor")
    assert_same_rows(cursors_df, [("1",), ("2",), ("2",)])


def test_record_harvest_tick_is_idempotent(spark, paged_dir):
    run = JobRun(
        spark, SCHEDULED_JOBS, "record_harvest_job", str(paged_dir), f"{paged_dir}/out"
    )
    for _ in range(2):
        run.job.evaluate(spark, NOW)
    partition_df = spark.read.parquet(
        f"{run.folder}/harvest/output_dir=o/pday_dir=20240131"
    )
    assert_same_rows(
        partition_df.select("pday", "fields"), [("20240131", [("n", "1")])]
    )
    rejected_df, failures_df = (
        spark.read.parquet(f"{run.folder}/{t}") for t in ("rejected", "failures")
    )
    assert_same_rows(
        rejected_df.select("position", "reason"), [(1, "element is not an object")]
    )
    assert_same_rows(
        failures_df.select("id", "url", "reason"), [("lost", "x", "network error")]
    )


def test_restart_does_not_republish_ticks(spark, paged_dir):
    append_table_file(
        paged_dir, "endpoints", [{"doc_id": 3, "id": "plain", "url": "http://h/1"}]
    )
    run = JobRun(
        spark, SNAPSHOT_JOBS, "flat_poll_job", str(paged_dir), f"{paged_dir}/out"
    )
    with crash_after_writes(2), pytest.raises(StreamingQueryException):
        run.tick(NOW)
    published_files = run.read_target().inputFiles()
    assert run.tick(NOW).read_target().inputFiles() == published_files
    assert run.tick(NOW).read_target().count() == 2


def test_poll_archive_feeds_monitoring_stream(spark, paged_dir):
    run = JobRun(
        spark, SNAPSHOT_JOBS, "poll_archive_job", str(paged_dir), f"{paged_dir}/out"
    )
    for expected_counts in ((2, 1), (4, 3)):
        windows_df = stream_failure_windows(
            spark, run.tick(NOW).folder, f"{paged_dir}/windows"
        )
        assert_same_rows(windows_df.select("polls", "failed"), [expected_counts] * 2)


def test_command_line(spark, videos_dir, capsys):
    definition = {"jobs": {"copy": {"steps": [SOURCE, step("append_table", **TARGET)]}}}
    (videos_dir / "jobs.json").write_text(json.dumps(definition))
    options = [
        "--set",
        f"data={videos_dir}",
        "--checkpoints",
        f"{videos_dir}/checkpoints",
    ]
    options += ["--ticks", "2", "--interval", "60", "--first-tick", "2024-02-01"]
    # The CLI sets the time zone on the shared test session, so restore it afterwards.
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        assert cli.main(["launch", f"{videos_dir}/jobs.json", "copy", *options]) == 0
        assert cli.main(["launch", f"{videos_dir}/jobs.json", "other", *options]) == 1
        assert cli.main(["query", "rows_to_json", str(videos_dir)]) == 0
        assert cli.main(["list"]) == 0
    partitions = sorted(
        batch_dir.name.split("-")[0] for batch_dir in (videos_dir / "copy").iterdir()
    )
    assert partitions == [f"batch_id={NOW_MS}", f"batch_id={NOW_MS + 60_000}"]
    stdout = capsys.readouterr().out
    assert "other\trefused" in stdout
    assert '{"video_id":"v1","episode":1}' in stdout
    assert "heap_alerts" in stdout


def test_saved_jobs_run_in_isolation_and_fail_independently(spark, tmp_path):
    shadowing_step = {
        "sql": ["SELECT :word AS word", None, "FROM videos"],
        "result_name": "videos",
    }
    saved_jobs = [
        ("a/b", [{"sql": ["SELECT 'an older save'"]}]),
        (
            "a/b",
            [shadowing_step, {"sql": ["SELECT word, ':word' AS literal FROM videos"]}],
        ),
        ("apart", [{"sql": ["SELECT word FROM videos"]}]),
        ("blank", [None]),
        ("dividing", [{"sql": ["SELECT 1 / episode AS share FROM videos"]}]),
    ]
    params = [{"name": "word", "value": value} for value in ("first", "it's")] + [
        {"value": "x"}
    ]
    job_rows = [
        {"job": job, "steps": steps, "params": params} for job, steps in saved_jobs
    ]
    append_table_file(
        tmp_path, "sql_jobs", [row | {"save_id": n} for n, row in enumerate(job_rows)]
    )
    append_table_file(tmp_path, "videos", [{"video_id": "v", "episode": 0}])
    for table in ("albums", "feed_lines"):
        append_table_file(tmp_path, table, [])
    report_df = sql_saved_jobs(spark, str(tmp_path), output=f"{tmp_path}/out")
    expected_failures = [
        (job, n, "failed", None) for n, (job, _) in enumerate(saved_jobs) if n > 1
    ]
    assert_same_rows(
        report_df.drop("problem"), [("a/b", 1, "done", 1), *expected_failures]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out/job-a%2Fb")
    assert_same_rows(output_df.select("word", "literal"), [("it's", ":word")])
