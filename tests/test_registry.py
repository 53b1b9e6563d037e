"""Tests for admin report parameters and hierarchies much larger than those in the sample tables."""

import pytest

from pollwright.operators.nesting import fetch_nested
from pollwright.queries.fetching import endpoint_dry_run, nested_fetch_full_depth
from pollwright.queries.registry import endpoint_edit_merge, endpoint_pages
from pollwright.registry.cross_checks import resolve_placeholder_sources
from pollwright.registry.descendants import count_descendants
from pollwright.registry.edits import rejected_edits, find_unreachable_after_edits
from pollwright.registry.hierarchy import audit_tree
from pollwright.sources.transports import ReplayTransport
from tests.brute_force import polling
from tests.brute_force.basics import NOW, Tables
from tests.support import assert_same_rows, make_df, collect_rows, settings

SIZE = 1000


@pytest.fixture(scope="module")
def chain_and_ring(spark):
    links = [(f"c{n}", f"c{n - 1}" if n else "-") for n in range(SIZE)]
    links += [(f"r{n}", f"r{(n + 1) % SIZE}") for n in range(SIZE)]
    rows = [
        {"doc_id": n, "id": id_, "metaref": parent}
        for n, (id_, parent) in enumerate(links)
    ]
    return make_df(spark, "endpoints", rows)


def test_audit_tree_has_no_depth_limit(chain_and_ring):
    expected = [(f"c{n}", "rooted", "c0", n, n <= 3) for n in range(SIZE)]
    expected += [(f"r{n}", "cycle", None, None, False) for n in range(SIZE)]
    assert_same_rows(audit_tree(chain_and_ring).drop("doc_id"), expected)


def test_count_descendants_has_no_depth_limit(chain_and_ring):
    expected = [(f"c{n}", int(n < SIZE - 1), *[SIZE - 1 - n] * 3) for n in range(SIZE)]
    expected += [(f"r{n}", 1, *[SIZE - 1] * 3) for n in range(SIZE)]
    assert_same_rows(count_descendants(chain_and_ring), expected)


def make_replay_transport(spark, body: str) -> ReplayTransport:
    response = {"method": "GET", "url": "u", "status": 200, "body": body}
    return ReplayTransport(make_df(spark, "responses", [response]))


def test_fan_out_counts_duplicate_records_without_materializing_them(spark):
    rows = [
        {
            "doc_id": n,
            "id": f"e{n % 5}",
            "metaref": f"e{n % 5 - 1}" if n % 5 else "-",
            "url": "u",
        }
        for n in range(5 * SIZE)
    ]
    transport = make_replay_transport(spark, "{}")
    fan_out_df = fetch_nested(
        make_df(spark, "endpoints", rows), transport, levels=None
    ).fan_out()
    assert_same_rows(
        fan_out_df.select("level", "records").distinct(),
        [(n, SIZE**n) for n in range(5)],
    )


def test_nested_fetch_fills_child_urls_from_extended_paths(spark):
    rows = [
        {
            "doc_id": 1,
            "id": "root",
            "url": "u",
            "metrics": "key_n:$[?(@ > 1)],all:$[*],one:$[0]",
        },
        {"doc_id": 2, "id": "child", "metaref": "root", "url": "u/:key_n"},
    ]
    transport = make_replay_transport(spark, "[1,2,3]")
    fetch = fetch_nested(make_df(spark, "endpoints", rows), transport, extended=True)
    assert_same_rows(
        fetch.records().select("metrics.value"), [(["[1,2,3]", "[2,3]", "1"],)]
    )
    assert_same_rows(fetch.failures().select("url"), [("u/2",), ("u/3",)])


def test_full_depth_fetch_matches_reference_with_auto_broadcast_disabled(
    spark, odd_dir
):
    expected = polling.nested_fetch_full_depth(Tables(odd_dir))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(nested_fetch_full_depth(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("target", "size"), [("hop2", 3), ("hop7", 8), ("ring3_0", 3), ("watch0", 0)]
)
def test_dry_run_for_single_endpoint_id(spark, odd_dir, target, size):
    expected = [
        row for row in polling.endpoint_dry_run(Tables(odd_dir)) if row[0] == target
    ]
    assert len(expected) == size
    assert_same_rows(endpoint_dry_run(spark, odd_dir, target), expected)


def test_dry_run_rejects_empty_id(spark, odd_dir):
    with pytest.raises(ValueError, match="empty"):
        endpoint_dry_run(spark, odd_dir, "")


def test_pagination_with_custom_sort_order(spark, odd_dir):
    sorted_rows = sorted(
        Tables(odd_dir).endpoints,
        key=lambda row: (
            row.schedule is None,
            -(row.schedule or 0),
            row.id,
            row.doc_id,
        ),
    )
    page_df = endpoint_pages(spark, odd_dir, "schedule", "desc", page_size=7, page=3)
    expected = [
        (row.doc_id, position) for position, row in enumerate(sorted_rows[14:21], 1)
    ]
    assert_same_rows(page_df.select("doc_id", "row_in_page"), expected)


@pytest.mark.parametrize(
    "wrong",
    [{"sort_column": "colour"}, {"direction": "up"}, {"page_size": 0}, {"page": 0}],
)
def test_pagination_rejects_invalid_parameters(spark, odd_dir, wrong):
    with pytest.raises(ValueError):
        endpoint_pages(spark, odd_dir, **wrong)


def test_rejected_edits_include_rejection_reason(spark):
    reason_by_edit = {
        ("delete", "", None): "no id",
        ("move", "e", "{}"): "unknown op",
        ("save", "e", "[]"): "doc is not a JSON object",
        ("save", "e", '{"schedule":2147483648}'): "bad schedule",
    }
    submitted = [
        *reason_by_edit,
        *reason_by_edit,
        ("save", "e", "{}"),
        ("delete", "e", "?"),
    ]
    edits = [
        {"edit_id": 1, "edited_at": NOW, **dict(zip(("op", "id", "doc"), edit))}
        for edit in submitted
    ]
    rejected_df = rejected_edits(make_df(spark, "endpoint_edits", edits))
    assert_same_rows(
        rejected_df.select("problem"), [(reason,) for reason in reason_by_edit.values()]
    )


def test_edit_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(
        endpoint_edit_merge(spark, odd_dir, output=str(tmp_path))
    )
    assert_same_rows(
        endpoint_edit_merge(spark, odd_dir, output=str(tmp_path)), first_run_rows
    )
    _, latest_version_dir = sorted(tmp_path.glob("rejected_edits/*"))
    rejected_df = spark.read.parquet(str(latest_version_dir))
    assert 0 < rejected_df.count() == rejected_df.select("edit_id").distinct().count()


def test_placeholder_is_inherited_only_from_defined_metric(spark):
    parent_by_id = {"top": "-", "a": "top", "b": "a", "c": "b", "x": "y", "y": "x"}
    rows = [
        {"doc_id": n, "id": id_, "metaref": parent, "url": "h/:key_real/:key_none"}
        for n, (id_, parent) in enumerate(parent_by_id.items())
    ]
    rows[0]["metrics"] = "key_real:$.x"
    resolved_df = resolve_placeholder_sources(make_df(spark, "endpoints", rows)).where(
        "source <> 'not_offered'"
    )
    expected = [
        ("a", "key_real", "metric"),
        *((id_, "key_real", "inherited") for id_ in "bc"),
    ]
    assert_same_rows(resolved_df.drop("metaref"), expected)


def test_deleting_parent_enabled_only_by_older_row_makes_child_unreachable(spark):
    rows = [
        {"doc_id": 1, "id": "parent"},
        {"doc_id": 2, "id": "parent", "metastat": "invalid"},
        {"doc_id": 3, "id": "child", "metaref": "parent"},
    ]
    delete_edit = {"edit_id": 1, "edited_at": NOW, "op": "delete", "id": "parent"}
    for edits, expected in (([delete_edit], [("child", "parent", 1)]), ([], [])):
        input_dfs = make_df(spark, "endpoints", rows), make_df(
            spark, "endpoint_edits", edits
        )
        assert_same_rows(find_unreachable_after_edits(*input_dfs), expected)
