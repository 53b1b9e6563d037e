"""Tests that extended paths are parsed once per spec and match indexed and unindexed nodes alike."""

import json

from pollwright.operators.extraction import (
    extract_flat_metrics,
    with_parsed_routes,
    with_spec,
)
from tests.support import assert_same_rows, make_df


def test_parsed_routes_resolve_unindexed_nodes_without_path_text(spark):
    workers = [{"n": n, "load": n % 100, "tags": [[n]]} for n in range(300)]
    body = json.dumps({"workers": workers, "limit": 98})
    spec = "over:$.workers[?(@.load > $.limit)].n,last:$.workers[-1].tags[0][0]"
    df = with_spec(
        make_df(spark, "metrics string, body string", [{"metrics": spec, "body": body}])
    )
    without_path_df = with_parsed_routes(df, extended=True).selectExpr(
        "body", "transform(spec, p -> struct(p.name, p.kind, p.steps, p.route)) AS spec"
    )
    metrics_df = extract_flat_metrics(without_path_df, ("name", "value"), extended=True)
    assert_same_rows(metrics_df, [("over", "[99,199,299]"), ("last", "299")])
