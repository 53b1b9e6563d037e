"""Tests that the node readings stream shuffles raw responses, not the much larger parsed objects."""

import re
from datetime import UTC, datetime

from pollwright.queries.streams import stream_node_readings
from tests.support import append_table_file, assert_same_rows, written_plans


def test_deduplicates_polls_without_shuffling_parsed_readings(spark, tmp_path):
    # The polls are synthetic test data.
    base_poll = {
        "url": "/stats/nodes",
        "polled_at": datetime(2024, 1, 1, tzinfo=UTC),
        "status": 200,
    }
    polls = [
        {**base_poll, "poll_id": n, "body": f'[{{"ip":"a","load":{n}}}]'}
        for n in range(20)
    ]
    append_table_file(tmp_path, "polls", polls + polls[:5])
    with written_plans() as plans:
        result_df = stream_node_readings(spark, str(tmp_path))
    assert_same_rows(
        result_df.select("poll_id", "value"), [(n, float(n)) for n in range(20)]
    )
    (plan,) = (plan for plan in plans if "metric#" in plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and all("body#" in columns for columns in shuffle_inputs)
    assert "SortAggregate" not in plan
