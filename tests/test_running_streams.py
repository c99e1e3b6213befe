"""What a caller can see of a streaming job while its queries are still running."""

import time

import pytest

from linkwake.functions.times import MINUTE
from linkwake.streaming.job import StreamOptions
from linkwake.streaming.monitoring import (
    count_total_fetched_stream,
    fetch_error_alerts_stream,
)
from linkwake.streaming.progress import crawl_lag_stream, crawl_state_stream
from tests import made_up

FAILED_FETCH_ROWS = [
    (seq, made_up.START + MINUTE * (seq // 12), "sn://id1", 0, False, None, "io: x")
    for seq in range(13)
]

# For each job, what to look at in its session or its result so far, and how many rows should turn up there.
MONITORED_STREAMS = {
    fetch_error_alerts_stream: (lambda spark, result: result, 2),
    count_total_fetched_stream: (lambda spark, result: spark.table("fetched_uris"), 13),
    crawl_state_stream: (
        lambda spark, result: spark.table("crawl_state").filter("state = 'failed'"),
        1,
    ),
    crawl_lag_stream: (lambda spark, result: spark.table("crawl_lag"), 1),
}


class Seen(Exception):
    """Ends a job that would otherwise run for ever."""


@pytest.mark.parametrize("job", MONITORED_STREAMS, ids=lambda job: job.__name__)
def test_results_show_before_the_queries_stop(job, tmp_path_factory, side_by_side):
    def check(spark, job):
        look, expected = MONITORED_STREAMS[job]
        deadline = time.monotonic() + 120

        def watch(result):
            assert spark.streams.active and time.monotonic() < deadline
            if rows := look(spark, result).count():
                raise Seen(rows)

        with pytest.raises(Seen, match=f"^{expected}$"):
            job(
                spark,
                data_dir,
                options=StreamOptions(interval="200 milliseconds", on_update=watch),
            )

    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("failures"), {"fetch_log": FAILED_FETCH_ROWS}
    )
    side_by_side(check)


def test_late_rows_correct_the_published_minutes(spark, tmp_path):
    made_up.write_tables(tmp_path, {"fetch_log": FAILED_FETCH_ROWS})
    crawl_lag_stream(spark, str(tmp_path), str(tmp_path / "out"))
    made_up.write_part_file(
        tmp_path,
        "frontier",
        [(seq, made_up.START - 5 * MINUTE, None) for seq in range(20)],
        piece=1,
    )
    minutes = sorted(
        crawl_lag_stream(spark, str(tmp_path), str(tmp_path / "out")).collect()
    )
    assert [(row.lag_entries, row.lag_minutes) for row in minutes] == [
        (20, 0),
        (8, 5),
        (7, 6),
    ]
    assert sorted(spark.table("crawl_lag").collect()) == minutes[:-1]
