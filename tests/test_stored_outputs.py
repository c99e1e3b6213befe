"""Tests for the side outputs that jobs persist: queues, logs, quarantine tables and text files."""

import os
import threading
import time
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwake.cli import main
from linkwake.functions.times import HOUR
from linkwake.operators.crawl.answers import combine_answers
from linkwake.operators.crawl.stores import CrawlStore, Frontier
from linkwake.plans import crawl, fetch_log, frontier, links, posts, search
from linkwake.plans.links_sql import PAGES_AND_LINKS
from linkwake.plans.search_sql import SEARCH_PAGED_EXPORT
from linkwake.sources import schemas
from linkwake.streaming.crawl import (
    fetch_frontier_stream,
    parse_fetch_stream,
    run_crawl,
)
from linkwake.streaming.frontier import (
    crawl_date_lookup_stream,
    frontier_rate_stream,
    requeue_top_outlinks_stream,
)
from linkwake.streaming.job import StreamOptions
from linkwake.streaming.monitoring import (
    count_total_fetched_stream,
    fetch_late_arrivals_stream,
    monitor_fetch_stream,
)
from tests import made_up
from tests.comparing import assert_matches_sql, sql_rows
from tests.stopping import run_with_injected_failure

TABLES = made_up.make_skewed_tables()


def read_queued_uris(spark, folder):
    entries = sorted(
        Frontier(spark, f"{folder}/frontier").read().select("seq", "uri").collect()
    )
    assert len({seq for seq, _ in entries}) == len(entries)
    return [uri for _, uri in entries]


def read_text_lines(spark, path):
    return [line for (line,) in spark.read.text(str(path)).collect()]


def test_start_ids_are_appended_to_frontier_once_in_input_order(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        crawl.inject_start_ids(spark, odd_dir, str(tmp_path))
    seed_uris = [
        f"sn://id{account_id}"
        for _, account_id in sorted(TABLES["start_ids"])
        if account_id is not None
    ]
    assert (
        read_queued_uris(spark, tmp_path)
        == [uri for _, _, uri in sorted(TABLES["frontier"])] + seed_uris
    )


def test_null_start_ids_are_quarantined_once(spark, odd_dir, tmp_path, caplog):
    caplog.set_level("INFO", "linkwake")
    for _ in range(2):
        crawl.inject_start_ids(spark, odd_dir, str(tmp_path))
    quarantined_rows = spark.read.parquet(f"{tmp_path}/frontier_quarantine/*").collect()
    assert quarantined_rows == [row for row in TABLES["start_ids"] if row[1] is None]
    assert "set aside 1 start rows" in caplog.text


def test_fetch_logs_full_records_and_marks_visited_except_timeouts(
    spark, odd_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "linkwake")
    results = fetch_frontier_stream(
        spark, odd_dir, str(tmp_path), batches_per_step=4
    ).collect()
    store = CrawlStore(spark, str(tmp_path))
    log_df = spark.read.parquet(*store.fetch_log.parts().values())
    assert {row.outcome for row in results} == {"ok", "error", "timed_out"}
    assert log_df.schema == StructType.fromDDL(schemas.FETCH_LOG_SCHEMA)
    profiles = log_df.filter("ok").select("data.*").collect()
    assert all(
        "first_name" in profile.json and profile.friends is not None
        for profile in profiles
    )
    dates = dict(log_df.select("seq", "crawl_date").collect())
    timed_out_batches = {
        (row.batch_no, dates[row.seq]) for row in results if row.outcome == "timed_out"
    }
    assert (
        len(dict(timed_out_batches)) == len(timed_out_batches)
        and len(set(dates.values())) == 3
    )
    visits = {
        row.uri: dates[row.seq]
        for row in sorted(results)
        if row.outcome != "timed_out" and row.uri is not None
    }
    assert {row.uri: row.crawl_date for row in store.visited.read().collect()} == dict(
        TABLES["visited"]
    ) | visits
    assert all(f"{count} results" in caplog.text for count in (120, 240, len(results)))


def test_late_frontier_entries_recompute_subsequent_results_and_visited_state(
    spark, tmp_path
):
    def fake_fetch(accounts):
        latency = "if(account_id = 59, 2000, 0) AS latency_ms"
        data = "named_struct('id', account_id, 'name', '', 'friends', array(1L), 'json', '') AS data"
        return accounts.selectExpr(
            "account_id", latency, data, "string(NULL) AS error_msg"
        )

    def run_job():
        return fetch_frontier_stream(
            spark, str(tmp_path), str(out_dir), answers=fake_fetch, batches_per_step=1
        )

    def read_visited_uris():
        return {row.uri for row in store.visited.read().collect()}

    out_dir = tmp_path / "out"
    entries = [(seq, 0, f"sn://id{seq}") for seq in range(91)]
    store = CrawlStore(spark, str(out_dir))
    made_up.write_tables(tmp_path, {"frontier": entries[:40] + entries[41:]})
    run_job()
    first_part = next(iter(store.fetch_log.parts().values()))
    assert read_visited_uris() == {uri for _, _, uri in entries[:30] + entries[61:]}

    made_up.write_part_file(tmp_path, "frontier", [entries[40]], piece=1)
    for _ in range(3):
        run_with_injected_failure(run_job, out_dir, after_writes=1)
    outcomes = ["ok", "timed_out", "ok"]
    expected = [(seq, seq // 30, outcomes[seq // 30]) for seq in range(90)]
    assert sorted(run_job().select("seq", "batch_no", "outcome").collect()) == expected
    assert read_visited_uris() == {uri for _, _, uri in entries[:30] + entries[60:90]}
    assert first_part in store.fetch_log.parts().values()


def test_batch_tradeoff_includes_settings_with_no_lost_batches(spark, odd_dir):
    rows = sorted(
        crawl.fetch_batch_tradeoff(spark, odd_dir, [1, 1000], [1000, 5000]).collect()
    )
    assert [row.lost_batches > 0 for row in rows] == [True, False, False, False]


def test_open_windows_are_not_enqueued_until_end_of_input(spark, tmp_path):
    log_rows = sorted(TABLES["fetch_log"], key=lambda row: row[1])
    out_dir = tmp_path / "out"
    made_up.write_tables(tmp_path, {"fetch_log": log_rows[:120]})
    partial_rows = requeue_top_outlinks_stream(
        spark, str(tmp_path), str(out_dir), count=3
    ).collect()
    assert 0 < len(read_queued_uris(spark, out_dir)) < len(partial_rows)
    made_up.write_part_file(tmp_path, "fetch_log", log_rows[120:], piece=1)
    final_rows = requeue_top_outlinks_stream(
        spark, str(tmp_path), str(out_dir), count=3, end_of_input=True
    ).collect()
    assert {(row.window_start, row.uri) for row in partial_rows} - {
        (row.window_start, row.uri) for row in final_rows
    }
    assert Counter(read_queued_uris(spark, out_dir)) == Counter(
        row.uri for row in final_rows
    )


def test_batch_fetch_uses_custom_source_and_writes_one_line_per_result(
    spark, odd_dir, tmp_path
):
    def fake_fetch(accounts):
        bodies = {
            "profile": '{"response":[{"first_name":"A\\n","last_name":"B"}]}',
            "friends": '{"response":[2,1]}',
        }
        calls = F.explode(
            F.map_from_arrays(F.lit(list(bodies)), F.lit(list(bodies.values())))
        ).alias("kind", "body")
        known_accounts = accounts.filter("account_id > 0").selectExpr(
            "*", "200 AS status", "0 AS latency_ms"
        )
        return combine_answers(known_accounts.select("*", calls))

    rows = crawl.batch_fetch_profiles(
        spark, odd_dir, str(tmp_path), fake_fetch
    ).collect()
    assert {(row.ok, row.name, row.friends, bool(row.error_msg)) for row in rows} == {
        (True, "A\n B", "2,1", False),
        (False, None, None, True),
    }
    lines = read_text_lines(spark, tmp_path / "profiles")
    assert len(lines) == len(rows)
    assert 'A%0A B sn://id100 [2, 1] {"first_name":"A\\n","last_name":"B"}' in lines


def test_outlinks_are_enqueued_in_log_order(spark, odd_dir, tmp_path):
    outlinks = sorted(parse_fetch_stream(spark, odd_dir, str(tmp_path)).collect())
    assert read_queued_uris(spark, tmp_path) == [row.uri for row in outlinks]


@pytest.mark.parametrize(
    "job",
    [
        frontier.timed_out_retry_queue,
        partial(requeue_top_outlinks_stream, end_of_input=True),
    ],
)
def test_requeue_is_idempotent(spark, job, odd_dir, tmp_path):
    job(spark, odd_dir, str(tmp_path))
    selected_uris = [row.uri for row in job(spark, odd_dir, str(tmp_path)).collect()]
    assert selected_uris and Counter(read_queued_uris(spark, tmp_path)) == Counter(
        selected_uris
    )


def test_fetch_log_compaction_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        sorted(fetch_log.fetch_log_compaction(spark, odd_dir, str(tmp_path)).collect())
        for _ in range(2)
    )
    assert first == second
    archive_df = (
        fetch_log.open_fetch_archive(spark, str(tmp_path))
        .read()
        .drop("copies", "crawl_day")
    )
    assert archive_df.exceptAll(
        spark.read.parquet(f"{odd_dir}/fetch_log.parquet")
    ).isEmpty()


def test_crawl_date_lookup_uses_visited_state_at_processing_time(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, {"frontier": [(1, 0, "a")]})
    out_dir = str(tmp_path / "out")
    crawl_date_lookup_stream(spark, data_dir, out_dir)
    made_up.write_part_file(tmp_path, "visited", [("a", 9)], piece=1)
    made_up.write_part_file(tmp_path, "frontier", [(2, 0, "a")], piece=1)
    assert sorted(crawl_date_lookup_stream(spark, data_dir, out_dir).collect()) == [
        (1, "a", 0),
        (2, "a", 9),
    ]


def test_monitoring_jobs_write_side_outputs(spark, odd_dir, tmp_path):
    uris = [row[2] for row in TABLES["fetch_log"]]
    monitor_fetch_stream(spark, odd_dir, str(tmp_path / "monitor"))
    assert Counter(read_text_lines(spark, tmp_path / "monitor/uris")) == Counter(
        uri.replace("\n", "%0A") for uri in uris
    )
    count_total_fetched_stream(spark, odd_dir)
    assert Counter(spark.table("fetched_uris").collect()) == Counter(
        (uri,) for uri in uris
    )
    fetch_late_arrivals_stream(spark, odd_dir, str(tmp_path / "late"))
    late_df = spark.read.parquet(str(tmp_path / "late/late_rows"))
    assert_matches_sql(
        late_df, odd_dir, "FROM fetch_log WHERE epoch_us(ts) - crawl_date > 600000000"
    )


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    for part_no in range(2):
        made_up.write_part_file(
            tmp_path, "frontier", [(part_no, made_up.START, "a")], part_no
        )
        if part_no:
            os.utime(tmp_path / f"frontier.parquet/piece-{part_no}.parquet", (0, 0))
        rates = frontier_rate_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert [row.entries for row in rates.collect()] == [2]


def test_late_limit_drops_rows_behind_watermark(spark, tmp_path):
    def ingest_and_count(part_no, ts):
        made_up.write_part_file(tmp_path, "frontier", [(part_no, ts, "a")], part_no)
        rates = frontier_rate_stream(
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            StreamOptions(late_limit="2 hours"),
        )
        return sum(row.entries for row in rates.collect())

    event_times = [made_up.START, made_up.START - HOUR, made_up.START - 3 * HOUR]
    assert [
        ingest_and_count(part_no, ts) for part_no, ts in enumerate(event_times)
    ] == [1, 2, 2]


@pytest.mark.parametrize(
    "job",
    [monitor_fetch_stream, count_total_fetched_stream, fetch_late_arrivals_stream],
)
def test_late_limit_is_rejected_when_outputs_would_be_inconsistent(spark, job, odd_dir):
    with pytest.raises(ValueError, match="late_limit"):
        job(spark, odd_dir, options=StreamOptions(late_limit="1 hour"))


def test_job_with_trigger_interval_ingests_files_until_stopped(spark, tmp_path):
    def write_files_then_stop():
        deadline = time.monotonic() + 120
        for part_no in range(2):
            made_up.write_part_file(
                tmp_path / "new", "frontier", [(part_no, made_up.START, "a")], part_no
            )
            (tmp_path / f"new/frontier.parquet/piece-{part_no}.parquet").rename(
                tmp_path / f"frontier.parquet/{part_no}"
            )
            while (
                not list(tmp_path.glob(f"out/rates/*-rates-{part_no}"))
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    (tmp_path / "frontier.parquet").mkdir()
    threading.Thread(target=write_files_then_stop, daemon=True).start()
    options = StreamOptions(interval="200 milliseconds")
    rates = frontier_rate_stream(
        spark, str(tmp_path), str(tmp_path / "out"), options, window="15 seconds"
    )
    assert [row.entries for row in rates.collect()] == [2]


def test_concurrent_fetch_and_parse_form_feedback_loop(spark, tmp_path):
    def fake_fetch(accounts):
        """Return responses in which each account with an ID below 30 has one friend, account_id + 30."""
        friends = "if(account_id < 30, array(account_id + 30), array())"
        data = f"named_struct('id', account_id, 'name', '', 'friends', {friends}, 'json', '')"
        return accounts.selectExpr(
            "account_id",
            "0 AS latency_ms",
            f"{data} AS data",
            "string(NULL) AS error_msg",
        )

    def stop_after_two_fetches():
        deadline = time.monotonic() + 180
        while (
            len(list(tmp_path.glob("out/fetch_log/0*"))) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        for query in spark.streams.active * 3:
            query.processAllAvailable()
        for query in spark.streams.active:
            query.stop()

    data_dir = made_up.write_tables(
        tmp_path, {"start_ids": [(id_, id_) for id_ in range(30)]}
    )
    threading.Thread(target=stop_after_two_fetches, daemon=True).start()
    options = StreamOptions(interval="200 milliseconds")
    store = run_crawl(
        spark,
        data_dir,
        str(tmp_path / "out"),
        options,
        fake_fetch,
        inject=True,
        fetch=True,
        parse=True,
    )
    assert [row.data.id for row in sorted(store.fetch_log.read().collect())] == list(
        range(60)
    )


def test_invalid_records_are_quarantined_unchanged(spark, odd_dir, tmp_path):
    def read_quarantine(table, *columns):
        return set(
            spark.read.parquet(str(tmp_path / table / "side=quarantined"))
            .select(*columns)
            .collect()
        )

    verdicts = dict(
        posts.post_ingest(spark, odd_dir, str(tmp_path))
        .select("line_no", "verdict")
        .collect()
    )
    classified_posts = {
        (line_no, line, verdicts[line_no]) for line_no, _, line in TABLES["post_lines"]
    }
    bad_posts = {post for post in classified_posts if post[2] != "valid"}
    assert read_quarantine("posts", "line_no", "line", "verdict") == bad_posts

    verdicts = dict(
        crawl.api_call_verdicts(spark, odd_dir, str(tmp_path))
        .select("call_id", "verdict")
        .collect()
    )
    bad_calls = {
        (row[0], row[6], verdicts[row[0]])
        for row in TABLES["api_responses"]
        if verdicts[row[0]] != "good"
    }
    assert read_quarantine("calls", "call_id", "body", "verdict") == bad_calls

    listing_count = sum(
        row.listings
        for row in links.page_link_audit(spark, odd_dir, str(tmp_path)).collect()
    )
    bad_pages = read_quarantine("page_lines", "table", "line_no", "line")
    assert bad_pages <= {("page_lines", *row) for row in TABLES["page_lines"]}
    assert listing_count + len(bad_pages) == len(TABLES["page_lines"])


def test_links_round_trip_through_adjacency_export(spark, odd_dir, tmp_path):
    links.link_adjacency_export(spark, odd_dir, str(tmp_path))
    adjacency_lists = [
        list(map(int, line.split(" ")))
        for line in read_text_lines(spark, tmp_path / "adjacency")
    ]
    exported_edges = sorted(
        (source, target) for source, *targets in adjacency_lists for target in targets
    )
    assert exported_edges == sql_rows(odd_dir, f"WITH {PAGES_AND_LINKS} FROM links")


def test_interrupted_export_resumes_at_next_page(spark, odd_dir, tmp_path):
    run_with_injected_failure(
        lambda: search.search_paged_export(spark, odd_dir, str(tmp_path), 1),
        tmp_path,
        after_writes=2,
    )
    assert_matches_sql(
        search.search_paged_export(spark, odd_dir, str(tmp_path), 5),
        odd_dir,
        SEARCH_PAGED_EXPORT,
    )
    assert sorted(
        part.name.split("-", 1)[1] for part in (tmp_path / "export").iterdir()
    ) == ["until-1", "until-6"]


def test_export_retries_failed_delivery_on_restart(spark, odd_dir, tmp_path):
    received_rows = []

    def receive_pages(pages, name, fail_on=None):
        if name == fail_on:
            raise ConnectionError
        received_rows.extend(pages.collect())

    with pytest.raises(ConnectionError):
        search.search_paged_export(
            spark, odd_dir, str(tmp_path), 1, partial(receive_pages, fail_on="until-2")
        )
    exported_rows = search.search_paged_export(
        spark, odd_dir, str(tmp_path), 5, receive_pages
    ).collect()
    assert (
        sorted(received_rows) == sorted(exported_rows)
        and max(row.page_no for row in exported_rows) >= 2
    )


def test_cascade_peak_hour_excludes_window_end(spark, tmp_path, as_if_large):
    # The posts are synthetic.
    event_times = [0, 0, 1, HOUR - 1, HOUR, HOUR + 1, 3 * HOUR]
    lines = [
        (10 + i, ts, made_up.post(10 + i, i % 3, "RT @Seen0: kelp", [5]))
        for i, ts in enumerate(event_times)
    ]
    lines += [(30, 9, made_up.post(1, 5, "kelp")), (31, 2, lines[0][2])]
    lines += [(32, 2, made_up.post(2, 1, "RT @x: kelp", [5]))]
    cascades = posts.post_repost_cascades(
        spark, made_up.write_tables(tmp_path, {"post_lines": lines})
    )
    assert cascades.drop("first_ts", "last_ts").collect() == [(10, 5, 30, 7, 3, 4)]


def test_cli_runs_pagerank_on_text_files(spark, tmp_path, caplog):
    (tmp_path / "pages").write_text("1\n2\n# comment\n")
    (tmp_path / "links").write_text("1 2 extra\n2 1\n2 2\nsource target\n\n")
    paths = {"pages": tmp_path / "pages", "links": tmp_path / "links", "out": tmp_path}
    options = paths | {"page-count": 4, "iterations": 1}
    main(["pagerank", *(f"--{name}={value}" for name, value in options.items())], spark)
    ranks = {
        page: float(rank)
        for page, rank in (
            line.split(" ") for line in read_text_lines(spark, tmp_path / "ranks")
        )
    }
    assert ranks == pytest.approx(
        {"1": 0.85 / 8 + 0.15 / 4, "2": 0.85 * 3 / 8 + 0.15 / 4}
    )
    assert "set aside 1 rows" in caplog.text and "set aside 2 rows" in caplog.text


def test_cli_searches_persisted_index(spark, tmp_path, capsys):
    # The posts are synthetic. The first two are equally relevant, but the second has the higher-ranked author.
    lines = [
        made_up.post(111, 1, "kelp", [2]),
        made_up.post(222, 2, "kelp"),
        made_up.post(333, 3, "reef"),
        "noise",
    ]
    (tmp_path / "posts.jsonl").write_text("\n".join(lines))
    main(
        ["index", f"--posts={tmp_path}/posts.jsonl", f"--store={tmp_path}/store"], spark
    )
    main(["search", f"--store={tmp_path}/store", "Kelp"], spark)
    post_id_cells = [
        line.split("|")[4].strip()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert post_id_cells == ["post_id", "222", "111", "333"]


def test_cli_runs_crawl_stages_individually(spark, odd_dir, tmp_path):
    store = CrawlStore(spark, str(tmp_path))
    row_counts = []
    for stage in ("--inject", "--fetch", "--parse"):
        main(["crawl", f"--data={odd_dir}", f"--out={tmp_path}", stage], spark)
        row_counts.append(
            (store.frontier.read().count(), store.fetch_log.read().count())
        )
    assert row_counts[:2] == [(317, 0), (317, 300)]
    visited_uris = {row.uri for row in store.visited.read().collect()}
    successful_fetches = sorted(
        store.fetch_log.read()
        .filter("ok")
        .select("seq", F.col("data.friends"))
        .collect()
    )
    outlink_uris = [
        f"sn://id{friend}" for _, friends in successful_fetches for friend in friends
    ]
    assert read_queued_uris(spark, tmp_path)[317:] == [
        uri for uri in outlink_uris if uri not in visited_uris
    ]


def test_cli_runs_job_by_name(spark, odd_dir, tmp_path):
    path_args = [
        f"--data={odd_dir}",
        f"--out={tmp_path}/state",
        f"--result={tmp_path}/result",
    ]
    main(["job", "streaming.frontier.frontier_rate_stream", *path_args], spark)
    assert sum(
        row.entries for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == len(TABLES["frontier"])
