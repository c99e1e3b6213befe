"""Test how many daily rankings each micro-batch recomputes, using synthetic posts."""

from linkwake.functions.times import DAY
from linkwake.streaming import posts, posts_sql
from tests import made_up
from tests.comparing import assert_matches_sql


def line(line_no, day, author, *mentions):
    return (
        line_no,
        made_up.MIDNIGHT + day * DAY,
        made_up.post(line_no, author, "kelp", mentions),
    )


def test_recomputes_only_changed_days_in_one_ranking_call(spark, tmp_path, monkeypatch):
    def count_ranked_days(part_no, lines):
        days_per_call.clear()
        made_up.write_part_file(tmp_path, "post_lines", lines, part_no)
        ranks_df = posts.author_rank_daily_stream(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_matches_sql(ranks_df, data_dir, posts_sql.AUTHOR_RANK_DAILY)
        return days_per_call

    days_per_call = []
    rank = posts.rank_authors_by_day
    monkeypatch.setattr(
        posts,
        "rank_authors_by_day",
        lambda graph, days: days_per_call.append(len(days)) or rank(graph, days),
    )
    data_dir = made_up.write_tables(tmp_path, {})
    assert count_ranked_days(
        1, [line(day, day, day % 7, 7 + day % 11) for day in range(30)]
    ) == [30]
    assert count_ranked_days(2, [line(100, 3, 0, 7), line(101, 5, 8)]) == []
    assert count_ranked_days(3, [line(102, 18, 20 % 7, 7 + 20 % 11)]) == [2]
