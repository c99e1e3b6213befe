"""Command-line interface: `python -m linkwake <command> ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from linkwake.operators.graph.link_text import write_rank_text
from linkwake.plans.links import rank_adjacency_file, rank_page_files
from linkwake.plans.search import query_search_store, build_search_store
from linkwake.session import build_session
from linkwake.sources.inputs import read_lines
from linkwake.sources.scratch import disposable_scratch, write_table
from linkwake.streaming.crawl import run_crawl
from linkwake.streaming.job import StreamOptions


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkwake").setLevel(logging.INFO)
    spark = spark or build_session()
    with disposable_scratch(spark):
        result = arguments.run(spark, arguments)
        if result is not None:
            _show_result(arguments, result)


def _show_result(arguments: argparse.Namespace, result: DataFrame) -> None:
    result.show(arguments.show, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkwake")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    crawl = add_command("crawl", _run_crawl)
    crawl.add_argument("--data", required=True, help="folder of the input tables")
    crawl.add_argument("--out", required=True, help="folder of the crawl's state")
    crawl.add_argument("--inject", action="store_true", help="queue the start accounts")
    crawl.add_argument("--fetch", action="store_true", help="fetch the frontier")
    crawl.add_argument(
        "--parse",
        action="store_true",
        help="queue the unvisited friends of what was fetched",
    )

    pagerank = add_command("pagerank", _run_pagerank)
    pagerank.add_argument(
        "--pages",
        help="text with one page id per line; without it, 1 to the page count",
    )
    pagerank.add_argument(
        "--links", required=True, help="text with one 'source target' per line"
    )
    pagerank.add_argument(
        "--page-count", type=int, help="defaults to the number of listed pages"
    )
    pagerank.add_argument("--iterations", type=int, default=10)
    pagerank.add_argument(
        "--out", help="new folder for the ranks and the lines that were set aside"
    )

    delta = add_command("delta-pagerank", _run_delta_pagerank)
    delta.add_argument(
        "--adjacency",
        required=True,
        help="text with one 'head target target ...' per line",
    )
    delta.add_argument("--iterations", type=int, default=100)
    delta.add_argument(
        "--out", help="new folder for the ranks and the lines that were set aside"
    )

    index = add_command("index", _run_index)
    index.add_argument(
        "--posts", required=True, help="text with one JSON post per line"
    )
    index.add_argument("--store", required=True, help="new folder for the index")

    search = add_command("search", _run_search)
    search.add_argument(
        "--store", required=True, help="folder written by the index command"
    )
    search.add_argument("queries", nargs="+")

    job = add_command("job", _run_job)
    job.add_argument(
        "name", help="module and function, such as plans.friends.friend_triangles"
    )
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument(
        "--out", help="folder for what the job stores; a streaming job resumes from it"
    )
    job.add_argument("--result", help="new folder to write the result to")
    job.add_argument(
        "--interval", help="keep a streaming job running, with new results this often"
    )
    return parser


def _run_crawl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run stages of a crawl."""
    stages = {
        "inject": arguments.inject,
        "fetch": arguments.fetch,
        "parse": arguments.parse,
    }
    run_crawl(spark, arguments.data, arguments.out, **stages)


def _run_pagerank(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Rank pages by bulk PageRank."""
    files = arguments.pages, arguments.links
    return rank_page_files(
        spark, *files, arguments.out, arguments.page_count, arguments.iterations
    )


def _run_delta_pagerank(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    """Rank adjacency lists by delta PageRank."""
    ranks = rank_adjacency_file(
        spark, arguments.adjacency, arguments.out, arguments.iterations
    )
    if arguments.out:
        write_rank_text(ranks.toDF("id", "rank"), f"{arguments.out}/ranks")
    return ranks


def _run_index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Index posts and rank their authors."""
    build_search_store(read_lines(spark, arguments.posts), arguments.store)


def _run_search(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Answer queries from a stored index."""
    queries = spark.createDataFrame(
        list(enumerate(arguments.queries, 1)), "query_id BIGINT, query_text STRING"
    )
    return query_search_store(arguments.store, queries).orderBy("query_id", "position")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run any batch or streaming job on a folder of input tables."""
    module_name, _, function_name = arguments.name.rpartition(".")
    job = getattr(import_module(f"linkwake.{module_name}"), function_name)
    on_update = partial(_show_result, arguments) if arguments.interval else None
    optional_kwargs = {
        "out_dir": arguments.out,
        "options": StreamOptions(interval=arguments.interval, on_update=on_update),
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result = job(spark, arguments.data, **job_kwargs)
    return write_table(result, arguments.result) if arguments.result else result
