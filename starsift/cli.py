"""Command-line interface: `python -m starsift COMMAND ...`.

A job's required parameters become positional arguments, and the rest become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.jobs import dumps, exports, loading, reports, training, word_counts
from starsift.queries import Query, all_queries
from starsift.sources import files
from starsift.sources.csv_files import write_csv
from starsift.sources.inputs import read_reviews
from starsift.sources.parquet import write_table
from starsift.sources.versioned import VersionLog
from starsift.streaming import products, records, sittings, summaries
from starsift.streaming.runtime import TriggerConfig

# Results that `snapshot` can export. Most are named after the command that maintains them.
STORED_RESULT_READERS: dict[str, Query] = {
    "upsert": read_reviews,
    "history": loading.read_review_history,
    "refresh-summary": reports.read_refreshed_summary,
    "merge-counts": word_counts.read_merged_counts,
    "stream-summary": summaries.read_yearly_summary,
    "stream-words": summaries.read_word_counts,
    "broken-lines": summaries.read_broken_lines,
    "stream-days": summaries.read_daily_ratings,
    "set-aside-deliveries": summaries.read_set_aside_deliveries,
    "stream-five-stars": records.read_five_star_export,
    "stream-latest": records.read_latest_reviews,
    "stream-sentiment": records.read_sentiment_scores,
    "stream-top-products": products.read_top_products,
    "stream-trending": products.read_trending_products,
    "stream-sittings": sittings.read_sittings,
}


def write_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str, csv: bool = False
) -> None:
    """Run a built-in query on a directory of tables and write a new Parquet or CSV directory."""
    _write(_get_query(all_queries(), name)(spark, data_dir), output_path, csv)


def write_snapshot(
    spark: SparkSession,
    name: str,
    stored_path: str,
    output_path: str,
    csv: bool = False,
) -> None:
    """Snapshot the result of a streaming or incremental job to a new Parquet or CSV directory."""
    if not files.exists(spark, stored_path):
        raise FileNotFoundError(f"Nothing is stored at {stored_path}")
    _write(
        _get_query(STORED_RESULT_READERS, name)(spark, stored_path), output_path, csv
    )


def list_superseded(spark: SparkSession, table_path: str) -> None:
    """Print a stored table's superseded directories and files, for use by a retention job."""
    for path in VersionLog(spark, table_path).superseded():
        print(path)


COMMANDS: dict[str, Callable] = {
    "profile": reports.profile_dump,
    "convert": dumps.convert_dump,
    "extract": dumps.extract_dump,
    "split": dumps.split_dump,
    "ingest": loading.ingest_review_lines,
    "validate": reports.check_review_table,
    "merge-layouts": loading.merge_review_layouts,
    "upsert": loading.upsert_reviews,
    "history": loading.record_review_history,
    "as-of": loading.write_reviews_as_of,
    "export-rated": exports.export_rated_reviews,
    "export-csv": exports.export_reviews_csv,
    "yearly-summary": reports.write_yearly_summary,
    "refresh-summary": reports.refresh_yearly_summary,
    "product-trends": reports.write_top_product_trends,
    "product-words": reports.write_top_product_words,
    "product-reports": reports.write_product_reports,
    "count-words": word_counts.count_raw_words,
    "rank-words": word_counts.rank_saved_words,
    "count-and-rank-words": word_counts.count_and_rank_words,
    "load-counts": word_counts.load_saved_counts,
    "merge-counts": word_counts.merge_word_counts,
    "evaluate-rating": training.evaluate_rating_model,
    "evaluate-sentiment": training.evaluate_sentiment_model,
    "train-rating": training.train_rating_model,
    "train-sentiment": training.train_sentiment_model,
    "score": training.score_reviews,
    "recommend": training.recommend_products,
    "fit-features": training.fit_text_features,
    "feed-coverage": training.measure_feed_coverage,
    "stream-summary": summaries.start_yearly_summary,
    "stream-words": summaries.start_word_counts,
    "stream-days": summaries.start_daily_ratings,
    "stream-five-stars": records.start_five_star_export,
    "stream-latest": records.start_latest_reviews,
    "stream-sentiment": records.start_sentiment_scores,
    "stream-top-products": products.start_top_products,
    "stream-trending": products.start_trending_products,
    "stream-sittings": sittings.start_sittings,
    "query": write_query,
    "snapshot": write_snapshot,
    "superseded": list_superseded,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Cluster settings come from `spark-submit` or `spark-defaults.conf`."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "every" in options:
        options["pace"] = TriggerConfig(options.pop("every"), options.pop("max_files"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"starsift {command}").getOrCreate()
    try:
        result = COMMANDS[command](spark, **options)
    except (AnalysisException, OSError, ValueError) as exc:
        raise SystemExit(f"starsift {command}: {exc}") from exc
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _get_query(choices: Mapping[str, Query], name: str) -> Query:
    if name not in choices:
        raise ValueError(f"Unknown name {name!r}. Choose from: {', '.join(choices)}")
    return choices[name]


def _write(df: DataFrame, path: str, csv: bool) -> None:
    write = write_csv if csv else write_table
    write(df, path, overwrite=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starsift", description="Product review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    epilogs = {
        "query": _format_choices(all_queries()),
        "snapshot": _format_choices(STORED_RESULT_READERS),
    }
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            epilog=epilogs.get(name),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_choices(choices: Mapping[str, Query]) -> str:
    lines = (
        f"  {name}\n      {_get_docstring_summary(function)}"
        for name, function in choices.items()
    )
    return "\n".join(["names:", *lines])


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_help = "default: %(default)s"
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(option)
    elif isinstance(default, TriggerConfig):
        parser.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )
        parser.add_argument(
            "--max-files", type=int, default=default.max_files, help=default_help
        )
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            option, type=type(default), default=default, help=default_help
        )
