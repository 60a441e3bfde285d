"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from hearsay import catalog
from hearsay.curation.edits import VersionedLexicon
from hearsay.jobs.backfill import backfill
from hearsay.jobs.feed_report import feed_to_reports
from hearsay.jobs.report import report_store
from hearsay.jobs.retention import ExpiredDaysError, expire
from hearsay.jobs.upkeep import compact_keyed_store, import_keyed_store, rescore_history
from hearsay.jobs.word_lists import load_word_lists, publish_edited_lists
from hearsay.operators.campaigns import Campaigns
from hearsay.operators.lexicon import KINDS, Lexicon, MissingWordList
from hearsay.operators.reports import TOP_WORDS
from hearsay.session import build_session
from hearsay.sources import schemas
from hearsay.sources.readers import read_any_table, read_stream
from hearsay.sources.stores import KeyedStore, ScoredStore
from hearsay.sources.table import leftovers, get_published_columns
from hearsay.sources.word_lists import read_list_files, read_word_lists
from hearsay.streaming.bursts import NegativeBursts
from hearsay.streaming.feed import FeedIngest, WithdrawableScores
from hearsay.streaming.job import BATCH_INTERVAL, StreamJob, CompositeJob
from hearsay.streaming.people import AuthorSentimentFlips, ComplaintReplies
from hearsay.streaming.reports import IncrementalReport, RunningReport
from hearsay.streaming.stores import KeyedScoreStream, ScoreStream, UpsertStream
from hearsay.streaming.windows import LatestPreview, SlidingReputation, WindowCounts

LIVE_VIEWS = {
    "window-counts": WindowCounts,
    "sliding-reputation": SlidingReputation,
    "running-report": RunningReport,
    "negative-bursts": NegativeBursts,
    "complaint-replies": ComplaintReplies,
    "author-turns": AuthorSentimentFlips,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected job. Exit before starting Spark if a required argument is missing."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "campaigns" in args:
        provided = [
            value is not None for value in (args.campaign, args.lang, args.keywords)
        ]
        if any(provided) if args.campaigns else not all(provided):
            parser.error(
                "give either --campaigns, or all of --campaign, --lang and --keywords"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearsay").setLevel(logging.INFO)
    try:
        args.run(build_session(f"hearsay {args.command}"), args)
    except (
        MissingWordList,
        ExpiredDaysError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        parser.exit(1, f"hearsay: error: {error}\n")


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of posts into a store, and keep a preview of the newest ones."""
    campaigns, lexicon = _load_scoring_inputs(spark, args)
    scoring_job = (KeyedScoreStream if args.cells else ScoreStream)(
        spark, args.folder, campaigns, lexicon, args.store
    )
    preview_job = LatestPreview(spark, f"{args.folder}/preview", campaigns)
    _run_stream(
        CompositeJob(spark, args.folder, campaigns, [scoring_job, preview_job]),
        schemas.POSTS,
        args,
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Keep a live view of a stream of posts."""
    _run_stream(
        LIVE_VIEWS[args.view](spark, args.folder, *_load_scoring_inputs(spark, args)),
        schemas.POSTS,
        args,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Turn a stream of raw feed lines into a table of posts."""
    _run_stream(FeedIngest(spark, args.folder), schemas.FEED_LINES, args)


def _score_feed(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of raw feed lines, honouring its delete notices."""
    _run_stream(
        WithdrawableScores(spark, args.folder, *_load_scoring_inputs(spark, args)),
        schemas.FEED_LINES,
        args,
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Apply a stream of writes to a keyed store."""
    job_class = IncrementalReport if args.with_reports else UpsertStream
    _run_stream(job_class(spark, args.folder), schemas.STORE_WRITES, args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write one JSON report on a whole store."""
    print(report_store(spark, args.store, args.output, args.top).text)


def _feed_report(spark: SparkSession, args: Namespace) -> None:
    """Go from raw feed lines to one JSON report per campaign."""
    lines = read_stream(spark, args.source, schemas.FEED_LINES)
    feed_to_reports(lines, args.folder, *_load_scoring_inputs(spark, args))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score an archive of posts in one batch, replacing the days that it covers."""
    backfill(
        spark,
        args.source,
        args.store,
        *_load_scoring_inputs(spark, args),
        args.first_day,
        args.last_day,
    )


def _import_store(spark: SparkSession, args: Namespace) -> None:
    """Move a keyed store of text cells into a typed store."""
    import_keyed_store(
        read_any_table(spark, args.source, schemas.STORE_WRITES),
        args.store,
        args.quarantine,
    )


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Copy an imported store, bringing its rows up to the present word lists."""
    history = read_any_table(spark, args.store, schemas.HISTORY)
    rescore_history(history, args.output, *_load_scoring_inputs(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a keyed store as few files, without overwritten rows. The command leftovers lists the old files."""
    _stored_columns(spark, args.store)
    compact_keyed_store(KeyedStore(spark, args.store)).orderBy(
        "day", ascending=False
    ).show()


def _partition_by_campaign(spark: SparkSession, args: Namespace) -> None:
    """Rewrite finished days of a scored store as few files, in a folder per campaign."""
    ScoredStore.at(spark, args.store).divide([day.isoformat() for day in args.days])


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Replace a scored store's old rows with daily summaries. The command leftovers lists the old files."""
    expire(ScoredStore.at(spark, args.store), args.before)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer uses, one per line. Nothing is removed."""
    _stored_columns(spark, args.table)
    for path in leftovers(spark, args.table, timedelta(hours=args.hours)):
        print(path)


def _load_lists(spark: SparkSession, args: Namespace) -> None:
    """Check the word-list files of all languages and publish them as a table."""
    load_word_lists(spark, args.source, args.output)


def _edit_lists(spark: SparkSession, args: Namespace) -> None:
    """Publish the word lists with all the curators' edits applied."""
    entries = read_any_table(spark, args.source, schemas.LEXICON)
    publish_edited_lists(
        entries, read_any_table(spark, args.edits, schemas.LEXICON_EDITS), args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    result = catalog.queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=80)


def _load_scoring_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[Campaigns, Lexicon]:
    if args.campaigns:
        campaigns = Campaigns(read_any_table(spark, args.campaigns, schemas.CAMPAIGNS))
    else:
        campaigns = Campaigns.single(spark, args.campaign, args.lang, args.keywords)

    if args.word_lists:
        entries = read_word_lists(spark, args.word_lists)
    elif args.list_files:
        files = {
            (lang, kind): path
            for lang in campaigns.languages
            for kind, path in zip(KINDS, args.list_files)
        }
        entries = read_list_files(spark, files)
    else:
        entries = read_any_table(spark, args.lexicon, schemas.LEXICON)

    if args.edits:
        return campaigns, VersionedLexicon(
            entries, read_any_table(spark, args.edits, schemas.LEXICON_EDITS)
        )
    return campaigns, Lexicon(entries)


def _stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return a published table's columns, raising FileNotFoundError if the table does not exist."""
    if columns := get_published_columns(spark, path):
        return columns
    raise FileNotFoundError(f"no table has been published at {path}")


def _run_stream(job: StreamJob, schema: str, args: Namespace) -> None:
    source = read_stream(
        job.spark, args.source, schema, args.format, args.files_per_batch
    )
    if args.once:
        job.drain(source)
    else:
        job.run(source, args.interval)
    if args.compact:
        job.tidy(fully=True)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hearsay", description="Measure reputation in tables and streams of posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    stream = _stream_options()
    scoring = _scoring_options()

    def add_command(
        name: str, handler, *parents: ArgumentParser, **path_options: str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option, help_text in path_options.items():
            command.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return command

    score = add_command("score", _score, stream, scoring)
    score.add_argument(
        "--cells",
        action="store_true",
        help="store text cells by row key instead of typed rows",
    )
    score.add_argument(
        "--store",
        metavar="PATH",
        help="a store to share with other launches (default: in --folder)",
    )
    add_command("watch", _watch, stream, scoring).add_argument(
        "view", choices=LIVE_VIEWS
    )
    add_command("ingest", _ingest, stream)
    add_command("score-feed", _score_feed, stream, scoring)
    command = add_command("upsert", _upsert, stream)
    command.add_argument(
        "--with-reports",
        action="store_true",
        help="also keep a report per campaign current",
    )

    command = add_command(
        "report",
        _report,
        store="the store to read",
        output="the JSON file to overwrite",
    )
    command.add_argument(
        "--top",
        type=int,
        default=TOP_WORDS,
        help="words per side (default: %(default)s)",
    )
    add_command(
        "feed-report",
        _feed_report,
        scoring,
        source="Parquet feed lines",
        folder="where all outputs go",
    )
    command = add_command(
        "backfill",
        _backfill,
        scoring,
        source="the archive of posts",
        store="the scored store",
    )
    command.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="first UTC day to score, as yyyy-mm-dd",
    )
    command.add_argument(
        "--last-day", type=date.fromisoformat, help="last UTC day to score"
    )
    add_command(
        "import-store",
        _import_store,
        source="the keyed store",
        store="the typed store",
        quarantine="invalid rows",
    )
    add_command(
        "rescore",
        _rescore,
        scoring,
        store="the imported store",
        output="the copy to write",
    )
    add_command("compact", _compact, store="the keyed store")
    add_command(
        "divide", _partition_by_campaign, store="the scored store"
    ).add_argument("days", nargs="+", type=date.fromisoformat)
    command = add_command("expire", _expire, store="the scored store")
    command.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first UTC day to keep as rows",
    )
    command = add_command(
        "leftovers", _list_unused_folders, table="a store or other published table"
    )
    command.add_argument(
        "--hours",
        type=float,
        default=24,
        help="leave out younger folders (default: %(default)s)",
    )
    add_command(
        "load-lists",
        _load_lists,
        source="the folder of word lists",
        output="the table to publish",
    )
    add_command(
        "edit-lists",
        _edit_lists,
        source="the table of entries",
        edits="the edits",
        output="the table to publish",
    )

    command = add_command("query", _query, data="the folder of input tables")
    command.add_argument(
        "name",
        choices=sorted(catalog.queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet folder; without it, show the first rows",
    )
    return parser


def _stream_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--source",
        required=True,
        metavar="PATH",
        help="the folder in which input files appear",
    )
    parser.add_argument(
        "--folder",
        required=True,
        metavar="PATH",
        help="where tables and checkpoint are kept",
    )
    parser.add_argument(
        "--format", choices=("parquet", "json", "orc"), default="parquet"
    )
    parser.add_argument(
        "--interval",
        default=BATCH_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most input files to take in one batch"
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there now, then stop"
    )
    parser.add_argument(
        "--compact",
        action="store_true",
        help="after --once, compact the tables that it changed",
    )
    return parser


def _scoring_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--campaign", metavar="ID", help="the id under which posts are stored"
    )
    parser.add_argument("--lang", help="en, fr, es or pt; anything else means en")
    parser.add_argument(
        "--keywords", help="terms with commas between; empty to follow every post"
    )
    parser.add_argument(
        "--campaigns",
        metavar="PATH",
        help="a table of launches, instead of the three above",
    )
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--word-lists", metavar="PATH", help="text files in PATH/lang=CODE/kind=KIND/"
    )
    group.add_argument(
        "--list-files",
        nargs=3,
        metavar=tuple(map(str.upper, KINDS)),
        help="one text file per kind",
    )
    group.add_argument("--lexicon", metavar="PATH", help="a table of list entries")
    parser.add_argument(
        "--edits",
        metavar="PATH",
        help="dated edits; each post is scored by the lists of its time",
    )
    return parser
