"""Command-line interface. Each job function is a subcommand, and its parameters are the options."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markroute.operators.columns import parse_keys
from markroute.operators.lookup import InvalidLookupError, lookup_entries
from markroute.plans import routing
from markroute.plans.audits import reconcile_with_feed
from markroute.plans.decoding import decode_marks
from markroute.plans.grades import (
    HIGH,
    ID_AND_LABEL_COLUMNS,
    INVALID,
    LOW,
    UNMATCHED,
    load_scale,
)
from markroute.plans.repairs import erase_accounts, rebuild_days
from markroute.plans.risk import LowMarkModel
from markroute.plans.upkeep import SegmentLookup, move_misrouted, relabel_tables
from markroute.queries import estimates, lookups, reports
from markroute.session import build_session
from markroute.sinks.append import DestinationError
from markroute.sinks.destinations import Destination, ExactlyOnceDestination
from markroute.sinks.merge import MergeTable
from markroute.sources.feeds import RecordFields, read_file_stream, open_feed
from markroute.sources.schemas import TABLE_SCHEMAS
from markroute.sources.tables import table_scan
from markroute.storage import cached
from markroute.streaming.alerts import LowShareAlerts
from markroute.streaming.archive import read_archive, start_archive
from markroute.streaming.counts import HotKeys, HourlyRouteCounts
from markroute.streaming.decoding import start_label_decoding, start_word_decoding
from markroute.streaming.labels import LabelsInForce
from markroute.streaming.latest import LatestMarks
from markroute.streaming.recoveries import LowRecoveries
from markroute.streaming.refresh import RefreshingLookup
from markroute.streaming.routing import (
    route_messages_by,
    start_distinct_routing,
    start_routing,
    start_rule_routing,
)
from markroute.streaming.segments import start_segmenting
from markroute.streaming.sessions import GradingSessions
from markroute.streaming.streaks import LowStreaks
from markroute.streaming.writers import start_routed_append

LIVE_TABLES = {
    "counts": HourlyRouteCounts,
    "latest": LatestMarks,
    "labels": LabelsInForce,
    "alerts": LowShareAlerts,
    "sessions": GradingSessions,
    "streaks": LowStreaks,
    "recoveries": LowRecoveries,
    "hot-keys": HotKeys,
}

REPORTS = {
    name: function
    for module in (reports, lookups, estimates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


def decode(spark, marks=None, values=()):
    """Log the built-in label for each mark in a table or a literal list."""
    if bool(marks) == bool(values):
        raise SystemExit("Give either --marks or --values.")
    decode_marks(spark, marks or values).write.save(format="noop", mode="append")


def decode_stream(
    spark, feed, checkpoint, scale=None, output=None, strict=False, every=None
):
    """Log each message's label, using the scale table if provided and the built-in labels otherwise."""
    if scale:
        return start_label_decoding(
            feed, scale, checkpoint, output=output, strict=strict, every=every
        )
    return start_word_decoding(
        feed, checkpoint, output=output, strict=strict, every=every
    )


def route(
    spark,
    feed,
    scale,
    low,
    high,
    checkpoint,
    unmatched=None,
    invalid=None,
    exactly_once=False,
    refresh_minutes=None,
    quiet=False,
    log_share=None,
    skip_wide_marks=False,
    strict=False,
    every=None,
):
    """Label a feed, split low from high marks, log them, and append each branch to its table."""
    tables_by_route = {LOW: low, HIGH: high, UNMATCHED: unmatched, INVALID: invalid}
    destinations = {name: table for name, table in tables_by_route.items() if table}
    if exactly_once:
        destinations = {
            name: ExactlyOnceDestination(
                table, ID_AND_LABEL_COLUMNS if name in (LOW, HIGH) else feed.columns
            )
            for name, table in destinations.items()
        }
    load_lookup = partial(load_scale, spark, scale, skip_wide_marks=skip_wide_marks)
    lookup = (
        load_lookup()
        if refresh_minutes is None
        else RefreshingLookup(load_lookup, timedelta(minutes=refresh_minutes))
    )
    log_rates = dict(zip((LOW, HIGH), log_share)) if log_share else None
    return start_routing(
        feed,
        lookup,
        destinations,
        checkpoint,
        strict=strict,
        log=not quiet,
        log_rates=log_rates,
        every=every,
    )


def route_distinct(
    spark,
    feed,
    scale,
    low,
    high,
    checkpoint,
    keep=(),
    invalid=None,
    strict=False,
    every=None,
):
    """Route a feed, deduplicating redelivered messages so each is stored once."""
    return start_distinct_routing(
        feed,
        scale,
        low,
        high,
        checkpoint,
        keep=keep,
        invalid_table=invalid,
        strict=strict,
        every=every,
    )


def fan_out(spark, feed, scale, rules, to, checkpoint, rule_set="live", every=None):
    """Label a feed and fan it out to one table per route in a rule table."""
    destinations = {
        name: Destination(table, ["message_id", "satisfaction"]) for name, table in to
    }
    rules = table_scan(spark, rules)
    return start_rule_routing(
        feed, scale, rules, destinations, checkpoint, rule_set=rule_set, every=every
    )


def split(spark, feed, when, to, checkpoint, every=None):
    """Append each full message to the table for its first matching condition; route the rest to 'unmatched'."""
    routed_df = route_messages_by(
        feed, [(name, F.expr(condition)) for name, condition in when]
    )
    destinations = {name: Destination(table, feed.columns) for name, table in to}
    if unmapped_routes := {name for name, _ in when} - set(destinations):
        raise DestinationError(
            f"The routes {sorted(unmapped_routes)} have no destination."
        )
    return start_routed_append(routed_df, destinations, checkpoint, every=every)


def segment(spark, feed, respondents, into, checkpoint, strict=False, every=None):
    """Look up each message's segment in the respondents table and append it to the target table."""
    return start_segmenting(
        feed,
        table_scan(spark, respondents),
        into,
        checkpoint,
        strict=strict,
        every=every,
    )


def archive(spark, feed, output, checkpoint, every=None):
    """Archive the raw feed, partitioned by publish date."""
    return start_archive(feed, output, checkpoint, every=every)


def watch(spark, feed, table, folder, scale=None, edits=None, every=None):
    """Update a live table from a feed. Counts, latest and labels require --scale; labels also requires --edits."""
    live_table = LIVE_TABLES[table](spark, folder)
    inputs = {
        "scale": scale and table_scan(spark, scale),
        "edits": edits and read_file_stream(spark, edits, TABLE_SCHEMAS["scale_edits"]),
    }
    required_inputs = {
        name: inputs[name]
        for name in inputs
        if name in inspect.signature(live_table.start).parameters
    }
    if missing_options := [
        f"--{name}" for name, value in required_inputs.items() if value is None
    ]:
        raise SystemExit(f"The table {table} needs {' and '.join(missing_options)}.")
    return live_table.start(feed, **required_inputs, every=every)


def export(spark, table, folder, output=None):
    """Export the current snapshot of a live table, or show its first rows."""
    _output_results(LIVE_TABLES[table](spark, folder).read(), output)


def compact(spark, table, folder):
    """Compact a live table and print the superseded directories. Its stream must be stopped first."""
    for merge_table in LIVE_TABLES[table](spark, folder).tables.values():
        _compact(merge_table)


def parse(spark, messages, output=None, strict=False):
    """Parse stored message bodies into marks, with an error reason for each invalid body."""
    _output_results(parse_keys(table_scan(spark, messages), strict=strict), output)


def entries(spark, scale, output=None, strict=False):
    """Convert a raw scale table to lookup entries, flagging invalid rows."""
    _output_results(
        lookup_entries(table_scan(spark, scale), "mark", "satisfaction", strict=strict),
        output,
    )


def preview(
    spark,
    messages,
    scale,
    invalid=None,
    output=None,
    skip_wide_marks=False,
    strict=False,
):
    """Label, route and log stored messages without writing to the low and high destinations."""
    lookup = load_scale(spark, scale, skip_wide_marks=skip_wide_marks)
    _output_results(
        routing.route_messages(
            table_scan(spark, messages), lookup, strict=strict, invalid_table=invalid
        ),
        output,
    )


def backfill(spark, marks, scale, low, high):
    """Backfill the low and high destinations by appending the labels of stored integer marks."""
    routing.backfill(table_scan(spark, marks), scale, low, high)


def merge(spark, messages, scale, low, high, run_number, start=None, end=None):
    """Insert the grades in a time range that are missing from the low and high destinations."""
    routing.merge_time_range(
        table_scan(spark, messages),
        scale,
        low,
        high,
        run_number=run_number,
        start=start,
        end=end,
    )


def replay(spark, messages, scale, low, high, unmatched, invalid):
    """Replay dead letters: repair stored messages with invalid bodies and route them again."""
    tables_by_route = {LOW: low, HIGH: high, UNMATCHED: unmatched, INVALID: invalid}
    routing.replay_dead_letters(table_scan(spark, messages), scale, tables_by_route)


def rebuild(spark, archive, scale, low, high, first_day, last_day):
    """Overwrite a date range in both destinations by reprocessing archived messages."""
    rebuild_days(read_archive(spark, archive), scale, low, high, first_day, last_day)


def erase(spark, accounts, archive, low, high):
    """Erase the given accounts' messages from the archive and both destinations; print directories left to delete."""
    for path in erase_accounts(table_scan(spark, accounts), archive, [low, high]):
        print(path)


def reconcile(spark, messages, low, high, output=None):
    """Reconcile both destinations with the stored feed by message id, counting missing and duplicate rows."""
    dfs_by_route = {LOW: table_scan(spark, low), HIGH: table_scan(spark, high)}
    _output_results(
        reconcile_with_feed(table_scan(spark, messages), dfs_by_route), output
    )


def relabel(spark, scale, edits, low, high, revision):
    """Update stored labels to match the edited scale."""
    relabel_tables(
        [low, high],
        table_scan(spark, scale),
        table_scan(spark, edits),
        revision=revision,
    )


def reroute(spark, scale, low, high, revision):
    """Move misrouted rows to the destination that matches their label."""
    move_misrouted(low, high, table_scan(spark, scale), revision=revision)


def upsert(spark, folder, respondents=None, edits=None, compact=False, output=None):
    """Upsert the respondents table, a batch of its edits, or both into the stored segment lookup."""
    segment_lookup = SegmentLookup(spark, folder)
    if respondents:
        segment_lookup.start_from(table_scan(spark, respondents))
    if edits:
        segment_lookup.merge_edits(table_scan(spark, edits))
    if compact:
        _compact(segment_lookup.table)
    if output:
        _output_results(segment_lookup.read(), output)


def train(spark, messages, outlets, respondents, model):
    """Train a model on stored messages to predict the probability of a low mark, and save it."""
    LowMarkModel.train(
        *(table_scan(spark, table) for table in (messages, outlets, respondents)), model
    )


def score(spark, messages, model, output=None):
    """Predict the probability of a low mark for each stored message using a saved model."""
    _output_results(
        LowMarkModel.load(spark, model).score(table_scan(spark, messages)), output
    )


def report(spark, name, data, output=None):
    """Run a report or enrichment query on a directory of grade tables."""
    _output_results(REPORTS[name](spark, data), output)


def _compact(table: MergeTable) -> None:
    table.compact()
    for path in table.superseded():
        print(path)


def _output_results(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
        return
    # Compute every row, even though only a few are shown, so strict mode validates them all.
    with cached(df):
        print(f"{df.count()} rows")
        df.show(truncate=40)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


STREAMING_JOBS = (
    decode_stream,
    route,
    route_distinct,
    fan_out,
    split,
    segment,
    archive,
    watch,
)
LOADING_JOBS = (
    backfill,
    merge,
    replay,
    rebuild,
    erase,
    relabel,
    reroute,
    upsert,
    train,
    compact,
)
READING_JOBS = (decode, parse, entries, preview, reconcile, score, report, export)
JOBS = (*STREAMING_JOBS, *LOADING_JOBS, *READING_JOBS)

OPTIONS = {
    "accounts": {"help": "table with the respondent_id of each account to erase"},
    "archive": {"help": "the archive of the raw feed"},
    "checkpoint": {"help": "folder in which the stream saves its progress"},
    "compact": {
        "action": "store_true",
        "help": "then compact it, and print the folders that it no longer needs",
    },
    "data": {"help": "folder with one NAME.parquet per grade table"},
    "edits": {"help": "table of edits"},
    "end": {
        "type": datetime.fromisoformat,
        "help": "publish time before which to stop; UTC unless it has an offset",
    },
    "every": {
        "help": "keep running at this interval, such as '30 seconds'; by default handle what has arrived"
    },
    "exactly_once": {
        "action": "store_true",
        "help": "the tables also have message_id, writer_id and batch_id",
    },
    "feed": {
        "help": "folder of message files or, with a connector's format, its topic"
    },
    "first_day": {"type": date.fromisoformat, "help": "first publish day of the range"},
    "folder": {"help": "folder that holds the table that the job keeps"},
    "high": {"help": "existing table for the marks 4 and 5"},
    "into": {"help": "existing table to append to"},
    "invalid": {"help": "existing table for bodies that are no integer"},
    "keep": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "further columns of the feed that the tables store",
    },
    "last_day": {"type": date.fromisoformat, "help": "last publish day of the range"},
    "log_share": {
        "type": float,
        "nargs": 2,
        "metavar": ("LOW", "HIGH"),
        "help": "log only these shares, from 0 to 1",
    },
    "low": {"help": "existing table for the marks 1, 2 and 3"},
    "marks": {"help": "table with an integer column 'mark'"},
    "messages": {"help": "table of stored messages, such as the archive"},
    "model": {"help": "folder of the model"},
    "name": {"choices": REPORTS, "metavar": "NAME", "help": "one of %(choices)s"},
    "outlets": {"help": "table of outlets"},
    "output": {"help": "Parquet folder in which to keep the result"},
    "quiet": {"action": "store_true", "help": "log no line per message"},
    "refresh_minutes": {
        "type": float,
        "help": "reload the scale this often instead of once per run",
    },
    "respondents": {"help": "table of accounts"},
    "revision": {
        "help": "name of this change; a repeat with the same name only finishes what is left"
    },
    "rule_set": {"help": "the set of rules to apply (default: %(default)s)"},
    "rules": {"help": "table of routing rules"},
    "run_number": {"type": int, "help": "stored with each row that this run inserts"},
    "scale": {"help": "table from mark to satisfaction"},
    "skip_wide_marks": {
        "action": "store_true",
        "help": "ignore marks of the scale beyond 32 bits instead of stopping",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "publish time from which to read; UTC unless it has an offset",
    },
    "strict": {"action": "store_true", "help": "stop at the first bad row"},
    "table": {"choices": LIVE_TABLES},
    "to": {
        "type": _pair,
        "nargs": "+",
        "metavar": "ROUTE=TABLE",
        "help": "the existing table of each route",
    },
    "unmatched": {"help": "existing table for integers off the scale"},
    "values": {"type": int, "nargs": "+", "help": "marks given literally"},
    "when": {
        "type": _pair,
        "nargs": "+",
        "metavar": "ROUTE=SQL",
        "help": "conditions on the columns and the mark",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="markroute",
        description="Parse, enrich and route grade messages. A table is a catalog name, or a path with a slash.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        _add_options(
            subparsers.add_parser(job.__name__.replace("_", "-"), help=job.__doc__), job
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.description = job.__doc__
    subparser.set_defaults(job=job)
    for parameter in _get_job_parameters(job):
        option_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **option_kwargs,
            **OPTIONS[parameter.name],
        )
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    if job in STREAMING_JOBS:
        subparser.add_argument(
            "--feed-format",
            default="parquet",
            help="parquet, json, orc, text, or a connector",
        )
        subparser.add_argument(
            "--feed-option", **key_value_kwargs, help="an option of the feed's reader"
        )
        subparser.add_argument(
            "--feed-field",
            **key_value_kwargs,
            help="where a record has its body, id, time or attributes",
        )
    subparser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(args.job)
    }
    if args.job in STREAMING_JOBS:
        fields = RecordFields(**dict(args.feed_field)) if args.feed_field else None
        job_kwargs["feed"] = open_feed(
            spark, args.feed, args.feed_format, fields, **dict(args.feed_option)
        )
    result = args.job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("markroute").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf))
    try:
        run_job(spark, args)
    except (DestinationError, InvalidLookupError, AnalysisException) as error:
        raise SystemExit(f"markroute: {error}") from error
    except PySparkException as error:
        # Strict-mode error messages are wrapped in a stack trace and the query plan.
        if error_match := re.search(
            r"\[USER_RAISED_EXCEPTION] (.*?) SQLSTATE", str(error)
        ):
            raise SystemExit(f"markroute: {error_match[1]}") from error
        raise
