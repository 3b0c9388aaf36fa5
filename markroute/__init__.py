"""Parse, enrich and route grade messages with Spark, in batch and streaming jobs.

This module exports the building blocks for routing jobs. Complete jobs are in
``markroute.plans`` and ``markroute.streaming``.
"""

from markroute.operators.as_of import as_of_join
from markroute.operators.columns import format_rows, parse_keys
from markroute.operators.lookup import (
    InvalidLookupError,
    inline_lookup,
    lookup_enrich,
    lookup_entries,
    lookup_replace,
    lookup_view,
)
from markroute.operators.routing import branch, route, route_by_rules, rule_view
from markroute.operators.taps import log_tap, route_log_tap, sampled_route_log_tap
from markroute.session import build_session
from markroute.sinks.append import DestinationError, append_existing
from markroute.sinks.destinations import (
    Destination,
    DistinctDestination,
    ExactlyOnceDestination,
)
from markroute.sinks.fan_out import routed_append
from markroute.sources.feeds import (
    RecordFields,
    as_messages,
    connector_stream,
    message_stream,
    text_stream,
)
from markroute.sources.inline import inline_rows
from markroute.sources.tables import table_scan
from markroute.streaming.writers import start_append, start_routed_append

__version__ = "0.1.0"

__all__ = [
    "Destination",
    "DestinationError",
    "DistinctDestination",
    "ExactlyOnceDestination",
    "InvalidLookupError",
    "RecordFields",
    "append_existing",
    "as_messages",
    "as_of_join",
    "branch",
    "build_session",
    "connector_stream",
    "format_rows",
    "inline_lookup",
    "inline_rows",
    "log_tap",
    "lookup_enrich",
    "lookup_entries",
    "lookup_replace",
    "lookup_view",
    "message_stream",
    "parse_keys",
    "route",
    "route_by_rules",
    "route_log_tap",
    "routed_append",
    "rule_view",
    "sampled_route_log_tap",
    "start_append",
    "start_routed_append",
    "table_scan",
    "text_stream",
]
