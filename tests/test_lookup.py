"""Test that inline, broadcast and bucketed lookups behave consistently."""

import pytest
from pyspark.errors import SparkRuntimeException

from markroute.operators.lookup import (
    InvalidLookupError,
    StoredLookup,
    inline_lookup,
    lookup_enrich,
    lookup_entries,
    lookup_replace,
    lookup_view,
)
from markroute.plans.grades import load_scale
from markroute.queries.dataset import run_stream_to_completion
from tests.support import to_multiset, create_df, make_messages

SCALE_SCHEMA = "mark bigint, satisfaction string"


def create_marks_df(spark, *marks):
    return create_df(spark, zip(marks), "mark int")


def test_lookup_preserves_rows_and_returns_null_for_unmatched_keys(spark, scale_of):
    lookup = lookup_view(
        scale_of((1, 'a "b" \\ ★'), (2, None), (3, ""), (2**32 + 4, "wide")), "mark"
    )
    enriched_df = lookup_enrich(
        create_marks_df(spark, 1, 1, 2, 3, 4, None), lookup, "mark", matched_as="found"
    )
    assert to_multiset(enriched_df) == to_multiset(
        [(1, 'a "b" \\ ★', True)] * 2
        + [(2, None, True), (3, "", True), (4, None, False), (None, None, False)]
    )
    assert lookup_replace(create_marks_df(spark, 1), lookup, "mark").columns == [
        "satisfaction"
    ]


def test_lookup_enrich_supports_streaming_input(inbox, scale_of):
    inbox.deliver(make_messages("a", "b"))
    lookup = lookup_view(scale_of((1, "one")), "mark")
    enriched_df = lookup_enrich(
        inbox.stream().select("message_id"), lookup, "message_id"
    )
    assert to_multiset(run_stream_to_completion(enriched_df)) == to_multiset(
        [(1, "one"), (2, None)]
    )


def test_strict_mode_raises_on_null_or_unknown_key(spark, scale_of):
    lookup = lookup_view(scale_of((1, None)), "mark")
    assert (
        lookup_replace(create_marks_df(spark, 1), lookup, "mark", strict=True).count()
        == 1
    )
    for key in (4, None):
        with pytest.raises(SparkRuntimeException, match="no entry"):
            lookup_replace(
                create_marks_df(spark, 1, key), lookup, "mark", strict=True
            ).count()


@pytest.mark.parametrize(
    "entry, problem",
    [
        ((1, "one"), "repeated_key"),
        ((None, ""), "null_key"),
        ((2, None), "null_label"),
        ((2**32, ""), "key_overflow"),
    ],
)
def test_load_scale_rejects_invalid_entries(spark, scale_of, entry, problem):
    with pytest.raises(InvalidLookupError, match=problem):
        load_scale(spark, scale_of((1, "one"), entry))


def test_lookup_is_snapshot_of_source_table(spark, sandbox, scale_of):
    table = sandbox.table_of(scale_of((1, "one")))
    lookup = load_scale(spark, table)
    spark.sql(f"INSERT OVERWRITE {table} VALUES (1, 'uno'), (2, 'dos')")
    assert to_multiset(
        lookup_replace(create_marks_df(spark, 1, 2), lookup, "mark")
    ) == to_multiset(["one", None])


def test_lookup_with_long_labels_is_not_inlined(spark):
    lookup = load_scale(spark, create_df(spark, [(1, "x" * 100_000)], SCALE_SCHEMA))
    assert isinstance(lookup, StoredLookup)
    assert to_multiset(
        lookup_replace(create_marks_df(spark, 1), lookup, "mark")
    ) == to_multiset(["x" * 100_000])


def test_lookup_enrich_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="already have"):
        lookup_enrich(
            create_marks_df(spark, 1),
            inline_lookup({1: 2}, "key int, mark int"),
            "mark",
        )


def test_empty_lookup_returns_null_for_all_keys(spark):
    for lookup in (
        inline_lookup({}, "mark int, word string"),
        load_scale(spark, create_df(spark, [], SCALE_SCHEMA)),
    ):
        assert to_multiset(
            lookup_replace(create_marks_df(spark, 1, None), lookup, "mark")
        ) == to_multiset([None, None])


def test_inline_lookup_accepts_string_keys_and_rejects_null_key(spark):
    words_df = create_df(spark, [("one",), ("One",), ("",)], "word string")
    lookup = inline_lookup({"one": 1, "": 0}, "word string, mark int")
    assert to_multiset(lookup_enrich(words_df, lookup, "word")) == to_multiset(
        [("one", 1), ("One", None), ("", 0)]
    )
    with pytest.raises(InvalidLookupError, match="null_key"):
        inline_lookup({None: 1}, "word string, mark int")


def test_lookup_entries_resolves_columns_by_name_and_raises_in_strict_mode(spark):
    source_df = create_df(
        spark,
        [("one", "x", 1), (None, "y", 2)],
        "satisfaction string, note string, mark bigint",
    )
    entries_df = lookup_entries(source_df, "mark", "satisfaction")
    assert to_multiset(entries_df) == to_multiset(
        [("x", 1, "one", None), ("y", 2, None, "null_label")]
    )
    with pytest.raises(SparkRuntimeException, match="null_label"):
        lookup_entries(source_df, "mark", "satisfaction", strict=True).count()
