"""Test strict integer parsing and payload repair. The malformed payloads are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from markroute.functions.integers import DECIMAL_DIGITS, repair_int_text
from markroute.operators.columns import parse_keys
from markroute.queries.dataset import run_stream_to_completion
from tests.support import to_multiset, create_df, make_messages

PAYLOADS_BY_EXPECTED_RESULT = {
    (3, None): ["3", "+3", "003", "٣", "３", "0٣", "0" * 10_000 + "3"],
    (0, None): ["0", "-0", "+00"],
    (-1, None): ["-1", "-١"],
    (2**31 - 1, None): ["2147483647"],
    (-(2**31), None): ["-2147483648"],
    (None, "null_payload"): [None],
    (None, "overflow"): [
        "2147483648",
        "-2147483649",
        "4294967297",
        "٩" * 11,
        "9" * 50_000,
    ],
    (None, "not_integer"): [
        "",
        " 3",
        "3 ",
        "3\n",
        "3.0",
        "1e1",
        "-",
        "+",
        "+-3",
        "−3",
        "/",
        ":",
        "1_0",
        "²",
        "𝟑",
    ],
}


def find_jdk_mismatches(payloads_df):
    jdk_result = F.try_reflect(
        F.lit("java.lang.Integer"), F.lit("parseInt"), "payload"
    ).cast("int")
    return (
        parse_keys(payloads_df).filter(~F.col("mark").eqNullSafe(jdk_result)).collect()
    )


def test_parse_keys_returns_mark_or_error_reason(spark):
    expected = [
        (payload, *result)
        for result, payloads in PAYLOADS_BY_EXPECTED_RESULT.items()
        for payload in payloads
    ]
    payloads_df = create_df(spark, [row[:1] for row in expected], "payload string")
    assert to_multiset(parse_keys(payloads_df)) == to_multiset(expected)


def test_single_character_parsing_matches_jdk(spark):
    characters = [
        (chr(code_point),)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assert (
        find_jdk_mismatches(
            create_df(spark, characters, "payload string").repartition(4)
        )
        == []
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("+-0129 .\n٣𝟑")
        | st.text(DECIMAL_DIGITS)
        | st.integers(-(2**32), 2**32).map(str),
        min_size=60,
    )
)
def test_arbitrary_text_parsing_matches_jdk(spark, texts):
    assert find_jdk_mismatches(create_df(spark, zip(texts), "payload string")) == []


@pytest.mark.parametrize(
    "body, problem",
    [(None, "null_payload"), ("3 ", "not_integer"), ("2147483648", "overflow")],
)
def test_strict_parsing_raises_even_if_mark_column_is_unused(spark, body, problem):
    payloads_df = create_df(spark, [("1",), (body,)], "payload string").repartition(2)
    with pytest.raises(SparkRuntimeException, match=problem):
        parse_keys(payloads_df, strict=True).count()


def test_parse_keys_supports_streaming_input(inbox):
    inbox.deliver(make_messages("4", "four"))
    assert to_multiset(
        run_stream_to_completion(parse_keys(inbox.stream()).select("mark", "problem"))
    ) == to_multiset([(4, None), (None, "not_integer")])
    with pytest.raises(StreamingQueryException, match="not_integer"):
        run_stream_to_completion(parse_keys(inbox.stream(), strict=True))


def test_repair_rules_are_applied_once_in_order(spark):
    expected_repairs = {
        ' \t"4.00"\r\n': "4",
        '" 4"': " 4",
        '""4""': '"4"',
        '"4".0': '"4"',
        "4.0.0": "4.0",
        '"4\n"': "4\n",
        '"4.0\n"': "4.0\n",
        "4.": "4.",
        '"': '"',
        "\N{NO-BREAK SPACE}4": "\N{NO-BREAK SPACE}4",
        None: None,
    }
    payloads_df = create_df(spark, zip(expected_repairs), "payload string")
    assert (
        dict(payloads_df.select("payload", repair_int_text(F.col("payload"))).collect())
        == expected_repairs
    )
