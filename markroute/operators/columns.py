"""Row-level transformations for parsing payloads and projecting output columns. Both support batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.functions.integers import parse_int, parse_error_reason


def parse_keys(
    df: DataFrame,
    source_col: str = "payload",
    target_col: str = "mark",
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse ``source_col`` into a 32-bit integer key and add a ``problem`` column with any failure reason.

    Exactly one of the two is null. With ``strict``, an unparseable payload fails the job instead.
    """
    text = F.col(source_col)
    key = parse_int(text)
    if strict:
        error_msg = F.concat(
            F.lit(f"Cannot parse {source_col} as a 32-bit integer: "),
            parse_error_reason(text, F.lit(None)),
        )
        key = F.coalesce(key, F.raise_error(error_msg))
    # Use explode so the text is parsed once. A plain expression would be inlined into every filter on the key.
    parsed = df.withColumn(target_col, F.explode(F.array(key)))
    return parsed.withColumn("problem", parse_error_reason(text, F.col(target_col)))


def format_rows(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Shape rows for a destination: ``columns`` maps each stored column to what it receives."""
    return df.select(
        [
            (F.col(source) if isinstance(source, str) else source).alias(name)
            for name, source in columns.items()
        ]
    )
