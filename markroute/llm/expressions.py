"""Helpers for building array expressions that run entirely in the JVM and in linear time."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markroute.functions.names import unique_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def collection_literal(value: object, data_type: str) -> Column:
    """Build a literal from a list or dict, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten an expensive struct expression into top-level columns, overwriting columns with the same name.

    Wrapping the struct in ``explode`` prevents a downstream filter from evaluating it a second time.
    """
    temp_name = unique_column_name("fields", df)
    struct_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)
