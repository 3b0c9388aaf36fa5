"""Log line formatting from templates with a ``{}`` placeholder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str, value: Column) -> Column:
    """Substitute the value into the template without escaping, rendering nulls as ``null``."""
    if template.count("{}") != 1:
        raise ValueError(f"The template {template!r} must hold exactly one '{{}}'.")
    prefix, suffix = template.split("{}")
    return F.concat(
        F.lit(prefix), F.coalesce(value.cast("string"), F.lit("null")), F.lit(suffix)
    )


def fill_route_template(
    templates: Mapping[str, str], route: Column, value: Column
) -> Column:
    """Render the template for each row's route, or return null if the route has no template."""
    lines = [
        F.when(route == name, fill_template(template, value))
        for name, template in templates.items()
    ]
    return F.coalesce(*lines, F.lit(None).cast("string"))


def is_sampled(key: Column, rate: Column) -> Column:
    """Return true for a deterministic, hash-based sample of approximately ``rate`` of all keys."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) / float(2**53) < rate
