"""Transitive link resolution using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.operators.joins import fits_broadcast, join_many_to_one, total_bytes
from markroute.storage import materialize_with_metrics

# A broadcast join is cheap compared with materializing the table, so run several per pass.
_BROADCAST_ITERATIONS = 7


def resolve_chains(links: DataFrame, key: str, target_col: str) -> DataFrame:
    """Resolve each link from ``key`` to ``target_col`` to its terminal id, the first with no outgoing link.

    Keys in ``links`` must be unique; rows with a null target are ignored. Returns one row per link with
    the key, ``end_id`` and ``n_links``. The last two are null if the chain leads to a cycle.

    Each pass replaces a pointer with its target's pointer, at least doubling the distance covered, so the
    number of passes is logarithmic in the longest chain. Every pass resolves at least one acyclic chain
    while any remain, so a pass that makes no progress means only cycles are left.
    """
    pointers = links.filter(F.col(target_col).isNotNull()).select(
        key,
        F.col(target_col).alias("end_id"),
        F.lit(1).cast("bigint").alias("n_links"),
        F.lit(True).alias("is_open"),
    )
    prev_open_count = None
    while True:
        pointers, metrics = materialize_with_metrics(
            pointers,
            "links",
            open=F.count_if("is_open"),
            size=total_bytes(pointers.schema),
        )
        if metrics["open"] in (0, prev_open_count):
            break
        prev_open_count = metrics["open"]
        pointers = _advance_pointers(pointers, key, metrics["size"])
    return pointers.select(
        key,
        *(
            F.when(~F.col("is_open"), F.col(name)).alias(name)
            for name in ("end_id", "n_links")
        ),
    )


def _advance_pointers(pointers: DataFrame, key: str, size: int) -> DataFrame:
    next_hops = pointers.select(
        F.col(key).alias("end_id"),
        F.struct("end_id", "n_links", "is_open").alias("_next"),
    )
    updated_cols = [
        key,
        F.coalesce("_next.end_id", "end_id").alias("end_id"),
        # The count grows without bound in a cycle. It is discarded in that case, so overflowing to null is safe.
        F.try_add("n_links", F.zeroifnull("_next.n_links")).alias("n_links"),
        F.coalesce("_next.is_open", F.lit(False)).alias("is_open"),
    ]
    unresolved = pointers.filter("is_open")
    for _ in range(
        _BROADCAST_ITERATIONS if fits_broadcast(pointers.sparkSession, size) else 1
    ):
        unresolved = join_many_to_one(
            unresolved, next_hops, ["end_id"], size=size
        ).select(updated_cols)
    return pointers.filter("NOT is_open").unionByName(unresolved)
