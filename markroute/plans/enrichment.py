"""Batch jobs that enrich messages with attributes from lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markroute.operators.as_of import as_of_join
from markroute.operators.columns import parse_keys
from markroute.operators.joins import (
    HotKeySampler,
    join_many_to_one,
    estimate_size_bytes,
    total_bytes,
)
from markroute.operators.lookup import lookup_enrich, lookup_entries
from markroute.plans.grades import Scale, load_scale, deduplicate_messages
from markroute.plans.upkeep import build_segment_versions


def enrich_messages(
    messages: DataFrame, scale: Scale, outlets: DataFrame, respondents: DataFrame
) -> DataFrame:
    """Enrich each delivery with its mark, label, outlet district, and the respondent's segment and home district."""
    districts = outlets.select("outlet_id", "district")
    accounts = respondents.select("respondent_id", "segment", "home_outlet_id")
    districts_size, max_district_bytes = districts.agg(
        total_bytes(districts.schema), F.max(F.octet_length("district"))
    ).first()
    accounts_size, n_accounts = accounts.agg(
        total_bytes(accounts.schema), F.count("*")
    ).first()
    # Join home districts to the respondents table, which is much smaller than the feed.
    home_districts = districts.toDF("home_outlet_id", "home_district")
    profiles = join_many_to_one(
        accounts, home_districts, ["home_outlet_id"], size=districts_size
    ).drop("home_outlet_id")
    profiles_size = accounts_size + n_accounts * (max_district_bytes or 0)

    hot_key_sampler = HotKeySampler(messages.select("respondent_id", "outlet_id"))
    df = parse_keys(messages).select("message_id", "outlet_id", "respondent_id", "mark")
    df = join_many_to_one(
        df, profiles, ["respondent_id"], size=profiles_size, traffic=hot_key_sampler
    )
    df = join_many_to_one(
        df, districts, ["outlet_id"], size=districts_size, traffic=hot_key_sampler
    )
    labels = load_scale(messages.sparkSession, scale, skip_wide_marks=True)
    return lookup_enrich(df, labels, "mark").select(
        "message_id",
        "outlet_id",
        "respondent_id",
        "mark",
        "satisfaction",
        "district",
        "segment",
        "home_district",
    )


def label_with_outlet_scales(
    messages: DataFrame, outlet_scales: DataFrame, scale: Scale
) -> DataFrame:
    """Label each valid delivery from its outlet's scale, falling back to the common scale.

    Outlet scales are maintained manually, so an override applies only if all entries for that outlet and mark agree.
    ``label_source`` records which scale was used: ``outlet``, ``common`` or ``none``.
    """
    entries = lookup_entries(outlet_scales, "mark", "satisfaction").filter(
        "problem IS NULL AND outlet_id IS NOT NULL"
    )
    outlet_labels = (
        entries.groupBy("outlet_id", F.col("entry_key").alias("mark"))
        .agg(
            F.min("entry_value").alias("wording"),
            F.max("entry_value").alias("other_wording"),
        )
        .filter("wording = other_wording")
        .drop("other_wording")
    )
    valid = (
        parse_keys(messages)
        .filter("mark IS NOT NULL")
        .select("message_id", "outlet_id", "mark")
    )
    # Detect hot keys from outlet_id alone to avoid reading payloads.
    size = estimate_size_bytes(entries.drop("problem"))
    outlet_ids = messages.select("outlet_id")
    with_outlet_labels = join_many_to_one(
        valid, outlet_labels, ["outlet_id", "mark"], size=size, traffic=outlet_ids
    )
    source = (
        F.when(F.col("wording").isNotNull(), "outlet")
        .when(F.col("satisfaction").isNotNull(), "common")
        .otherwise("none")
    )
    labels = load_scale(messages.sparkSession, scale, skip_wide_marks=True)
    return lookup_enrich(with_outlet_labels, labels, "mark").select(
        "message_id",
        "mark",
        F.coalesce("wording", "satisfaction").alias("satisfaction"),
        source.alias("label_source"),
    )


def with_segment_as_of_publish(
    messages: DataFrame, respondents: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return each message with its respondent's ``segment`` as of publish time, and the edit that set it.

    Before a respondent's first edit, the segment comes from ``respondents``. After a removal, it is null.
    """
    versions = build_segment_versions(respondents, edits).drop("is_removal")
    deduplicated = deduplicate_messages(messages, "respondent_id", "publish_time")
    joined = as_of_join(
        deduplicated, versions, "respondent_id", "publish_time", traffic=messages
    )
    return joined.select("message_id", "segment", "edit_id")


def with_surviving_accounts(
    messages: DataFrame, resolved_merges: DataFrame
) -> DataFrame:
    """Return each delivery with its respondent's surviving account after merges, and that account's segment.

    ``resolved_merges`` is the output of ``resolve_account_merges``. Both added columns are null if the respondent
    is unknown or has no surviving account.
    """
    survivors = resolved_merges.filter("outcome = 'resolved'").select(
        "respondent_id", "final_id", "segment"
    )
    joined = join_many_to_one(
        messages.select("message_id", "respondent_id"), survivors, ["respondent_id"]
    )
    return joined.select("message_id", "respondent_id", "final_id", "segment")
