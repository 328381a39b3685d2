"""Stored responses of the two web services the curation uses: trial-record
documents (JSON) and compound-id lookup replies (one id per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curalink.functions.json import json_key_values, json_named_lists, json_strings

INTERVENTION_TYPE = "InterventionType"
INTERVENTION_NAME = "InterventionName"
INTERVENTION_DESCRIPTION = "InterventionDescription"
INTERVENTION_KEYS = [INTERVENTION_TYPE, INTERVENTION_NAME, INTERVENTION_DESCRIPTION]

# Statuses that give a definite lookup answer: found, or known not to exist.
DEFINITE_STATUSES = [200, 404]


def with_key_values(docs: DataFrame, keys: list[str], presence: list[str] = (), body: str = "body") -> DataFrame:
    """Adds `parsed`: struct(valid, one value list per key, has_<key> flags)."""
    return docs.withColumn("parsed", json_key_values(body, keys, presence))


def latest_by(df: DataFrame, keys: list[str], order: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest order tuple. max_by over
    a struct is a partial aggregate, so a hot key is combined map-side."""
    pick = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in value_cols])


def usable_latest(docs: DataFrame, keys: list[str] = INTERVENTION_KEYS) -> DataFrame:
    """Per trial_id, the value lists under some keys in its latest usable response:
    status 200 and a body that parses as JSON; latest fetched_at, then greatest
    response_id."""
    parsed = with_key_values(docs.filter(F.col("http_status") == 200), keys)
    usable = parsed.filter(F.col("parsed.valid")).select(
        "trial_id", "fetched_at", "response_id", *[F.col(f"parsed.{k}").alias(k) for k in keys]
    )
    return latest_by(usable, ["trial_id"], ["fetched_at", "response_id"], ["response_id", *keys])


def latest_record_strings(docs: DataFrame) -> DataFrame:
    """(trial_id, strings): all string values in the latest usable response of each trial."""
    parsed = docs.filter(F.col("http_status") == 200).withColumn("strings", json_strings("body"))
    return latest_by(parsed.filter(F.col("strings").isNotNull()), ["trial_id"], ["fetched_at", "response_id"], ["strings"])


def latest_other_names(docs: DataFrame) -> DataFrame:
    """(trial_id, name, other_name): the interventions in the latest usable response of
    each trial with each of their other names."""
    named = json_named_lists("body", INTERVENTION_NAME, ["InterventionOtherNameList", "InterventionOtherName"])
    parsed = docs.filter(F.col("http_status") == 200).withColumn("lists", named).filter(F.col("lists").isNotNull())
    latest = latest_by(parsed, ["trial_id"], ["fetched_at", "response_id"], ["lists"])
    return latest.select("trial_id", F.inline("lists")).select("trial_id", "name", F.explode("items").alias("other_name"))


def drug_pairs(types: str, names: str, descriptions: str, marker: str = "Drug") -> F.Column:
    """array<struct<name, description>> at each position whose type contains the
    marker (case-sensitive); an index past a list's end gives null."""
    indexed = F.transform(F.col(types), lambda t, i: F.struct(t.alias("t"), i.alias("i")))
    drugs = F.filter(indexed, lambda x: x["t"].contains(marker))
    return F.transform(
        drugs,
        lambda x: F.struct(
            F.get(F.col(names), x["i"]).alias("name"), F.get(F.col(descriptions), x["i"]).alias("description")
        ),
    )


def interventions(latest: DataFrame) -> DataFrame:
    """(trial_id, interventions) for trials with at least one drug pair."""
    return (
        latest.withColumn("interventions", drug_pairs(INTERVENTION_TYPE, INTERVENTION_NAME, INTERVENTION_DESCRIPTION))
        .filter(F.size("interventions") > 0)
        .select("trial_id", "interventions")
    )


def cid_tokens(body: F.Column) -> F.Column:
    """Whitespace-separated tokens of a reply body, in order."""
    return F.filter(F.split(body, r"(?U)\s+", -1), lambda x: x != "")


def cid_lookup_table(replies: DataFrame) -> DataFrame:
    """One row per case-insensitive name (name_key): the deciding reply is the
    latest definite one (200 or 404), or the latest outage when there is no
    definite reply; cids are the ids of a deciding 200 reply, else empty."""
    ranked = replies.withColumn("name_key", F.lower("query_name")).withColumn(
        "definite", F.col("http_status").isin(DEFINITE_STATUSES)
    )
    latest = latest_by(
        ranked, ["name_key"], ["definite", "fetched_at", "reply_id"], ["http_status", "fetched_at", "body"]
    )
    cids = F.when(F.col("http_status") == 200, cid_tokens(F.col("body"))).otherwise(F.array().cast("array<string>"))
    return latest.select("name_key", cids.alias("cids"), "http_status", "fetched_at")
