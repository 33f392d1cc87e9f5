"""Resolution of "not modified" revisit records of a web archive.

A revisit says that a page was fetched again and had not changed, so it carries no body. An
as-of join finds the latest earlier full response for the same canonical URL, compares the
validators that both records state, and merges the headers that such an answer may renew.

The join never gathers a URL in one task: time is cut into spans of about equal row counts,
each span is searched by itself, and one small row per URL and span carries the latest
response over to later spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.session import cut_lineage

#: Headers that an answer "304 Not Modified" may carry for its stored response.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
_ENTRIES = "array<struct<key:string,value:string>>"


def canonical_url(url: Column) -> Column:
    """The URL without fragment and default port, its scheme and host in lower case, ``/`` as least path."""
    bare = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    head, rest = F.lower(F.regexp_extract(bare, r"(?s)^([^:/?]+://[^/?]*)", 1)), F.regexp_extract(bare, r"(?s)^[^:/?]+://[^/?]*(.*)$", 1)
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.when(head == "", bare).when(rest.startswith("/"), F.concat(head, rest)).otherwise(F.concat(head, F.lit("/"), rest))


def _headers(headers: Column) -> Column:
    """Headers as entries in order of their lower-case names; of a repeated name the last value counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["key"])))
    return F.transform(names, lambda n: F.struct(n.alias("key"), F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"].alias("value")))


def _value(entries: Column, name: str) -> Column:
    return F.get(F.filter(entries, lambda e: e["key"] == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame, spans: int = 64) -> DataFrame:
    """Find and check the response behind every revisit.

    ``records`` has ``record_id``, ``type`` (``response`` or ``revisit``; others are left out),
    ``url``, ``fetched_at``, ``status``, ``digest`` and ``headers`` (a map). Returns a row per
    revisit: ``record_id``, ``url`` in canonical form, ``fetched_at``, ``response_id``,
    ``response_at``, ``outcome``, and the response's ``status`` and ``digest`` with the merged
    ``headers``. Outcomes:

    * ``merged``: the latest earlier response agrees in every validator that both state
      (entity tag, modification time, digest).
    * ``changed``: it disagrees in one. Its id is given, but nothing is merged.
    * ``missing``: there is none, or the revisit lacks its URL or time.

    Of responses at the same instant the one with the largest id counts; one at the revisit's
    own instant is not earlier. Repeated revisits are each resolved. No column of ``records``
    besides these is read.
    """
    known = records.where(F.col("type").isin("response", "revisit")).select(
        (F.col("type") == "response").alias("full"),
        F.col("record_id").alias("id"),
        canonical_url(F.col("url")).alias("url"),
        F.unix_micros("fetched_at").alias("at"),
        "status",
        "digest",
        _headers(F.col("headers")).alias("headers"),
    )
    known = cut_lineage(known)
    placed = known.where("url is not null and at is not null")
    edges = placed.agg(F.percentile_approx("at", [k / spans for k in range(1, spans)], 1000)).first()[0] or []
    span = F.lit(0)
    for edge in dict.fromkeys(edges):
        span = span + (F.col("at") > edge).cast("int")
    placed = placed.withColumn("span", span)
    response = F.when(F.col("full"), F.struct("at", "id", "status", "digest", "headers"))
    earlier = Window.partitionBy("url", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = placed.withColumn("near", F.max(response).over(earlier)).where(~F.col("full"))
    latest = placed.groupBy("url", "span").agg(F.max(response).alias("last"))
    before = Window.partitionBy("url").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("url", "span", F.max("last").over(before).alias("far"))
    found = near.join(carried, ["url", "span"], "left").withColumn("r", F.coalesce("near", "far")).drop("near", "far", "span")
    lost = known.where("not full and (url is null or at is null)")
    found = found.unionByName(lost, allowMissingColumns=True)

    def differ(one: Column, other: Column) -> Column:
        return F.coalesce(one != other, F.lit(False))

    own, old = F.col("headers"), F.col("r.headers")
    tag = [F.regexp_replace(_value(h, "etag"), "^W/", "") for h in (own, old)]
    since = [_value(h, "last-modified") for h in (own, old)]
    changed = differ(*tag) | differ(*since) | differ(F.col("digest"), F.col("r.digest"))
    outcome = F.when(F.col("r").isNull(), "missing").when(changed, "changed").otherwise("merged")
    renewed = F.filter(own, lambda e: e["key"].isin(*RENEWED))
    names = F.transform(renewed, lambda e: e["key"])
    merged = F.map_from_entries(F.concat(F.filter(F.coalesce(old, F.array().cast(_ENTRIES)), lambda e: ~F.array_contains(names, e["key"])), renewed))
    ok = F.col("outcome") == "merged"
    return found.withColumn("outcome", outcome).select(
        F.col("id").alias("record_id"),
        "url",
        F.timestamp_micros("at").alias("fetched_at"),
        F.col("r.id").alias("response_id"),
        F.timestamp_micros("r.at").alias("response_at"),
        "outcome",
        F.when(ok, F.col("r.status")).alias("status"),
        F.when(ok, F.col("r.digest")).alias("digest"),
        F.when(ok, F.coalesce(merged, F.map_from_entries(old))).alias("headers"),
    )
