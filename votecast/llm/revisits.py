"""Not-modified responses of a web archive, resolved to the full response they stand for.

A crawler that already holds a page gets "304 Not Modified": headers, no body.
Such a revisit stands for the latest earlier full response of the same
canonical address. It is resolved if its validators (``etag``, ``last-modified``)
agree with that response; the headers that a 304 may renew are then merged.

The as-of join takes two steps, so an address with very many captures is never
sorted in one task: time is cut into slices of about equal numbers of captures,
the last response of each slice is carried into the next ones, and only within
a slice are captures put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 512

# Headers that describe the stored body or one connection; a 304 does not renew them.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-connection", "transfer-encoding", "upgrade"]

# Query parameters that only tell where a visitor came from.
TRACKING = "utm_[a-z]+|fbclid|gclid"


def canonical_url(url: Column) -> Column:
    """The address without scheme, fragment, default port, tracking parameters and final slash; host in small letters."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "(?i)^https?://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*(.*)$", 1), f"(?<=[?&])(?:{TRACKING})=[^&]*(?:&|$)", "")
    return F.concat(host, F.regexp_replace(rest, "[/?&]+$", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per 304 capture: ``record_id, address, response_id, outcome, headers``.

    ``captures`` has ``record_id, url, captured_at, status, headers`` (a map with
    names in small letters). ``outcome`` is ``resolved``, ``no_response`` (nothing earlier with
    status 200) or ``changed`` (a validator differs); only resolved rows have a
    ``response_id`` and merged headers. "Earlier" is strict; of responses at the
    same moment the largest id counts. A capture without time or address resolves nothing.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("address"),
                           F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), "status",
                           F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    edges = rows.agg(F.percentile_approx("at", [i / SLICES for i in range(1, SLICES)], 10_000)).first()[0] or []
    edges = F.array(*(F.lit(e).cast("long") for e in sorted(set(edges)))) if edges else F.array().cast("array<bigint>")
    response = F.when((F.col("status") == 200) & F.col("at").isNotNull(), F.struct("at", "record_id", "headers"))
    rows = (rows.where("status in (200, 304)")
            .withColumn("slice", F.size(F.filter(edges, lambda e: e < F.col("at")))).withColumn("response", response))

    last = rows.groupBy("address", "slice").agg(F.max_by("response", F.struct("response.at", "response.record_id")).alias("last"))
    earlier = Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("address", "slice", F.last("last", ignorenulls=True).over(earlier).alias("carried"))

    before = Window.partitionBy("address", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    key = F.struct("response.at", "response.record_id")
    found = (rows.withColumn("near", F.max_by("response", F.when(F.col("response").isNotNull(), key)).over(before))
             .where("status = 304").join(carried, ["address", "slice"], "left")
             .withColumn("base", F.when(F.col("at").isNotNull(), F.coalesce("near", "carried"))))

    def differs(name: str) -> Column:
        return F.coalesce(F.col("headers")[name] != F.col("base.headers")[name], F.lit(False))

    outcome = (F.when(F.col("base").isNull(), "no_response")
               .when(differs("etag") | differs("last-modified"), "changed").otherwise("resolved"))
    renewed = F.map_filter("headers", lambda k, v: ~k.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("base.headers", lambda k, v: ~F.map_contains_key(renewed, k)), renewed)
    resolved = F.col("outcome") == "resolved"
    return (found.withColumn("outcome", outcome)
            .select("record_id", "address", F.when(resolved, F.col("base.record_id")).alias("response_id"), "outcome",
                    F.when(resolved, merged).alias("headers")))
