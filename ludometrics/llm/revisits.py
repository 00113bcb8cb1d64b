"""Resolves not-modified web captures to the earlier response whose payload they confirm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Headers that a not-modified answer may update in the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "set-cookie", "vary")
# Query parameters that name a campaign, not a page.
TRACKING = r"(?:utm_[a-z]+|fbclid|gclid|ref)"


def canonical_url(url: F.Column) -> F.Column:
    """One spelling for the addresses of a page.

    Drops scheme, ``www.``, default port, fragment, tracking parameters and a
    final slash; host names are lowered and parameters sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i)https?://(?:www\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^(?i){TRACKING}(=|$)"))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: F.Column, name: str) -> F.Column:
    return F.element_at(headers, F.lit(name))


def resolve_revisits(captures: DataFrame, period: str = "day") -> DataFrame:
    """Join each revisit to the latest earlier full response of its canonical URL.

    ``captures`` has ``record_id, url, captured_at`` (timestamp), ``kind``
    (``response`` or ``revisit``), ``digest`` (of the payload) and ``headers``
    (map; names in any case).  Returns for each revisit ``record_id, url,
    captured_at, refers_to`` (record id), ``outcome`` and ``headers``:

    * ``resolved``: a validator both sides have agrees (digest, else ETag,
      else Last-Modified).  Headers are those of the response, updated by the
      permitted ones of the revisit.
    * ``changed``: the validators differ, or there is none on both sides.
    * ``missing``: there is no earlier response, or the revisit has no URL or
      time.  Both leave ``refers_to`` null and the revisit's own headers.

    At equal times a response comes before a revisit, and the larger record
    id counts as later.  To keep the history of a busy URL out of one task,
    responses are first reduced to the last of each ``period``; a revisit
    looks inside its own period, then at the last one before.
    """
    entries = F.array_distinct(F.transform(F.map_entries("headers"), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))
    keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    lowered = F.map_from_arrays(keys, F.transform(keys, lambda k: F.filter(entries, lambda e: e["key"] == k)[0]["value"]))
    rows = captures.select(
        "record_id",
        "url",
        "captured_at",
        (F.col("kind") == "revisit").alias("revisit"),
        "digest",
        F.coalesce(lowered, F.create_map().cast("map<string,string>")).alias("headers"),
        canonical_url(F.col("url")).alias("page"),
        F.date_trunc(period, "captured_at").alias("period"),
    ).where("kind in ('response', 'revisit')")
    placed = rows.where("page is not null and captured_at is not null")
    response = F.when(~F.col("revisit"), F.struct("captured_at", "record_id", "digest", F.map_entries("headers").alias("headers")))

    latest = placed.groupBy("page", "period").agg(F.max(response).alias("latest"))
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("page", "period", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    inside = Window.partitionBy("page", "period").orderBy("captured_at", "revisit", "record_id")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("near", F.last(response, ignorenulls=True).over(inside)).where("revisit")
    found = found.join(carried, ["page", "period"], "left").withColumn("source", F.coalesce("near", "carried")).drop("near", "carried")
    lost = rows.where("revisit and (page is null or captured_at is null)")
    found = found.unionByName(lost, allowMissingColumns=True)

    stored = F.map_from_entries("source.headers")
    pairs = [(F.col("digest"), F.col("source.digest"))]
    pairs += [(_header(F.col("headers"), h), _header(stored, h)) for h in ("etag", "last-modified")]
    agrees = F.coalesce(*[a == b for a, b in pairs], F.lit(False))
    outcome = F.when(F.col("source").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    update = F.map_filter("headers", lambda k, _: k.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.array_contains(F.map_keys(update), k)), update)
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        F.when(F.col("outcome") == "resolved", F.col("source.record_id")).alias("refers_to"),
        "outcome",
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
    )


def with_payloads(resolved: DataFrame, captures: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Give each resolved revisit the payload of the response it refers to; others get null."""
    payloads = captures.select(F.col("record_id").alias("refers_to"), payload_col)
    return resolved.join(payloads, "refers_to", "left").select(*resolved.columns, payload_col)
