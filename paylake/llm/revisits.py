"""Give "not modified" records of a web crawl the response that they stand for.

A crawler that asks again for a page it knows may get the answer 304: headers, but
no body. The page is then the latest full response seen before under the same
canonical address, with some of its headers brought up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 answer must not change: they describe the stored body or one connection.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
                "trailer", "transfer-encoding", "upgrade")
#: Query parameters that name a campaign or a session, not a page.
IGNORED_PARAMETERS = r"^(utm_\w+|jsessionid|phpsessid|sessionid|sid)(=|$)"

HEADERS = "array<struct<name: string, value: string>>"


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    Scheme, user, ``www`` prefix, default port, fragment, last slash and ignored
    parameters go; the host is lower-cased and parameters are sorted.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$|^[A-Za-z][A-Za-z0-9+.-]*://", "")
    where = F.substring_index(plain, "?", 1)
    host = F.regexp_replace(F.lower(F.substring_index(where, "/", 1)), r"^[^@]*@|:(80|443)$", "")
    path = F.regexp_replace(F.substring(where, F.length(F.substring_index(where, "/", 1)) + 1, F.length(where)), "/+$", "")
    query = F.when(plain.contains("?"), F.substring(plain, F.length(where) + 2, F.length(plain))).otherwise("")
    wanted = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.lower(p).rlike(IGNORED_PARAMETERS)))
    return F.concat(F.regexp_replace(host, r"^www\d*\.", ""), path,
                    F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&"))).otherwise(""))


def merge_headers(stored: Column, update: Column) -> Column:
    """The stored headers, each replaced by those of the same name in ``update`` where that is allowed."""
    allowed = F.filter(F.coalesce(update, F.array().cast(HEADERS)), lambda h: ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    left = F.filter(F.coalesce(stored, F.array().cast(HEADERS)), lambda h: ~F.array_contains(names, F.lower(h["name"])))
    return F.concat(left, allowed)


def header(headers: Column, name: str) -> Column:
    """Value of the first header of that name."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def _latest_before(records: DataFrame, block: str) -> DataFrame:
    """Add ``original``, the id of the latest full response before each record at the same address.

    A popular address may have a third of all records, so each address is cut into
    blocks of time. Rows look back inside their block; only each block's latest
    response is carried on to later ones.
    """
    at, full = F.col("at"), F.struct("at", "record_id")
    cut = records.withColumn("block", F.date_trunc(block, "captured_at"))
    response = F.when(F.col("full"), full)
    inside = Window.partitionBy("page", "block").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    latest = cut.where("full").groupBy("page", "block").agg(F.max(full).alias("latest"))
    blocks = (cut.select("page", "block").distinct().join(latest, ["page", "block"], "left")
              .select("page", "block", F.max("latest").over(
                  Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")))
    return (cut.withColumn("near", F.max(response).over(inside)).where("revisit").join(blocks, ["page", "block"])
            .withColumn("original", F.coalesce("near", "carried")["record_id"]).drop("near", "carried", "block"))


def resolve_revisits(records: DataFrame, block: str = "day") -> DataFrame:
    """One row per "not modified" record, with the response it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``headers``
    (a list of name and value) and ``body``. Returns ``record_id``, ``page`` (the
    canonical address), ``original_id``, ``state``, ``headers`` and ``body``. States:
    ``resolved`` (ETag, or else Last-Modified, agrees), ``unverified`` (no validator
    on both sides), ``changed`` (they differ: the stored body is not the page's, so
    headers stay as received and the body is null) and ``missing`` (no earlier
    response, or no address or time). A response at the very same time is not
    earlier; of several at one time, the greatest id counts. A record that is stored
    several times gives as many equal rows; of full responses that share an id, the one
    with the smallest headers and body counts, and those without an id are never used.
    Other columns are ignored.
    """
    revisit, full = F.col("status") == 304, F.col("status") == 200
    known = records.select(F.monotonically_increasing_id().alias("row"), "record_id", canonical_url(F.col("url")).alias("page"), "captured_at",
                           F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), "headers",
                           F.coalesce(revisit, F.lit(False)).alias("revisit"), F.coalesce(full, F.lit(False)).alias("full")).checkpoint()
    placed = known.where("page is not null and at is not null and (revisit or full)")
    found = _latest_before(placed.drop("headers"), block).select("row", "original").where("original is not null")
    asked = known.where("revisit").join(found, "row", "left")
    response = F.min(F.struct(F.col("headers").alias("stored"), "body")).alias("response")
    stored = records.where(full).groupBy(F.col("record_id").alias("original")).agg(response).select("original", "response.*")
    joined = asked.join(stored, "original", "left")

    tag = lambda c: F.regexp_replace(header(F.col(c), "etag"), "^W/", "")
    date = lambda c: header(F.col(c), "last-modified")
    same = F.coalesce(tag("headers") == tag("stored"), date("headers") == date("stored"))
    state = (F.when(F.col("original").isNull(), "missing").when(same, "resolved")
             .when(same.isNull(), "unverified").otherwise("changed"))
    usable = F.col("state").isin("resolved", "unverified")
    return joined.withColumn("state", state).select(
        "record_id", "page", F.col("original").alias("original_id"), "state",
        F.when(usable, merge_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(usable, F.col("body")).alias("body"))
