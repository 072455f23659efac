"""Resolve not-modified revisits of a web archive to the response they confirm.

A crawler that is told "not modified" stores a revisit record without a body.
It stands for the latest earlier full response of the same page, if the
validators agree, with the headers that a not-modified response may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.workspace import Workspace

#: Headers that describe the stored body or one connection; a revisit doesn't change them.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
#: Query parameters that only say where a visitor came from.
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)"


def canonical_url(url: Column) -> Column:
    """One spelling for a page: lower-case scheme and host, no default port, fragment,
    tracking parameters or trailing slash.  http and https are the same page."""
    u = F.regexp_replace(F.trim(url), r"#.*$", "")
    u = F.regexp_replace(u, rf"(?<=[?&]){TRACKING}=[^&]*(&|$)", "")
    host = F.lower(F.regexp_extract(u, r"^[a-zA-Z]+://([^/?]*)", 1))
    rest = F.regexp_replace(F.regexp_replace(u, r"^[a-zA-Z]+://[^/?]*", ""), r"[?&]+$", "")
    return F.concat(F.regexp_replace(host, r":(80|443)$", ""), F.regexp_replace(rest, r"/$", ""))


def _lower_names(headers: Column) -> Column:
    """Lower-case names; of names that differ in case only the last counts."""
    pairs = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.transform(pairs, lambda e: F.lower(e["key"]))
    last = F.filter(pairs, lambda e, i: F.array_position(F.reverse(names), F.lower(e["key"])) == F.size(names) - i)
    return F.map_from_entries(F.transform(last, lambda e: F.struct(F.lower(e["key"]), e["value"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: the response it refers to, whether it holds, and its headers.

    ``records`` has ``record_id`` (string), ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at`` (timestamp), ``status`` (int) and
    ``headers`` (map).  A full response has status 200.  The result has
    ``record_id``, ``url_key``, ``captured_at``, ``response_id``, ``outcome``
    and ``headers``.  Outcomes:

    * ``resolved``: the entity tag, or without one the modification date, is
      that of the latest earlier full response.  ``headers`` are the
      response's, updated by the revisit's where that is allowed.
    * ``changed``: the validators differ, or there is none to compare.
    * ``missing``: no earlier full response; also for a null URL or time.

    For the last two ``headers`` are the revisit's own.  Of responses at the
    same time the one with the largest id counts.  Rows repeated in full are
    resolved alike.  Bodies stay with the responses.
    """
    records = records.select("record_id", "record_type", canonical_url(F.col("url")).alias("url_key"), "captured_at",
                             "status", _lower_names(F.col("headers")).alias("headers"))
    with Workspace(records.sparkSession, "revisits") as tables:
        records = tables.store(records, "records")
        full = (F.col("record_type") == "response") & (F.col("status") == 200)
        # One row for each moment of a page.  Latest responses are carried within
        # a day, then from day to day, so no task sorts all moments of a page.
        moments = records.where((full | (F.col("record_type") == "revisit")) & F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()).groupBy(
            "url_key", "captured_at").agg(F.max(F.when(full, F.col("record_id"))).alias("here")).withColumn("day", F.to_date("captured_at"))
        days = moments.groupBy("url_key", "day").agg(F.max_by("here", F.when(F.col("here").isNotNull(), F.col("captured_at"))).alias("last"))
        earlier_days = Window.partitionBy("url_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        days = days.select("url_key", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("before"))
        earlier = Window.partitionBy("url_key", "day").orderBy("captured_at").rowsBetween(Window.unboundedPreceding, -1)
        latest = moments.join(days, ["url_key", "day"]).select(
            "url_key", "captured_at", F.coalesce(F.last("here", ignorenulls=True).over(earlier), "before").alias("response_id"))

        responses = records.where(full).groupBy(F.col("record_id").alias("response_id")).agg(F.first("headers").alias("stored"))
        found = (records.where("record_type = 'revisit'").join(latest, ["url_key", "captured_at"], "left")
                 .join(responses, "response_id", "left"))
        tag = lambda c: F.regexp_replace(F.element_at(c, "etag"), "^W/", "")
        date = lambda c: F.element_at(c, "last-modified")
        same = F.when(tag("headers").isNotNull() & tag("stored").isNotNull(), tag("headers") == tag("stored")).otherwise(date("headers") == date("stored"))
        outcome = F.when(F.col("response_id").isNull(), "missing").when(F.coalesce(same, F.lit(False)), "resolved").otherwise("changed")
        update = F.map_filter("headers", lambda k, v: ~k.isin(*FIXED_HEADERS))
        merged = F.map_concat(F.map_filter("stored", lambda k, v: ~F.map_contains_key(update, k)), update)
        return tables.keep(found.withColumn("outcome", outcome).select(
            "record_id", "url_key", "captured_at", "response_id", "outcome",
            F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers")), "resolved")
