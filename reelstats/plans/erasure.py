"""Erasing visitors who have been inactive for long.

The stored visitor-level responses are the only source of the visitor tables,
so visitors are erased there and the tables are built anew from what is left.
"""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.records import PROBE_KEYS, field, parse_body, unwrap_records
from reelstats.functions.times import parse_utc_instant, strict_date
from reelstats.plans.visitors import TIMES
from reelstats.sources.layers import shared_root


def erase_visitors(probe_pages: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """The stored responses without visitors last active before ``cutoff``, and what was erased from them.

    All readable responses count, whether or not a request reads the page.
    Visitors without a readable time stay, and so do records without a
    visitor. An erased record leaves an empty one in its place: a page that
    shrank would look like the last one of its request. Readable bodies become
    plain arrays of their records, and unreadable ones, which may name anyone,
    are blanked.

    Only digests of visitor keys are stored on the way. Their salt is made for
    this call and kept nowhere, so they lead back to nobody.

    There may be as many erased visitors as records, so both joins sort and
    merge their sides; neither is sent whole to every task.
    """
    shared_root(probe_pages.sparkSession)
    salt = F.lit(uuid4().hex)

    def visitor(record: Column) -> Column:
        return F.unhex(F.sha2(F.concat(salt, field(record, "visitor_key", "string")), 256))

    records = unwrap_records(parse_body("body"), PROBE_KEYS)
    last_time = F.greatest(*[parse_utc_instant(field(F.col("r"), name, "string")) for name in TIMES])
    found = (probe_pages.where("status = 200").select("response_id", "media_id", "endpoint", "load_date", F.explode(records).alias("r"))
             .select("response_id", "media_id", "endpoint", strict_date("load_date").alias("load_date"),
                     visitor(F.col("r")).alias("visitor"), last_time.alias("seen_at")).checkpoint(eager=True))
    erased = found.where("visitor is not null").groupBy("visitor").agg(F.max("seen_at").alias("seen_at")).where(
        F.col("seen_at") < F.lit(cutoff)).select("visitor", F.lit(True).alias("erased"))
    marked = found.drop("seen_at").join(erased.hint("merge"), "visitor", "left")
    summary = marked.groupBy("media_id", "endpoint", "load_date").agg(
        F.count("*").alias("record_count"), F.count("erased").alias("erased_count"),
        F.countDistinct(F.when(F.col("erased"), F.col("visitor"))).alias("erased_visitors"))

    of_page = marked.where("erased").groupBy(F.col("response_id").alias("page_id")).agg(F.collect_set("visitor").alias("gone"))
    pages = probe_pages.join(of_page.hint("merge"), F.col("response_id").eqNullSafe(F.col("page_id")), "left")
    left = F.transform(records, lambda r: F.when(F.array_contains("gone", visitor(r)), F.parse_json(F.lit("{}"))).otherwise(r))
    named = (F.col("status") == 200) | F.contains("body", F.lit("visitor_key"))  # a refusal in plain text names nobody
    body = F.when(F.col("status") == 200, F.to_json(left))
    return pages.withColumn("body", F.when(named, F.coalesce(body, F.lit(""))).otherwise(F.col("body"))).select(*probe_pages.columns), summary
