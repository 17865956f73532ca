"""Audit crawl coverage of the box-score API using its recorded responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import job
from tallyhouse.operators.graph.chains import find_reachable_ids
from tallyhouse.operators.skew import Lookup
from tallyhouse.plans.ingest.api import parse_responses
from tallyhouse.scratch import materialize
from tallyhouse.sources.raw import read_source


def page_outcomes(responses: DataFrame) -> DataFrame:
    """Count ``attempts`` per ``url`` through its first valid response, which supplies ``next_url``.

    The ``outcome`` is ``fetched``, or ``failed`` if no response was valid.
    """
    parsed = parse_responses(responses, {"next": "string"})
    valid_response = F.when(
        F.isnull("reject_reason"), F.struct("reply_id", "document.next")
    )
    first_valid = Lookup.stored(
        parsed.groupBy("url").agg(F.min(valid_response).alias("good"))
    )
    return (
        first_valid.join_to(parsed.select("url", "reply_id"), ["url"])
        .filter(F.isnull("good") | (F.col("reply_id") <= F.col("good.reply_id")))
        .groupBy(
            "url",
            F.when(F.isnull("good"), "failed").otherwise("fetched").alias("outcome"),
            F.col("good.next").alias("next_url"),
        )
        .agg(F.count("*").alias("attempts"))
    )


@job
def api_crawl_audit(spark: SparkSession, source: str) -> DataFrame:
    """Follow pagination links from each requested URL and report where and why the crawl stops.

    Returns one row per reachable page. ``depth`` is the minimum number of links from a requested
    page. Pages with no recorded response are marked ``unanswered``.
    """
    pages = materialize(page_outcomes(read_source(spark, source, "api_replies")))
    seed_urls = read_source(spark, source, "api_requests").select("url")
    reachable = find_reachable_ids(seed_urls, pages.select("url", "next_url")).toDF(
        "url", "depth"
    )
    return reachable.join(pages, "url", "left").fillna(
        {"outcome": "unanswered", "attempts": 0}
    )
