"""Web pages to WARC archives: pages with a payload seen elsewhere become revisits of it."""

from __future__ import annotations

import base64

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from closeline.functions.lineage import job_output_dir
from closeline.llm.tables import id_key, read
from closeline.llm.warc import read_archives, write_archives

#: Payloads from this size on are stored once.
LEAST_BYTES = 0

PAGE_URN = "urn:page:"


@F.pandas_udf(StringType())
def base32(digests: pd.Series) -> pd.Series:
    """Binary digests as base32 text, the usual form in archives."""
    return digests.map(lambda digest: base64.b32encode(digest).decode())


def page_records(pages: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """An archive record for every page; of equal payloads only the page with the largest page_id keeps it.

    ``pages`` has page_id, url and html; further columns are ignored. A null
    html is an empty payload. Where a page is repeated, one of the rows has the
    payload and the others revisit it. Payloads shorter than ``least_bytes``
    are always stored. Who keeps a payload is decided on digests alone, with
    partial aggregates; the pages then move once, by page and digest, so copies
    of a popular page are spread over the tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        id_key("page_id").alias("page"), "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest")
    )
    owners = rows.groupBy("digest").agg(F.max("page").alias("owner"))
    seen = rows.select("page", "digest").distinct().join(owners, "digest")
    copies = Window.partitionBy("page", "digest").orderBy("url")
    placed = rows.join(seen, ["page", "digest"]).withColumn("copy", F.row_number().over(copies))
    stored = ((F.col("page") == F.col("owner")) & (F.col("copy") == 1)) | (F.length("payload") < least_bytes)
    urn = lambda page: F.concat(F.lit(f"<{PAGE_URN}"), page, F.lit(">"))
    return placed.select(
        urn(F.col("page")).alias("record_id"),
        F.when(stored, "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), base32("digest")).alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~stored, urn(F.col("owner"))).alias("refers_to"),
        F.when(stored, F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives and reads them back; sizes and digests of stored payloads are taken anew."""
    folder = job_output_dir(spark, "page_archives")
    write_archives(page_records(read(spark, tables_dir, "pages")), folder)
    records = read_archives(spark, folder)
    page = lambda urn: F.regexp_extract(urn, f"{PAGE_URN}(-?[0-9]+)", 1).cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        F.nullif(page("record_id"), id_key(F.lit(None))).alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, base32(F.unhex(F.sha1(F.coalesce("payload", F.lit(b""))))))
        .otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
