"""Read and write web pages as WARC archives, with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.warc_source import read_warc, write_warc
from ordermill.operators.skew import lookup_join
from ordermill.sources.scratch import checkpointed

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_PREFIX = (
    r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page, with its full `html` in UTF-8 as the payload; null is treated as empty.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest `page_id` is written as
    a response and the others as revisits of it. All other pages are responses, including those without an id. Payloads
    are compared by SHA-256, since SHA-1 is vulnerable to collision attacks. A null `url` omits the target URI, and
    duplicate rows produce duplicate records. Records are dated `captured_at`, which defaults to the current time.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_dedup_eligible = (
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).selectExpr(
        "*", f"if({is_dedup_eligible}, unhex(sha2(payload, 256)), NULL) AS content"
    )
    originals = (
        payloads.filter(is_dedup_eligible)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("lowest"))
        .filter("lowest < original")
    )

    def build_record_id(page_id_expr: str) -> str:
        digest = f"md5(concat('{date} ', {page_id_expr}))"
        return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(...).(...)(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"

    def when_revisit(value: str) -> str:
        return f"if(page_id < original, {value}, NULL)"

    headers = {
        "WARC-Type": "if(page_id < original, 'revisit', 'response')",
        "WARC-Record-ID": build_record_id(
            "coalesce(string(page_id), concat_ws(' ', url, sha1(payload)))"
        ),
        "WARC-Date": f"'{date}'",
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": "'sha1:' || sha1(payload)",
        "WARC-Profile": when_revisit(f"'{REVISIT_PROFILE}'"),
        "WARC-Refers-To": when_revisit(build_record_id("original")),
        "Content-Type": "'application/http; msgtype=response'",
        "Page-ID": "string(page_id)",
        "Refers-To-Page-ID": when_revisit("string(original)"),
        "Payload-Length": "string(length(payload))",
    }
    header_entries = ", ".join(f"'{name}', {value}" for name, value in headers.items())
    block = rf"binary('{HTTP_HEADER_PREFIX}' || length(payload) || '\r\n\r\n') || if(page_id < original, X'', payload)"
    with_originals = lookup_join(
        payloads,
        checkpointed(originals.drop("lowest")),
        ["content"],
        ["page_id", "url"],
        "left",
    )
    write_warc(
        with_originals.selectExpr(
            f"map({header_entries}) AS headers", f"{block} AS block"
        ),
        path,
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by `archive_pages`.

    Returns `page_id`, `url`, `record_type`, `refers_to` (a page id), `payload` (null for a revisit), and the
    `payload_bytes` and hexadecimal SHA-1 `payload_digest` of the full payload. The last two are computed from the bytes
    read for a response, and taken from the headers for a revisit.
    """
    is_response = "record_type = 'response'"
    records = read_warc(spark, path, "record_type IN ('response', 'revisit')")
    return records.selectExpr(
        "bigint(headers['page-id']) AS page_id",
        "target_uri AS url",
        "record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
        f"if({is_response}, payload, NULL) AS payload",
        f"if({is_response}, length(payload), bigint(headers['payload-length'])) AS payload_bytes",
        f"if({is_response}, sha1(payload), substring_index(payload_digest, ':', -1)) AS payload_digest",
    )
