"""A content-addressed archive of web pages as WARC records.

The archive is two tables. ``payloads`` holds the bytes of each different payload once,
under their SHA-256 digest. ``headers`` holds the exact header block of every record. A
record is rebuilt by joining the two and its digest is checked while reading, so a damaged
payload is reported and never returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelbeta.llm.sizes import broadcast_if_small
from panelbeta.session import cut_lineage

LINE = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(hex_digest: Column) -> Column:
    """Base32 of a 40-digit hexadecimal SHA-1 digest: 32 characters of five bits each."""
    # Every ten hexadecimal digits are 40 bits, which are exactly eight characters.
    characters = []
    for part in range(4):
        bits = F.conv(F.substring(hex_digest, 10 * part + 1, 10), 16, 10).cast("long")
        for at in range(35, -1, -5):
            place = F.shiftright(bits, at).bitwiseAND(F.lit(31)).cast("int")
            characters.append(F.substring(F.lit(BASE32), place + 1, F.lit(1)))
    return F.concat(*characters)


def record_id(page_id: Column) -> Column:
    """A stable record name: a UUID made from a digest of the page number."""
    digest = F.sha2(F.concat(F.lit("page "), page_id.cast("string")), 256)
    parts = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header_block(fields: dict[str, Column]) -> Column:
    """A WARC header: one line for each field that isn't null, and an empty line."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.encode(F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(LINE * 2)), "UTF-8")


def write(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of records with equal payloads of at least ``min_bytes`` bytes the one with the smallest
    ``page_id`` is a ``response`` and the others are ``revisit`` records that refer to it.
    Smaller payloads are always responses. A null ``html`` is an empty payload; a null
    ``url`` leaves out the target line. Repeated rows give a record each; of rows that also
    share the smallest ``page_id``, all are responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    narrow = pages.select("page_id", "url", payload.alias("payload"))
    digests = cut_lineage(
        narrow.select(
            "page_id",
            # Line ends would break the header.
            F.regexp_replace("url", r"[\r\n]+", " ").alias("url"),
            F.octet_length("payload").cast("long").alias("size"),
            F.sha2("payload", 256).alias("sha256"),
            base32(F.sha1("payload")).alias("sha1"),
        )
    )
    groups = digests.groupBy("sha256").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    repeated = broadcast_if_small(cut_lineage(groups.where("copies > 1").select("sha256", "first_id")), 128)
    marked = digests.join(repeated, "sha256", "left").withColumn(
        "revisit", F.coalesce((F.col("size") >= min_bytes) & (F.col("page_id") > F.col("first_id")), F.lit(False))
    )
    fields = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sha1")),
        "WARC-Refers-To": F.when(F.col("revisit"), record_id(F.col("first_id"))),
        "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Length": F.when(F.col("revisit"), "0").otherwise(F.col("size").cast("string")),
    }
    headers = marked.select("page_id", "sha256", F.when(F.col("revisit"), F.col("first_id")).alias("refers_to"), _header_block(fields).alias("header"))
    headers.write.option("compression", "zstd").parquet(f"{path}/headers")
    addressed = narrow.select("page_id", "payload", F.sha2("payload", 256).alias("sha256"))
    single = addressed.join(repeated, "sha256", "left_anti")
    shared = addressed.join(repeated, "sha256").where(F.col("page_id").eqNullSafe(F.col("first_id")))
    for part in (single, shared.dropDuplicates(["sha256"])):
        part.select("sha256", "payload").write.mode("append").option("compression", "zstd").parquet(f"{path}/payloads")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``page_id``, ``header``, ``refers_to`` and the full ``payload``.

    Revisit records get the payload they refer to. Reading fails on a payload that doesn't
    match its digest or is missing.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("sha256")
    checked = payloads.select("sha256", F.when(intact, F.col("payload")).alias("payload"))
    records = spark.read.parquet(f"{path}/headers").join(checked, "sha256", "left")
    lost = F.raise_error(F.concat(F.lit("missing or damaged payload "), F.col("sha256"))).cast("binary")
    return records.select("page_id", "refers_to", "header", F.coalesce("payload", lost).alias("payload"))


def header_field(name: str) -> Column:
    """A field of a record's ``header``, or null if it has none."""
    value = F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def record_bytes() -> Column:
    """The record as it stands in a WARC file; a revisit carries no payload of its own."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header"), body, F.lit(b"\r\n\r\n"))
