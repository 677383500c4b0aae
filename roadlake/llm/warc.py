"""Writing web pages to WARC archives and reading archives of any size back in parallel.

A page whose payload another page has too is stored once; the others revisit it.

Archives are read in pieces from one ``WARC/1.`` at the start of a line to the
next.  That may also stand inside a payload, so every piece is only a candidate:
its header says where its successor must start.  Following these links from the
start of each file tells real records from the rest.  Candidates that lead
straight to the next one count as one run, and the runs are followed by pointer
jumping: every round doubles the distance, so no task has to walk through a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlake.llm.repeats import shared_keys
from roadlake.operators.sequence import running_sums
from roadlake.sources.tables import stored

LINE = "\r\n"
BETWEEN = "\nWARC/1."  # what the reader splits archives by
MAGIC = len(BETWEEN) - 1
STRETCH = 1 << 20  # bytes of a file that are joined together


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers give it."""
    # Five hexadecimal digits make four signs.
    groups = F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)), lambda i: F.lpad(
        F.conv(F.substring(F.sha1(payload), i, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _page(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    A null html has an empty payload.  Of pages with equal payloads of at least
    ``revisit_bytes``, that with the smallest page_id is a response and the
    others are revisits of it; rows that share this id, or have none, are all
    responses.  Line breaks in a url are escaped, and a null url has no header line.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                         F.sha2(payload, 256).alias("key"))
    keys = pages.where(F.octet_length("payload") >= revisit_bytes).select("key", F.col("page_id").alias("doc_id"))
    pages = pages.join(stored(shared_keys(keys), "warc-shared"), "key", "left")
    revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))

    record = F.concat_ws(
        LINE, F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _page(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("payload")))),
        F.when(revisit, line("WARC-Refers-To", _page(F.col("first_id")))),
        F.when(revisit, line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.octet_length("payload").cast("string"))),
        F.lit(""), F.when(revisit, "").otherwise(F.col("payload")))
    pages.select(record).write.option("lineSep", 2 * LINE).option("compression", compression).text(folder)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All pieces of the archives, numbered by ``row``, with what their headers say."""
    where = F.col("_metadata")
    pieces = (spark.read.option("lineSep", BETWEEN).text(folder)
              .select(where.file_path.alias("file"), where.file_block_start.alias("block"),
                      F.monotonically_increasing_id().alias("row"), F.col("value").alias("piece")))
    head = F.substring_index("piece", 2 * LINE, 1)
    size, body = F.octet_length("piece"), F.octet_length(head) + 4
    # Where a payload starts with the magic, the last line break of the header went with it.
    body = F.when(body <= size, body).when(F.endswith("piece", F.lit("\r\n\r")), size + 1)
    pieces = pieces.withColumns({"head": head, "size": size, "body": body})

    def header(name: str, value: str) -> Column:
        found = F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*{value}", 1)
        return F.when(found != "", found)

    length = F.when(F.col("body").isNotNull(), header("Content-Length", "([0-9]+)").try_cast("long"))
    pieces = pieces.select(
        "file", "block", "row", "piece", "size", "body", length.alias("payload_bytes"),
        header("WARC-Type", "([a-z]+)").alias("record_type"), header("WARC-Record-ID", "(<[^>]*>)").alias("record_id"),
        header("WARC-Refers-To", "(<[^>]*>)").alias("refers_to"), header("WARC-Target-URI", r"([^\r]*)").alias("url"),
        header("WARC-Payload-Digest", r"sha1:([A-Za-z2-7]+)").alias("declared_digest"))
    # The last line break before a successor belongs to what the reader splits by.
    whole = F.col("body") + F.col("payload_bytes") + 3 <= F.col("size")
    return stored(pieces.withColumn("payload_digest", F.when(whole, payload_digest(_payload()))), "warc-pieces")


def _candidates(pieces: DataFrame) -> DataFrame:
    """``pieces`` without their texts, but with their places.

    ``start`` is where the text of a piece starts in its file, ``next`` where
    that of the following record must; null if the piece has no valid header.
    """
    placed = running_sums(pieces.drop("piece"), "file", [F.col("row")], F.col("block"), {"end": F.col("size") + len(BETWEEN)})
    start = F.col("end") - F.col("size") - len(BETWEEN)
    return placed.withColumn("start", start).withColumn("next", start + F.col("body") + F.col("payload_bytes") + 4 + MAGIC)


def _payload() -> Column:
    return F.substring(F.col("piece").cast("binary"), F.col("body") + 1, F.col("payload_bytes").try_cast("int"))


def _runs(links: DataFrame) -> DataFrame:
    """``links`` (file, block, start, next) with ``run``, the start of their run.

    All links of a run are reached if its first one is, and otherwise none.
    """
    order = Window.partitionBy("file", "block").orderBy("start")
    links = links.withColumns({"linked": F.coalesce(F.lag("next").over(order) == F.col("start"), F.lit(False)),
                               "leads": F.coalesce(F.lead("start").over(order) == F.col("next"), F.lit(False))})
    targets = links.where(~F.col("leads")).select("file", F.col("next").alias("start"), F.lit(True).alias("target")).distinct()
    begins = F.when(~F.col("linked") | F.col("target").isNotNull(), F.col("start"))
    return (links.join(targets, ["file", "start"], "left")
            .withColumn("run", F.max(begins).over(order.rowsBetween(Window.unboundedPreceding, 0))))


def reachable(links: DataFrame) -> DataFrame:
    """The starts (file, start) that following ``links`` (file, block, start, next) from 0 on leads to."""
    links = stored(_runs(links).select("file", "start", "next", "run"), "warc-links")
    runs = links.groupBy("file", F.col("run").alias("start")).agg(F.max_by("next", "start").alias("next"))
    runs = stored(runs.withColumn("reached", F.col("start") == 0), "warc-runs")
    while not runs.where("reached and next is not null").isEmpty():
        further = runs.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        hits = runs.where("reached").select("file", F.col("next").alias("start"), F.lit(True).alias("hit")).distinct()
        runs = stored(runs.join(further, ["file", "next"], "left").join(hits, ["file", "start"], "left").select(
            "file", "start", F.col("further").alias("next"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")), "warc-runs")
    return links.join(runs.where("reached").select("file", F.col("start").alias("run")), ["file", "run"]).select("file", "start")


def _cut_payloads(records: DataFrame, candidates: DataFrame, pieces: DataFrame) -> DataFrame:
    """Payloads (file, start, rejoined) of the records that hold the magic and so came in several pieces."""
    cut = records.where("payload_digest is null").select("file", "start", "next", "body", "payload_bytes")
    stretches = cut.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("start") / STRETCH), F.floor((F.col("next") - 1) / STRETCH))))
    places = candidates.select("file", F.floor(F.col("start") / STRETCH).alias("stretch"), F.col("start").alias("at"), "row")
    inside = stretches.join(places, ["file", "stretch"]).where("at >= start and at < next").drop("stretch", "next")
    # Few records are cut.  As a table of known size they are brought to the texts, not all texts to them.
    texts = stored(inside, "warc-cut").join(pieces.select("row", "piece"), "row")
    in_order = F.sort_array(F.collect_list(F.struct("at", "piece"))).getField("piece")
    joined = texts.groupBy("file", "start", "body", "payload_bytes").agg(F.array_join(in_order, BETWEEN).alias("piece"))
    return joined.select("file", "start", _payload().alias("rejoined"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC archives in ``folder``, compressed or not, whatever their payloads hold.

    Returns record_type, record_id, refers_to, url, declared_digest,
    payload_bytes, payload_digest (computed) and payload (binary).  A damaged
    archive is read up to the damage.
    """
    pieces = _pieces(spark, folder)
    candidates = _candidates(pieces)
    links = candidates.where("next is not null").select("file", "block", "start", "next")
    records = candidates.join(reachable(links), ["file", "start"])
    records = (records.join(_cut_payloads(records, candidates, pieces), ["file", "start"], "left")
               .join(pieces.select("row", "piece"), "row"))
    return records.select(
        "record_type", "record_id", "refers_to", "url", "declared_digest", "payload_bytes",
        F.coalesce("payload_digest", payload_digest(F.col("rejoined"))).alias("payload_digest"),
        F.coalesce("rejoined", _payload()).alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages in archives that write_archives made: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A revisit has the figures of the payload that it refers to.
    """
    def page(name: str) -> Column:
        return F.regexp_extract(name, "<urn:page:(-?[0-9]*)>", 1).try_cast("long")

    records = stored(read_archives(spark, folder).select(
        page("record_id").alias("page_id"), page("refers_to").alias("refers_to"), "record_type",
        "payload_bytes", "payload_digest", "declared_digest"), "warc-records")
    full = (records.where("record_type = 'response'")
            .select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("declared_digest"),
                    F.col("payload_bytes").alias("full_bytes")).distinct())
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = records.where("record_type = 'revisit'").join(full, ["refers_to", "declared_digest"]).select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), F.col("declared_digest").alias("payload_digest"),
        "record_type", "refers_to")
    return records.where("record_type = 'response'").select(columns).union(revisits)
