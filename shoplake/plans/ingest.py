"""Envelope ingest: browser tracking posts plus request headers -> raw event rows.

A post carries the event name, the event parameters as a JSON object
(GA4-style, possibly with an ``ecommerce`` object) and the request headers
as a map with lower-case names.  The job builds the 8-column raw envelope
row and the payload: the parameters, with the keys of ``ecommerce`` also at the top
level (where top-level keys win), overlaid on envelope keys derived
from the headers (the parameters win on a clash, except that they may not
set event_name or timestamp).  Everything is expressed with map and JSON
functions, one pass, no shuffle; the raw table is appended to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplake.functions.variant import END, marked
from shoplake.sources import read_table
from shoplake.sources.schemas import GTM_EVENTS

POST_SCHEMA = ("received_at timestamp, container_id string, event_name string, params string, page_location string, "
               "page_referrer string, page_title string, screen_resolution string, language string, client_host string, "
               "headers map<string,string>")

# Request headers read by the envelope (lower-case names).
UA, XFF, ACCEPT_LANGUAGE = "user-agent", "x-forwarded-for", "accept-language"
COUNTRY_HEADERS = ("x-forwarded-country", "cf-ipcountry")
REGION_HEADER = "x-forwarded-region"
CLIENT_HINT_HEADERS = {
    "architecture": "sec-ch-ua-arch", "bitness": "sec-ch-ua-bitness", "platform": "sec-ch-ua-platform",
    "platform_version": "sec-ch-ua-platform-version", "mobile": "sec-ch-ua-mobile", "model": "sec-ch-ua-model",
    "wow64": "sec-ch-ua-wow64",
}
# Keys the parameters may not overwrite.
PROTECTED_KEYS = ("event_name", "timestamp")
DEFAULT_PATH = "/gtm"


def _header(name: str) -> Column:
    return F.col("headers")[name]


def _hint(name: str) -> Column:
    """Client-hint header without surrounding quotes; empty -> NULL."""
    return F.nullif(F.regexp_replace(F.trim(_header(name)), r'^"|"$', ""), F.lit(""))


def client_hints() -> Column:
    """Client-hint struct ('?1' -> true, '?0' -> false); NULL when every hint is absent."""
    fields = {k: _hint(v) for k, v in CLIENT_HINT_HEADERS.items()}
    for flag in ("mobile", "wow64"):
        fields[flag] = F.when(fields[flag] == "?1", True).when(fields[flag] == "?0", False)
    any_set = F.lit(False)
    for c in fields.values():
        any_set = any_set | c.isNotNull()
    return F.when(any_set, F.struct(*[c.alias(k) for k, c in fields.items()]))


def first_hop_ip() -> Column:
    """Client address: the first entry of X-Forwarded-For, trimmed."""
    return F.nullif(F.trim(F.get(F.split(_header(XFF), ","), 0)), F.lit(""))


def page_path(url: Column) -> Column:
    """Path of a page URL; '/gtm' when the URL is absent, unparsable or has an empty path."""
    return F.coalesce(F.nullif(F.try_parse_url(url, F.lit("PATH")), F.lit("")), F.lit(DEFAULT_PATH))


def _splice(left: Column, right: Column) -> Column:
    """Concatenate the members of two JSON object texts into one object text."""
    li = F.substring(left, 2, F.length(left) - 2)
    ri = F.substring(right, 2, F.length(right) - 2)
    sep = F.when((F.length(li) > 0) & (F.length(ri) > 0), F.lit(",")).otherwise(F.lit(""))
    return F.concat(F.lit("{"), li, sep, ri, F.lit("}"))


def envelope_rows(posts: DataFrame) -> DataFrame:
    """Posts (see POST_SCHEMA) whose params hold one JSON object -> rows of the raw event table.

    Intermediate maps are staged as columns so each is computed once per
    row (the parameters are parsed once, not once per use).
    """
    parsed = F.from_json(marked("params"), "array<map<string,variant>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    staged = posts.withColumn("_all", parsed).where(
        (F.size("_all") == 2) & F.get("_all", 0).isNotNull() & (F.try_variant_get(F.get("_all", 1)["_end"], "$", "int") == END)) \
        .withColumn("_params", F.get("_all", 0))
    staged = staged.withColumn("_top", F.col("_params")) \
        .withColumn("_eco", F.from_json(F.to_json(F.col("_params")["ecommerce"]), "map<string,variant>"))
    staged = staged.withColumn("_flat", F.when(F.col("_eco").isNull(), F.col("_top")).otherwise(F.map_concat(
        F.map_filter("_eco", lambda k, v: ~F.array_contains(F.map_keys("_top"), k)), F.col("_top"))))
    staged = staged.withColumn("_overlay", F.map_filter("_flat", lambda k, v: ~k.isin(*PROTECTED_KEYS)))
    staged = staged.withColumn("_keys", F.map_keys("_overlay")) \
        .withColumn("_page", F.nullif(F.trim("page_location"), F.lit(""))) \
        .withColumn("_millis", F.unix_millis(F.col("received_at"))) \
        .withColumn("_country", F.coalesce(*[F.nullif(F.trim(_header(h)), F.lit("")) for h in COUNTRY_HEADERS]))
    keys, page, millis, country = F.col("_keys"), F.col("_page"), F.col("_millis"), F.col("_country")
    lang = F.coalesce(F.nullif(F.trim("language"), F.lit("")),
                      F.nullif(F.trim(F.get(F.split(_header(ACCEPT_LANGUAGE), ","), 0)), F.lit("")))
    address = F.coalesce(first_hop_ip(), F.col("client_host"))
    # A location in the parameters replaces that of the headers.
    region = F.when(F.array_contains(keys, F.lit("event_location")), F.try_variant_get(
        F.col("_overlay")["event_location"], "$.country", "string")).otherwise(country)
    natural_key = F.to_json(F.struct(*posts.columns))
    seconds = (millis / 1000).cast("long").cast("string")
    envelope_fields = {
        "event_name": F.col("event_name"),
        "timestamp": F.date_format(F.col("received_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        "event_id": F.concat(millis.cast("string"), F.lit("_"), F.md5(natural_key)),
        "client_id": F.concat(F.abs(F.xxhash64(_header(UA), address)).cast("string"), F.lit("."), seconds),
        "ga_session_id": seconds, "ga_session_number": F.lit(1), "page_location": page,
        "page_referrer": F.col("page_referrer"), "page_title": F.col("page_title"),
        "screen_resolution": F.col("screen_resolution"), "language": lang, "user_agent": _header(UA), "ip_override": address,
        "client_hints": client_hints(),
        "event_location": F.when(country.isNotNull() | _header(REGION_HEADER).isNotNull(),
                                 F.struct(country.alias("country"), _header(REGION_HEADER).alias("region"))),
    }
    # Envelope keys the overlay also sets are left out (NULL fields are not written).
    envelope = F.struct(*[
        (c if name in PROTECTED_KEYS else F.when(~F.array_contains(keys, F.lit(name)), c)).alias(name)
        for name, c in envelope_fields.items()])
    payload = _splice(F.to_json(envelope), F.to_json(F.col("_overlay")))
    return staged.select(
        millis.alias("ingestion_time"), F.col("container_id").alias("gtm_container_id"), "event_name",
        page_path(page).alias("request_path"), F.lit("POST").alias("request_method"),
        F.lit("").alias("query_string"), region.alias("visitor_region"), payload.alias("eventData"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in GTM_EVENTS.fields])


def envelope_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tracking posts of the browser as rows of the raw event table; header names ignore case."""
    names = F.array_distinct(F.transform("headers", lambda h: F.lower(h["name"])))
    value = lambda n: F.get(F.filter("headers", lambda h: F.lower(h["name"]) == n), 0)["value"]
    posts = read_table(spark, base_dir, "browser_posts").withColumn("_names", F.filter(names, lambda n: n.isNotNull()))
    headers = F.coalesce(F.map_from_arrays("_names", F.transform("_names", value)), F.create_map().cast("map<string,string>"))
    return envelope_rows(posts.withColumn("headers", headers).drop("_names"))


def append_envelopes(posts: DataFrame, raw_table: str) -> None:
    """Append the envelope rows of ``posts`` to the raw event table folder (no-op for no posts)."""
    envelope_rows(posts).write.mode("append").parquet(raw_table)


def append_once(df: DataFrame, table: str, batch_id: str, id_col: str = "_batch_id") -> None:
    """Append a batch to a parquet table unless a batch with this id is already in it.

    Re-running a seeding or landing step with the same batch id adds nothing
    (plain appends double the funnel when a job is retried).
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        seen = spark.read.parquet(table).where(F.col(id_col) == F.lit(batch_id)).limit(1).count()
        if seen:
            return
    df.withColumn(id_col, F.lit(batch_id)).write.mode("append").parquet(table)
