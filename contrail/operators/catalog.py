"""Versioned product catalogs: snapshots -> versions, items, prices, diffs.

A catalog arrives as one whole JSON document per uploaded file. A version is
identified by the hash of the document's canonical JSON (keys sorted at every
depth, no white space), so a re-upload with reordered keys or different
indentation is the same version. Versions are ordered by effective date and
then by detection time, taken from the ``ts=`` folder of the upload path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail import schemas
from contrail.functions import canonical_json, path_value
from contrail.operators.core import bounded_broadcast, latest_per_key
from contrail.session import checkpoint_root

CHANGE_ADDED = "ADDED"
CHANGE_REMOVED = "REMOVED"
CHANGE_CHANGED = "CHANGED"
CHANGE_UNCHANGED = "UNCHANGED"


def content_hash(content: Column | str) -> Column:
    """32-hex-character version hash: MD5 of the canonical JSON text."""
    return F.md5(canonical_json(content))


def content_sha256(content: Column | str) -> Column:
    """SHA-256 (lower-case hex) of the canonical JSON text, for upload dedupe."""
    return F.sha2(canonical_json(content), 256)


def detected_ts(path: Column | str) -> Column:
    """Detection time from the ``ts=`` folder; NULL when absent or not a timestamp."""
    return path_value(path, "ts").try_cast("timestamp_ntz")


def is_document(content: Column | str) -> Column:
    """Whether a text is one valid JSON object, and nothing else, that names no key twice in one object."""
    text = F.col(content) if isinstance(content, str) else content
    # its own hash, which no text can hold, must follow it as the next element of an array
    follows = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))), "$[1]", "string")
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (follows == F.md5(text)), F.lit(False))


def _document(content: Column | str) -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.from_json(c, schemas.CATALOG_DOCUMENT)


def catalog_versions(docs: DataFrame) -> DataFrame:
    """One row per uploaded file: type, effective date, hash, file path, detection time."""
    doc = _document("content")
    return docs.select(
        doc["type"].alias("catalog_type"),
        doc["effectiveDate"].try_cast("timestamp_ntz").alias("effective_date"),
        content_hash("content").alias("catalog_hash"),
        F.col("file_path").alias("filename"),
        detected_ts("file_path").alias("detected_ts"),
    )


def catalog_items(docs: DataFrame, with_source: bool = False) -> DataFrame:
    """One row per element of every document's ``items``; phases stay nested.

    A re-uploaded document contributes its items again. ``with_source`` adds
    the file path and the item's position in the document.
    """
    # hashed and parsed once per document, before its items become rows
    parsed = docs.select(content_hash("content").alias("catalog_hash"), "file_path", _document("content")["items"].alias("items"))
    exploded = parsed.select("catalog_hash", "file_path", F.posexplode("items").alias("item_pos", "item"))
    cols = [
        "catalog_hash",
        F.col("item.name").alias("item_name"),
        F.col("item.prettyName").alias("item_pretty_name"),
        F.col("item.visible").alias("visible"),
        F.col("item.product").alias("product_code"),
        F.col("item.priceList").alias("price_list"),
        F.col("item.quota.limit").alias("quota_limit"),
        F.col("item.phases").alias("phases"),
    ]
    if with_source:
        cols += ["file_path", "item_pos"]
    return exploded.select(*cols)


def split_price(price: Column | str) -> tuple[Column, Column]:
    """``'CUR 1234.00'`` -> (currency, decimal(18,2) amount); split on each single space."""
    p = F.col(price) if isinstance(price, str) else price
    currency = F.trim(F.split_part(p, F.lit(" "), F.lit(1)))
    amount = F.trim(F.split_part(p, F.lit(" "), F.lit(2))).try_cast("decimal(18,2)")
    return currency, amount


def catalog_prices(items: DataFrame) -> DataFrame:
    """One row per item, phase and price string; an unparsable amount is NULL."""
    rows = (
        items.select("catalog_hash", "item_name", F.explode("phases").alias("phase"))
        .select("catalog_hash", "item_name", F.col("phase.billingPeriod").alias("billing_period"),
                F.explode("phase.recurringPrice.prices").alias("price"))
    )
    currency, amount = split_price("price")
    return rows.select("catalog_hash", "item_name", "billing_period", currency.alias("currency"),
                       amount.alias("amount"))


def _version_order() -> list[Column]:
    return [F.col("effective_date").desc_nulls_last(), F.col("detected_ts").desc_nulls_last()]


def latest_versions(versions: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` newest versions by effective date, then detection time, numbered ``rn``.

    Planned as a global top-k (each task keeps its own ``n`` best rows), so
    only ``n`` rows per task reach the final merge. Where versions tie, the
    greatest file name comes first.
    """
    top = versions.orderBy(*_version_order(), F.col("filename").desc()).limit(n)
    w = Window.orderBy(*_version_order(), F.col("filename").desc())
    return top.withColumn("rn", F.row_number().over(w).cast("int"))


def current_catalog(versions: DataFrame) -> DataFrame:
    """The currently effective version (a future effective date is not excluded)."""
    return latest_versions(versions, 1).select("catalog_type", "effective_date", "catalog_hash", "filename",
                                               "detected_ts", "rn")


def prices_of_version(prices: DataFrame, version: DataFrame) -> DataFrame:
    """Price rows whose hash is one of ``version``'s hashes (a semi-join)."""
    return prices.join(F.broadcast(version.select("catalog_hash").distinct()), "catalog_hash", "left_semi")


def _diff_sides(versions: DataFrame, prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    top = latest_versions(versions, 2).select("rn", "catalog_hash")
    cur = prices_of_version(prices, top.where("rn = 1"))
    prev = prices_of_version(prices, top.where("rn = 2"))
    return cur, prev


def catalog_price_diff(versions: DataFrame, prices: DataFrame, with_keys: bool = False) -> DataFrame:
    """Price differences between the current (rn 1) and previous (rn 2) versions.

    A full outer join on (item, currency, period) where NULL keys never match.
    The first rule wins: no current amount is REMOVED, no previous amount is
    ADDED, unequal amounts are CHANGED, else UNCHANGED.
    """
    cur, prev = _diff_sides(versions, prices)
    c = cur.select(*[F.col(k).alias(f"c_{k}") for k in ("item_name", "currency", "billing_period", "amount")])
    p = prev.select(*[F.col(k).alias(f"p_{k}") for k in ("item_name", "currency", "billing_period", "amount")])
    cond = ((F.col("c_item_name") == F.col("p_item_name")) & (F.col("c_currency") == F.col("p_currency"))
            & (F.col("c_billing_period") == F.col("p_billing_period")))
    joined = c.join(p, cond, "full_outer")
    change = (F.when(F.col("c_amount").isNull(), F.lit(CHANGE_REMOVED))
              .when(F.col("p_amount").isNull(), F.lit(CHANGE_ADDED))
              .when(F.col("c_amount") != F.col("p_amount"), F.lit(CHANGE_CHANGED))
              .otherwise(F.lit(CHANGE_UNCHANGED)))
    cols = [F.coalesce("c_item_name", "p_item_name").alias("item_name"),
            F.col("p_amount").alias("previous_amount"), F.col("c_amount").alias("current_amount"),
            change.alias("change_type")]
    if with_keys:
        cols += [F.coalesce("c_currency", "p_currency").alias("currency"),
                 F.coalesce("c_billing_period", "p_billing_period").alias("billing_period")]
    return joined.select(*cols)


def catalog_changes(versions: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Price and quota changes between the last two versions, as alert input.

    ``items`` must carry ``file_path`` and ``item_pos``: an item listed more
    than once in a version counts with its first listing.
    """
    price_rows = (
        catalog_price_diff(versions, prices, with_keys=True).where(F.col("change_type") != CHANGE_UNCHANGED)
        .select(F.lit("price").alias("kind"), "item_name", "currency", "billing_period", "previous_amount",
                "current_amount", "change_type",
                F.lit(None).cast("bigint").alias("previous_quota"), F.lit(None).cast("bigint").alias("current_quota"))
    )
    top = latest_versions(versions, 2).select("rn", "catalog_hash")

    def first_listing(rn: int) -> DataFrame:
        rows = items.join(F.broadcast(top.where(F.col("rn") == rn).select("catalog_hash")), "catalog_hash",
                          "left_semi").where(F.col("item_name").isNotNull())
        return latest_per_key(rows, ["item_name"], [F.col("file_path"), F.col("item_pos")],
                              payload=["quota_limit"], largest=False)

    cur = first_listing(1).select("item_name", F.col("quota_limit").alias("current_quota"))
    prev = first_listing(2).select("item_name", F.col("quota_limit").alias("previous_quota"))
    quota_rows = (
        cur.join(prev, "item_name", "inner")
        .where(~F.col("current_quota").eqNullSafe(F.col("previous_quota")))
        .select(F.lit("quota").alias("kind"), "item_name",
                F.lit(None).cast("string").alias("currency"), F.lit(None).cast("string").alias("billing_period"),
                F.lit(None).cast("decimal(18,2)").alias("previous_amount"),
                F.lit(None).cast("decimal(18,2)").alias("current_amount"),
                F.lit(None).cast("string").alias("change_type"), "previous_quota", "current_quota")
    )
    return price_rows.unionByName(quota_rows)


def _upload_order(ts: str = "detected_ts", path: str = "file_path") -> list[Column]:
    """Ascending upload order: detection time with NULL last, then path."""
    return [F.col(ts).isNull(), F.col(ts), F.col(path)]


def earliest_uploads(uploads: DataFrame) -> DataFrame:
    """The first upload of each content, from (content_sha256, file_path, detected_ts)."""
    first = latest_per_key(uploads, ["content_sha256"], _upload_order(), payload=["file_path", "detected_ts"], largest=False)
    return first.select("content_sha256", "file_path", "detected_ts")


def new_snapshots(incoming: DataFrame, history: DataFrame | None = None, against: str = "all") -> DataFrame:
    """Uploads whose canonical content is new, earliest file per content.

    ``incoming`` has ``file_path`` and ``content``; ``history`` (optional) has
    ``content_sha256`` of already recorded versions, which are skipped.

    With ``against="all"`` (default) a content is new only if it was never
    seen, so a revert to an older content is not recorded again. With
    ``against="previous"`` an upload is recorded whenever its content differs
    from the immediately preceding upload (in upload order), so A -> B -> A
    records A twice; this orders one metadata row per uploaded file.
    """
    rows = incoming.select(content_sha256("content").alias("content_sha256"), "file_path",
                           detected_ts("file_path").alias("detected_ts"))
    if against == "previous":
        w = Window.orderBy(*_upload_order())
        changed = rows.withColumn("_prev", F.lag("content_sha256").over(w)).where(
            ~F.col("content_sha256").eqNullSafe(F.col("_prev")))
        return changed.select("content_sha256", "file_path", "detected_ts")
    if against != "all":
        raise ValueError("against must be 'all' or 'previous'")
    earliest = earliest_uploads(rows)
    if history is not None:
        earliest = earliest.join(history.select("content_sha256"), "content_sha256", "left_anti")
    return earliest.select("content_sha256", "file_path", "detected_ts")


def catalog_reverts(versions: DataFrame) -> DataFrame:
    """Uploads restoring a content seen before, after a different version came in between.

    Uploads are ordered by detection time (undated ones excluded), then path:
    within each day, with the last content of the day before carried over. Only
    that step orders all days, one row each.
    """
    dated = (versions.where(F.col("detected_ts").isNotNull()).select("filename", "detected_ts", "catalog_hash")
             .withColumn("_day", F.to_date("detected_ts")))
    first = latest_per_key(dated, ["catalog_hash"], [F.col("detected_ts"), F.col("filename")],
                           payload=["filename"], largest=False).withColumnRenamed("filename", "first_seen_filename")
    last = latest_per_key(dated, ["_day"], [F.col("detected_ts"), F.col("filename")], payload=["catalog_hash"])
    carried = last.select("_day", F.lag("catalog_hash").over(Window.orderBy("_day")).alias("_carried"))
    within = F.lag("catalog_hash").over(Window.partitionBy("_day").orderBy("detected_ts", "filename"))
    return (
        dated.withColumn("_within", within).join(carried, "_day").join(first, "catalog_hash")
        .where((F.col("filename") != F.col("first_seen_filename"))
               & ~F.col("catalog_hash").eqNullSafe(F.coalesce("_within", "_carried")))
        .select("filename", "detected_ts", "catalog_hash", "first_seen_filename")
    )


#: Levels of nesting that one pass over the documents follows; deeper ones take another.
LEVELS = 12


def _one_level(values: DataFrame) -> DataFrame:
    """Replace each ``value`` by what stands in it, adding a step to ``steps``; one without content becomes NULL."""
    inside = values.sparkSession.tvf.variant_explode_outer(F.col("outside").outer())
    step = F.when(F.col("key").isNotNull(), F.concat(F.lit("."), "key")).when(F.col("pos").isNotNull(), F.lit("[]"))
    steps = F.when(step.isNull(), F.col("steps")).otherwise(F.concat("steps", F.array(step)))
    return values.withColumnRenamed("value", "outside").lateralJoin(inside).select("upload", steps.alias("steps"), "value")


def first_uploads_of_paths(docs: DataFrame) -> DataFrame:
    """(path, file_path, detected_ts): every key path (``a.b``, array elements as ``[]``) and the first upload that has it.

    Documents are taken apart level by level until nothing is nested. Only the
    first upload of each distinct path leaves a task. A document that is no valid
    JSON has no paths; the observed metric ``catalog_documents`` counts those.
    """
    checkpoint_root(docs.sparkSession)
    upload = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(_upload_order())])
    values = docs.select("file_path", detected_ts("file_path").alias("detected_ts"), F.try_parse_json("content").alias("value"))
    values = values.observe("catalog_documents", F.count("*").alias("documents"), F.count_if(F.col("value").isNull()).alias("unparsed"))
    values = values.select(upload.alias("upload"), F.array().cast("array<string>").alias("steps"), "value")
    found = None
    while True:
        for _ in range(LEVELS):
            values = _one_level(values)
        seen = values.groupBy("steps").agg(F.min("upload").alias("upload"), F.count("value").alias("deeper")).checkpoint()
        found = seen if found is None else found.union(seen)
        if seen.where("deeper > 0").isEmpty():
            break
        values = values.where("value IS NOT NULL").checkpoint()
    # each path stands for all paths that lead to it
    above = found.select("upload", F.explode(F.transform(F.sequence(F.lit(0), F.size("steps")), lambda n: F.slice("steps", F.lit(1), n))).alias("steps"))
    keys = above.where(F.try_element_at("steps", F.lit(-1)).startswith("."))
    path = F.regexp_replace(F.array_join("steps", ""), r"^\.", "")
    first = keys.groupBy(path.alias("path")).agg(F.min("upload").alias("upload"))
    return first.select("path", F.col("upload.o2").alias("file_path"), F.col("upload.o1").alias("detected_ts"))


def schema_drift(docs: DataFrame, known_paths: DataFrame | None = None) -> DataFrame:
    """Key paths that first appear after the first upload, with where they appeared.

    Each path keeps the earliest upload that contains it, and paths that the
    first upload has are dropped. ``known_paths`` (a ``path`` column, such as
    paths already reviewed) are left out as well.
    """
    first_seen = first_uploads_of_paths(docs)
    files = docs.select("file_path", detected_ts("file_path").alias("detected_ts"))
    first = files.agg(F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(_upload_order())])).alias("first")).first().first
    drift = first_seen.where(F.lit(False) if first is None else F.col("file_path") != F.lit(first[-1]))
    if known_paths is not None:
        drift = drift.join(known_paths.select("path"), "path", "left_anti")
    return drift.select("path", F.col("file_path").alias("first_file"),
                        F.col("detected_ts").alias("first_detected_ts"))


def catalog_checks(items: DataFrame, prices: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """Three data checks with failure counts: not_null, unique, accepted_currency."""
    not_null = items.select(F.count_if(F.col("catalog_hash").isNull() | F.col("item_name").isNull())
                            .alias("failures")).select(F.lit("not_null").alias("check_name"), "failures")
    unique = (
        items.where(F.col("catalog_hash").isNotNull() & F.col("item_name").isNotNull())
        .groupBy("catalog_hash", "item_name").count().where("count > 1")
        .select(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("unique").alias("check_name"), "failures")
    )
    codes = bounded_broadcast(currency_codes.select(F.col("code").alias("currency")))
    accepted = (
        prices.where(F.col("currency").isNotNull()).join(codes, "currency", "left_anti")
        .select(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("accepted_currency").alias("check_name"), "failures")
    )
    return not_null.unionByName(unique).unionByName(accepted)


def item_price_history(versions: DataFrame, prices: DataFrame) -> DataFrame:
    """Each item's price per currency and period across the distinct versions over time."""
    earliest = latest_per_key(
        versions, ["catalog_hash"], [F.col("detected_ts").isNull(), F.col("detected_ts"), F.col("filename")],
        payload=["effective_date", "detected_ts"], largest=False)
    distinct_prices = (prices.where(F.col("item_name").isNotNull())
                       .select("catalog_hash", "item_name", "currency", "billing_period", "amount").distinct())
    return distinct_prices.join(earliest, "catalog_hash").select(
        "item_name", "currency", "billing_period", "catalog_hash", "effective_date", "detected_ts", "amount")


def plan_dimension(docs: DataFrame) -> DataFrame:
    """Each plan's attributes with the period in which they applied.

    The last upload for an effective date counts, and applies until the next
    date. A new row begins when an attribute changes or a plan returns.
    """
    dated = catalog_versions(docs).where(F.col("effective_date").isNotNull())
    counting = latest_per_key(dated, ["effective_date"], [F.col("detected_ts"), F.col("filename")], payload=["filename"])
    order = Window.orderBy("effective_date")  # one row per effective date
    counting = counting.select("filename", "effective_date", F.row_number().over(order).alias("version"), F.lead("effective_date").over(order).alias("until"))
    parsed = docs.join(counting.withColumnRenamed("filename", "file_path"), "file_path").select("version", "effective_date", "until", _document("content").alias("d"))
    items = (parsed.select("version", "effective_date", "until", F.col("d.products").alias("products"), F.posexplode("d.items").alias("at", "item"))
             .where(F.col("item.name").isNotNull()))
    product = F.get(F.filter("products", lambda p: p["name"] == F.col("item.product")), F.lit(0))
    plans = items.select(
        "version", "effective_date", "until", "at", F.col("item.name").alias("item_name"),
        F.struct(F.col("item.prettyName").alias("item_pretty_name"), F.col("item.visible").alias("visible"), F.col("item.product").alias("product_code"),
                 F.col("item.priceList").alias("price_list"), F.col("item.quota.limit").alias("quota_limit"), product["category"].alias("product_category"),
                 product["network"].alias("network"), product["tripType"].alias("trip_type")).alias("plan"))
    plans = latest_per_key(plans, ["item_name", "version"], [F.col("at")], payload=["effective_date", "until", "plan"], largest=False)
    history = Window.partitionBy("item_name").orderBy("version")
    same = (F.lag("version").over(history) == F.col("version") - 1) & F.lag("plan").over(history).eqNullSafe(F.col("plan"))
    runs = plans.withColumn("begins", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("begins").over(history))
    return (runs.groupBy("item_name", "run").agg(F.min("effective_date").alias("valid_from"), F.max_by("until", "version").alias("valid_to"), F.min_by("plan", "version").alias("plan"))
            .select("item_name", "valid_from", "valid_to", "plan.*"))


def billed_price_check(renewals: DataFrame, docs: DataFrame) -> DataFrame:
    """Each renewal's amount against the prices of the catalog in force on its recognition date."""
    versions = catalog_versions(docs).where(F.col("effective_date").isNotNull()).withColumn("day", F.to_date("effective_date"))
    by_day = latest_per_key(versions, ["day"], [F.col("effective_date"), F.col("detected_ts"), F.col("filename")], payload=["effective_date", "filename"])
    days = renewals.select(F.col("recognition_date").alias("day")).where("day IS NOT NULL").union(by_day.select("day")).distinct()
    past = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    in_force = days.join(by_day, "day", "left").select(F.col("day").alias("recognition_date"), *(
        F.last(c, ignorenulls=True).over(past).alias(a) for c, a in (("effective_date", "catalog_effective_date"), ("filename", "file_path"))))
    phases = catalog_items(docs, with_source=True).select("file_path", F.col("product_code").alias("base_product"), F.explode("phases").alias("phase"))
    currency, amount = split_price("price")
    listed = (phases.select("file_path", "base_product", F.col("phase.billingPeriod").alias("billing_period"), F.explode("phase.recurringPrice.prices").alias("price"))
              .select("file_path", "base_product", "billing_period", currency.alias("currency_native"), amount.alias("amount")).where("amount IS NOT NULL")
              .groupBy("file_path", "base_product", "billing_period", "currency_native")
              .agg(F.min("amount").alias("lowest_price"), F.max("amount").alias("highest_price"), F.collect_set("amount").alias("amounts")))
    found = renewals.join(in_force, "recognition_date", "left").join(listed, ["file_path", "base_product", "billing_period", "currency_native"], "left")
    status = (F.when(F.col("file_path").isNull(), "no_catalog").when(F.col("amounts").isNull(), "not_listed")
              .when(F.array_contains("amounts", F.col("amount_native")), "listed").otherwise("off_price"))
    return found.select("event_id", "client_code", "base_product", "billing_period", "currency_native", "amount_native", "recognition_date",
                        "catalog_effective_date", "lowest_price", "highest_price", status.alias("status"))
