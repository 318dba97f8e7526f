"""Invoice ingest: line checks, UUID de-duplication, status, facts and control rows.

Per file, every check is a column expression over the parsed row: invoice
lines stay an array, so classifying, validating and numbering the accepted
lines never shuffles.  The only shuffles are the UUID de-duplication (a
grouping by UUID within the batch, and a semi join of the stored UUIDs onto
the batch's UUIDs, so only matching stored keys travel).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petroledger.functions.rules import PRODUCT_CODES, PRODUCT_KEYWORDS, classify_product, parse_amount, shift_of
from petroledger.sources.invoices import concepts, file_name, invoice_headers, manifest_scan, parse_invoices

STATUS_PROCESSED = "procesado"
STATUS_DUPLICATE = "duplicado"
STATUS_ERROR = "error"
KIND_SALE = "venta"
KIND_PURCHASE = "compra"

# Reasons, in the order the checks run; the first failing one is reported.
REASON_MALFORMED = "malformed"
REASON_NO_UUID = "no_uuid"
REASON_KNOWN_UUID = "known_uuid"
REASON_BAD_DATE = "bad_date"
REASON_NO_CONCEPTOS = "no_conceptos"
REASON_BAD_NUMBER = "bad_number"

# Line reject reasons, in check order.
LINE_UNCLASSIFIED = "unclassified"
LINE_BAD_QUANTITY = "bad_quantity"
LINE_UNKNOWN_PRODUCT = "unknown_product"


def product_ids(products: DataFrame) -> Column:
    """Product name -> id map of the names a line can be classified as.

    A name held by several products gets the smallest of their ids; the active
    flag is ignored.
    """
    names = sorted({name for _, name in (*PRODUCT_KEYWORDS, *PRODUCT_CODES)})
    ids = products.filter(F.col("product_name").isin(names)).groupBy("product_name").agg(F.min("product_id").alias("id"))
    return ids.agg(F.map_from_entries(F.collect_list(F.struct("product_name", "id")))).scalar()


def _evaluate_line(c: Column, i: Column, ids: Column, use_product_codes: bool = False) -> Column:
    quantity = parse_amount(c["_Cantidad"])
    unit_price = parse_amount(c["_ValorUnitario"])
    amount = parse_amount(c["_Importe"])
    product = classify_product(c["_Descripcion"], c["_ClaveProdServ"] if use_product_codes else None)
    product_id = F.element_at(ids, product)
    reason = (
        F.when(product.isNull(), F.lit(LINE_UNCLASSIFIED))
        .when(F.coalesce(quantity <= 0, F.lit(False)), F.lit(LINE_BAD_QUANTITY))
        .when(product_id.isNull(), F.lit(LINE_UNKNOWN_PRODUCT))
    )
    return F.struct(
        (i + 1).cast("int").alias("position"),
        c["_Descripcion"].alias("description"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        amount.alias("amount"),
        (quantity.isNotNull() & unit_price.isNotNull() & amount.isNotNull()).alias("number_ok"),
        product.alias("product"),
        product_id.alias("product_id"),
        reason.alias("reason"),
    )


def with_lines(headers: DataFrame, products: DataFrame, use_product_codes: bool = False) -> DataFrame:
    """Add ``lines`` (every Concepto, evaluated) and ``accepted`` (fuel lines
    that become facts, in document order) to each parsed file.  With
    ``use_product_codes`` a fuel product code on the line decides first."""
    lines = F.transform(concepts(), lambda c, i: _evaluate_line(c, i, F.col("_product_ids"), use_product_codes))
    with_ids = headers.withColumn("_product_ids", product_ids(products))
    return with_ids.withColumn("lines", lines).withColumn(
        "accepted", F.filter("lines", lambda l: l["reason"].isNull())
    ).drop("_product_ids")


def known_uuids(batch_uuids: DataFrame, *stored: DataFrame) -> DataFrame:
    """Batch UUIDs that already occur in any stored table (exact strings).

    The stored tables contribute only their ``uuid`` column; their union is
    semi-joined once onto the batch's distinct UUIDs, so a small nightly batch
    becomes a broadcast filter over the stored scans and only matching keys
    are shuffled.
    """
    every = None
    for table in stored:
        u = table.select("uuid")
        every = u if every is None else every.unionByName(u)
    return every.join(batch_uuids, "uuid", "left_semi").distinct().withColumn("known_before", F.lit(True))


def file_status(files: DataFrame, known: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Status, reason and accepted-line count per file.

    A UUID is held by the first file, in ``order`` (default: path), that passes
    every check other than the duplicate check; earlier files with that UUID
    failed a later check and are errors, later ones are duplicates.  When the
    UUID was loaded before, every file with it is a duplicate.
    """
    order = order or ["path"]
    valid = (
        F.col("issued_at").isNotNull()
        & F.coalesce(F.col("has_conceptos"), F.lit(False))
        & F.coalesce(F.forall("lines", lambda l: l["number_ok"]), F.lit(False))
    )
    rank = F.struct(*[F.col(c) for c in order])
    f = files.withColumns({"_valid": F.coalesce(valid, F.lit(False)), "_rank": rank})
    holders = (
        f.filter(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(
            F.min("_rank").alias("_first_any"),
            F.min(F.when(F.col("_valid"), F.col("_rank"))).alias("_first_valid"),
        )
        .join(known, "uuid", "left")
        .withColumn("known_before", F.coalesce("known_before", F.lit(False)))
    )
    # Files without a UUID match nothing; a key of their own keeps them from
    # meeting in one task.
    key = F.coalesce("uuid", F.concat(F.lit("\0"), F.col("path")))
    j = f.withColumn("_key", key).join(holders.withColumnRenamed("uuid", "_key"), "_key", "left").drop("_key")
    first = F.when(F.col("known_before"), F.col("_first_any")).otherwise(F.col("_first_valid"))
    # Held only by an earlier file: a file that fails a later check before the
    # holder is an error, not a duplicate.
    duplicate = F.col("known_before") | (first.isNotNull() & (first < F.col("_rank")))
    reason = (
        F.when(~F.col("well_formed"), F.lit(REASON_MALFORMED))
        .when(F.col("uuid").isNull(), F.lit(REASON_NO_UUID))
        .when(duplicate, F.lit(REASON_KNOWN_UUID))
        .when(F.col("issued_at").isNull(), F.lit(REASON_BAD_DATE))
        .when(~F.col("has_conceptos"), F.lit(REASON_NO_CONCEPTOS))
        .when(~F.forall("lines", lambda l: l["number_ok"]), F.lit(REASON_BAD_NUMBER))
    )
    status = (
        F.when(F.col("reason").isNull(), F.lit(STATUS_PROCESSED))
        .when(F.col("reason") == REASON_KNOWN_UUID, F.lit(STATUS_DUPLICATE))
        .otherwise(F.lit(STATUS_ERROR))
    )
    line_count = F.when(F.col("status") == STATUS_PROCESSED, F.size("accepted")).otherwise(F.lit(0)).cast("bigint")
    first_path = first.getField("path")
    labelled = j.withColumns({"reason": reason, "first_in_batch": first_path, "duplicate": F.when(F.col("uuid").isNotNull(), duplicate)})
    return labelled.withColumn("status", status).withColumn("line_count", line_count).drop(
        "_valid", "_rank", "_first_any", "_first_valid"
    )


def evaluate_batch(
    files: DataFrame,
    folders: DataFrame,
    products: DataFrame,
    stored: list[DataFrame],
    order=None,
    materialize=None,
    use_product_codes: bool = False,
) -> DataFrame:
    """Every file of the manifest folders, parsed, checked and labelled.

    ``materialize`` (e.g. ``lambda df: df.checkpoint()``) stores the parsed
    files once, so a job that writes several outputs parses each file once.
    """
    scanned = manifest_scan(files, folders)
    parsed = with_lines(invoice_headers(parse_invoices(scanned)), products, use_product_codes)
    if materialize is not None:
        parsed = materialize(parsed)
    batch_uuids = parsed.filter(F.col("uuid").isNotNull()).select("uuid").distinct()
    return file_status(parsed, known_uuids(batch_uuids, *stored), order)


def ingest_result(batch: DataFrame) -> DataFrame:
    return batch.select("path", "kind", "station_id", "uuid", "status", "line_count")


def status_report(batch: DataFrame) -> DataFrame:
    return batch.select("path", "status", "reason")


def quarantine(batch: DataFrame) -> DataFrame:
    """Failed files with their reason and unchanged bytes."""
    return batch.filter(F.col("status") == STATUS_ERROR).select("path", "reason", "size_bytes", "content")


def control_rows(batch: DataFrame) -> DataFrame:
    """One control row per processed file, accepted-line count included."""
    return batch.filter(F.col("status") == STATUS_PROCESSED).select(
        "uuid", "kind", "station_id", file_name(F.col("path")).alias("file_name"), "status", "line_count"
    )


def _accepted_lines(batch: DataFrame, kind: str) -> DataFrame:
    return batch.filter((F.col("status") == STATUS_PROCESSED) & (F.col("kind") == kind)).select(
        "*", F.posexplode("accepted").alias("_pos", "_line")
    )


def sales_facts(batch: DataFrame) -> DataFrame:
    """Accepted fuel lines of processed sale invoices; the receiver is the customer."""
    return _accepted_lines(batch, KIND_SALE).select(
        "uuid",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "station_id",
        F.col("_line.product_id").alias("product_id"),
        "issued_at",
        F.to_date("issued_at").alias("date"),
        F.date_format("issued_at", "HH:mm:ss").alias("time"),
        shift_of(F.col("issued_at")).alias("shift"),
        F.col("_line.quantity").alias("litres"),
        F.col("_line.unit_price").alias("unit_price"),
        F.col("_line.amount").alias("subtotal"),
        F.col("_line.amount").alias("total"),
        F.col("receiver_tax_id").alias("customer_tax_id"),
        F.col("receiver_name").alias("customer_name"),
    )


def purchase_facts(batch: DataFrame) -> DataFrame:
    """Accepted fuel lines of processed purchase invoices; the issuer is the supplier."""
    return _accepted_lines(batch, KIND_PURCHASE).select(
        "uuid",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "station_id",
        F.col("_line.product_id").alias("product_id"),
        F.col("issued_at").alias("received_at"),
        F.to_date("issued_at").alias("date"),
        F.col("_line.quantity").alias("litres"),
        F.col("_line.unit_price").alias("unit_cost"),
        F.col("_line.amount").alias("subtotal"),
        F.col("_line.amount").alias("total"),
        F.col("issuer_tax_id").alias("supplier_tax_id"),
        F.col("issuer_name").alias("supplier_name"),
    )


def invoice_lines(headers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per Concepto of each well-formed file with Conceptos."""
    return (
        with_lines(headers, products)
        .select("path", F.explode("lines").alias("l"))
        .select("path", "l.position", "l.description", "l.quantity", "l.unit_price", "l.amount", "l.number_ok")
    )


def line_validation(batch: DataFrame) -> DataFrame:
    """Reject reason of each line of a processed file (NULL when it becomes a fact)."""
    return (
        batch.filter(F.col("status") == STATUS_PROCESSED)
        .select("path", F.explode("lines").alias("l"))
        .select("path", "l.position", "l.product", "l.reason")
    )


def classify_descriptions(headers: DataFrame) -> DataFrame:
    """Each distinct non-NULL line description with its product."""
    return (
        headers.select(F.explode(concepts()).alias("c"))
        .select(F.col("c._Descripcion").alias("description"))
        .filter(F.col("description").isNotNull())
        .distinct()
        .select("description", classify_product(F.col("description")).alias("product"))
    )


def ingest_stats(batch: DataFrame) -> DataFrame:
    """Processed, duplicate and error files and accepted lines per folder."""
    return batch.groupBy("folder").agg(
        F.count(F.when(F.col("status") == STATUS_PROCESSED, 1)).alias("processed"),
        F.count(F.when(F.col("status") == STATUS_DUPLICATE, 1)).alias("duplicates"),
        F.count(F.when(F.col("status") == STATUS_ERROR, 1)).alias("errors"),
        F.sum("line_count").cast("bigint").alias("lines"),
    )


def ingest_error_rate(batch: DataFrame, target_pct: float = 5.0) -> DataFrame:
    """Failed-file share per folder and overall against the target."""
    g = batch.rollup("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == STATUS_ERROR, 1)).alias("errors"),
        F.grouping("folder").alias("_g"),
    )
    pct = F.col("errors").cast("double") / F.col("files").cast("double") * 100
    return g.select(
        F.when(F.col("_g") == 0, F.col("folder")).alias("folder"),
        "files",
        "errors",
        pct.alias("error_pct"),
        (pct < F.lit(target_pct)).alias("within_target"),
    )


def dedup_report(batch: DataFrame) -> DataFrame:
    """Per file with a UUID: loaded before, holder in the batch, duplicate."""
    return batch.filter(F.col("uuid").isNotNull()).select(
        "path", "uuid", "known_before", "first_in_batch", "duplicate"
    )
