"""Invoice files: listing, decoding and parsing of CFDI 3.3 and 4.0 XML.

Files come either from a stored listing (one row per file with its bytes, the
shape of Spark's ``binaryFile`` source) or straight from inbox folders.  The
XML is parsed with Spark's built-in ``from_xml``; encodings, namespaces and
numeric attributes are checked with column expressions, so a bad file only
marks its own row and never stops a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petroledger.functions.rules import parse_iso_datetime
from petroledger.session import ensure_checkpoint_dir

# Namespaces of the invoice root element by version, and the stamp namespace.
CFDI_NS_V4 = "http://www.sat.gob.mx/cfdi/4"
CFDI_NS_V3 = "http://www.sat.gob.mx/cfdi/3"
VERSION_4 = "4.0"

# Declared encodings read as ISO-8859-1, those that differ from it in a few
# characters (by codec name), and those read as UTF-8 (also the default when
# nothing is declared).  UTF-16 is told by its byte-order mark.  Any other
# declared encoding makes the file unreadable.
LATIN1_NAMES = ["ISO-8859-1", "ISO8859-1", "ISO_8859-1", "LATIN1", "LATIN-1", "L1"]
LATIN1_VARIANTS = {"WINDOWS-1252": "cp1252", "CP1252": "cp1252", "ISO-8859-15": "iso8859-15", "LATIN-9": "iso8859-15"}
UTF16_MARKS = ["FEFF", "FFFE"]
UTF8_NAMES = ["", "UTF-8", "UTF8", "US-ASCII", "ASCII"]

XML_SUFFIX = ".xml"

# Fields read from each invoice; attributes are kept as strings and validated
# afterwards.
INVOICE_SCHEMA = (
    "_Version string, _Fecha string, "
    "Emisor struct<_Rfc:string, _Nombre:string>, "
    "Receptor struct<_Rfc:string, _Nombre:string>, "
    "Conceptos array<struct<Concepto:array<struct<_Descripcion:string, _Cantidad:string, "
    "_ValorUnitario:string, _Importe:string, _ClaveProdServ:string>>>>, "
    "Complemento array<struct<TimbreFiscalDigital:struct<_UUID:string>>>, "
    "_corrupt_record string"
)
XML_OPTIONS = {"ignoreNamespace": "true", "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}

# Elements that count only in the invoice's own namespace.
OWN_ELEMENTS = "Emisor|Receptor|Conceptos|Concepto|Complemento"

# Parts of a document in which angle brackets are not markup, and its first tag.
NOT_MARKUP = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"
ROOT_TAG = r"^\s*(?:<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>\s*)?(<(?:[^<>\"']++|\"[^\"]*\"|'[^']*')+>)"

# Bytes of invoices that one task parses.
PARSE_BYTES = 32 * 1024 * 1024


def read_invoice_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """List ``*.xml`` files directly inside the given folders (not recursive),
    with their bytes, in the shape of the stored file listing."""
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*" + XML_SUFFIX)
        .option("recursiveFileLookup", "false")
        .load(folders)
    )
    return raw.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        F.col("length").alias("size_bytes"),
        "content",
    )


def land_invoice_files(spark: SparkSession, folders: list[str], listing_path: str) -> int:
    """Copy the ``*.xml`` files of inbox folders into a Parquet file listing,
    partitioned by arrival day, skipping paths already landed.

    Listing and opening many small files is the expensive part of reading an
    inbox; once landed, every later job reads a few large Parquet files.
    Returns the number of files added.
    """
    arriving = read_invoice_folders(spark, folders)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(listing_path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        arriving = arriving.join(spark.read.parquet(listing_path).select("path"), "path", "left_anti")
    ensure_checkpoint_dir(spark)
    new = arriving.withColumn("arrival_day", F.to_date("modification_time")).checkpoint(eager=True)
    n = new.count()
    if n:
        new.write.mode("append").partitionBy("arrival_day").parquet(listing_path)
    return n


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    """Folder path of a file URL of any scheme, without scheme and host, ending with ``/``."""
    return F.regexp_extract(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?(/.*/|/)[^/]*$", 1)


def busiest_folder(files: DataFrame, folders: DataFrame, kind: str = "venta") -> str | None:
    """The listed folder of ``kind`` holding the most invoice files (ties by
    name): the default folder to inspect when none is given."""
    top = (
        manifest_scan(files, folders)
        .filter(F.col("kind") == kind)
        .groupBy("folder")
        .count()
        .orderBy(F.desc("count"), "folder")
        .select("folder")
        .first()
    )
    return top[0] if top else None


def invoice_scan(files: DataFrame, folder: str) -> DataFrame:
    """Files directly inside ``folder`` whose name ends in ``.xml``."""
    return (
        files.filter(parent_folder(F.col("path")) == F.lit(folder))
        .filter(F.col("path").endswith(XML_SUFFIX))
        .select("path", file_name(F.col("path")).alias("file_name"), "size_bytes", "modification_time")
    )


def manifest_scan(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Files of every manifest folder in one scan, tagged with kind and station.

    Files in unlisted folders, in subfolders or not ending in ``.xml`` drop out
    in the equi-join on the parent folder.
    """
    listed = files.filter(F.col("path").endswith(XML_SUFFIX)).withColumn("folder", parent_folder(F.col("path")))
    return listed.join(folders.select("folder", "kind", "station_id"), "folder", "inner")


def spread_files(files: DataFrame) -> DataFrame:
    """Spread files by path before parsing, in partitions of bounded size.

    A stored listing may be a handful of large row groups; parsing is the
    expensive step, so files are hash-partitioned into an explicit number of
    partitions (which adaptive execution does not merge back): one per
    ``PARSE_BYTES`` of invoices, and at least one per core.
    """
    total = files.agg(F.sum("size_bytes")).first()[0] or 0
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(cores, -(-total // PARSE_BYTES), 1), "path")


def _declared_encoding(content: Column) -> Column:
    head = F.substring_index(content.cast("string"), "?>", 1)
    return F.upper(F.regexp_extract(head, r"^\x{FEFF}?\s*<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']", 1))


def _decode_variant(content: Column, codec: str) -> Column:
    """Decode a single-byte encoding by replacing the characters in which it differs from ISO-8859-1."""
    pairs = [(chr(b), bytes([b]).decode(codec, "ignore")) for b in range(0x80, 0x100)]
    differing = [(latin, own) for latin, own in pairs if own and own != latin]
    return F.translate(F.decode(content, "ISO-8859-1"), "".join(a for a, _ in differing), "".join(b for _, b in differing))


def decode_content(content: Column) -> tuple[Column, Column]:
    """Text of the file by its declared encoding, and whether it decoded cleanly.

    ISO-8859-1 maps every byte; UTF-8 must be valid.  A leading byte-order mark
    is dropped.
    """
    enc = _declared_encoding(content)
    as_utf8 = content.cast("string")
    text = F.when(F.hex(F.substring(content, 1, 2)).isin(*UTF16_MARKS), F.decode(content, "UTF-16"))
    for name, codec in LATIN1_VARIANTS.items():
        text = text.when(enc == name, _decode_variant(content, codec))
    text = (
        text.when(enc.isin(*LATIN1_NAMES), F.decode(content, "ISO-8859-1"))
        .when(enc.isin(*UTF8_NAMES), F.when(F.is_valid_utf8(as_utf8), as_utf8))
    )
    return F.regexp_replace(text, r"^\x{FEFF}", ""), text.isNotNull()


def _namespace(root_tag: Column, prefix: Column) -> Column:
    """The namespace that the root tag binds to ``prefix`` (empty: the default one)."""
    attr = F.when(prefix == "", F.lit("xmlns")).otherwise(F.concat(F.lit("xmlns:"), prefix))
    pattern = F.concat(F.lit(r"\s"), attr, F.lit(r"\s*=\s*[\"']([^\"']*)[\"']"))
    return F.call_function("regexp_extract", root_tag, pattern, F.lit(1))


def _ends_with_root(markup: Column, root_tag: Column) -> Column:
    """Whether nothing but white space follows the root element."""
    name = F.regexp_extract(root_tag, r"^<([^\s/>]+)", 1)
    last_closed = F.regexp_extract(F.substring_index(markup, "</", -1), r"^([^\s>]+)\s*>\s*\z", 1)
    second_root = F.concat(F.lit("</"), name, F.lit(r"\s*>\s*<"), name, F.lit(r"[\s/>]"))
    closed = (last_closed == name) & ~F.call_function("rlike", markup, second_root)
    return F.when(root_tag.endswith("/>"), markup.rlike(ROOT_TAG + r"\s*\z")).otherwise(closed)


def _own_elements_only(text: Column, prefix: Column) -> Column:
    """Rename the invoice elements whose prefix is not the root's, so that the
    parser, which ignores namespaces, does not take them for the invoice's own."""
    foreign = F.when(prefix == "", F.lit(r"(</?[\w.-]+:)")).otherwise(
        F.concat(F.lit("(</?(?!"), prefix, F.lit(r":)(?:[\w.-]+:)?)"))
    )
    return F.regexp_replace(text, F.concat(foreign, F.lit(rf"({OWN_ELEMENTS})(?=[\s/>])")), F.lit("$1foreign-$2"))


def parse_invoices(files: DataFrame) -> DataFrame:
    """Decode and parse each file once; adds the parsed struct ``x``,
    ``well_formed`` and ``ns_ok`` (elements are in the namespace the version
    selects).  An element belongs to the invoice when it has the root's prefix."""
    text, decoded = decode_content(F.col("content"))
    parsed = (
        spread_files(files)
        .withColumns({"_text": text, "_decoded": decoded})
        .withColumn("_markup", F.regexp_replace("_text", NOT_MARKUP, ""))
        .withColumn("_root", F.regexp_extract("_markup", ROOT_TAG, 1))
        .withColumn("_prefix", F.regexp_extract("_root", r"^<([^\s/>:]+):", 1))
        .withColumn("x", F.from_xml(_own_elements_only(F.col("_text"), F.col("_prefix")), INVOICE_SCHEMA, XML_OPTIONS))
    )
    well_formed = F.coalesce(
        F.col("_decoded")
        & (F.length("_root") > 0)
        & _ends_with_root(F.col("_markup"), F.col("_root"))
        & F.col("x").isNotNull()
        & F.col("x._corrupt_record").isNull(),
        F.lit(False),
    )
    expected = F.when(F.col("x._Version") == VERSION_4, F.lit(CFDI_NS_V4)).otherwise(F.lit(CFDI_NS_V3))
    ns_ok = well_formed & F.coalesce(_namespace(F.col("_root"), F.col("_prefix")) == expected, F.lit(False))
    return parsed.withColumns({"well_formed": well_formed, "ns_ok": ns_ok}).drop(
        "_text", "_decoded", "_markup", "_root", "_prefix"
    )


def concepts() -> Column:
    """The lines of a parsed invoice: those of its first ``Conceptos``, none without one."""
    lines = F.get(F.col("x.Conceptos"), F.lit(0))["Concepto"]
    return F.when(F.col("has_conceptos"), F.coalesce(lines, F.array()))


def _when_ok(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def invoice_headers(parsed: DataFrame) -> DataFrame:
    """Header fields of each parsed file; NULL where the file is not
    well-formed or the element is absent in the selected namespace."""
    wf, ns = F.col("well_formed"), F.col("ns_ok")
    # The stamp may stand in any of several Complemento elements.
    stamps = F.filter(F.col("x.Complemento.TimbreFiscalDigital._UUID"), lambda u: u.isNotNull())
    return parsed.select(
        "*",
        _when_ok(wf, F.col("x._Version")).alias("version"),
        _when_ok(ns, F.nullif(F.get(stamps, F.lit(0)), F.lit(""))).alias("uuid"),
        _when_ok(wf, parse_iso_datetime(F.col("x._Fecha"))).alias("issued_at"),
        _when_ok(ns, F.col("x.Emisor._Rfc")).alias("issuer_tax_id"),
        _when_ok(ns, F.col("x.Emisor._Nombre")).alias("issuer_name"),
        _when_ok(ns, F.col("x.Receptor._Rfc")).alias("receiver_tax_id"),
        _when_ok(ns, F.col("x.Receptor._Nombre")).alias("receiver_name"),
        _when_ok(wf, ns & F.col("x.Conceptos").isNotNull()).alias("has_conceptos"),
    )


HEADER_COLUMNS = [
    "path",
    "well_formed",
    "version",
    "uuid",
    "issued_at",
    "issuer_tax_id",
    "issuer_name",
    "receiver_tax_id",
    "receiver_name",
    "has_conceptos",
]
