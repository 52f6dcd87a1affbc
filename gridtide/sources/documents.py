"""Parsing and validation of fetched documents.

A document table has one row per request, with the raw response in ``payload``. Each feed's parser
turns it into a *parsed* table with the same rows and two additional columns:

* ``reason``: the rejection reason ('http', 'empty', 'malformed' or 'invalid'), or null if valid;
* ``entries``: the array of parsed entries, meaningful only for valid documents.

A bad document therefore never fails a job, and a single pass yields both valid and rejected records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.cluster import repartition_across_cores
from gridtide.functions import evaluate_once

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "unfit",
}

_XML_MISC = r"(?>\s+|<\?.*?\?>|<!--.*?-->)*+"
_XML_DOCTYPE = r"<!DOCTYPE[^>\[]*+(?>\[.*?\]\s*)?>"
_XML_ROOT_NAME = (
    rf"(?s)\A\x{{FEFF}}?{_XML_MISC}(?>{_XML_DOCTYPE}{_XML_MISC})?<([^\s/>]++)"
)
_XML_LAST_TAG = rf"(?s)\A</[^>]++>{_XML_MISC}\z"
# Markup that could be mistaken for a tag. CDATA counts as text, so one letter is captured as a placeholder.
_XML_NON_TAG_MARKUP = rf"(?s)<!--.*?-->|<\?.*?\?>|<!\[(C)DATA\[.*?\]\]>|{_XML_DOCTYPE}"
_XML_TAG_REST = r"""(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""
_XML_TAG = f"<{_XML_TAG_REST}"


def parse_json_payload(documents: DataFrame, schema: str) -> DataFrame:
    """Parse the payload into ``document``, adding the flags ``well_formed`` and ``fits`` (matches the schema)."""
    envelope = F.col("envelope")
    return (
        repartition_across_cores(documents, "fetch_id")
        .withColumn("envelope", _parse_json_envelope(schema))
        .withColumns(
            {
                "document": F.get(envelope["documents"], 1),
                "fits": _has_single_object(envelope),
                # Only payloads that do not match the schema are parsed again, as a syntax check.
                "well_formed": _has_single_object(envelope) | _is_json_object(),
            }
        )
    )


def parse_xml_payload(documents: DataFrame, schema: str) -> DataFrame:
    """Parse the children of the payload's root element into ``document`` and add a ``well_formed`` flag."""
    return (
        repartition_across_cores(documents, "fetch_id")
        .withColumn(
            "document", F.from_xml("payload", f"{schema}, unfit string", _XML_OPTIONS)
        )
        .withColumn(
            "well_formed",
            F.col("document.unfit").isNull() & _has_single_root(F.col("payload")),
        )
    )


def validate_documents(documents: DataFrame, is_valid: Column) -> DataFrame:
    """Add the rejection ``reason``; ``is_valid`` is the feed-specific rule for well-formed documents."""
    reason = (
        F.when(~F.col("http_status").eqNullSafe(200), "http")
        .when(~F.col("payload").rlike(r"(?U)\S").eqNullSafe(True), "empty")
        .when(~F.col("well_formed").eqNullSafe(True), "malformed")
        .when(~is_valid.eqNullSafe(True), "invalid")
    )
    return documents.withColumn("reason", evaluate_once(reason)).drop(
        "envelope", "document", "fits", "well_formed"
    )


def explode_valid_entries(parsed: DataFrame) -> DataFrame:
    """Explode valid documents into one row per ``entry``, with its ``entry_no`` and the request columns."""
    # With a non-outer explode, Spark would infer a filter on the array size and parse again to evaluate it.
    entries = parsed.filter("reason IS NULL").select(
        "*", F.posexplode_outer("entries").alias("entry_no", "entry")
    )
    return entries.filter("entry_no IS NOT NULL").drop(
        "http_status", "payload", "reason", "entries"
    )


def get_rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the documents that failed validation, with their rejection ``reason``."""
    return parsed.filter("reason IS NOT NULL").drop("entries")


def get_latest_valid_documents(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most recently fetched valid document per key; keys with none get a row with null entries."""
    arrival_order = F.when(F.col("reason").isNull(), F.struct("fetched_at", "fetch_id"))
    latest = F.max_by(
        F.struct("fetch_id", "fetched_at", "reason", "entries"), arrival_order
    )
    return parsed.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def _has_single_root(xml: Column) -> Column:
    """Check that no content follows the root element, since Spark's XML reader stops at its closing tag.

    If the root name appears only in its opening and closing tags, a substring search finds the end of
    the element. Otherwise, fall back to tracking the nesting depth of all tags.
    """
    root = F.regexp_extract(xml, _XML_ROOT_NAME, 1)
    close_pos = F.instr(xml, F.format_string("</%s", root))
    name_occurs_twice = F.octet_length(xml) - F.octet_length(
        F.replace(xml, root)
    ) == 2 * F.octet_length(root)
    use_fast_path = (
        (close_pos > 0)
        & name_occurs_twice
        & xml.rlike(rf"{_XML_ROOT_NAME}{_XML_TAG_REST}(?<!/>)")
    )
    return F.when(
        use_fast_path, F.substr(xml, close_pos).rlike(_XML_LAST_TAG)
    ).otherwise(_root_closes_at_end(xml))


def _root_closes_at_end(xml: Column) -> Column:
    """Check that the last tag closes the first element and is followed only by whitespace."""

    def update_depth(depth: Column, tag: Column) -> Column:
        delta = (
            F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        )
        return (
            F.when(depth.isNull(), delta).when(depth > 0, depth + delta).otherwise(-1)
        )

    markup = F.regexp_replace(
        F.regexp_replace(xml, _XML_NON_TAG_MARKUP, "$1"), r"\s+\z", ""
    )
    depth = F.aggregate(
        F.regexp_extract_all(markup, F.lit(_XML_TAG), 0),
        F.lit(None).cast("int"),
        update_depth,
    )
    return (depth == 0) & markup.rlike(rf"{_XML_TAG}\z")


def _parse_json_envelope(schema: str) -> Column:
    """Parse the payload in an array between two sentinels to detect trailing content and unbalanced brackets.

    The sentinel holds the payload's hash. A payload cannot contain its own hash, so it cannot forge one.
    """
    sentinel = F.format_string('{"payload_seal":%d}', F.xxhash64("payload"))
    text = F.concat(
        F.lit('{"documents":['),
        sentinel,
        F.lit(","),
        "payload",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        text,
        f"documents array<struct<{schema}, payload_seal bigint>>, unfit string",
        _JSON_OPTIONS,
    )


def _has_single_object(envelope: Column) -> Column:
    before, document, after = (
        F.get(envelope["documents"], index) for index in range(3)
    )
    sentinels_match = (before["payload_seal"] == F.xxhash64("payload")) & (
        after["payload_seal"] == before["payload_seal"]
    )
    has_one_object = (F.size(envelope["documents"]) == 3) & document.isNotNull()
    return (envelope["unfit"].isNull() & sentinels_match & has_one_object).eqNullSafe(
        True
    )


def _is_json_object() -> Column:
    """Check JSON object syntax only. Passing the envelope as a lambda argument ensures it is parsed just once."""
    return F.exists(
        F.array(_parse_json_envelope("anything string")), _has_single_object
    )
