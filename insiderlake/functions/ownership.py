"""Reading the ownership document out of a full-text Form 4 submission.

A landed filing is the archive's full-text submission: an SGML-like envelope
(``<ACCEPTANCE-DATETIME>``, header lines) around an ``<XML>`` block that holds
one ``ownershipDocument``.  The envelope is not XML, so the document element
is cut out with a regular expression first and only that text goes through
Spark's built-in ``from_xml``.  Everything stays in the JVM.

Schema choices follow the document layout:

* Elements are arrays, because a repeated element read as a single value would
  keep only the last occurrence; where one value is meant, the first counts.
* Amount and date leaves appear either bare (``<transactionShares>100<...``)
  or nested (``<transactionShares><value>100</value>...``); they are read as
  ``struct<value, _VALUE>`` so both forms survive, and footnote children are
  ignored.
* Surrounding spaces are kept: tickers and names are taken verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leaf that may hold its text directly (_VALUE) or in a <value> child.
LEAF = "struct<value:string,_VALUE:string>"

TRANSACTION = (
    f"struct<transactionDate:{LEAF},"
    "transactionCoding:struct<transactionCode:string>,"
    f"transactionAmounts:struct<transactionShares:{LEAF},"
    f"transactionPricePerShare:{LEAF},"
    f"transactionAcquiredDisposedCode:{LEAF}>>"
)

# Only the parts of ownershipDocument the jobs read (column pruning for XML).
DOCUMENT_SCHEMA = (
    "documentType array<string>,"
    "periodOfReport array<string>,"
    "dateOfOriginalSubmission array<string>,"
    "issuer array<struct<issuerCik:array<string>,issuerTradingSymbol:array<string>>>,"
    "reportingOwner array<struct<"
    "reportingOwnerId:array<struct<rptOwnerCik:array<string>,rptOwnerName:array<string>>>,"
    "reportingOwnerRelationship:array<struct<isOfficer:array<string>,isDirector:array<string>,"
    "isTenPercentOwner:array<string>,officerTitle:array<string>>>>>,"
    f"nonDerivativeTable array<struct<nonDerivativeTransaction:array<{TRANSACTION}>>>,"
    f"derivativeTable array<struct<derivativeTransaction:array<{TRANSACTION}>>>,"
    "remarks array<string>,"
    "filingDate array<string>,"
    "_corrupt_record string"
)

_HELD = (
    f"struct<securityTitle:{LEAF},postTransactionAmounts:struct<sharesOwnedFollowingTransaction:{LEAF}>,"
    f"ownershipNature:struct<directOrIndirectOwnership:{LEAF},natureOfOwnership:{LEAF}>>"
)
# Lines as ``position_lines`` wraps them.
POSITIONS_SCHEMA = f"nonDerivativeTable array<struct<line:array<struct<nonDerivativeTransaction:{_HELD},nonDerivativeHolding:{_HELD}>>>>"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

# The first ownershipDocument element: complete, self-closing, or (when it
# never closes) everything from its start tag on, which then fails to parse.
_ELEMENT = r"(?s)<ownershipDocument(?:[\s>].*?</ownershipDocument\s*>|\s*/>|[\s>].*)"
# An '&' that does not start one of XML's five entities or a character reference.
_BARE_AMPERSAND = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"
# The same outside CDATA sections, where '&' is a plain character: the next
# section's end may not come before the next section's start.
_OUTSIDE_CDATA = r"(?!(?s:(?!<!\[CDATA\[).)*?\]\]>)"
_ENVELOPE_TAG = "<ACCEPTANCE-DATETIME>"


def raw_document(body: Column) -> Column:
    """Text of the first ownershipDocument element as landed; '' when there is none."""
    return F.regexp_extract(body, _ELEMENT, 0)


def has_document(raw: Column) -> Column:
    """True when ``raw_document`` found an element."""
    return F.coalesce(raw != "", F.lit(False))


def document_text(raw: Column) -> Column:
    """``raw_document`` with bare ampersands read as literal '&'; null without a document."""
    outside = F.regexp_replace(raw, _BARE_AMPERSAND + _OUTSIDE_CDATA, "&amp;")
    escaped = F.when(raw.contains("<![CDATA["), outside).otherwise(F.regexp_replace(raw, _BARE_AMPERSAND, "&amp;"))
    return F.when(has_document(raw), escaped)


def parse_document(raw: Column) -> Column:
    """Parsed ownershipDocument struct (see ``DOCUMENT_SCHEMA``) of a ``raw_document``, or null."""
    return F.from_xml(document_text(raw), DOCUMENT_SCHEMA, XML_OPTIONS)


def position_lines(body: Column) -> Column:
    """Non-derivative transactions and holdings of a submission's document, together in document order.

    Parsing sorts elements by name, so each is first wrapped in a ``line``
    element.  Tags that do not match still do not match afterwards.
    """
    text = document_text(raw_document(body))
    opened = F.regexp_replace(text, r"(<nonDerivative(?:Transaction|Holding)(?:\s[^>]*)?(?<!/)>)", "<line>$1")
    wrapped = F.regexp_replace(opened, r"(</nonDerivative(?:Transaction|Holding)\s*>)", "$1</line>")
    tables = F.from_xml(wrapped, POSITIONS_SCHEMA, {"ignoreSurroundingSpaces": "false"})["nonDerivativeTable"]
    lines = F.flatten(F.filter(tables["line"], lambda found: found.isNotNull()))
    return F.transform(lines, lambda line: F.coalesce(line["nonDerivativeTransaction"], line["nonDerivativeHolding"]))


def envelope_time_text(body: Column) -> Column:
    """Digits after the first ``<ACCEPTANCE-DATETIME>`` tag and optional spaces.

    Null when the tag is absent; empty text when no digits follow it.
    """
    return F.when(
        F.coalesce(body.contains(_ENVELOPE_TAG), F.lit(False)),
        F.regexp_extract(body, r"<ACCEPTANCE-DATETIME>\s*([0-9]*)", 1),
    )


def transactions(kind: str) -> Column:
    """All transactions of the ``nonDerivative`` or ``derivative`` tables of ``doc``, in document order."""
    tables = F.filter(F.col(f"doc.{kind}Table.{kind}Transaction"), lambda found: found.isNotNull())
    return F.flatten(tables)


def filed_date_text(body: Column) -> Column:
    """Digits of the envelope's ``FILED AS OF DATE``; null without eight of them."""
    return F.nullif(F.regexp_extract(body, r"FILED AS OF DATE:\s*([0-9]{8})", 1), F.lit(""))


def first(*path: str, of: Column | None = None) -> Column:
    """The first element at each step of ``path`` below ``doc`` (or below ``of``); null where there is none."""
    at = F.col("doc") if of is None else of
    for name in path:
        at = F.get(at[name], 0)
    return at


def first_ticker() -> Column:
    """The first ticker of the first issuer of ``doc``; null without one."""
    return first("issuer", "issuerTradingSymbol")


def first_owner_name() -> Column:
    """Name of the first reporting owner of ``doc``; null without one."""
    return first("reportingOwner", "reportingOwnerId", "rptOwnerName")


def leaf_text(leaf: Column) -> Column:
    """Text of an amount/date leaf: its ``value`` child if present, else its own text.

    An element that is present but empty gives ''; an absent one gives null.
    """
    return F.when(leaf.isNotNull(), F.coalesce(leaf["value"], leaf["_VALUE"], F.lit("")))
