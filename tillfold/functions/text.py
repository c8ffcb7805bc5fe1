"""Text column helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# U+2000 to U+200A (en quad to hair space), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# Runs of cased letters (upper, lower, title case) and runs of everything else.
CASED_RUNS = r"([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)"


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode whitespace; inner whitespace is kept.

    A character-set trim, so no regular expression runs per row.
    """
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c: Column) -> Column:
    """True for empty or whitespace-only text, null for null."""
    return strip_ws(c) == F.lit("")


def title_case(c: Column) -> Column:
    """Upper-case each cased letter that follows a non-cased character and
    lower-case the others, so ``rolls/buns 2nd`` becomes ``Rolls/Buns 2Nd``.

    ``initcap`` only restarts after spaces, so the text is cut into runs of
    cased letters and runs of other characters, and each run is capitalised
    on its own. Text of cased letters and spaces only needs no cutting, and text
    without letters that have a case, such as times, stays as it is.
    """
    runs = F.regexp_extract_all(c, F.lit(CASED_RUNS), 1)
    plain = F.when(c.rlike(r"^[\p{Lu}\p{Ll}\p{Lt} ]*+\z"), F.initcap(c)).when(F.upper(c) == F.lower(c), c)
    return plain.otherwise(F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def tidy_label(c: Column) -> Column:
    """A label in title case, without surrounding whitespace and with single
    spaces inside, so that ways of typing it agree; null if blank."""
    # Single spaces, the usual case, need no replacement.
    other = WHITESPACE.replace(" ", "")
    spaced = F.regexp_replace(strip_ws(c), f"[{WHITESPACE}]{{2,}}|[{other}]", " ")
    return F.nullif(title_case(spaced), F.lit(""))


def canonical_name(raw: str) -> str:
    """Canonical column name of a raw header: trimmed, lower-cased, aliased."""
    key = raw.strip().lower()
    return COLUMN_ALIASES.get(key, key)


# Header aliases used by the shop exports, lower-cased source name first.
COLUMN_ALIASES = {
    "member_number": "InvoiceNo",
    "invoiceno": "InvoiceNo",
    "date": "InvoiceDate",
    "invoicedate": "InvoiceDate",
    "itemdescription": "ProductName",
    "productname": "ProductName",
    "customerid": "CustomerID",
    "quantity": "Quantity",
    "unitprice": "UnitPrice",
    "totalamount": "TotalAmount",
}


def canonical_name_col(raw: Column) -> Column:
    """Column form of :func:`canonical_name`."""
    key = F.lower(strip_ws(raw))
    mapping = F.create_map(*[F.lit(x) for kv in COLUMN_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), key)
