"""JSON documents as semi-structured values.

Bodies are repaired (a comma directly before ``}`` or ``]`` outside a string
is removed) and parsed into a VARIANT; typed fields are then read by path with
``try_variant_get``, which yields NULL for a missing path, a JSON null or a
value that does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col_of

# A JSON string literal (kept as is) or a comma followed by white space and a
# closing bracket (the comma is dropped).  The string part is written as an
# unrolled loop with possessive quantifiers, so very long strings are matched
# without deep backtracking recursion.
_STRING_OR_TRAILING_COMMA = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|,\s*+([}\]])'


def repair_trailing_commas(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), _STRING_OR_TRAILING_COMMA, "$1$2")


def parse_document(c: str | Column) -> Column:
    """Repaired text to VARIANT; NULL when it still does not parse."""
    return F.try_parse_json(repair_trailing_commas(c))


def field(doc: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(doc, path, type_name)


def date_field(doc: Column, path: str, fmt: str = "yyyy-MM-dd") -> Column:
    return F.try_to_date(F.try_variant_get(doc, path, "string"), fmt)


# Header fields of an order document: output name, JSON path, Spark type.
ORDER_HEADER_FIELDS = (
    ("order_id", "$.order_id", "bigint"),
    ("customer_id", "$.customer.id", "bigint"),
    ("customer_name", "$.customer.name", "string"),
    ("customer_email", "$.customer.email", "string"),
    ("total_amount", "$.total_amount", "decimal(10,2)"),
    ("payment_method", "$.payment_method", "string"),
)

# Fields of one element of an order's item list.
ORDER_ITEM_FIELDS = (
    ("product_name", "$.product_name", "string"),
    ("quantity", "$.quantity", "int"),
    ("price", "$.price", "decimal(10,2)"),
)


def order_header_columns(doc: Column) -> list[Column]:
    """Flat order and customer columns, customer fields prefixed."""
    cols = [field(doc, path, t).alias(name) for name, path, t in ORDER_HEADER_FIELDS]
    cols.insert(4, date_field(doc, "$.order_date").alias("order_date"))
    return cols


def items_array(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.items", "array<variant>")
