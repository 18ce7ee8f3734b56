"""Integer codes for order statuses and payment types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status names and their integer codes, in code order.
STATUS_CODES: dict[str, int] = {
    "created": 1, "shipped": 2, "canceled": 3, "approved": 4, "processing": 5,
    "unavailable": 6, "delivered": 7, "invoiced": 8, "not_defined": 9,
}

# Payment type names and their integer codes, in code order.
PAYMENT_CODES: dict[str, int] = {
    "credit_card": 1, "voucher": 2, "boleto": 3, "debit_card": 4, "not_defined": 5,
}

# Rows of the order-status lookup table: codes 1-8 (code 9 has no row).
STATUS_LOOKUP_ROWS: list[tuple[int, str]] = [
    (1, "created"), (2, "shipped"), (3, "canceled"), (4, "approved"), (5, "processing"),
    (6, "unavailable"), (7, "delivered"), (8, "invoiced"),
]

# Rows of the payment-type lookup table; code 4 is spelled "debt_card" in the lookup.
PAYMENT_LOOKUP_ROWS: list[tuple[int, str]] = [
    (1, "credit_card"), (2, "voucher"), (3, "boleto"), (4, "debt_card"), (5, "not_defined"),
]


def normalized_label(col: str | Column) -> Column:
    """Label as compared: lower case with trailing spaces removed (leading spaces stay)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def label_is(col: str | Column, name: str) -> Column:
    """TRUE when the label matches ``name``; NULL for a NULL label."""
    return normalized_label(col) == F.lit(name)


def encode_expr(col: str | Column, mapping: Mapping[str, int]) -> Column:
    """Map a label to its integer code; an unknown or NULL label gives NULL."""
    norm = normalized_label(col)
    expr = None
    for name, code in mapping.items():
        expr = (F.when(norm == F.lit(name), F.lit(code)) if expr is None
                else expr.when(norm == F.lit(name), F.lit(code)))
    return expr.cast("int")
