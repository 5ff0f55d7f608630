"""Schemas for all inputs. Codes, amounts and dates are read as strings and cast by the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
NUMBER = LongType()
FLAG = BooleanType()


class InputError(ValueError):
    """Raised when an input is missing or does not match its schema."""


@dataclass(frozen=True)
class InputSchema:
    """The columns of an input, plus its separator and headers when read as delimited text.

    ``row_no`` is a row's position in its source file and defines the order for all "first" and "last" logic.
    """

    columns: Mapping[str, DataType]
    separator: str = ","
    printed: Mapping[str, str] = field(default_factory=dict)
    """Maps a column name to its header in the source file, where the two differ."""

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def header(self, column: str) -> str:
        return self.printed.get(column, column.replace("_", " ")).upper()


INVOICE_LINES = InputSchema(
    {
        "row_no": NUMBER,
        "invoice_number": TEXT,
        "invoice_date": TEXT,
        "customer": TEXT,
        "salesperson": TEXT,
        "part_code": TEXT,
        "product_name": TEXT,
        "vendor_code": NUMBER,
        "qty_sold": NUMBER,
        "base_price": TEXT,
        "sold_for": TEXT,
        "cost": TEXT,
        "extended_price": TEXT,
        "extended_cost": TEXT,
        "total_gross_profit": TEXT,
        "margin": TEXT,
    },
    separator="\t",
    printed={
        "invoice_number": "INVOICE#",
        "customer": "BILL-TO",
        "part_code": "PART#",
        "vendor_code": "VENDOR",
        "margin": "MARGIN%",
    },
)

INVOICE_EXPORTS = InputSchema({"file_name": TEXT, "line_no": NUMBER, "line_text": TEXT})

STOCK_ITEMS = InputSchema(
    {
        "row_no": NUMBER,
        "part_code": TEXT,
        "product_name": TEXT,
        "case_pack": TEXT,
        "vendor_code": NUMBER,
        "vendor_name": TEXT,
        "category_name": TEXT,
        "sub_category_name": TEXT,
        "location": TEXT,
        "total_onhand": NUMBER,
        "cost": TEXT,
        "weighted_cost": TEXT,
        "price": TEXT,
        "discontinued": FLAG,
        "date_created": TEXT,
        "date_last_sold": TEXT,
    },
    separator="\t",
    printed={"case_pack": "DESCRIPTION"},
)

OPEN_POS = InputSchema(
    {
        "row_no": NUMBER,
        "part_code": TEXT,
        "product_name": TEXT,
        "active_po": TEXT,
        "date_ordered": TEXT,
        "qty_on_order": NUMBER,
        "outstanding": NUMBER,
        "days_on_order": NUMBER,
        "category": TEXT,
    },
    separator="\t",
    printed={
        "part_code": "PRODUCT#",
        "active_po": "P.O. REFERENCE",
        "qty_on_order": "ORIGINAL ORDER",
    },
)

PO_HISTORY = InputSchema(
    {
        "row_no": NUMBER,
        "po_number": TEXT,
        "po_date": TEXT,
        "shipper": TEXT,
        "dealer": TEXT,
        "part_code": TEXT,
        "product_name": TEXT,
        "qty_ordered": NUMBER,
    },
    separator="\t",
)

CUSTOMER_LIST = InputSchema(
    {"row_no": NUMBER, "customer": TEXT, "key_account": TEXT},
    printed={"customer": "BILL-TO"},
)

CHAIN_ASSORTMENTS = InputSchema({"list_name": TEXT, "part_code": TEXT})

VENDOR_STATUS = InputSchema(
    {
        "row_no": NUMBER,
        "part_code": TEXT,
        "product_name": TEXT,
        "status": TEXT,
        "start_date": TEXT,
        "end_date": TEXT,
        "vs_notes": TEXT,
    }
)

MONTHLY_SPECIALS = InputSchema({"row_no": NUMBER, "part_code": TEXT, "status": TEXT})

UNPOSTED_INVOICES = InputSchema(
    {"invoice_number": TEXT}, separator="\t", printed={"invoice_number": "ORDER_NUMBER"}
)

ALLOWANCE_RULES = InputSchema(
    {
        "row_no": NUMBER,
        "part_code": TEXT,
        "vendor_code": NUMBER,
        "case_pack": TEXT,
        "vintage": TEXT,
        "sell_price": TEXT,
        "da_qty": NUMBER,
        "da_amount": TEXT,
        "da_type": TEXT,
        "date_active": TEXT,
        "expiration": TEXT,
    },
    printed={"case_pack": "DESCRIPTION"},
)

VENDOR_INDEX = InputSchema(
    {"row_no": NUMBER, "vendor_code": NUMBER, "vendor_name": TEXT}
)

# Schema for a single chain's assortment list, or any other plain product list.
PRODUCT_LIST = InputSchema({"part_code": TEXT})

INPUT_SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "invoice_exports": INVOICE_EXPORTS,
    "stock_items": STOCK_ITEMS,
    "open_pos": OPEN_POS,
    "po_history": PO_HISTORY,
    "customer_list": CUSTOMER_LIST,
    "chain_assortments": CHAIN_ASSORTMENTS,
    "vendor_status": VENDOR_STATUS,
    "monthly_specials": MONTHLY_SPECIALS,
    "unposted_invoices": UNPOSTED_INVOICES,
    "allowance_rules": ALLOWANCE_RULES,
    "vendor_index": VENDOR_INDEX,
}
