"""Column names and types of raw and clean invoice lines."""

from __future__ import annotations

from pyspark.sql.types import DecimalType, StringType, StructField, StructType

#: The eight text columns of a raw invoice-line export, in file order.
RAW_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

#: Fixed schema of raw lines; streamed files bind to it by position.
RAW_SCHEMA = StructType([StructField(name, StringType(), True) for name in RAW_COLUMNS])

#: The nine typed columns of the clean sales table, in table order.
CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "line_total",
)

#: Raw text columns that the clean table keeps unchanged, raw name -> clean name.
TEXT_RENAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "CustomerID": "customer_id",
    "Country": "country",
}

#: Unit price: exact, four decimal places, magnitude below 10^14.
PRICE_TYPE = DecimalType(18, 4)
#: Line amount rounded to pence.
LINE_TYPE = DecimalType(18, 2)
#: Unrounded line amount of the stream (quantity times unit price).
AMOUNT_TYPE = DecimalType(38, 4)
#: Summed and averaged money.
MONEY_TYPE = DecimalType(38, 2)
