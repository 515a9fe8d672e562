"""Item labels for invoice-style line items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing text value, used by cleaning and item labels.
UNKNOWN = "Unknown"


def invoice_item_label(stock_code: str | Column = "stock_code",
                       product_name: str | Column = "product_name") -> Column:
    """Label of an invoice line: ``<stock code> <name>``.

    A line without a stock code is labelled ``Unknown``; a line with a code but
    no name keeps the code and gets ``Unknown`` as the name. Text is kept
    exactly as stored (no trimming or case folding).
    """
    code = F.col(stock_code) if isinstance(stock_code, str) else stock_code
    name = F.col(product_name) if isinstance(product_name, str) else product_name
    return (F.when(code.isNull(), F.lit(UNKNOWN))
            .otherwise(F.concat(code, F.lit(" "), F.coalesce(name, F.lit(UNKNOWN)))))
