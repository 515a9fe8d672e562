"""Column expressions shared by the operators; all run inside the JVM."""

from copurchase.functions.labels import invoice_item_label, UNKNOWN
from copurchase.functions.sets import clean_set, set_label

__all__ = ["invoice_item_label", "UNKNOWN", "clean_set", "set_label"]
