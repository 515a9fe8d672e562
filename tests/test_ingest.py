"""Loading and cleaning line items from files, on rows the tests build."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from copurchase.sources import export

HEADER = "transaction_id,stock_code,product_name,quantity,date_time,sale_price,customer_id,country"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_export_round_trip_keeps_labels(spark, scratch):
    sets = spark.createDataFrame([(["MUG, BLUE", 'SAY "HI"'], 0.5, 2), ([], 0.1, 0)],
                                 "items array<string>, support double, itemset_length int")
    path = os.path.join(scratch, "sets")
    export.export_itemsets(sets, path)
    back = {r["itemsets"]: r["support"] for r in export.read_exported(spark, path).collect()}
    assert back['MUG, BLUE, SAY "HI"'] == 0.5


def test_export_of_empty_table_keeps_header(spark, scratch):
    empty = spark.createDataFrame([], "antecedents array<string>, consequents array<string>, "
                                      "support double, confidence double, lift double")
    path = os.path.join(scratch, "rules")
    export.export_rules(empty, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.splitlines()[0] == "antecedents,consequents,support,confidence,lift"
    assert spark.read.option("header", True).csv(path).columns == [
        "antecedents", "consequents", "support", "confidence", "lift"]
    assert F is not None


def _workbook(path, rows):
    """A minimal workbook with inline text cells."""
    import zipfile

    os.makedirs(os.path.dirname(path), exist_ok=True)
    cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) + "</row>" for row in rows)
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                         '<sheet name="a" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                    f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{cells}</sheetData></worksheet>')
