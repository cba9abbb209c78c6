"""Cells and headers of uploads against values written out by hand."""

import datetime as dt

from candyfloss.functions.cleansing import clean_phone, parse_number
from candyfloss.operators import imports
from candyfloss.sources.tables import schema_of

NUMBERS = {
    None: 0, "": 0, "n/a": 0, "12": 12, "1 234,56": 1234.56, "1 234,56 руб.": 1234.56, "1,234.56": 1.234,
    "-7,5": -7.5, "+3": 3, ".5": 0.5, "5.": 5, "1e3": 1000, "2e": 2, "руб. 10": 0, "1,2,3": 1.2, "--5": 0,
    "\t8 000 ": 8000, "0,00": 0,
}
PHONES = {
    None: None, "": None, "call me": None, "123-45-67": None, "900 123-45-67": "9001234567",
    "8 (900) 123-45-67": "79001234567", "+7 900 123 45 67": "79001234567", "89001234": None,
    "88001234567": "78001234567", "8900123456": "8900123456", "+375 29 123-45-67": "375291234567",
}
# Header line, and the header cell that each field is read from.
SALES_HEADERS = {
    "date;amount": {"date": "date", "amount": "amount"},
    " Дата ;СУММА;Телефон;x": {"date": " Дата ", "amount": "СУММА", "phone": "Телефон"},
    "выручка;sum;дата продажи;Дата": {"amount": "выручка", "date": "Дата"},
    "qty,Promo,промокод,date,sku": {"quantity": "qty", "promo_code": "Promo", "date": "date", "product_id": "sku"},
    "nothing;known": {},
}


def test_numbers_and_phones(spark):
    cells = spark.createDataFrame([(c,) for c in [*NUMBERS, *PHONES]], "cell string").select(
        "cell", parse_number("cell").alias("number"), clean_phone("cell").alias("phone")).collect()
    got = {r["cell"]: r for r in cells}
    assert {c: got[c]["number"] for c in NUMBERS} == NUMBERS
    assert {c: got[c]["phone"] for c in PHONES} == PHONES


def test_headers(spark):
    uploads = spark.createDataFrame(
        [(i, "sales", None, "f", dt.datetime(2026, 1, 1), f"{header}\n1;2\n") for i, header in enumerate(SALES_HEADERS)],
        schema_of("csv_uploads"))
    got = {r["upload_id"]: r["columns_mapped"] for r in imports.read_sales_files(uploads).collect()}
    assert got == dict(enumerate(SALES_HEADERS.values()))
