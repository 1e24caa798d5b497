"""Made-up lender records with plain defaults, for tests that state only what matters to them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendwise.schema import LATER_SCHEMAS, RAW_SCHEMAS
from lendwise.sources.tables import POSITION

DAY = dt.date(2023, 5, 17)


def borrower(key: int, **values) -> dict:
    plain = {"Name": f"B{key}", "Age": 35, "Marital_Status": "Married", "Education": "Graduate", "Occupation": "Salaried"}
    return plain | {"Customer_ID": key, "Annual_Income": 1000, "Credit_Score": 700, "City": "Port", "State": "North"} | values


def branch(key: int, **values) -> dict:
    return {"Branch_ID": key, "Branch_Name": f"Branch {key}", "City": "Port", "State": "North"} | values


def loan(key: int, customer: int = 1, branch: int = 1, **values) -> dict:
    plain = {"Loan_Amount": 100, "Loan_Term": 12, "Interest_Rate": 10, "Loan_Type": "Home", "Application_Date": DAY}
    keys = {"Loan_ID": key, "Customer_ID": customer, "Branch_ID": branch}
    return plain | keys | {"Approval_Status": "Approved", "Default_Status": "No Default"} | values


def payment(key: int, loan: int | None = 1, **values) -> dict:
    plain = {"Payment_Date": DAY, "Payment_Amount": 10, "Payment_Status": "Paid", "Received_At": dt.datetime(2023, 5, 17)}
    return plain | {"Payment_ID": key, "Loan_ID": loan} | values


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """The records as a delivered table of that name, in one partition."""
    schema = (RAW_SCHEMAS | LATER_SCHEMAS)[name]
    money = {field.name for field in schema if isinstance(field.dataType, DecimalType)}
    rows = [
        tuple(Decimal(r[c]) if c in money and r.get(c) is not None else r.get(c) for c in schema.names) for r in records
    ]
    return spark.createDataFrame(rows, schema).coalesce(1)


def delivered(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """:func:`table` with the delivery position of each row."""
    return table(spark, name, records).withColumn(POSITION, F.monotonically_increasing_id())


def deliver(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write tables as a delivery under ``folder`` and return it."""
    for name, records in tables.items():
        table(spark, name, records).write.parquet(f"{folder}/{name}.parquet")
    return folder
