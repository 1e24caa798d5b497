"""Declared schemas of the raw tables and the labels the rules compare against."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 2)

BORROWERS = T.StructType(
    [
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("Marital_Status", T.StringType()),
        T.StructField("Education", T.StringType()),
        T.StructField("Occupation", T.StringType()),
        T.StructField("Annual_Income", MONEY),
        T.StructField("Credit_Score", T.IntegerType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
    ]
)

BRANCHES = T.StructType(
    [
        T.StructField("Branch_ID", T.LongType()),
        T.StructField("Branch_Name", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
    ]
)

LOANS = T.StructType(
    [
        T.StructField("Loan_ID", T.LongType()),
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Branch_ID", T.LongType()),
        T.StructField("Loan_Amount", MONEY),
        T.StructField("Loan_Term", T.IntegerType()),
        T.StructField("Interest_Rate", RATE),
        T.StructField("Loan_Type", T.StringType()),
        T.StructField("Application_Date", T.DateType()),
        T.StructField("Approval_Status", T.StringType()),
        T.StructField("Default_Status", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("Payment_ID", T.LongType()),
        T.StructField("Loan_ID", T.LongType()),
        T.StructField("Payment_Date", T.DateType()),
        T.StructField("Payment_Amount", MONEY),
        T.StructField("Payment_Status", T.StringType()),
        T.StructField("Received_At", T.TimestampType()),
    ]
)

LOAN_UPDATES = T.StructType(
    [
        T.StructField("Loan_ID", T.LongType()),
        T.StructField("Interest_Rate", RATE),
        T.StructField("Approval_Status", T.StringType()),
        T.StructField("Default_Status", T.StringType()),
        T.StructField("Updated_At", T.TimestampType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "borrowers": BORROWERS,
    "branches": BRANCHES,
    "loans": LOANS,
    "payments": PAYMENTS,
    "loan_updates": LOAN_UPDATES,
}

SERVICING = T.StructType(
    [
        T.StructField("Loan_ID", T.LongType()),
        T.StructField("Disbursement_Date", T.DateType()),
        T.StructField("Maturity_Date", T.DateType()),
        T.StructField("Default_Date", T.DateType()),
    ]
)

INSTALMENTS = T.StructType(
    [
        T.StructField("Instalment_ID", T.LongType()),
        T.StructField("Loan_ID", T.LongType()),
        T.StructField("Due_Date", T.DateType()),
        T.StructField("Amount_Due", MONEY),
    ]
)

EXTRACT_LINES = T.StructType(
    [
        T.StructField("Line_ID", T.LongType()),
        T.StructField("Table_Name", T.StringType()),
        T.StructField("Line", T.StringType()),
    ]
)

# Deliveries that follow the five sources; the cleaned layer and the star don't depend on them.
LATER_SCHEMAS: dict[str, T.StructType] = {
    "servicing": SERVICING,
    "instalments": INSTALMENTS,
    "extract_lines": EXTRACT_LINES,
}

# Each table's key column, its first column.
KEYS = {
    "borrowers": "Customer_ID",
    "branches": "Branch_ID",
    "loans": "Loan_ID",
    "payments": "Payment_ID",
    "loan_updates": "Loan_ID",
}

# Closed label sets of the lender's schema, compared exactly (case and blanks matter).
APPROVAL_STATUSES = ("Approved", "Rejected", "Pending")
DEFAULT_STATUSES = ("No Default", "Default", "Not Applicable")
PAYMENT_STATUSES = ("Paid", "Late", "Missed", "Partial")

APPROVED = "Approved"
REJECTED = "Rejected"
PENDING = "Pending"
DEFAULTED = "Default"
NOT_APPLICABLE = "Not Applicable"
PAID = "Paid"
DELINQUENT_STATUSES = ("Late", "Missed")
HIGH_RISK_CATEGORIES = ("Very High Risk", "High Risk")
AUDIT_NOTE = "Default status changed by trigger"

#: The per-loan master table: the cleaned loan, its borrower, its payments and the risk features.
MASTER = (
    "Loan_ID bigint, Customer_ID bigint, Branch_ID bigint, Loan_Amount double, Loan_Term double, Interest_Rate double, "
    "Loan_Type string, Application_Date date, Approval_Status string, Default_Status string, "
    "Name string, Age double, Gender string, Marital_Status string, Education string, Occupation string, "
    "Annual_Income double, Credit_Score double, City string, State string, "
    "payment_count bigint, total_payment_amount double, paid_payments bigint, late_or_missed bigint, "
    "Debt_to_Income_Ratio double, Payment_Compliance_Score double, Risk_Category string, Customer_Risk_Score double, "
    "Default_Target int, Approval_Target int"
)
