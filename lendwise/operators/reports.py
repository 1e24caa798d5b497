"""Portfolio reports over the raw tables, rows counted as delivered.

These are the lender's standing reports: approval, default, delinquency and collection figures
per borrower, branch, state, loan type and month. Rows count as delivered: repeated rows and
keys count each time, labels match exactly, NULL keys match nothing, and NULL group keys form
a group of their own.

Plans aggregate the large fact (loans or payments) on its join key first and join the
dimension afterwards. Map-side partial aggregation then collapses a hot key (one corporate
borrower with far more loans than anyone else, one revolving loan with a tenth of all
payments) to one row per task before anything is shuffled, and the join sees at most one row
per key. A repeated dimension row still multiplies the counts, exactly as a row-level join
would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.numeric import mean_half_up, money_units, pct, ratio_half_up
from lendwise.functions.ordering import global_row_number, ntile_from_position
from lendwise.schema import APPROVED, DEFAULTED, DELINQUENT_STATUSES, PAID
from lendwise.session import materialize
from lendwise.sources.tables import POSITION

MONTH_FORMAT = "yyyy-MM"


def is_approved() -> Column:
    return F.col("Approval_Status") == APPROVED


def is_defaulted() -> Column:
    return F.col("Default_Status") == DEFAULTED


def is_delinquent() -> Column:
    return F.col("Payment_Status").isin(*DELINQUENT_STATUSES)


def branch_dimension(branches: DataFrame) -> DataFrame:
    """Branches broadcast to every task: the branch network is a fixed list of at most 240 rows
    (Branch_ID 1–240), so its size does not grow with the data."""
    return F.broadcast(branches)


def age_band(age: Column | str = "Age") -> Column:
    """Age band of the default-segment report. Ages 18–20, out-of-range ages and NULL fall in
    '51+', as the report has always grouped them."""
    a = F.col(age) if isinstance(age, str) else age
    return (
        F.when(a.between(21, 30), "21-30")
        .when(a.between(31, 40), "31-40")
        .when(a.between(41, 50), "41-50")
        .otherwise("51+")
    )


def risk_bucket(score: Column | str = "Credit_Score") -> Column:
    """Exposure bucket by credit score: ≥ 750 Low, 650–749 Moderate, anything else (NULL too)
    High. Not the same scale as the model's Risk_Category."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= 750, "Low Risk")
        .when(s.between(650, 749), "Moderate Risk")
        .otherwise("High Risk")
    )


def _as_double(c: Column) -> Column:
    return c.cast("double")


# ---------------------------------------------------------------------------------------------
# Views and procedures
# ---------------------------------------------------------------------------------------------


def customer_loan_profile(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Per borrower row: loans, approvals, defaults and approved amount (four zeros without loans).

    Borrower rows that repeat exactly merge into one group whose counts double.
    """
    per_customer = loans.groupBy("Customer_ID").agg(
        F.count("Loan_ID").alias("n"),
        F.count_if(is_approved()).alias("approved"),
        F.count_if(is_defaulted()).alias("defaulted"),
        F.sum(F.when(is_approved(), F.col("Loan_Amount")).otherwise(F.lit(0))).alias("amount"),
    )
    keys = ["Customer_ID", "Name", "State", "City", "Occupation", "Annual_Income", "Credit_Score"]
    joined = borrowers.select(*keys).join(per_customer, "Customer_ID", "left")
    return joined.groupBy(*keys).agg(
        F.sum(F.coalesce("n", F.lit(0))).cast("bigint").alias("Total_Loans"),
        F.sum(F.coalesce("approved", F.lit(0))).cast("bigint").alias("Approved_Loans"),
        F.sum(F.coalesce("defaulted", F.lit(0))).cast("bigint").alias("Defaulted_Loans"),
        _as_double(
            F.sum(F.when(F.col("n").isNull(), F.lit(0)).otherwise(F.col("amount")))
        ).alias("Approved_Amount"),
    )


def _payments_per_loan(payments: DataFrame) -> DataFrame:
    """One row per Loan_ID with its payment rows, delinquent and paid counts and amount."""
    return payments.groupBy("Loan_ID").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("Payment_Amount").alias("paid_amount"),
        F.count_if(F.col("Payment_Status") == PAID).alias("paid_rows"),
        F.count_if(is_delinquent()).alias("delinquent_rows"),
    )


def branch_portfolio_summary(
    branches: DataFrame, loans: DataFrame, payments: DataFrame, *, per_loan: bool = False
) -> DataFrame:
    """Per branch: loans handled, approved amount, collections and mean approved rate.

    The report joins payments before summing loan figures, so a loan with n payment rows
    counts n times in Approved_Loan_Amount and Avg_Interest_Rate (once with none). Payments are
    summed per loan first and each loan row is weighted by its payment count, which gives the
    same figures without the row fan-out. ``per_loan=True`` weighs every loan once instead.
    """
    loan_rows = loans.join(_payments_per_loan(payments), "Loan_ID", "left")
    weight = (
        F.lit(1)
        if per_loan
        else F.greatest(F.coalesce(F.col("payment_rows"), F.lit(0)), F.lit(1))
    )
    approved_rate = F.when(is_approved() & F.col("Interest_Rate").isNotNull(), weight)
    per_branch = loan_rows.groupBy("Branch_ID").agg(
        F.count_distinct("Loan_ID").alias("Loans_Handled"),
        F.sum(F.when(is_approved(), F.col("Loan_Amount") * weight).otherwise(F.lit(0))).alias(
            "approved_amount"
        ),
        F.sum(F.coalesce(F.col("paid_amount"), F.lit(0))).alias("collected"),
        F.sum(money_units(F.col("Interest_Rate")) * approved_rate).alias("rate_units"),
        F.sum(approved_rate).alias("rate_weight"),
    )
    return (
        branches.select("Branch_ID", "Branch_Name", "State")
        .join(per_branch, "Branch_ID", "left")
        .select(
            "Branch_ID",
            "Branch_Name",
            "State",
            F.coalesce("Loans_Handled", F.lit(0)).cast("bigint").alias("Loans_Handled"),
            _as_double(F.coalesce("approved_amount", F.lit(0))).alias("Approved_Loan_Amount"),
            _as_double(F.coalesce("collected", F.lit(0))).alias("Collected_Amount"),
            mean_half_up("rate_units", "rate_weight", unit=100).alias("Avg_Interest_Rate"),
        )
    )


def _largest_approved_loan(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    per_customer = (
        loans.filter(is_approved())
        .groupBy("Customer_ID")
        .agg(
            F.max("Loan_Amount").alias("largest"),
            F.count_if(is_defaulted()).alias("defaulted"),
        )
    )
    keys = ["Customer_ID", "Name", "State", "Credit_Score", "Annual_Income"]
    grouped = (
        borrowers.select(*keys)
        .join(per_customer, "Customer_ID")
        .groupBy(*keys)
        .agg(F.max("largest").alias("largest"), F.sum("defaulted").alias("defaulted"))
    )
    return grouped.withColumn(
        "ratio", ratio_half_up(money_units("largest"), money_units("Annual_Income"))
    )


def screen_high_risk(
    borrowers: DataFrame,
    loans: DataFrame,
    min_dti: float = 0.70,
    max_credit_score: int = 620,
) -> DataFrame:
    """Borrowers whose largest approved loan is at least ``min_dti`` times their income
    (rounded ratio) and whose score is at most ``max_credit_score``; zero incomes never pass."""
    g = _largest_approved_loan(borrowers, loans)
    return g.filter(
        (F.col("ratio") >= F.lit(min_dti)) & (F.col("Credit_Score") <= F.lit(max_credit_score))
    ).select(
        "Customer_ID",
        "Name",
        "State",
        "Credit_Score",
        F.col("ratio").alias("Debt_To_Income_Ratio"),
        F.col("defaulted").cast("bigint").alias("Defaulted_Loans"),
    )


def approval_rate_by_state(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate (percent) per borrower state as spelled."""
    per_customer = loans.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_approved()).alias("approved")
    )
    return (
        borrowers.select("Customer_ID", "State")
        .join(per_customer, "Customer_ID")
        .groupBy("State")
        .agg(
            F.sum("n").cast("bigint").alias("Total_Applications"),
            F.sum("approved").cast("bigint").alias("Approved_Applications"),
        )
        .withColumn("Approval_Rate", pct("Approved_Applications", "Total_Applications"))
        .orderBy(F.desc("Approval_Rate"))
    )


def state_approval_summary(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """The state summary procedure: the same rows as :func:`approval_rate_by_state`."""
    return approval_rate_by_state(borrowers, loans)


# ---------------------------------------------------------------------------------------------
# Business queries
# ---------------------------------------------------------------------------------------------


def default_prone_segments(
    borrowers: DataFrame, loans: DataFrame, min_loans: int = 40, k: int = 10
) -> DataFrame:
    """Top ``k`` education × occupation × age-band segments by default rate among approved
    loans, for segments of at least ``min_loans`` applications."""
    per_customer = (
        loans.filter(is_approved())
        .groupBy("Customer_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_defaulted()).alias("d"))
    )
    return (
        borrowers.select("Customer_ID", "Education", "Occupation", age_band().alias("Age_Band"))
        .join(per_customer, "Customer_ID")
        .groupBy("Education", "Occupation", "Age_Band")
        .agg(
            F.sum("n").cast("bigint").alias("Applications"),
            F.sum("d").cast("bigint").alias("Defaults"),
        )
        .filter(F.col("Applications") >= min_loans)
        .withColumn("Default_Rate", pct("Defaults", "Applications"))
        .orderBy(
            F.desc("Default_Rate"),
            F.desc("Defaults"),
            F.asc_nulls_first("Education"),
            F.asc_nulls_first("Occupation"),
            F.asc_nulls_first("Age_Band"),
        )
        .limit(k)
    )


def branch_revenue(branches: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments of every status collected per branch; branches without a payment are absent."""
    per_branch = (
        loans.select("Loan_ID", "Branch_ID")
        .join(_payments_per_loan(payments).select("Loan_ID", "paid_amount"), "Loan_ID")
        .groupBy("Branch_ID")
        .agg(F.sum("paid_amount").alias("revenue"))
    )
    return per_branch.join(
        branch_dimension(branches.select("Branch_ID", "Branch_Name")), "Branch_ID"
    ).select("Branch_ID", "Branch_Name", _as_double(F.col("revenue")).alias("Revenue_Collected"))


def credit_score_by_loan_type(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Mean borrower credit score per loan type, one vote per application."""
    per_customer = loans.groupBy("Customer_ID", "Loan_Type").agg(F.count(F.lit(1)).alias("n"))
    scored = borrowers.select("Customer_ID", "Credit_Score").join(per_customer, "Customer_ID")
    has_score = F.col("Credit_Score").isNotNull()
    return (
        scored.groupBy("Loan_Type")
        .agg(
            F.sum(F.when(has_score, F.col("Credit_Score").cast("decimal(38,0)") * F.col("n"))).alias(
                "score_total"
            ),
            F.sum(F.when(has_score, F.col("n"))).alias("votes"),
        )
        .select("Loan_Type", mean_half_up("score_total", "votes").alias("Avg_Credit_Score"))
        .orderBy(F.desc("Avg_Credit_Score"))
    )


def loan_month(date_col: str = "Application_Date") -> Column:
    return F.date_format(F.col(date_col), MONTH_FORMAT)


def monthly_disbursement(loans: DataFrame) -> DataFrame:
    """Approved loans and amount per application month; months without approvals are absent."""
    return (
        loans.filter(is_approved())
        .groupBy(loan_month().alias("Loan_Month"))
        .agg(
            F.count(F.lit(1)).alias("Approved_Loans"),
            _as_double(F.sum("Loan_Amount")).alias("Total_Disbursed"),
        )
        .orderBy("Loan_Month")
    )


def high_risk_customers(
    borrowers: DataFrame, loans: DataFrame, min_dti: float = 0.75, score_below: int = 580
) -> DataFrame:
    """Borrowers with a largest-approved-loan-to-income ratio of at least ``min_dti`` or a
    credit score below ``score_below``; a zero-income borrower with a low score stays."""
    g = _largest_approved_loan(borrowers, loans)
    return (
        g.filter(
            (F.col("ratio") >= F.lit(min_dti)) | (F.col("Credit_Score") < F.lit(score_below))
        )
        .select(
            "Customer_ID",
            "Name",
            "State",
            "Credit_Score",
            F.col("ratio").alias("Debt_To_Income"),
            F.col("defaulted").cast("bigint").alias("Defaulted_Loans"),
        )
        .orderBy(F.desc("Defaulted_Loans"), F.desc("Debt_To_Income"))
    )


def default_rate_by_city(borrowers: DataFrame, loans: DataFrame, min_loans: int = 50) -> DataFrame:
    """Default rate of approved loans per borrower state and city with at least ``min_loans``."""
    per_customer = (
        loans.filter(is_approved())
        .groupBy("Customer_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_defaulted()).alias("d"))
    )
    return (
        borrowers.select("Customer_ID", "State", "City")
        .join(per_customer, "Customer_ID")
        .groupBy("State", "City")
        .agg(F.sum("n").cast("bigint").alias("Approved_Loans"), F.sum("d").alias("d"))
        .filter(F.col("Approved_Loans") >= min_loans)
        .select("State", "City", "Approved_Loans", pct("d", "Approved_Loans").alias("Default_Rate"))
        .orderBy(F.desc("Default_Rate"))
    )


def portfolio_mix(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Loan count and amount per borrower occupation and loan type, any status."""
    per_customer = loans.groupBy("Customer_ID", "Loan_Type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Loan_Amount").alias("amount")
    )
    return (
        borrowers.select("Customer_ID", "Occupation")
        .join(per_customer, "Customer_ID")
        .groupBy("Occupation", "Loan_Type")
        .agg(
            F.sum("n").cast("bigint").alias("Loans_Count"),
            _as_double(F.sum("amount")).alias("Portfolio_Amount"),
        )
        .orderBy(F.desc("Portfolio_Amount"))
    )


def repeat_borrowers(borrowers: DataFrame, loans: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` borrowers with the most applications among those with more than one."""
    per_customer = loans.groupBy("Customer_ID").agg(
        F.count("Loan_ID").alias("n"), F.sum("Loan_Amount").alias("amount")
    )
    return (
        borrowers.select("Customer_ID", "Name")
        .join(per_customer, "Customer_ID")
        .groupBy("Customer_ID", "Name")
        .agg(
            F.sum("n").cast("bigint").alias("Loan_Count"),
            _as_double(F.sum("amount")).alias("Total_Borrowed"),
        )
        .filter(F.col("Loan_Count") > 1)
        .orderBy(
            F.desc("Loan_Count"),
            F.desc_nulls_last("Total_Borrowed"),
            F.asc("Customer_ID"),
            F.asc("Name"),
        )
        .limit(k)
    )


def loans_above_state_average(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Approved loans strictly above the unrounded mean approved amount of their borrower's state.

    The comparison ``amount · n > total`` stays in exact decimals.
    """
    joined = materialize(
        loans.filter(is_approved())
        .select("Loan_ID", "Customer_ID", "Loan_Amount")
        .join(borrowers.select("Customer_ID", "State"), "Customer_ID")
        .filter(F.col("State").isNotNull())
    )
    # Written too, so that Spark knows the size and can send the averages to the loans.
    per_state = materialize(
        joined.groupBy("State").agg(F.sum("Loan_Amount").alias("state_total"), F.count("Loan_Amount").alias("state_n"))
    )
    return (
        joined.join(per_state, "State")
        .filter(F.col("Loan_Amount") * F.col("state_n") > F.col("state_total"))
        .select("Loan_ID", "State", "Loan_Amount")
        .orderBy(F.desc("Loan_Amount"))
    )


def delinquency_by_loan_type(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of payments exactly 'Late' or 'Missed' per loan type."""
    per_loan = _payments_per_loan(payments).select("Loan_ID", "payment_rows", "delinquent_rows")
    return (
        loans.select("Loan_ID", "Loan_Type")
        .join(per_loan, "Loan_ID")
        .groupBy("Loan_Type")
        .agg(
            F.sum("payment_rows").cast("bigint").alias("Total_Payments"),
            F.sum("delinquent_rows").cast("bigint").alias("Delinquent_Payments"),
        )
        .withColumn("Delinquency_Rate", pct("Delinquent_Payments", "Total_Payments"))
        .orderBy(F.desc("Delinquency_Rate"))
    )


def lifetime_collections(
    borrowers: DataFrame, loans: DataFrame, payments: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` borrowers from whom the most has been collected over all their loans."""
    per_customer = (
        loans.select("Loan_ID", "Customer_ID")
        .join(_payments_per_loan(payments).select("Loan_ID", "paid_amount"), "Loan_ID")
        .groupBy("Customer_ID")
        .agg(F.sum("paid_amount").alias("collected"))
    )
    return (
        borrowers.select("Customer_ID", "Name")
        .join(per_customer, "Customer_ID")
        .groupBy("Customer_ID", "Name")
        .agg(_as_double(F.sum("collected")).alias("Lifetime_Collections"))
        .orderBy(
            F.desc_nulls_last("Lifetime_Collections"), F.asc("Customer_ID"), F.asc("Name")
        )
        .limit(k)
    )


def branch_npa_ratio(branches: DataFrame, loans: DataFrame, min_loans: int = 40) -> DataFrame:
    """Non-performing share (by count) of approved loans per branch name, names merged across
    states, for names with at least ``min_loans`` approvals."""
    per_branch = (
        loans.filter(is_approved())
        .groupBy("Branch_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_defaulted()).alias("d"))
    )
    return (
        per_branch.join(branch_dimension(branches.select("Branch_ID", "Branch_Name")), "Branch_ID")
        .groupBy("Branch_Name")
        .agg(
            F.sum("n").cast("bigint").alias("Approved_Loans"),
            F.sum("d").cast("bigint").alias("Defaulted_Loans"),
        )
        .filter(F.col("Approved_Loans") >= min_loans)
        .withColumn("NPA_Ratio", pct("Defaulted_Loans", "Approved_Loans"))
        .orderBy(F.desc("NPA_Ratio"))
    )


def loan_demand_by_state(
    borrowers: DataFrame, loans: DataFrame, loan_type: str = "Personal"
) -> DataFrame:
    """Applications of exactly ``loan_type`` and their requested amount per borrower state."""
    per_customer = (
        loans.filter(F.col("Loan_Type") == loan_type)
        .groupBy("Customer_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Loan_Amount").alias("amount"))
    )
    return (
        borrowers.select("Customer_ID", "State")
        .join(per_customer, "Customer_ID")
        .groupBy("State")
        .agg(
            F.sum("n").cast("bigint").alias("Personal_Loan_Applications"),
            _as_double(F.sum("amount")).alias("Total_Requested_Amount"),
        )
        .orderBy(F.desc("Total_Requested_Amount"))
    )


def credit_score_deciles(borrowers: DataFrame, n: int = 10) -> DataFrame:
    """Every borrower row in one of ``n`` equal-count tiles by credit score, tile 1 the best.

    Rows are ordered by score descending (NULL last), then Customer_ID and Name. The position of
    each row is computed without a single-partition window (see
    :func:`lendwise.functions.ordering.global_row_number`), then cut into tiles the way NTILE
    does: the first N mod n tiles hold one row more.
    """
    rows = borrowers.select("Customer_ID", "Name", "Credit_Score")
    numbered, total = global_row_number(
        rows,
        [F.desc_nulls_last("Credit_Score"), F.asc("Customer_ID"), F.asc("Name")],
    )
    return numbered.select(
        "Customer_ID",
        "Name",
        "Credit_Score",
        ntile_from_position(F.col("_row_number"), total, n).alias("Credit_Score_Decile"),
    )


def rolling_disbursement(loans: DataFrame, months: int = 3) -> DataFrame:
    """Approved amount per month and its mean over this and the previous ``months − 1`` months
    present (empty months skipped, not zero), rounded half up.

    The window runs over one row per month after aggregation, so its single partition holds
    at most one row per calendar month.
    """
    monthly = (
        loans.filter(is_approved())
        .groupBy(loan_month().alias("Loan_Month"))
        .agg(F.sum("Loan_Amount").alias("disbursal"))
    )
    w = Window.orderBy(F.asc_nulls_first("Loan_Month")).rowsBetween(-(months - 1), 0)
    return monthly.select(
        "Loan_Month",
        _as_double(F.col("disbursal")).alias("Monthly_Disbursal"),
        mean_half_up(
            money_units(F.sum("disbursal").over(w)), F.count("disbursal").over(w), unit=100
        ).alias("Rolling_3_Month_Avg"),
    ).orderBy(F.asc_nulls_first("Loan_Month"))


def branch_revenue_rank(branches: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Branch revenue with its rank, highest first; ties share a rank and leave a gap.

    Ranked after aggregation: one row per branch with payments.
    """
    w = Window.orderBy(F.desc_nulls_last("Revenue_Collected"))
    return branch_revenue(branches, loans, payments).withColumn(
        "Revenue_Rank", F.rank().over(w).cast("int")
    )


def default_volume_rank(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Defaulted loans per borrower state and loan type (zeros kept), densely ranked."""
    per_customer = loans.groupBy("Customer_ID", "Loan_Type").agg(
        F.count_if(is_defaulted()).alias("d")
    )
    counts = (
        borrowers.select("Customer_ID", "State")
        .join(per_customer, "Customer_ID")
        .groupBy("State", "Loan_Type")
        .agg(F.sum("d").cast("bigint").alias("Default_Count"))
    )
    w = Window.orderBy(F.desc("Default_Count"))
    return counts.withColumn("Default_Rank", F.dense_rank().over(w).cast("int"))


def customer_payment_risk(
    borrowers: DataFrame, loans: DataFrame, payments: DataFrame
) -> DataFrame:
    """Payments, delinquent payments and percentage paid per borrower row with payments."""
    per_customer = (
        loans.select("Loan_ID", "Customer_ID")
        .join(_payments_per_loan(payments), "Loan_ID")
        .groupBy("Customer_ID")
        .agg(
            F.sum("payment_rows").alias("Payment_Count"),
            F.sum("paid_rows").alias("paid"),
            F.sum("delinquent_rows").alias("Delinquent_Count"),
        )
    )
    return (
        borrowers.select("Customer_ID", "Name", "Credit_Score")
        .join(per_customer, "Customer_ID")
        .select(
            "Customer_ID",
            "Name",
            "Credit_Score",
            F.col("Payment_Count").cast("bigint").alias("Payment_Count"),
            F.col("Delinquent_Count").cast("bigint").alias("Delinquent_Count"),
            pct("paid", "Payment_Count").alias("Payment_Compliance"),
        )
        .orderBy(F.asc("Payment_Compliance"), F.asc("Credit_Score"))
    )


def first_defaulted_loan(loans: DataFrame) -> DataFrame:
    """Each borrower's defaulted loan with the earliest application date (NULL first), then the
    smallest Loan_ID, then the earliest delivered row.

    ``row_number() = 1`` per Customer_ID: Spark keeps only each borrower's first row in every
    map task before the shuffle (a partial per-key limit), so a borrower with very many loans
    never moves whole.
    """
    if POSITION not in loans.columns:
        raise ValueError("first_defaulted_loan needs loans read with position=True")
    earliest = Window.partitionBy("Customer_ID").orderBy(
        F.asc_nulls_first("Application_Date"), F.asc("Loan_ID"), F.asc(POSITION)
    )
    return (
        loans.filter(is_defaulted())
        .withColumn("_first", F.row_number().over(earliest))
        .filter(F.col("_first") == 1)
        .select("Customer_ID", "Loan_ID", "Application_Date", "Loan_Amount")
    )


def customers_without_approval(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Borrower rows whose Customer_ID has no loan exactly 'Approved', including non-applicants."""
    approved_ids = loans.filter(is_approved()).select("Customer_ID").distinct()
    return borrowers.select("Customer_ID", "Name", "State").join(
        approved_ids, "Customer_ID", "left_anti"
    )


def state_approval_funnel(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Applications per borrower state and approval status, both as spelled."""
    per_customer = loans.groupBy("Customer_ID", "Approval_Status").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        borrowers.select("Customer_ID", "State")
        .join(per_customer, "Customer_ID")
        .groupBy("State", "Approval_Status")
        .agg(F.sum("n").cast("bigint").alias("Application_Count"))
        .orderBy(F.asc("State"), F.desc("Application_Count"))
    )


def payment_gaps(payments: DataFrame) -> DataFrame:
    """Days since the previous payment of the same loan, for every payment row.

    Rows of one loan on one date are equal under the date order, so the first of them (by
    delivery position) follows the previous distinct date and the others follow a row of the
    same date (0 days). The window therefore runs over distinct (loan, date) pairs only, at most
    one row per calendar day for even the busiest loan, and the rows are joined back on
    (loan, date) with a null-safe key so NULL Loan_IDs form one group.
    """
    if POSITION not in payments.columns:
        raise ValueError("payment_gaps needs payments read with position=True")
    rows = payments.select("Loan_ID", "Payment_Date", POSITION)
    dates = rows.groupBy("Loan_ID", "Payment_Date").agg(F.min(POSITION).alias("first_row"))
    w = Window.partitionBy("Loan_ID").orderBy("Payment_Date")
    dates = dates.withColumn("previous_date", F.lag("Payment_Date").over(w))
    joined = rows.join(
        dates.withColumnRenamed("Loan_ID", "d_loan").withColumnRenamed("Payment_Date", "d_date"),
        F.col("Loan_ID").eqNullSafe(F.col("d_loan")) & F.col("Payment_Date").eqNullSafe(F.col("d_date")),
    )
    previous = F.when(F.col(POSITION) == F.col("first_row"), F.col("previous_date")).otherwise(
        F.col("Payment_Date")
    )
    return joined.select(
        "Loan_ID",
        "Payment_Date",
        previous.alias("Previous_Payment_Date"),
        F.datediff(F.col("Payment_Date"), previous).alias("Days_Between_Payments"),
    )


def average_ticket_size(branches: DataFrame, loans: DataFrame) -> DataFrame:
    """Mean approved amount per branch name and loan type, rounded half up."""
    per_branch = (
        loans.filter(is_approved())
        .groupBy("Branch_ID", "Loan_Type")
        .agg(F.sum("Loan_Amount").alias("amount"), F.count("Loan_Amount").alias("n"))
    )
    return (
        per_branch.join(branch_dimension(branches.select("Branch_ID", "Branch_Name")), "Branch_ID")
        .groupBy("Branch_Name", "Loan_Type")
        .agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
        .select(
            "Branch_Name",
            "Loan_Type",
            mean_half_up(money_units("amount"), "n", unit=100).alias("Avg_Ticket_Size"),
        )
        .orderBy(F.desc("Avg_Ticket_Size"))
    )


def exposure_by_risk_bucket(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Approved loans and original principal per credit-score risk bucket."""
    per_customer = (
        loans.filter(is_approved())
        .groupBy("Customer_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Loan_Amount").alias("amount"))
    )
    return (
        borrowers.select("Customer_ID", risk_bucket().alias("Risk_Bucket"))
        .join(per_customer, "Customer_ID")
        .groupBy("Risk_Bucket")
        .agg(
            F.sum("n").cast("bigint").alias("Loans_Count"),
            _as_double(F.sum("amount")).alias("Exposure"),
        )
        .orderBy(F.desc("Exposure"))
    )


def top_customer_profiles(borrowers: DataFrame, loans: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` borrower profiles with the most defaults, then the largest approved amount."""
    keys = ["Customer_ID", "Name", "State", "City", "Occupation", "Annual_Income", "Credit_Score"]
    return (
        customer_loan_profile(borrowers, loans)
        .orderBy(
            F.desc("Defaulted_Loans"),
            F.desc_nulls_last("Approved_Amount"),
            *[F.asc_nulls_first(c) for c in keys],
        )
        .limit(k)
    )


def top_branch_portfolios(
    branches: DataFrame, loans: DataFrame, payments: DataFrame, k: int = 20
) -> DataFrame:
    """The ``k`` branch portfolios with the highest collections."""
    return (
        branch_portfolio_summary(branches, loans, payments)
        .orderBy(F.desc("Collected_Amount"), F.asc("Branch_ID"))
        .limit(k)
    )


def vintage_default_rates(loans: DataFrame) -> DataFrame:
    """Approved loans, defaults and default rate (percent) per application year and loan type:
    how each yearly cohort of approvals has performed."""
    return (
        loans.filter(is_approved())
        .groupBy(F.year("Application_Date").alias("Vintage_Year"), "Loan_Type")
        .agg(
            F.count(F.lit(1)).alias("Approved_Loans"),
            F.count_if(is_defaulted()).alias("Defaulted_Loans"),
        )
        .withColumn("Default_Rate", pct("Defaulted_Loans", "Approved_Loans"))
        .orderBy(F.asc_nulls_first("Vintage_Year"), F.asc_nulls_first("Loan_Type"))
    )


def payment_status_mix(payments: DataFrame) -> DataFrame:
    """Payments and amount per payment month and status as delivered, with each status's share
    (percent) of the month's payments."""
    counts = payments.groupBy(
        F.date_format("Payment_Date", MONTH_FORMAT).alias("Payment_Month"), "Payment_Status"
    ).agg(
        F.count(F.lit(1)).alias("Payments"),
        _as_double(F.sum("Payment_Amount")).alias("Amount"),
    )
    # One row per month and status after aggregation; the month total is a small window.
    month = Window.partitionBy("Payment_Month")
    return counts.withColumn("Share", pct("Payments", F.sum("Payments").over(month)))


def payment_schedule_gaps(payments: DataFrame) -> DataFrame:
    """Per loan with payments: first and last payment month, months spanned, months with at
    least one payment row, and Missing_Months, the calendar months in between without any —
    a repayment-gap signal that does not rely on status labels.

    One aggregation per loan (the distinct-month count is planned as a two-step aggregate, so
    a loan with a very large share of the payments is combined before it is shuffled).
    """
    month = F.trunc(F.col("Payment_Date"), "month")
    per_loan = (
        payments.filter(F.col("Loan_ID").isNotNull() & F.col("Payment_Date").isNotNull())
        .groupBy("Loan_ID")
        .agg(
            F.min(month).alias("first"),
            F.max(month).alias("last"),
            F.count_distinct(month).alias("Paid_Months"),
        )
    )
    spanned = (F.months_between("last", "first").cast("int") + F.lit(1)).cast("bigint")
    return per_loan.select(
        "Loan_ID",
        F.date_format("first", MONTH_FORMAT).alias("First_Month"),
        F.date_format("last", MONTH_FORMAT).alias("Last_Month"),
        spanned.alias("Months_Spanned"),
        F.col("Paid_Months").cast("bigint").alias("Paid_Months"),
        (spanned - F.col("Paid_Months")).cast("bigint").alias("Missing_Months"),
    )
