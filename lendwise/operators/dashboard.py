"""Dashboard datasets over the reporting star: the tables behind each visual.

Rates are unrounded fractions with 0 on an empty denominator; empty sums and means are NULL.
A loan's State and City are its borrower's (customer dimension). Measures are aggregated at
their own grain (loans, payments or customers) and then joined on the slice keys, so a loan
figure is never repeated once per payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.quantiles import grouped_exact_quantiles
from lendwise.functions.rows import combine_one_row, scalar
from lendwise.operators.warehouse import Star
from lendwise.schema import APPROVED, DEFAULTED, HIGH_RISK_CATEGORIES


def approved() -> Column:
    return F.col("Approval_Status") == APPROVED


def defaulted() -> Column:
    return F.col("Default_Status") == DEFAULTED


def high_risk() -> Column:
    return F.col("Risk_Category").isin(*HIGH_RISK_CATEGORIES)


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num/den as a double, 0 when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(F.coalesce(d, F.lit(0)) == 0, F.lit(0.0)).otherwise(n.cast("double") / d)


def _loans_with_state(star: Star) -> DataFrame:
    customers = star.dim_customers.select("Customer_ID", "State")
    return star.fact_loans.join(customers, "Customer_ID", "left")


def executive_kpis(star: Star) -> DataFrame:
    """One row: customers, loans, approval rate, default rate, revenue, mean risk score."""
    customers = star.dim_customers.agg(F.count_distinct("Customer_ID").alias("Total_Customers"))
    loans = star.fact_loans.agg(
        F.count(F.lit(1)).alias("Total_Loans"),
        F.count_if(approved()).alias("_approved"),
        F.count_if(defaulted()).alias("_defaulted"),
        F.avg("Customer_Risk_Score").alias("Avg_Risk_Score"),
    )
    revenue = star.fact_payments.agg(F.sum("Payment_Amount").cast("double").alias("Revenue"))
    return combine_one_row(customers, loans, revenue).select(
        F.col("Total_Customers").cast("bigint"),
        F.col("Total_Loans").cast("bigint"),
        ratio_or_zero("_approved", "Total_Loans").alias("Approval_Rate"),
        ratio_or_zero("_defaulted", "_approved").alias("Default_Rate"),
        "Revenue",
        "Avg_Risk_Score",
    )


def approval_status_share(star: Star) -> DataFrame:
    """Applications and their share per approval status as spelled."""
    counts = star.fact_loans.groupBy("Approval_Status").agg(F.count(F.lit(1)).alias("Applications"))
    total = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn(
        "Share", F.col("Applications") / F.sum("Applications").over(total)
    )


def state_distribution(star: Star) -> DataFrame:
    """Per borrower state: loans, approval rate, default rate and approved amount."""
    per_customer = star.fact_loans.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(approved()).alias("a"),
        F.count_if(defaulted()).alias("d"),
        F.sum(F.when(approved(), F.col("Loan_Amount"))).alias("amt"),
    )
    g = (
        per_customer.join(star.dim_customers.select("Customer_ID", "State"), "Customer_ID", "left")
        .groupBy("State")
        .agg(F.sum("n").alias("n"), F.sum("a").alias("a"), F.sum("d").alias("d"), F.sum("amt").alias("amt"))
    )
    return g.select(
        "State",
        F.col("n").cast("bigint").alias("Total_Loans"),
        ratio_or_zero("a", "n").alias("Approval_Rate"),
        ratio_or_zero("d", "a").alias("Default_Rate"),
        F.col("amt").cast("double").alias("Approved_Amount"),
    )


def revenue_by_loan_type(star: Star) -> DataFrame:
    """Payments of every status per loan type; payments without a typed loan form NULL."""
    per_loan = star.fact_payments.groupBy("Loan_ID").agg(F.sum("Payment_Amount").alias("amt"))
    types = star.fact_loans.select("Loan_ID", "Loan_Type")
    return (
        per_loan.join(types, "Loan_ID", "left")
        .groupBy("Loan_Type")
        .agg(F.sum("amt").cast("double").alias("Revenue"))
    )


def loan_type_by_status(star: Star) -> DataFrame:
    """Applications per loan type and approval status (occurring combinations)."""
    return star.fact_loans.groupBy("Loan_Type", "Approval_Status").agg(
        F.count(F.lit(1)).alias("Applications")
    )


def approval_funnel(star: Star) -> DataFrame:
    """Applications per approval funnel stage."""
    return star.fact_loans.groupBy("Approval_Funnel_Stage").agg(
        F.count(F.lit(1)).alias("Applications")
    )


def ticket_size_summary(star: Star) -> DataFrame:
    """Per loan type: approved loans with an amount, min, exact quartiles, max and mean."""
    rows = star.fact_loans.filter(approved() & F.col("Loan_Amount").isNotNull())
    basic = rows.groupBy("Loan_Type").agg(
        F.count(F.lit(1)).alias("Loans"),
        F.min("Loan_Amount").alias("Min_Amount"),
        F.max("Loan_Amount").alias("Max_Amount"),
        F.avg("Loan_Amount").alias("Mean_Amount"),
    )
    q = grouped_exact_quantiles(rows, ["Loan_Type"], "Loan_Amount", [0.25, 0.5, 0.75])
    wide = q.groupBy("Loan_Type").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("Q1_Amount"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("Median_Amount"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("Q3_Amount"),
    )
    wide = wide.withColumnRenamed("Loan_Type", "_type")
    joined = basic.join(wide, F.col("Loan_Type").eqNullSafe(F.col("_type")), "left").drop("_type")
    return joined.select(
        "Loan_Type",
        F.col("Loans").cast("bigint"),
        "Min_Amount",
        "Q1_Amount",
        "Median_Amount",
        "Q3_Amount",
        "Max_Amount",
        "Mean_Amount",
    )


def high_risk_customer_table(star: Star) -> DataFrame:
    """Borrowers with a high-risk application: score, worst risk score, approved amount."""
    per_customer = (
        star.fact_loans.groupBy("Customer_ID")
        .agg(
            F.count_if(high_risk()).alias("_hr"),
            F.max("Customer_Risk_Score").alias("Worst_Risk_Score"),
            F.sum(F.when(approved(), F.col("Loan_Amount"))).alias("Approved_Amount"),
        )
        .filter(F.col("_hr") > 0)
    )
    customers = star.dim_customers.select("Customer_ID", "Name", "Credit_Score")
    return per_customer.join(customers, "Customer_ID", "left").select(
        "Customer_ID", "Name", "Credit_Score", "Worst_Risk_Score", "Approved_Amount"
    )


def risk_matrix(star: Star) -> DataFrame:
    """Applications per loan type and risk category (NULL category is a group)."""
    return star.fact_loans.groupBy("Loan_Type", "Risk_Category").agg(
        F.count(F.lit(1)).alias("Applications")
    )


def compliance_vs_risk(star: Star) -> DataFrame:
    """Compliance and risk score of every approved loan."""
    return star.fact_loans.filter(approved()).select(
        "Loan_ID", "Payment_Compliance_Score", "Customer_Risk_Score"
    )


def _revenue_per_branch_id(star: Star) -> DataFrame:
    return star.fact_payments.groupBy("Branch_ID").agg(
        F.sum("Payment_Amount").cast("double").alias("Revenue")
    )


def top_branches(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` branches of the branch dimension with the highest collections."""
    return (
        star.dim_branches.select("Branch_ID", "Branch_Name")
        .join(_revenue_per_branch_id(star), "Branch_ID", "left")
        .orderBy(F.desc_nulls_last("Revenue"), F.asc("Branch_ID"))
        .limit(k)
    )


def branch_risk_comparison(star: Star) -> DataFrame:
    """Per branch (idle ones too): approval rate, default rate, mean risk score, high-risk
    borrowers."""
    per_branch = star.fact_loans.groupBy("Branch_ID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(approved()).alias("a"),
        F.count_if(defaulted()).alias("d"),
        F.avg("Customer_Risk_Score").alias("Avg_Risk_Score"),
        F.count_distinct(F.when(high_risk(), F.col("Customer_ID"))).alias("hr"),
    )
    return (
        star.dim_branches.select("Branch_ID", "Branch_Name")
        .join(per_branch, "Branch_ID", "left")
        .select(
            "Branch_ID",
            "Branch_Name",
            ratio_or_zero("a", "n").alias("Approval_Rate"),
            ratio_or_zero("d", "a").alias("Default_Rate"),
            "Avg_Risk_Score",
            F.coalesce("hr", F.lit(0)).cast("bigint").alias("High_Risk_Customers"),
        )
    )


def collections_vs_defaults(star: Star) -> DataFrame:
    """Per branch: collections (payment grain) beside defaulted loans (loan grain)."""
    defaults = star.fact_loans.groupBy("Branch_ID").agg(F.count_if(defaulted()).alias("d"))
    return (
        star.dim_branches.select("Branch_ID", "Branch_Name")
        .join(_revenue_per_branch_id(star), "Branch_ID", "left")
        .join(defaults, "Branch_ID", "left")
        .select(
            "Branch_ID",
            "Branch_Name",
            "Revenue",
            F.coalesce("d", F.lit(0)).cast("bigint").alias("Defaulted_Loans"),
        )
    )


def drill_through(star: Star) -> DataFrame:
    """Loans and amounts at all, state, state→branch and state→branch→borrower levels.

    One ``rollup`` aggregation; ``grouping_id`` tells a NULL key value from a rolled-up one.
    """
    rolled = (
        _loans_with_state(star)
        .rollup("State", "Branch_ID", "Customer_ID")
        .agg(
            F.count(F.lit(1)).alias("Loans"),
            F.sum("Loan_Amount").alias("Loan_Amount"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 7, "all")
        .when(F.col("_gid") == 3, "state")
        .when(F.col("_gid") == 1, "branch")
        .otherwise("customer")
    )
    return rolled.select(
        level.alias("Level"), "State", "Branch_ID", "Customer_ID", "Loans", "Loan_Amount"
    )


def _calendar_years(star: Star) -> DataFrame:
    return star.dim_date.select("Year").distinct()


def yoy_loan_growth(star: Star) -> DataFrame:
    """Approved loans per calendar year against the year before (by count)."""
    per_year = (
        star.fact_loans.filter(approved() & F.col("Application_Date").isNotNull())
        .groupBy(F.year("Application_Date").alias("Year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prior = per_year.select((F.col("Year") + 1).alias("Year"), F.col("n").alias("p"))
    years = _calendar_years(star)
    joined = years.join(per_year, "Year", "left").join(prior, "Year", "left")
    a = F.coalesce("n", F.lit(0))
    p = F.coalesce("p", F.lit(0))
    return joined.select(
        F.col("Year").cast("int"),
        a.cast("bigint").alias("Approved_Loans"),
        p.cast("bigint").alias("Prior_Year_Approved"),
        F.when(p == 0, F.lit(0.0)).otherwise((a - p) / p).alias("YoY_Growth"),
    )


def revenue_per_branch(star: Star) -> DataFrame:
    """Payments collected per calendar year over all branches of the network."""
    per_year = star.fact_payments.groupBy(F.year("Payment_Date").alias("Year")).agg(
        F.sum("Payment_Amount").cast("double").alias("Revenue")
    )
    branches = scalar(star.dim_branches.agg(F.count_distinct("Branch_ID").alias("n")), "n")
    joined = _calendar_years(star).join(per_year, "Year", "left").withColumn(
        "Branches", F.lit(branches).cast("bigint")
    )
    per_branch = (
        F.when(F.col("Revenue").isNull(), F.lit(None).cast("double"))
        .when(F.col("Branches") == 0, F.lit(0.0))
        .otherwise(F.col("Revenue") / F.col("Branches"))
    )
    return joined.select(
        F.col("Year").cast("int"),
        "Revenue",
        F.col("Branches").cast("bigint"),
        per_branch.alias("Revenue_Per_Branch"),
    )


def high_risk_customers_by_state(star: Star) -> DataFrame:
    """Distinct high-risk borrowers per state of the customer dimension (0 if none)."""
    flagged = star.fact_loans.filter(high_risk()).select("Customer_ID").distinct()
    marked = star.dim_customers.select("Customer_ID", "State").join(
        flagged.withColumn("_hr", F.lit(True)), "Customer_ID", "left"
    )
    return marked.groupBy("State").agg(
        F.count_distinct(F.when(F.col("_hr"), F.col("Customer_ID"))).cast("bigint").alias(
            "High_Risk_Customers"
        )
    )


def kpis_by_month(star: Star) -> DataFrame:
    """Monthly loan KPIs (by application date) and collections (by payment date) for every
    month of the calendar, empty months included."""
    def month(c: str) -> Column:
        return F.date_format(F.col(c), "yyyy-MM")

    loans = star.fact_loans.groupBy(month("Application_Date").alias("Year_Month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(approved()).alias("a"),
        F.count_if(defaulted()).alias("d"),
        F.avg("Loan_Amount").alias("Avg_Loan_Amount"),
    )
    pays = star.fact_payments.groupBy(month("Payment_Date").alias("Year_Month")).agg(
        F.sum("Payment_Amount").cast("double").alias("Revenue")
    )
    months = star.dim_date.select("Year_Month").distinct()
    j = months.join(loans, "Year_Month", "left").join(pays, "Year_Month", "left")
    n, a, d = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n", "a", "d"))
    return j.select(
        "Year_Month",
        n.alias("Total_Loans"),
        a.alias("Approved_Loans"),
        ratio_or_zero(a, n).alias("Approval_Rate"),
        d.alias("Defaulted_Loans"),
        ratio_or_zero(d, a).alias("Default_Rate"),
        "Avg_Loan_Amount",
        "Revenue",
    )


def kpis_by_loan_type(star: Star) -> DataFrame:
    """KPIs per loan type. The slice reaches loans and payments but not the customer or
    branch dimensions, so customer count, mean credit score and the branch count stay whole."""
    per_type = star.fact_loans.groupBy("Loan_Type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(approved()).alias("a"),
        F.count_if(defaulted()).alias("d"),
        F.avg("Customer_Risk_Score").alias("Avg_Risk_Score"),
        F.avg("Loan_Amount").alias("Avg_Loan_Amount"),
        F.avg("Payment_Compliance_Score").alias("Compliance_Score"),
    )
    # Only payments on known loans have a loan type; orphans don't belong to the loans without one.
    revenue = (
        star.fact_payments.groupBy("Loan_ID")
        .agg(F.sum("Payment_Amount").alias("paid"))
        .join(star.fact_loans.select("Loan_ID", "Loan_Type"), "Loan_ID")
        .groupBy("Loan_Type")
        .agg(F.sum("paid").cast("double").alias("Revenue"))
    )
    # Customer and branch figures are not sliced by loan type: two bounded statistics.
    whole = combine_one_row(
        star.dim_customers.agg(
            F.count_distinct("Customer_ID").alias("customers"),
            F.avg("Credit_Score").alias("score"),
        ),
        star.dim_branches.agg(F.count_distinct("Branch_ID").alias("branches")),
    ).collect()[0]
    j = (
        per_type.join(
            revenue.withColumnRenamed("Loan_Type", "_type"),
            F.col("Loan_Type").eqNullSafe(F.col("_type")),
            "left",
        )
        .drop("_type")
        .withColumn("Total_Customers", F.lit(whole["customers"]).cast("bigint"))
        .withColumn("Avg_Credit_Score", F.lit(whole["score"]).cast("double"))
        .withColumn("_branches", F.lit(whole["branches"]).cast("bigint"))
    )
    return j.select(
        "Loan_Type",
        F.col("Total_Customers").cast("bigint"),
        "Avg_Credit_Score",
        F.col("n").cast("bigint").alias("Total_Loans"),
        ratio_or_zero("a", "n").alias("Approval_Rate"),
        ratio_or_zero("d", "a").alias("Default_Rate"),
        "Avg_Risk_Score",
        "Avg_Loan_Amount",
        "Compliance_Score",
        "Revenue",
        F.when(F.col("_branches") == 0, F.lit(0.0))
        .otherwise(F.col("Revenue") / F.col("_branches"))
        .alias("Revenue_Per_Branch"),
    )


def kpis_by_approval_status(star: Star) -> DataFrame:
    """Loan KPIs per approval status; the approved-loans measure overrides the status slice,
    so it is the same on every row and the approval rate can exceed 1."""
    per_status = star.fact_loans.groupBy("Approval_Status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(defaulted()).alias("d"),
        F.count_if(approved()).alias("_a"),
    )
    # One row per status after aggregation, so the all-status total is a small window.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_status.withColumn("a", F.sum("_a").over(everything)).select(
        "Approval_Status",
        F.col("n").cast("bigint").alias("Total_Loans"),
        F.col("a").cast("bigint").alias("Approved_Loans"),
        ratio_or_zero("a", "n").alias("Approval_Rate"),
        F.col("d").cast("bigint").alias("Defaulted_Loans"),
        ratio_or_zero("d", "a").alias("Default_Rate"),
    )


def predicted_default_by_state(scored_loans: DataFrame, star: Star) -> DataFrame:
    """Mean predicted default probability of approved loans per borrower state.

    ``scored_loans`` holds Loan_ID and Predicted_Default for the approved Fact_Loans rows.
    """
    rows = (
        star.fact_loans.filter(approved())
        .select("Loan_ID", "Customer_ID")
        .join(scored_loans.select("Loan_ID", "Predicted_Default"), "Loan_ID")
        .join(star.dim_customers.select("Customer_ID", "State"), "Customer_ID", "left")
    )
    return rows.groupBy("State").agg(
        F.count(F.lit(1)).alias("Loans"), F.avg("Predicted_Default").alias("Avg_Predicted_Default")
    )


def loan_detail(scored_loans: DataFrame, star: Star) -> DataFrame:
    """Per loan: amount, borrower credit score, compliance and predicted default probability
    (approved loans only; NULL for others)."""
    scores = scored_loans.select("Loan_ID", "Predicted_Default")
    return (
        star.fact_loans.select(
            "Loan_ID", "Customer_ID", "Loan_Amount", "Payment_Compliance_Score", "Approval_Status"
        )
        .join(star.dim_customers.select("Customer_ID", "Credit_Score"), "Customer_ID", "left")
        .join(scores, "Loan_ID", "left")
        .select(
            "Loan_ID",
            "Loan_Amount",
            "Credit_Score",
            "Payment_Compliance_Score",
            F.when(approved(), F.col("Predicted_Default")).alias("Predicted_Default"),
        )
    )
