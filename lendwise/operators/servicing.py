"""Life of disbursed loans: default and survival curves, live exposure, arrears and expected cash.

Loans are reduced to changes at points in time (a loan goes live, defaults, matures) and the changes
are added up per group and point before anything is put in order. The ordered windows therefore see
one row per group and month, or per loan and due date, whatever the number of loans and payments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.ordering import keep_first
from lendwise.schema import APPROVED

CENTS = "decimal(38,2)"


def _approved_with_servicing(loans: DataFrame, servicing: DataFrame) -> DataFrame:
    """Approved loans with their servicing dates, by the first delivered row of each."""
    approved = keep_first(loans, "Loan_ID").filter(F.col("Approval_Status") == APPROVED)
    return approved.select("Loan_ID", "Loan_Type", "Loan_Amount").join(keep_first(servicing, "Loan_ID"), "Loan_ID")


def _months(day: Column | str) -> Column:
    """Calendar months since year 0, whatever the day of the month."""
    return F.year(day) * 12 + F.month(day)


def _standing_totals(changes: DataFrame, groups: Sequence[str], at: str, amounts: Sequence[str]) -> DataFrame:
    """Totals of ``amounts`` after all changes up to ``at`` per group, and ``_next``: the point of the
    group's next change (NULL after the last one)."""
    in_order = Window.partitionBy(*groups).orderBy(at)
    summed = changes.groupBy(*groups, at).agg(*[F.sum(a).alias(a) for a in amounts])
    return summed.select(
        *groups, at, *[F.sum(a).over(in_order).alias(a) for a in amounts], F.lead(at).over(in_order).alias("_next")
    )


def default_vintage_curves(loans: DataFrame, servicing: DataFrame, as_of: dt.date) -> DataFrame:
    """Cumulative default share of the loans disbursed in a quarter, per month since disbursement.

    A cohort's curve ends where its youngest loans have been observed until ``as_of``; quarters that
    end later have no curve. Defaults dated before the disbursement count from month 0.
    """
    quarter_end = F.last_day(F.add_months(F.trunc("Disbursement_Date", "quarter"), 2))
    today = F.lit(as_of)
    observed = (
        _approved_with_servicing(loans, servicing)
        .withColumn("_quarter_end", quarter_end)
        .filter(F.col("_quarter_end") <= today)
        .withColumn("_observed", _months(today) - _months("_quarter_end"))
        .withColumn("_age", F.greatest(F.lit(0), _months("Default_Date") - _months("Disbursement_Date")))
        .withColumn("_age", F.when(F.col("Default_Date").isNotNull(), F.col("_age")))
    )

    def change(age: Column, loans: int, defaults: int) -> Column:
        return F.struct(age.alias("_age"), F.lit(loans).alias("Loans"), F.lit(defaults).alias("Defaulted_Loans"))

    changes = observed.select(
        "_quarter_end", "_observed", F.inline(F.array(change(F.lit(0), 1, 0), change(F.col("_age"), 0, 1)))
    ).filter(F.col("_age") <= F.col("_observed"))
    totals = _standing_totals(changes, ["_quarter_end", "_observed"], "_age", ["Loans", "Defaulted_Loans"])
    until = F.coalesce(F.col("_next") - 1, F.col("_observed"))
    return totals.select(
        F.concat_ws("-Q", F.year("_quarter_end"), F.quarter("_quarter_end")).alias("Cohort"),
        F.explode(F.sequence("_age", until)).alias("Months_Since_Disbursement"),
        "Loans",
        "Defaulted_Loans",
        (F.col("Defaulted_Loans") / F.col("Loans")).alias("Default_Share"),
    )


def exposure_over_time(loans: DataFrame, servicing: DataFrame) -> DataFrame:
    """Live approved loans and their principal per month end and loan type, with the part in default.

    A loan is live from its disbursement until the day before its maturity, in default or not.
    """
    start, end = F.last_day("Disbursement_Date"), F.last_day("Maturity_Date")
    amount = F.coalesce(F.col("Loan_Amount"), F.lit(0)).cast(CENTS)
    nothing = F.lit(0).cast(CENTS)

    def change(month_end: Column, loans: int, exposure: Column, defaulted: Column) -> Column:
        return F.struct(
            month_end.alias("Month_End"),
            F.lit(loans).alias("Live_Loans"),
            exposure.alias("Exposure"),
            defaulted.alias("Defaulted_Exposure"),
        )

    default = F.greatest(start, F.last_day("Default_Date"))
    in_default = F.col("Default_Date").isNotNull() & (default < end)
    changes = (
        _approved_with_servicing(loans, servicing)
        .filter(start < end)
        .select(
            "Loan_Type",
            F.inline(
                F.array_compact(
                    F.array(
                        change(start, 1, amount, nothing),
                        change(end, -1, -amount, nothing),
                        F.when(in_default, change(default, 0, nothing, amount)),
                        F.when(in_default, change(end, 0, nothing, -amount)),
                    )
                )
            ),
        )
    )
    totals = _standing_totals(
        changes, ["Loan_Type"], "Month_End", ["Live_Loans", "Exposure", "Defaulted_Exposure"]
    ).filter(F.col("Live_Loans") > 0)
    # Totals stand until the month before the next change; counted in first days, as month ends vary.
    first, last = F.trunc("Month_End", "month"), F.add_months(F.trunc("_next", "month"), -1)
    return totals.select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_month"),
        "Loan_Type",
        "Live_Loans",
        F.col("Exposure").cast("double").alias("Exposure"),
        F.col("Defaulted_Exposure").cast("double").alias("Defaulted_Exposure"),
    ).select(F.last_day("_month").alias("Month_End"), "Loan_Type", "Live_Loans", "Exposure", "Defaulted_Exposure")


def loan_arrears(instalments: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """What each billed loan owes on ``as_of`` against what was paid, with the oldest unpaid due date.

    Payments settle the oldest instalments first; reversals (negative amounts) take money back.
    """
    today = F.lit(as_of)
    paid = (
        keep_first(payments, "Payment_ID")
        .filter(F.col("Payment_Date") <= today)
        .groupBy("Loan_ID")
        .agg(F.sum(F.col("Payment_Amount").cast(CENTS)).alias("_paid"))
    )
    due = (
        keep_first(instalments, "Instalment_ID")
        .filter(F.col("Loan_ID").isNotNull() & (F.col("Due_Date") <= today))
        .groupBy("Loan_ID", "Due_Date")
        .agg(F.coalesce(F.sum(F.col("Amount_Due").cast(CENTS)), F.lit(0)).alias("_due"))
    )
    so_far = Window.partitionBy("Loan_ID").orderBy("Due_Date")
    per_loan = (
        due.join(paid, "Loan_ID", "left")
        .withColumn("_paid", F.coalesce("_paid", F.lit(0)))
        .withColumn("_due_so_far", F.sum("_due").over(so_far))
        .groupBy("Loan_ID")
        .agg(
            F.sum("_due").alias("_due"),
            F.first("_paid").alias("_paid"),
            F.min(F.when(F.col("_due_so_far") > F.col("_paid"), F.col("Due_Date"))).alias("Oldest_Unpaid_Date"),
        )
    )
    return per_loan.select(
        "Loan_ID",
        F.col("_due").cast("double").alias("Total_Due"),
        F.col("_paid").cast("double").alias("Total_Paid"),
        F.greatest(F.col("_due") - F.col("_paid"), F.lit(0)).cast("double").alias("Arrears"),
        "Oldest_Unpaid_Date",
        F.coalesce(F.datediff(today, "Oldest_Unpaid_Date"), F.lit(0)).alias("Days_Past_Due"),
    )


#: Buckets of days past due, each with the first day that belongs to it.
OVERDUE_BUCKETS = {"0": 0, "1-30": 1, "31-60": 31, "61-90": 61, "Over 90": 91}


def arrears_roll_rates(instalments: DataFrame, payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Share of loans that move from one days-past-due bucket to another between month ends.

    Days past due are those of :func:`loan_arrears`. A loan is at least n days late if what was due by n
    days ago, at its highest, exceeds what has been paid since. So each due date raises one level per
    bucket at the month end by which it is that late, each payment raises what is paid, and a
    loan's months follow from one ordered pass over its changes, at most one per month.
    """
    so_far = Window.partitionBy("Loan_ID").orderBy("Due_Date")
    due = (
        keep_first(instalments, "Instalment_ID")
        .filter(F.col("Loan_ID").isNotNull() & (F.col("Due_Date") <= F.lit(last)))
        .groupBy("Loan_ID", "Due_Date")
        .agg(F.coalesce(F.sum(F.col("Amount_Due").cast(CENTS)), F.lit(0)).alias("_due"))
        .withColumn("_due", F.sum("_due").over(so_far).cast(CENTS))
    )
    levels = {f"_late_{days}": days for days in OVERDUE_BUCKETS.values()}
    nothing = F.lit(None).cast(CENTS)
    raised = due.select(
        "Loan_ID",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.last_day(F.date_add("Due_Date", days)).alias("Month_End"),
                        *[(F.col("_due") if other == days else nothing).alias(name) for name, other in levels.items()],
                        nothing.alias("_paid"),
                    )
                    for days in levels.values()
                ]
            )
        ),
    )
    paid = (
        keep_first(payments, "Payment_ID")
        .filter(F.col("Loan_ID").isNotNull())
        .select("Loan_ID", F.last_day("Payment_Date").alias("Month_End"), F.col("Payment_Amount").cast(CENTS).alias("_paid"))
    )
    in_order = Window.partitionBy("Loan_ID").orderBy("Month_End")
    standing = (
        raised.unionByName(paid, allowMissingColumns=True)
        .filter(F.col("Month_End") <= F.lit(last))
        .groupBy("Loan_ID", "Month_End")
        .agg(*[F.max(name).alias(name) for name in levels], F.sum("_paid").alias("_paid"))
        .select(
            "Loan_ID",
            "Month_End",
            *[F.max(name).over(in_order).alias(name) for name in levels],
            F.coalesce(F.sum("_paid").over(in_order), F.lit(0)).alias("_paid"),
        )
        .filter(F.col("_late_0").isNotNull())
    )
    bucket = F.lit("0")
    for name, days in OVERDUE_BUCKETS.items():
        if days:
            bucket = F.when(F.col(f"_late_{days}") > F.col("_paid"), name).otherwise(bucket)
    # A bucket stands until the month before the loan's next change, and that change ends it.
    step = F.expr("INTERVAL 1 MONTH")
    month, until = F.trunc("Month_End", "month"), F.trunc(F.coalesce("_next", F.lit(last)), "month")
    moves = (
        standing.select(
            "Loan_ID",
            "Month_End",
            bucket.alias("From_Bucket"),
        )
        .withColumn("_next", F.lead("Month_End").over(in_order))
        .withColumn("_then", F.coalesce(F.lead("From_Bucket").over(in_order), "From_Bucket"))
        .filter(month < until)
        .select(F.explode(F.sequence(month, F.add_months(until, -1), step)).alias("_month"), "From_Bucket", "_then", until.alias("_until"))
        .select(
            F.last_day("_month").alias("Month_End"),
            "From_Bucket",
            F.when(F.add_months("_month", 1) == F.col("_until"), F.col("_then")).otherwise(F.col("From_Bucket")).alias("To_Bucket"),
        )
        .filter(F.col("Month_End") >= F.lit(first))
        .groupBy("Month_End", "From_Bucket", "To_Bucket")
        .agg(F.count("*").alias("Loans"))
    )
    all_from = F.sum("Loans").over(Window.partitionBy("Month_End", "From_Bucket"))
    return moves.withColumn("Share", F.col("Loans") / all_from)


def default_survival(loans: DataFrame, servicing: DataFrame, risk: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of loans still free of default per month since disbursement and risk category.

    The product-limit estimate: a loan counts among those at risk for as long as it is observed, until its
    default, its maturity or ``as_of``, so running and matured loans neither count as safe for ever nor drop
    out of the months that they did survive. ``risk`` has ``Loan_ID`` and ``Risk_Category``.
    """
    today = F.lit(as_of)
    defaulted = F.coalesce(F.col("Default_Date") <= today, F.lit(False))
    end = F.when(defaulted, F.col("Default_Date")).otherwise(F.least("Maturity_Date", today))
    lengths = (
        _approved_with_servicing(loans, servicing)
        .filter(F.col("Disbursement_Date") <= today)
        .join(risk.select("Loan_ID", "Risk_Category"), "Loan_ID", "left")
        .select("Risk_Category", defaulted.alias("_defaulted"), F.greatest(F.lit(0), _months(end) - _months("Disbursement_Date")).alias("_length"))
        .groupBy("Risk_Category", "_length")
        .agg(F.count("*").alias("_loans"), F.count_if("_defaulted").alias("_defaults"))
    )
    by_length = Window.partitionBy("Risk_Category").orderBy("_length")
    month = F.col("Months_Since_Disbursement")
    months = (
        lengths.withColumn("At_Risk", F.sum("_loans").over(by_length.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_from", F.coalesce(F.lag("_length").over(by_length) + 1, F.lit(0)))
        .select("*", F.explode(F.sequence("_from", "_length")).alias("Months_Since_Disbursement"))
        .withColumn("Defaults", F.when(month == F.col("_length"), F.col("_defaults")).otherwise(0))
    )
    by_month = Window.partitionBy("Risk_Category").orderBy("Months_Since_Disbursement")
    survived = F.product(1 - F.col("Defaults") / F.col("At_Risk")).over(by_month)
    return months.select("Risk_Category", "Months_Since_Disbursement", "At_Risk", "Defaults", survived.alias("Survival_Share"))


def cash_flow_forecast(loans: DataFrame, servicing: DataFrame, as_of: dt.date) -> DataFrame:
    """Principal and interest that running loans are contracted to pay per month after ``as_of`` and loan type.

    Every loan is an annuity of equal monthly instalments from the month after its disbursement. What is owed
    before an instalment has a closed form, so no month depends on the one before it.
    """
    today = F.lit(as_of)
    terms = keep_first(loans, "Loan_ID").select("Loan_ID", F.col("Loan_Term").alias("_term"), (F.col("Interest_Rate").cast("double") / 1200).alias("_rate"))
    running = (
        _approved_with_servicing(loans, servicing)
        .join(terms, "Loan_ID")
        .filter((F.col("Disbursement_Date") <= today) & F.coalesce(F.col("Default_Date") > today, F.lit(True)))
        .filter((F.col("Loan_Amount") > 0) & F.col("_term").between(6, 360) & F.col("_rate").between(0, 40 / 1200))
        .withColumn("_past", _months(today) - _months("Disbursement_Date"))
        .filter(F.col("_past") < F.col("_term"))
    )
    rate, term, k = F.col("_rate"), F.col("_term"), F.col("_k")
    amount, growth = F.col("Loan_Amount").cast("double"), F.pow(1 + rate, term)
    owed = amount * (growth - F.pow(1 + rate, k - 1)) / (growth - 1)
    principal = F.when(rate == 0, amount / term).otherwise(amount * rate / (growth - 1) * F.pow(1 + rate, k - 1))
    return (
        running.select("*", F.explode(F.sequence(F.col("_past") + 1, term)).alias("_k"))
        .select(
            F.date_format(F.add_months(F.trunc("Disbursement_Date", "month"), k), "yyyy-MM").alias("Due_Month"),
            "Loan_Type",
            principal.alias("_principal"),
            F.when(rate == 0, 0.0).otherwise(owed * rate).alias("_interest"),
        )
        .groupBy("Due_Month", "Loan_Type")
        .agg(F.count("*").alias("Loans"), F.sum("_principal").alias("Principal_Due"), F.sum("_interest").alias("Interest_Due"))
    )
