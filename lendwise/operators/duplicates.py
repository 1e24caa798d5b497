"""Borrowers who are probably registered twice."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendwise.functions.ordering import keep_first
from lendwise.schema import APPROVED


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Composed Unicode form in lower case, without outer white space and with single inner blanks."""
    return texts.map(lambda text: " ".join(unicodedata.normalize("NFC", text).lower().split()), na_action="ignore")


def borrower_duplicates(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    """Pairs of borrowers of one city, with ages at most a year apart and names at most one edit apart.

    Every name is listed as it is and with any one character left out. Two names at most one edit apart share such a
    text: whole in both if they are equal, without the character at the same place if it was replaced, and whole in
    only one if a character was inserted. So an equality join finds each pair once and none is compared in vain.
    The texts meet as 128-bit hashes, which keeps the rows short. There are many of them for each borrower, more than
    Spark expects from the size of the table, so the join must not send them to every machine. ``Combined_Amount`` is
    the approved amount that both hold.
    """
    people = (
        keep_first(borrowers, "Customer_ID")
        .select("Customer_ID", "Age", *[plain_text(c).alias(c) for c in ("City", "State", "Name")])
        .dropna()
    )
    name = F.col("Name")
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))

    def listed(text, place, letter):
        hashes = [F.xxhash64(F.lit(seed), "City", "State", text).alias(f"_text{seed}") for seed in (1, 2)]
        return F.struct(*hashes, place.alias("_place"), letter.alias("_letter"))

    def without(place):
        before, letter = F.substring(name, F.lit(1), place - 1), F.substring(name, place, F.lit(1))
        # Leaving out any of several equal characters in a row gives the same text; all but the first have a negative place.
        repeated = (place > 1) & (F.substring(name, place - 1, F.lit(1)) == letter)
        text = F.concat(before, F.substring(name, place + 1, F.length(name)))
        return listed(text, F.when(repeated, -place).otherwise(place), letter)

    whole = F.array(listed(name, F.lit(0), F.lit("")))
    texts = people.select("Customer_ID", "Age", F.inline(F.concat(whole, F.transform(places, without))))
    key, other = F.col("a.Customer_ID"), F.col("b.Customer_ID")
    place, other_place = F.col("a._place"), F.col("b._place")
    once = (
        F.when(place != 0, (F.abs(place) == F.abs(other_place)) & (F.col("a._letter") < F.col("b._letter")))
        .when(other_place != 0, other_place > 0)
        .otherwise(key < other)
    )
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("_text1", "_text2")]
    close = F.abs(F.col("a.Age") - F.col("b.Age")) <= 1
    pairs = (
        texts.alias("a")
        .join(texts.alias("b").hint("merge"), [*same, close, once])
        .select(F.least(key, other).alias("Customer_ID"), F.greatest(key, other).alias("Duplicate_ID"))
    )
    held = (
        keep_first(loans, "Loan_ID")
        .filter(F.col("Approval_Status") == APPROVED)
        .groupBy("Customer_ID")
        .agg(F.sum("Loan_Amount").alias("_amount"))
        .hint("merge")
    )
    total = F.coalesce("_amount", F.lit(0)) + F.coalesce("_other", F.lit(0))
    return (
        pairs.join(held, "Customer_ID", "left")
        .join(held.toDF("Duplicate_ID", "_other").hint("merge"), "Duplicate_ID", "left")
        .select("Customer_ID", "Duplicate_ID", total.cast("double").alias("Combined_Amount"))
    )
