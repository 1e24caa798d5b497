"""Sources and sinks: schema checks, CSV round trips, catalog tables and validated appends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators import cleaning as c
from lendwise.operators.explore import column_profile
from lendwise.plans import cleaning, operations
from lendwise.schema import MASTER, RAW_SCHEMAS
from lendwise.sources.catalog import append_rows, create_tables, load_csv, load_master, read_csv_inferred
from lendwise.sources.files import read_csv, write_csv, write_metrics
from lendwise.sources.layers import layer_path
from lendwise.sources.tables import SchemaMismatch, check_schema, read_table
from tests.compare import normalise
from tests.records import borrower, branch, loan, table


def test_schema_mismatch_fails(spark):
    found = RAW_SCHEMAS["branches"]
    with pytest.raises(SchemaMismatch):
        check_schema(found, RAW_SCHEMAS["loans"], "loans")


def test_cleaned_csv_round_trip_keeps_unicode_and_blanks(spark, odd_dir, scratch_dir):
    df = c.clean_borrowers(read_table(spark, odd_dir, "borrowers", position=True))
    # Made-up awkward values: quotes, commas, a line break and surrounding blanks.
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    extra = spark.createDataFrame(
        [(1, ' "Quoted", name\nwith break ', None, None, None, None, None, None, None, "  ", "")],
        nullable,
    )
    table = df.unionByName(extra)
    write_csv(table, f"{scratch_dir}/borrowers")
    back = read_csv(spark, f"{scratch_dir}/borrowers", table.schema)
    assert normalise(back.collect()) == normalise(table.collect())


def test_typed_csv_load(spark, sf_small, scratch_dir):
    loans = read_table(spark, sf_small, "loans")
    write_csv(loans, f"{scratch_dir}/loans_csv")
    back = load_csv(spark, "loans", f"{scratch_dir}/loans_csv")
    assert normalise(back.collect()) == normalise(loans.collect())


def test_create_tables_and_validated_append(spark, sf_small, scratch_dir):
    names = create_tables(spark, "lendwise_test", replace=True)
    assert "lendwise_test.loans" in names
    assert spark.table("lendwise_test.payments").schema.simpleString() == RAW_SCHEMAS["payments"].simpleString()
    branches = read_table(spark, sf_small, "branches")
    first = append_rows(spark, "branches", branches, f"{scratch_dir}/branches")
    again = append_rows(spark, "branches", branches, f"{scratch_dir}/branches")
    kept = spark.read.parquet(f"{scratch_dir}/branches")
    assert first[0] + first[1] == branches.count() and first[0] > 0
    assert again == (0, branches.count())
    assert kept.count() == first[0]
    assert kept.filter(F.col("Branch_Name").isNull()).count() == 0


def test_append_refuses_orphans(spark, scratch_dir):
    parents = {"borrowers": table(spark, "borrowers", [borrower(1)]), "branches": table(spark, "branches", [branch(1)])}
    loans = table(spark, "loans", [loan(1), loan(2, customer=7), loan(3, branch=7)])
    with pytest.raises(ValueError):
        append_rows(spark, "loans", loans, f"{scratch_dir}/loans")
    assert append_rows(spark, "loans", loans, f"{scratch_dir}/loans", parents) == (1, 2)
    assert [r.Loan_ID for r in spark.read.parquet(f"{scratch_dir}/loans").collect()] == [1]


def test_load_master_refuses_a_loans_file(spark, sf_small):
    with pytest.raises(ValueError):
        load_master(spark, f"{sf_small}/loans.parquet")


def test_exported_master_table_reads_back_unchanged(spark, odd_dir, scratch_dir):
    master = cleaning.master_table(spark, odd_dir)
    assert [(f.name, f.dataType) for f in master.schema] == [(f.name, f.dataType) for f in T.StructType.fromDDL(MASTER)]
    # Made-up awkward text: quotes, both line breaks, blanks, and empty beside missing.
    awkward = master.limit(1).withColumns({"Name": F.lit(' "A",\r\nb\n'), "City": F.lit(""), "State": F.lit(None).cast("string"), "Gender": F.lit("  ")})
    table = master.unionByName(awkward)
    write_csv(table, f"{scratch_dir}/master")
    back = load_master(spark, f"{scratch_dir}/master", "csv")
    assert back.dtypes == master.dtypes and normalise(back.collect()) == normalise(table.collect())


def test_missing_tokens_leave_a_column_its_type(spark, scratch_dir):
    lines = ["n,x,d,t,b,e", "1,10.5,2024-01-31,007a,true,", "NA,NA,N/A,NA,,NA", '3,7,2024-02-29," x, y ",false,']
    with open(f"{scratch_dir}/raw.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    df = read_csv_inferred(spark, f"{scratch_dir}/raw.csv")
    assert [kind for _, kind in df.dtypes] == ["bigint", "double", "date", "string", "boolean", "string"]
    assert [tuple(r) for r in df.collect()] == [
        (1, 10.5, dt.date(2024, 1, 31), "007a", True, None),
        (None,) * 6,
        (3, 7.0, dt.date(2024, 2, 29), " x, y ", False, None),
    ]


def test_column_profile_counts_exactly(spark):
    rows = [(1, 2.5, "é", None), (1, None, "e\u0301", None), (4, 2.5, "", None), (None, -1.0, " ", None)]
    found = column_profile(spark.createDataFrame(rows, "a bigint, `b.c` double, s string, empty int"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "bigint", 3, 2, 1.0, 4.0, 2.0),
        ("b.c", "double", 3, 2, -1.0, 2.5, 4 / 3),
        ("empty", "int", 0, 0, None, None, None),
        ("s", "string", 4, 4, None, None, None),
    ]


def test_exports_and_metrics_files(spark, sf_small, scratch_dir):
    report = {r.table_name: r.rows for r in operations.export_cleaned_csv(spark, sf_small, scratch_dir).collect()}
    borrowers = cleaning.cleaned_table(spark, sf_small, "borrowers")
    back = read_csv(spark, layer_path(spark, "exports", "clean_borrowers", sf_small, scratch_dir), borrowers.schema)
    assert len(report) == 5 and report["clean_borrowers"] == borrowers.count()
    assert normalise(back.collect()) == normalise(borrowers.collect())
    profile = operations.master_export_profile(spark, sf_small, scratch_dir).collect()
    assert {r.Column_Name: r.Distinct_Values for r in profile}["Loan_ID"] == report["master_dataset"] and len(profile) == 30
    for score in (0.5, 0.75):  # the second write replaces the first
        write_metrics(spark.createDataFrame([("tree", score)], "model string, auc double"), f"{scratch_dir}/metrics")
    assert [tuple(r) for r in spark.read.json(f"{scratch_dir}/metrics").select("model", "auc").collect()] == [("tree", 0.75)]
