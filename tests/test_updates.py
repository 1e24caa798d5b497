"""The update feed against a row-by-row replay in plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd

from lendwise.operators import updates as u
from lendwise.plans import operations
from tests.compare import normalise
from tests.compare import raw_frame
from tests.records import delivered, loan

AUDIT_NOTE = "Default status changed by trigger"


def _replay(data_dir: str):
    loans = raw_frame(data_dir, "loans").drop_duplicates(subset=["Loan_ID"])
    updates = raw_frame(data_dir, "loan_updates").reset_index(drop=True)
    updates["pos"] = range(len(updates))
    known = set(loans["Loan_ID"])
    valid = updates[updates["Updated_At"].notna() & updates["Loan_ID"].isin(known)]
    valid = valid.sort_values(["Updated_At", "pos"], kind="stable")
    state = {r.Loan_ID: r._asdict() for r in loans.itertuples(index=False)}
    last = {}
    changes = []
    for u in valid.itertuples(index=False):
        s = state[u.Loan_ID]
        for f in ("Interest_Rate", "Approval_Status"):
            v = getattr(u, f)
            if v is not None and not (isinstance(v, float) and pd.isna(v)):
                s[f] = v
        new = u.Default_Status
        if new is not None:
            old = s["Default_Status"]
            if old is not None and old != new:
                changes.append((u.Updated_At, u.Loan_ID, u.pos, old, new))
            s["Default_Status"] = new
        last[u.Loan_ID] = u.Updated_At
    final = []
    for loan_id, s in state.items():
        final.append(tuple(s.values()) + (last.get(loan_id),))
    changes.sort()
    audit = [
        (i + 1, loan, old, new, ts, AUDIT_NOTE) for i, (ts, loan, _pos, old, new) in enumerate(changes)
    ]
    return final, audit


def _rows(df):
    return normalise(
        tuple(None if (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v for v in row)
        for row in df
    )


def test_upsert_matches_replay(spark, odd_dir):
    final, _ = _replay(odd_dir)
    got = operations.apply_loan_updates(spark, odd_dir).collect()
    assert _rows(got) == _rows(pd.DataFrame(final).itertuples(index=False))


def test_audit_matches_replay(spark, odd_dir):
    _, audit = _replay(odd_dir)
    got = operations.audit_default_changes(spark, odd_dir).collect()
    assert _rows(got) == _rows(audit)
    assert sorted(r.Audit_ID for r in got) == list(range(1, len(got) + 1))


def test_audit_append_is_idempotent(spark, odd_dir, scratch_dir):
    first = operations.write_default_audit(spark, odd_dir, root=scratch_dir).count()
    second = operations.write_default_audit(spark, odd_dir, root=scratch_dir).count()
    assert first == second > 0


def test_history_opens_a_version_per_time_that_changes_something(spark):
    first, second, third = (dt.datetime(2024, month, 1) for month in (1, 2, 3))

    def update(at, rate=None, approval="Approved", default=None, key=1):
        values = {"Interest_Rate": rate, "Approval_Status": approval, "Default_Status": default}
        return values | {"Loan_ID": key, "Updated_At": at}

    updates = [
        update(third, default="Default"),
        update(first, rate=12),
        update(first, rate=11),  # the same time: only the later row shows
        update(second, rate=11),  # changes nothing
        update(None, rate=30),
        update(first, rate=30, key=9),
    ]
    loans = delivered(spark, "loans", [loan(1), loan(1, Interest_Rate=20), loan(2, Default_Status=None)])
    history = u.loan_status_history(loans, delivered(spark, "loan_updates", updates))
    assert sorted(tuple(r) for r in history.collect()) == [
        (1, 1, Decimal(10), "Approved", "No Default", None, first),
        (1, 2, Decimal(11), "Approved", "No Default", first, third),
        (1, 3, Decimal(11), "Approved", "Default", third, None),
        (2, 1, Decimal(10), "Approved", None, None, None),
    ]


def test_last_version_is_the_updated_loan(spark, odd_dir, scratch_dir):
    history = operations.loan_status_history(spark, odd_dir, root=scratch_dir).filter("Valid_To IS NULL")
    current = operations.apply_loan_updates(spark, odd_dir, root=scratch_dir)
    columns = ["Loan_ID", *u.UPDATED_FIELDS]
    assert normalise(history.select(*columns).collect()) == normalise(current.select(*columns).collect())


def test_portfolio_as_of_past_times(spark):
    """Loan 1 changes twice, loan 2 is applied for later, loan 3 has no date."""
    utc = dt.timezone.utc
    loans = [loan(1, Application_Date=dt.date(2021, 1, 5)), loan(2, Application_Date=dt.date(2022, 1, 1)), loan(3, Application_Date=None)]
    changes = [
        {"Loan_ID": 1, "Interest_Rate": 12, "Approval_Status": "Approved", "Updated_At": dt.datetime(2021, 6, 1, tzinfo=utc)},
        {"Loan_ID": 1, "Approval_Status": "Approved", "Default_Status": "Default", "Updated_At": dt.datetime(2022, 1, 1, tzinfo=utc)},
    ]
    times = [dt.datetime(2021, 3, 1, tzinfo=utc), dt.datetime(2021, 12, 31, 23, 59, 59, tzinfo=utc), dt.datetime(2022, 1, 1, tzinfo=utc)]
    tables = delivered(spark, "loans", loans), delivered(spark, "loan_updates", changes)
    found = [(r.Loan_ID, int(r.Interest_Rate), r.Default_Status) for time in times for r in u.portfolio_as_of(*tables, [time]).orderBy("Loan_ID").collect()]
    assert found == [(1, 10, "No Default"), (1, 12, "No Default"), (1, 12, "Default"), (2, 10, "No Default")]
    assert u.portfolio_as_of(*tables, times).groupBy("As_Of").count().orderBy("As_Of").toPandas()["count"].tolist() == [1, 1, 2]
