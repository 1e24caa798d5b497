"""The command-line entry lists the jobs and runs one into an output folder."""

from __future__ import annotations

from lendwise.__main__ import jobs


def test_every_reference_sql_names_a_job():
    from lendwise.plans.sql import available

    assert set(available()) <= set(jobs())
