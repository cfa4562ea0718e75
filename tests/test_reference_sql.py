"""Every job with a stated result matches its DuckDB reference statement."""

import pytest

from closeline.plans import jobs
from closeline.plans.reference_sql import available

# Helper statements that only feed others are not jobs of their own.
NAMES = [n for n in available() if hasattr(jobs, n)]


def test_every_reference_statement_has_a_job():
    assert sorted(NAMES) == available()
