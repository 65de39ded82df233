"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from spendlens.operators import alerts as alert_ops
from spendlens.operators import privacy as privacy_ops
from spendlens.operators import reports as report_ops
from spendlens.plans import alert_jobs, ledger_jobs, relational_jobs, stream_jobs
from spendlens.streaming import changes as change_ops
from spendlens.streaming import restatements

from .helpers import duck, rows_of_duck, rows_of_spark

CASES = [
    ("yearly_totals", relational_jobs.yearly_totals, report_ops.YEARLY_TOTALS_SQL),
    ("top_suppliers", relational_jobs.top_suppliers, report_ops.TOP_SUPPLIERS_SQL),
    ("top_categories", relational_jobs.top_categories, report_ops.TOP_CATEGORIES_SQL),
    ("top_parties", relational_jobs.top_parties, report_ops.TOP_PARTIES_SQL),
    ("top_members", relational_jobs.top_members, report_ops.TOP_MEMBERS_SQL),
    ("weekend_share", relational_jobs.weekend_share, report_ops.WEEKEND_SHARE_SQL),
    ("mean_monthly_cost", relational_jobs.mean_monthly_cost, report_ops.MEAN_MONTHLY_COST_SQL),
    ("monthly_preaggregate", relational_jobs.monthly_preaggregate, report_ops.MONTHLY_PREAGGREGATE_SQL),
    ("alert_history", alert_jobs.alert_history, alert_ops.ALERT_HISTORY_SQL),
    ("publication_health", alert_jobs.publication_health, alert_ops.PUBLICATION_HEALTH_SQL),
    ("audit_queue", alert_jobs.audit_queue, alert_ops.AUDIT_QUEUE_SQL),
    ("mask_tax_id", ledger_jobs.mask_tax_id, privacy_ops.MASKED_TAX_IDS_SQL),
    ("restated_spend", stream_jobs.restated_spend, restatements.RESTATED_SPEND_SQL),
    ("changes_for_keys", stream_jobs.changes_for_keys, change_ops.CHANGES_FOR_REPEATED_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_folder", "odd_folder"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert len(got) == len(want)
    assert got == want
