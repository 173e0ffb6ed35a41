"""Every job that has a DuckDB statement beside it must return the same rows."""

import pytest
from helpers import assert_same

from saldo.plans import audits




AUDIT_CASES = [
    (audits.audit_registry_tax_ids, audits.AUDIT_REGISTRY_TAX_IDS_SQL),
    (audits.parse_amount_texts, audits.PARSE_AMOUNT_TEXTS_SQL),
    (audits.amount_parse_failures, audits.AMOUNT_PARSE_FAILURES_SQL),
    (audits.unmatched_entities, audits.UNMATCHED_ENTITIES_SQL),
    (audits.registry_duplicate_keys, audits.REGISTRY_DUPLICATE_KEYS_SQL),
    (audits.duplicate_ledger_lines, audits.DUPLICATE_LEDGER_LINES_SQL),
    (audits.republished_quarters, audits.REPUBLISHED_QUARTERS_SQL),
    (audits.account_hierarchy_overlap, audits.ACCOUNT_HIERARCHY_OVERLAP_SQL),
    (audits.late_landings, audits.LATE_LANDINGS_SQL),
    (audits.route_files, audits.ROUTE_FILES_SQL),
    (audits.skip_landed_archives, audits.SKIP_LANDED_ARCHIVES_SQL),
]


@pytest.mark.parametrize("job,sql", AUDIT_CASES, ids=[c[0].__name__ for c in AUDIT_CASES])
def test_audit_matches_sql(spark, tables_dir, duck, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)
