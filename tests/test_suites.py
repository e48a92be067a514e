"""Quality suites: each rule's offending rows are available by name and match the summary."""

from __future__ import annotations

import tessera.queries as Q
from tessera.plans import quality


def _check_report(report):
    summary = {r["rule"]: (r["violations"], r["passed"]) for r in report.summary.collect()}
    assert set(summary) == set(report.rules)
    for rule, (violations, passed) in summary.items():
        assert report.violations(rule).count() == violations, rule
        assert passed == (violations == 0), rule
    return summary


def test_profile_bronze_rows_by_rule_and_listing(spark, odd):
    report = quality.profile_bronze(Q.raw_tables(spark, odd))
    summary = _check_report(report)
    assert len(summary) == 19
    listing = report.listing.collect()
    assert {(r["table_name"], r["column_name"]) for r in listing} == set(quality.CODED_COLUMNS)


def test_validate_silver_rows_by_rule_and_listing(spark, odd):
    report = quality.validate_silver(Q.silver_tables(spark, odd))
    summary = _check_report(report)
    assert len(summary) == 20
    # Cleaning maps every gender to a label, so the cleaned domains hold.
    assert summary["customer_gender_domain"] == (0, True)
    assert summary["demographics_gender_domain"] == (0, True)
    assert report.listing.where("table_name = 'crm_cust_info' AND column_name = 'cst_gndr'").count() <= 3


def test_validate_gold_with_catalog_rows(spark, sf001):
    report = quality.validate_gold(Q.star_schema(spark, sf001))
    summary = {rule: v for rule, (v, _) in _check_report(report).items()}
    assert len(summary) == 6
    assert summary["product_key_density"] == 0 and summary["customer_key_density"] == 0
    assert report.listing.where("layer <> 'gold'").count() == 0
    assert report.listing.count() == 30
