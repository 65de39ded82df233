"""Declared schemas of the consumer tables, checked by the contract check.

Each entry is a DDL column list; the contract check compares a produced
table's column names and types with it (column order does not matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

DECLARED = {
    "expense_fact_build": (
        "entry_key string, version_key string, member_id int, is_office boolean, supplier_key string, "
        "supplier_tax_id string, supplier_name string, category_id int, allows_credit boolean, period date, "
        "issue_date date, term int, is_target_term boolean, gross decimal(14,2), disallowed decimal(14,2), "
        "net decimal(14,2), is_credit boolean, is_inconsistent boolean, is_closed boolean, is_comparable boolean, "
        "party_at_time string, region_at_time string, published_party string, source_file string, ingested_at timestamp"
    ),
    "member_version_dimension": (
        "version_key string, member_id int, registry_id int, version int, member_name string, party string, "
        "region string, term int, started_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "is_current boolean, version_count int, is_office boolean"
    ),
    "supplier_dimension": (
        "supplier_key string, supplier_tax_id string, supplier_name string, spellings int, id_type string, "
        "root string, first_period date, last_period date, entries bigint"
    ),
    "category_dimension": (
        "category_id int, category_name string, entries bigint, category_group string, allows_credit boolean, "
        "reason string"
    ),
    "calendar_dimension": (
        "day date, year int, month int, period date, iso_weekday int, is_weekend boolean, is_closed boolean, "
        "is_comparable boolean"
    ),
    "member_monthly_deviation": (
        "member_id int, version_key string, period date, region string, party string, entries bigint, "
        "version_net decimal(38,2), member_month_total decimal(38,2), versions_in_month int, peer_count bigint, "
        "peer_median decimal(18,4), peer_mad decimal(18,4), deviation decimal(38,4), z_score double, "
        "allocated_deviation decimal(38,4), is_closed boolean, is_comparable boolean"
    ),
    "member_deviation_ranking": (
        "member_id int, member_name string, party string, region string, party_path string, changed_party boolean, "
        "months bigint, total_spend decimal(38,2), mean_monthly double, mean_peer_median double, "
        "cumulative_deviation decimal(38,4), relative_deviation double, months_above bigint, mean_z double, "
        "supplier_hhi double, rank int"
    ),
    "party_deviation_mart": (
        "party string, members bigint, member_months bigint, spend decimal(38,2), allocated_deviation decimal(38,4), "
        "deviation_per_member_month double, spend_if_current decimal(38,2), deviation_if_current decimal(38,4), "
        "overwrite_error decimal(38,2)"
    ),
    "category_supplier_concentration": (
        "member_id int, region string, category_id int, supplier_key string, entries bigint, spend decimal(38,2), "
        "category_spend decimal(38,2), member_spend decimal(38,2), supplier_share_of_category double, "
        "supplier_share_of_member double, category_share_of_member double, region_category_median decimal(18,4), "
        "category_excess decimal(38,4)"
    ),
    "gold_freshness": (
        "table_name string, newest_ingestion timestamp, oldest_ingestion timestamp, age_hours double, "
        "within_sla boolean, latest_period date, latest_closed_period date"
    ),
    "member_metric_view": (
        "member_id int, member_name string, party string, region string, label string, party_path string, "
        "changed_party boolean, months bigint, total_spend decimal(38,2), mean_monthly double, "
        "mean_peer_median double, cumulative_deviation decimal(38,4), relative_deviation double, "
        "months_above bigint, mean_z double, supplier_hhi double, rank int, alert boolean"
    ),
}


def declared_schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(DECLARED[table])
