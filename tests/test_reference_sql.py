"""Each table-based job equals its reference SQL, on the sf0.01 and odd datasets."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir, duck
from wharf.plans import access, items, people, reports, schemas, transactions, trip_warehouse, trips, usage

CASES = [
    ("governed_nation_sales", reports.governed_nation_sales, reports.GOVERNED_NATION_SALES_SQL),
    ("top_customers_by_orders", reports.top_customers_by_orders, reports.TOP_CUSTOMERS_BY_ORDERS_SQL),
    ("governed_top_customers", reports.governed_top_customers, reports.GOVERNED_TOP_CUSTOMERS_SQL),
    ("visible_nations", reports.visible_nations, reports.VISIBLE_NATIONS_SQL),
    ("row_policy_static", reports.row_policy_static, reports.ROW_POLICY_STATIC_SQL),
    ("insert_entitlements", reports.insert_entitlements, reports.INSERT_ENTITLEMENTS_SQL),
    ("dataset_clone", reports.dataset_clone, reports.DATASET_CLONE_SQL),
    ("cost_detail", usage.cost_detail, usage.COST_DETAIL_SQL),
    ("cost_trailing_30d", usage.cost_trailing_30d, usage.COST_TRAILING_30D_SQL),
    ("monthly_warehouse_cost", usage.monthly_warehouse_cost, usage.MONTHLY_WAREHOUSE_COST_SQL),
    ("daily_warehouse_credits", usage.daily_warehouse_credits, usage.DAILY_WAREHOUSE_CREDITS_SQL),
    ("quota_crossings", usage.quota_crossings, usage.QUOTA_CROSSINGS_SQL),
    ("quota_coverage", usage.quota_coverage, usage.QUOTA_COVERAGE_SQL),
    ("unmonitored_warehouses", usage.unmonitored_warehouses, usage.UNMONITORED_WAREHOUSES_SQL),
    ("monthly_monitor_usage", usage.monthly_monitor_usage, usage.MONTHLY_MONITOR_USAGE_SQL),
    ("suspended_warehouses", usage.suspended_warehouses, usage.SUSPENDED_WAREHOUSES_SQL),
    ("role_closure", access.role_closure, access.ROLE_CLOSURE_SQL),
    ("role_user_counts", access.role_user_counts, access.ROLE_USER_COUNTS_SQL),
    ("effective_privileges", access.effective_privileges, access.EFFECTIVE_PRIVILEGES_SQL),
    ("ungranted_tables", access.ungranted_tables, access.UNGRANTED_TABLES_SQL),
    ("transactions_date_range", transactions.transactions_date_range, transactions.TRANSACTIONS_DATE_RANGE_SQL),
    ("txn_monthly_amounts", transactions.txn_monthly_amounts, transactions.TXN_MONTHLY_AMOUNTS_SQL),
    ("cluster_transactions", transactions.cluster_transactions, transactions.CLUSTER_TRANSACTIONS_SQL),
    ("trips_rejected_lines", trips.trips_rejected_lines, trips.TRIPS_REJECTED_LINES_SQL),
    ("trips_per_station_day", trips.trips_per_station_day, trips.TRIPS_PER_STATION_DAY_SQL),
    ("top_start_stations", trips.top_start_stations, trips.TOP_START_STATIONS_SQL),
    ("trips_orc_roundtrip", trips.trips_orc_roundtrip, trips.TRIPS_ORC_ROUNDTRIP_SQL),
    ("people_invalid_docs", people.people_invalid_docs, people.PEOPLE_INVALID_DOCS_SQL),
    ("shred_people", people.shred_people, people.SHRED_PEOPLE_SQL),
    ("people_language_rows", people.people_language_rows, people.PEOPLE_LANGUAGE_ROWS_SQL),
    ("people_languages_table", people.people_languages_table, people.PEOPLE_LANGUAGES_TABLE_SQL),
    ("people_languages_reload", people.people_languages_reload, people.PEOPLE_LANGUAGES_TABLE_SQL),
    ("language_level_counts", people.language_level_counts, people.LANGUAGE_LEVEL_COUNTS_SQL),
    ("people_array_sizes", people.people_array_sizes, people.PEOPLE_ARRAY_SIZES_SQL),
    ("prev_company_slots", people.prev_company_slots, people.PREV_COMPANY_SLOTS_SQL),
    ("prev_company_rows", people.prev_company_rows, people.PREV_COMPANY_ROWS_SQL),
    ("prev_company_union_distinct", people.prev_company_union_distinct, people.PREV_COMPANY_UNION_DISTINCT_SQL),
    ("languages_union_all", people.languages_union_all, people.LANGUAGES_UNION_ALL_SQL),
    ("item_daily_store_units", items.item_daily_store_units, items.ITEM_DAILY_STORE_UNITS_SQL),
    ("top_items_per_store", items.top_items_per_store, items.TOP_ITEMS_PER_STORE_SQL),
    ("metering_duplicates", usage.metering_duplicates, usage.METERING_DUPLICATES_SQL),
    ("people_city_changes", people.people_city_changes, people.PEOPLE_CITY_CHANGES_SQL),
    ("station_day_top_routes", trips.station_day_top_routes, trips.STATION_DAY_TOP_ROUTES_SQL),
    ("item_weekly_store_units", items.item_weekly_store_units, items.ITEM_WEEKLY_STORE_UNITS_SQL),
    ("bike_relocations", trip_warehouse.bike_relocations, trip_warehouse.BIKE_RELOCATIONS_SQL),
    ("infer_csv_schema", schemas.infer_csv_schema, schemas.INFER_CSV_SCHEMA_SQL),
    ("privilege_since", access.privilege_since, access.PRIVILEGE_SINCE_SQL),
    ("role_drop_impact", access.role_drop_impact, access.ROLE_DROP_IMPACT_SQL),
]

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), d))]


@pytest.mark.parametrize("folder", DATASETS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    root = os.path.join(data_dir(), folder)
    assert_same(job(spark, root), duck(root), sql)
