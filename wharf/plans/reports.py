"""Sales reports and reads through role policies over the order tables.

The report tables are ``customer``, ``orders``, ``lineitem`` and ``nation``;
``region_entitlements`` pairs sales-manager roles with the nation names they
may see.  Nations carry the entitlement row policy, customers the name mask
(junior role sees ``*******``) and the balance hash mask.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.compare import different_rows
from wharf.operators.policies import (
    ADMIN_ROLE, JUNIOR_ROLE, REPORT_ROLES, GovernedDataset, LookupRowPolicy, customer_governance,
    nation_governance, static_nation_governance)
from wharf.operators.topk import top_k
from wharf.session import new_work_dir
from wharf.sources.tables import read_table

REPORT_TABLES = ("customer", "orders", "lineitem", "nation", "region_entitlements")


def report_dataset(spark: SparkSession, root: str) -> GovernedDataset:
    """The report tables of ``root`` with their policies attached."""
    tables = {name: read_table(spark, root, name) for name in REPORT_TABLES}
    return bind_report_policies(tables)


def bind_report_policies(tables: dict) -> GovernedDataset:
    return GovernedDataset(tables=tables, governance={
        "nation": nation_governance(tables["region_entitlements"]),
        "customer": customer_governance(),
    })


def nation_sales(ds: GovernedDataset, roles=REPORT_ROLES) -> DataFrame:
    """Quantity and sales per role and visible nation, masked customer extremes.

    One pass over the fact tables serves every role: only orders of customers in a
    visible nation meet their line items, which are summed per customer; then the
    few (role, nation) pairs are joined and the role's masks applied.
    """
    t = ds.tables
    nations = ds.governance["nation"].read_as_roles(
        t["nation"].select("n_nationkey", "n_name"), roles)
    visible_keys = nations.select("n_nationkey").distinct()

    customers = (t["customer"].select("c_custkey", "c_name", "c_nationkey")
                 .join(visible_keys, F.col("c_nationkey") == F.col("n_nationkey"), "left_semi"))
    orders = (t["orders"].select("o_orderkey", "o_custkey")
              .join(customers, F.col("o_custkey") == F.col("c_custkey")))
    per_customer = (t["lineitem"].join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
                    .groupBy("c_custkey", "c_name", "c_nationkey")
                    .agg(F.sum("l_quantity").alias("qty"),
                         F.sum("l_extendedprice").alias("price"),
                         F.sum("l_discount").alias("disc")))
    joined = per_customer.join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
    masked = ds.governance["customer"].masks
    name_expr = F.col("c_name")
    for m in masked:
        if m.column == "c_name":
            name_expr = m.expression(joined, F.col("role"))
    return (joined.withColumn("c_name", name_expr)
            .groupBy("role", "n_nationkey")
            .agg(F.max("n_name").alias("pais"),
                 F.max("c_name").alias("max_customer"),
                 F.min("c_name").alias("min_customer"),
                 F.sum("qty").alias("productos"),
                 (F.sum("price") - F.sum("disc")).alias("ventas")))


def governed_nation_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per role and visible nation: quantity, sales and masked customer names."""
    return nation_sales(report_dataset(spark, root))


def order_counts_by_customer_group(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per (c_nationkey, c_name), counting non-NULL order keys.

    Orders are counted per customer before the join, so the shuffle carries
    one row per customer instead of one per order.
    """
    per_customer = orders.groupBy("o_custkey").agg(F.count("o_orderkey").alias("n"))
    return (customers.select("c_custkey", "c_nationkey", "c_name")
            .join(per_customer, F.col("c_custkey") == F.col("o_custkey"))
            .groupBy("c_nationkey", "c_name").agg(F.sum("n").alias("num_orders")))


def top_group_order():
    """Most orders first; ties by nation key, then name in binary order; NULL sorts last."""
    return (F.col("num_orders").desc(), F.col("c_nationkey").asc_nulls_last(), F.col("c_name").asc_nulls_last())


def top_customers_by_orders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` (nation, customer name) groups with the most orders, unmasked."""
    counts = order_counts_by_customer_group(read_table(spark, root, "customer"),
                                            read_table(spark, root, "orders"))
    return top_k(counts, k, top_group_order()).select(
        "rank", "c_nationkey", "c_name", F.col("num_orders").cast("bigint"))


def governed_top_customers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Top groups by orders as the junior role sees customers (names masked first)."""
    ds = report_dataset(spark, root)
    customers = ds.read_as("customer", JUNIOR_ROLE)
    counts = order_counts_by_customer_group(customers, ds.tables["orders"])
    return top_k(counts, k, top_group_order()).select(
        "rank", "c_nationkey", "c_name", F.col("num_orders").cast("bigint"))


def governed_customers(spark: SparkSession, root: str,
                       roles=(JUNIOR_ROLE, "SLS_AMERICAS"), salt: str = "") -> DataFrame:
    """The customer table once per role, with name and balance masks applied."""
    customers = read_table(spark, root, "customer")
    return customer_governance(salt).read_as_roles(customers, roles)


def governed_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` customer rows as the junior role sees them."""
    customers = read_table(spark, root, "customer")
    return customer_governance().read_as(customers, JUNIOR_ROLE).limit(n)


def visible_nations(spark: SparkSession, root: str) -> DataFrame:
    """Nations each entitled role (and the administrator) may see."""
    ent = read_table(spark, root, "region_entitlements")
    roles_df = (ent.select(F.col("sales_mgr_role").alias("role")).distinct()
                .unionByName(spark.createDataFrame([(ADMIN_ROLE,)], "role string")).distinct())
    pairs = (ent.where(F.col("country").isNotNull())
             .select(F.col("sales_mgr_role").alias("role"), F.col("country"))
             .distinct()
             .join(roles_df, "role", "left_semi"))
    nation = read_table(spark, root, "nation")
    return (nation.join(pairs, nation["n_name"] == pairs["country"])
            .select("role", "n_nationkey", "n_name", "n_regionkey"))


def row_policy_static(spark: SparkSession, root: str, roles=REPORT_ROLES) -> DataFrame:
    """Nations through the fixed policy: two roles see two nations, others none."""
    nation = read_table(spark, root, "nation")
    return static_nation_governance().read_as_roles(nation, roles) \
        .select("role", "n_nationkey", "n_name", "n_regionkey")


# Literal entitlement rows appended by ``insert_entitlements``, as (country, role).
NEW_ENTITLEMENTS = [("NATION_24", "DBA_JUNIOR"), ("NATION_3", "DBA_JUNIOR"),
                    ("NATION_24", "SLS_AMERICAS"), ("NATION_3", "SLS_AMERICAS")]


def append_by_name(spark: SparkSession, table_path: str, rows, ddl: str) -> None:
    """Append literal rows to a Parquet table, matching columns by name."""
    target = spark.read.parquet(table_path)
    new = spark.createDataFrame(rows, ddl)
    new.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]) \
        .write.mode("append").parquet(table_path)


def insert_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Copy the entitlement table, append four literal rows by name, read it back."""
    path = new_work_dir(spark, "entitlements") + "/region_entitlements"
    read_table(spark, root, "region_entitlements").write.parquet(path)
    append_by_name(spark, path, NEW_ENTITLEMENTS, "country string, sales_mgr_role string")
    return spark.read.parquet(path).select("sales_mgr_role", "country")


def clone_dataset(spark: SparkSession, ds: GovernedDataset, target: str) -> GovernedDataset:
    """Write full, unfiltered copies of every table and rebind the policies.

    The copy's row policy reads the copy's entitlement table, so later writes
    to either dataset leave the other unchanged.  The tables are copied as
    concurrent Spark jobs, so small tables do not wait behind the fact table.
    """
    paths = {name: f"{target.rstrip('/')}/{name}" for name in ds.tables}
    with ThreadPoolExecutor(max_workers=len(paths)) as pool:
        for job in [pool.submit(df.write.parquet, paths[name]) for name, df in ds.tables.items()]:
            job.result()
    copies = {name: spark.read.parquet(path) for name, path in paths.items()}
    return GovernedDataset(tables=copies, governance={
        name: replace(policies, row_policy=policies.row_policy.with_entitlements(copies["region_entitlements"]))
        if isinstance(policies.row_policy, LookupRowPolicy) else policies
        for name, policies in ds.governance.items()})


def dataset_clone(spark: SparkSession, root: str) -> DataFrame:
    """Clone the report tables and report each copy's row count."""
    ds = report_dataset(spark, root)
    clone = clone_dataset(spark, ds, new_work_dir(spark, "clone"))
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
              for name, df in clone.tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def clone_differences(source: dict[str, DataFrame], clone: dict[str, DataFrame]) -> DataFrame:
    """Every key whose rows differ between a dataset's tables and their copies.

    A table's key is its first column.  Returns ``table_name``, ``key``, and the numbers
    of rows that the copy lacks (``n_missing``) and has in excess (``n_extra``).
    """
    return reduce(DataFrame.unionByName, [
        different_rows(df, clone[name], df.columns[0]).select(F.lit(name).alias("table_name"), "key", "n_missing", "n_extra")
        for name, df in source.items()])


# Reference SQL (DuckDB) for the reports above.
GOVERNED_NATION_SALES_SQL = """
WITH roles(role) AS (VALUES ('DBA_JUNIOR'), ('SLS_AMERICAS'), ('ACCOUNTADMIN')),
visible AS (SELECT DISTINCT r.role, n.n_nationkey, n.n_name FROM roles r JOIN region_entitlements e
            ON e.sales_mgr_role = r.role JOIN nation n ON n.n_name = e.country),
rows AS (SELECT v.role, v.n_nationkey, v.n_name,
                CASE WHEN v.role = 'DBA_JUNIOR' THEN '*******' ELSE c.c_name END AS c_name,
                l.l_quantity, l.l_extendedprice, l.l_discount
         FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
         JOIN customer c ON o.o_custkey = c.c_custkey JOIN visible v ON c.c_nationkey = v.n_nationkey)
SELECT role, n_nationkey, MAX(n_name) AS pais, MAX(c_name) AS max_customer, MIN(c_name) AS min_customer,
       SUM(l_quantity) AS productos, SUM(l_extendedprice) - SUM(l_discount) AS ventas
FROM rows GROUP BY role, n_nationkey
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = """
WITH g AS (SELECT c.c_nationkey, c.c_name, COUNT(o.o_orderkey) AS num_orders
           FROM customer c JOIN orders o ON c.c_custkey = o.o_custkey GROUP BY 1, 2),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_orders DESC, c_nationkey ASC, c_name ASC NULLS LAST) AS INTEGER) AS rank,
             c_nationkey, c_name, num_orders FROM g)
SELECT * FROM r WHERE rank <= 100
"""

GOVERNED_TOP_CUSTOMERS_SQL = """
WITH g AS (SELECT c.c_nationkey, '*******' AS c_name, COUNT(o.o_orderkey) AS num_orders
           FROM customer c JOIN orders o ON c.c_custkey = o.o_custkey GROUP BY 1, 2),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_orders DESC, c_nationkey ASC) AS INTEGER) AS rank,
             c_nationkey, c_name, num_orders FROM g)
SELECT * FROM r WHERE rank <= 100
"""

VISIBLE_NATIONS_SQL = """
SELECT DISTINCT e.sales_mgr_role AS role, n.n_nationkey, n.n_name, n.n_regionkey
FROM region_entitlements e JOIN nation n ON n.n_name = e.country
"""

ROW_POLICY_STATIC_SQL = """
SELECT r.role, n.n_nationkey, n.n_name, n.n_regionkey
FROM (VALUES ('DBA_JUNIOR'), ('SLS_AMERICAS')) r(role) JOIN nation n ON n.n_name IN ('NATION_24', 'NATION_3')
"""

INSERT_ENTITLEMENTS_SQL = """
SELECT sales_mgr_role, country FROM region_entitlements
UNION ALL
SELECT * FROM (VALUES ('DBA_JUNIOR', 'NATION_24'), ('DBA_JUNIOR', 'NATION_3'),
                      ('SLS_AMERICAS', 'NATION_24'), ('SLS_AMERICAS', 'NATION_3')) v(sales_mgr_role, country)
"""

DATASET_CLONE_SQL = """
SELECT 'customer' AS table_name, COUNT(*) AS n_rows FROM customer
UNION ALL SELECT 'orders', COUNT(*) FROM orders
UNION ALL SELECT 'lineitem', COUNT(*) FROM lineitem
UNION ALL SELECT 'nation', COUNT(*) FROM nation
UNION ALL SELECT 'region_entitlements', COUNT(*) FROM region_entitlements
"""
