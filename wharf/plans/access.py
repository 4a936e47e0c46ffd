"""Access audits over grant statements and the object catalog.

``grants`` rows are statements in ``seq`` order.  Rows with
``granted_on = 'ROLE'`` make the grantee (a user or a role) a holder of the
role named in ``object_name``; other rows grant a privilege on a database,
schema, table, on all tables existing in a schema (``ALL_TABLES``) or on
tables created there later (``FUTURE_TABLES``).  Names ignore case and are
reported in upper case.  No role bypasses the rules, administrators included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.closure import earliest_closure, transitive_closure
from wharf.session import materialize
from wharf.sources.tables import read_table

# Table privileges that ``ALL`` stands for.
ALL_TABLE_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE")
# Roles whose removal the impact report looks at, unless told otherwise.
ROLES_TO_DROP = ("DBA_JUNIOR", "SLS_AMERICAS")


def role_edges(grants: DataFrame) -> DataFrame:
    """(grantee_kind, grantee_name, role) membership edges, upper-cased, distinct."""
    return (grants.where(F.upper("granted_on") == "ROLE")
            .select(F.upper("granted_to").alias("grantee_kind"),
                    F.upper("grantee_name").alias("grantee_name"),
                    F.upper("object_name").alias("role"))
            .distinct())


def role_closure_from_grants(grants: DataFrame) -> DataFrame:
    """Every role each grantee holds, with the fewest grants in a chain.

    The iterative part runs over role-to-role edges only; users, usually far
    more numerous, join the role closure once: a user's depth to a role is one
    (its direct grant) plus the role-to-role depth, minimised.
    """
    edges = role_edges(grants)
    role_to_role = edges.where(F.col("grantee_kind") == "ROLE")
    closure = transitive_closure(role_to_role, "grantee_name", "role")
    direct = edges.withColumn("depth", F.lit(1))
    via = (direct.select("grantee_kind", "grantee_name", F.col("role").alias("mid"))
           .join(closure.select(F.col("grantee_name").alias("mid"), "role",
                                (F.col("depth") + 1).alias("depth")), "mid")
           .drop("mid"))
    return (direct.unionByName(via)
            .groupBy("grantee_kind", "grantee_name", "role")
            .agg(F.min("depth").cast("int").alias("depth")))


def role_closure(spark: SparkSession, root: str) -> DataFrame:
    return role_closure_from_grants(read_table(spark, root, "grants"))


def role_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users holding each role, and how many hold it directly."""
    closure = role_closure(spark, root).where(F.col("grantee_kind") == "USER")
    return (closure.groupBy("role")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.count(F.when(F.col("depth") == 1, True)).alias("n_direct")))


def principal_roles(grants: DataFrame, closure: DataFrame) -> DataFrame:
    """(principal_kind, principal_name, role): roles each grantee can act through.

    A role acts as itself and through every role it holds; a user only
    through the roles it holds.
    """
    principals = (grants.select(F.upper("granted_to").alias("principal_kind"),
                                F.upper("grantee_name").alias("principal_name")).distinct())
    held = closure.select(F.col("grantee_kind").alias("principal_kind"),
                          F.col("grantee_name").alias("principal_name"), "role")
    itself = (principals.where(F.col("principal_kind") == "ROLE")
              .withColumn("role", F.col("principal_name")))
    return (held.join(principals, ["principal_kind", "principal_name"], "left_semi")
            .unionByName(itself).distinct())


def table_privilege_grants(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """(role, object_name, schema_name, privilege) for every table a privilege grant covers."""
    return table_privilege_times(grants, objects).drop("since").distinct()


def table_privilege_times(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Covered tables as above, once per grant, with the time at which both it and the table exist."""
    g = (grants.where(F.upper("granted_on").isin("TABLE", "ALL_TABLES", "FUTURE_TABLES")
                      & (F.upper("granted_to") == "ROLE"))
         .select("seq", F.upper("grantee_name").alias("role"),
                 F.upper("granted_on").alias("granted_on"),
                 F.upper("object_name").alias("target"),
                 F.upper("privilege").alias("privilege")))
    tables = (objects.where(F.upper("kind") == "TABLE")
              .select(F.upper("object_name").alias("object_name"),
                      F.upper("parent").alias("schema_name"), "created_seq"))
    both = F.greatest("seq", "created_seq").alias("since")
    direct = (g.where(F.col("granted_on") == "TABLE")
              .join(tables, F.col("target") == F.col("object_name"))
              .select("role", "object_name", "schema_name", "privilege", both))
    schema_wide = (g.where(F.col("granted_on") != "TABLE")
                   .join(tables, F.col("target") == F.col("schema_name"))
                   .where(((F.col("granted_on") == "ALL_TABLES") & (F.col("created_seq") < F.col("seq")))
                          | ((F.col("granted_on") == "FUTURE_TABLES") & (F.col("created_seq") > F.col("seq"))))
                   .select("role", "object_name", "schema_name", "privilege", both))
    return (direct.unionByName(schema_wide)
            .withColumn("privilege", F.explode(
                F.when(F.col("privilege") == "ALL",
                       F.array(*[F.lit(p) for p in ALL_TABLE_PRIVILEGES]))
                .otherwise(F.array("privilege")))))


def usage_grants(grants: DataFrame, level: str) -> DataFrame:
    return (grants.where((F.upper("granted_on") == level) & (F.upper("privilege") == "USAGE")
                         & (F.upper("granted_to") == "ROLE"))
            .select(F.upper("grantee_name").alias("role"),
                    F.upper("object_name").alias("object")).distinct())


def usable_coverage(grants: DataFrame, objects: DataFrame, covered: DataFrame) -> DataFrame:
    """(principal_kind, principal_name, role, schema_name) where the role covers tables.

    The principal acts through the role and may use the schema and its database,
    whichever of its roles give that.  No table is looked at yet.
    """
    acting = principal_roles(grants, role_closure_from_grants(grants))
    schemas = (objects.where(F.upper("kind") == "SCHEMA")
               .select(F.upper("object_name").alias("schema_name"),
                       F.upper("parent").alias("database_name")))
    keys = ["principal_kind", "principal_name"]

    def usage_on(level: str, name: str) -> DataFrame:
        return (acting.join(usage_grants(grants, level), "role")
                .select(*keys, F.col("object").alias(name)).distinct())

    usable = (usage_on("SCHEMA", "schema_name").join(schemas, "schema_name")
              .join(usage_on("DATABASE", "database_name"), keys + ["database_name"], "left_semi")
              .select(*keys, "schema_name"))
    return (acting.join(covered.select("role", "schema_name").distinct(), "role")
            .join(usable, keys + ["schema_name"], "left_semi"))


def effective_privileges_from(grants: DataFrame, objects: DataFrame) -> DataFrame:
    covered = table_privilege_grants(grants, objects)
    return (usable_coverage(grants, objects, covered).join(covered, ["role", "schema_name"])
            .select("principal_kind", "principal_name", "object_name", "privilege")
            .distinct())


def effective_privileges(spark: SparkSession, root: str) -> DataFrame:
    return effective_privileges_from(read_table(spark, root, "grants"),
                                     read_table(spark, root, "catalog_objects"))


def acting_since(grants: DataFrame) -> DataFrame:
    """(principal_kind, principal_name, role, since): when each grantee could first act through a role.

    A chain of memberships holds from its latest grant on; the chain completed first
    counts.  A role acts as itself from the start.
    """
    edges = (grants.where(F.upper("granted_on") == "ROLE")
             .groupBy(F.upper("granted_to").alias("principal_kind"), F.upper("grantee_name").alias("principal_name"),
                      F.upper("object_name").alias("role")).agg(F.min("seq").alias("since")))
    closure = earliest_closure(edges.where(F.col("principal_kind") == "ROLE"), "principal_name", "role")
    via = (edges.withColumnsRenamed({"role": "mid", "since": "first"})
           .join(closure.select(F.col("principal_name").alias("mid"), "role", "since"), "mid")
           .select("principal_kind", "principal_name", "role", F.greatest("first", "since").alias("since")))
    itself = (grants.where(F.upper("granted_to") == "ROLE").select(F.upper("grantee_name").alias("role")).distinct()
              .select(F.lit("ROLE").alias("principal_kind"), F.col("role").alias("principal_name"), "role", F.lit(0).cast("bigint").alias("since")))
    return (edges.unionByName(via).unionByName(itself)
            .groupBy("principal_kind", "principal_name", "role").agg(F.min("since").alias("since")))


def privilege_since_from(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Effective privileges with ``since_seq``, the statement number from which on each held.

    A privilege needs three things, each of which may come through another role: a grant
    that covers the table, and usage of its schema and of its database.  It holds once
    the last of them does.
    """
    acting = materialize(acting_since(grants), "acting")
    principal = ["principal_kind", "principal_name"]

    def usage_on(level: str, name: str) -> DataFrame:
        given = grants.where((F.upper("granted_on") == level) & (F.upper("privilege") == "USAGE") & (F.upper("granted_to") == "ROLE"))
        given = given.groupBy(F.upper("grantee_name").alias("role"), F.upper("object_name").alias(name)).agg(F.min("seq").alias("seq"))
        return acting.join(given, "role").groupBy(*principal, name).agg(F.min(F.greatest("since", "seq")).alias(f"{name}_since"))

    schemas = (objects.where(F.upper("kind") == "SCHEMA")
               .select(F.upper("object_name").alias("schema_name"), F.upper("parent").alias("database_name")))
    usable = (usage_on("SCHEMA", "schema_name").join(schemas, "schema_name")
              .join(usage_on("DATABASE", "database_name"), [*principal, "database_name"])
              .select(*principal, "schema_name", F.greatest("schema_name_since", "database_name_since").alias("usable_since")))
    keys = ["role", "object_name", "schema_name", "privilege"]
    covered = table_privilege_times(grants, objects).groupBy(*keys).agg(F.min("since").alias("covered_since"))
    # Roles meet the schemas they cover before any table is looked at.
    through = (acting.join(covered.select("role", "schema_name").distinct(), "role").join(usable, [*principal, "schema_name"]))
    return (through.join(covered, ["role", "schema_name"])
            .groupBy(*principal, "object_name", "privilege")
            .agg(F.min(F.greatest("since", "usable_since", "covered_since")).alias("since_seq")))


def privilege_since(spark: SparkSession, root: str) -> DataFrame:
    """Since when each user or role has held each table privilege."""
    return privilege_since_from(read_table(spark, root, "grants"), read_table(spark, root, "catalog_objects"))


def drop_roles(grants: DataFrame, roles: tuple[str, ...]) -> DataFrame:
    """The grants left after dropping ``roles``: none made to them, none of them.

    A user who shares a dropped role's name keeps every grant.
    """
    dropped = [r.upper() for r in roles]
    made_to = (F.upper("granted_to") == "ROLE") & F.upper("grantee_name").isin(dropped)
    made_of = (F.upper("granted_on") == "ROLE") & F.upper("object_name").isin(dropped)
    return grants.where(~(made_to | made_of))


def role_drop_impact(spark: SparkSession, root: str, roles: tuple[str, ...] = ROLES_TO_DROP) -> DataFrame:
    """Table privileges that other users and roles would lose if ``roles`` were dropped together."""
    grants, objects = read_table(spark, root, "grants"), read_table(spark, root, "catalog_objects")
    lost = effective_privileges_from(grants, objects).subtract(
        effective_privileges_from(drop_roles(grants, roles), objects))
    itself = (F.col("principal_kind") == "ROLE") & F.col("principal_name").isin([r.upper() for r in roles])
    return lost.where(~itself)


def ungranted_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables on which no principal holds any privilege."""
    objects = read_table(spark, root, "catalog_objects")
    grants = read_table(spark, root, "grants")
    covered = table_privilege_grants(grants, objects)
    # Whoever it is that may use the schema, one holder of the role is enough.
    usable = usable_coverage(grants, objects, covered).select("role", "schema_name").distinct()
    used = (covered.join(usable, ["role", "schema_name"], "left_semi")
            .select(F.col("object_name").alias("used_name")).distinct())
    tables = objects.where(F.upper("kind") == "TABLE")
    return (tables.join(used, F.upper(tables["object_name"]) == used["used_name"], "left_anti")
            .select("object_name", "created_seq"))


# Reference SQL (DuckDB).  The recursive walk is bounded by the number of
# roles, which no shortest chain can exceed.
ROLE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT upper(granted_to) AS k, upper(grantee_name) AS g, upper(object_name) AS r
                     FROM grants WHERE upper(granted_on) = 'ROLE'),
rr AS (SELECT g AS src, r AS dst FROM e WHERE k = 'ROLE'),
n AS (SELECT COUNT(DISTINCT r) + 1 AS bound FROM e),
walk(k, g, r, depth) AS (
  SELECT k, g, r, 1 FROM e
  UNION
  SELECT w.k, w.g, rr.dst, w.depth + 1 FROM walk w JOIN rr ON rr.src = w.r CROSS JOIN n WHERE w.depth < n.bound)
SELECT k AS grantee_kind, g AS grantee_name, r AS role, CAST(MIN(depth) AS INTEGER) AS depth
FROM walk GROUP BY 1, 2, 3
"""

ROLE_USER_COUNTS_SQL = f"""
SELECT role, COUNT(DISTINCT grantee_name) AS n_users,
       COUNT(DISTINCT CASE WHEN depth = 1 THEN grantee_name END) AS n_direct
FROM ({ROLE_CLOSURE_SQL}) WHERE grantee_kind = 'USER' GROUP BY role
"""

EFFECTIVE_PRIVILEGES_SQL = f"""
WITH closure AS ({ROLE_CLOSURE_SQL}),
principals AS (SELECT DISTINCT upper(granted_to) AS pk, upper(grantee_name) AS pn FROM grants),
acting AS (SELECT DISTINCT p.pk, p.pn, c.role FROM principals p JOIN closure c
           ON c.grantee_kind = p.pk AND c.grantee_name = p.pn
           UNION SELECT pk, pn, pn FROM principals WHERE pk = 'ROLE'),
g AS (SELECT seq, upper(grantee_name) AS role, upper(granted_on) AS on_kind, upper(object_name) AS target,
             upper(privilege) AS privilege FROM grants WHERE upper(granted_to) = 'ROLE'),
tables AS (SELECT upper(object_name) AS object_name, upper(parent) AS schema_name, created_seq
           FROM catalog_objects WHERE upper(kind) = 'TABLE'),
schemas AS (SELECT upper(object_name) AS schema_name, upper(parent) AS database_name
            FROM catalog_objects WHERE upper(kind) = 'SCHEMA'),
covered AS (
  SELECT g.role, t.object_name, t.schema_name, g.privilege FROM g JOIN tables t
  ON (g.on_kind = 'TABLE' AND t.object_name = g.target)
  OR (g.on_kind = 'ALL_TABLES' AND t.schema_name = g.target AND t.created_seq < g.seq)
  OR (g.on_kind = 'FUTURE_TABLES' AND t.schema_name = g.target AND t.created_seq > g.seq)),
expanded AS (
  SELECT role, object_name, schema_name, privilege FROM covered WHERE privilege <> 'ALL'
  UNION SELECT c.role, c.object_name, c.schema_name, p.privilege FROM covered c
  CROSS JOIN (VALUES ('SELECT'), ('INSERT'), ('UPDATE'), ('DELETE')) p(privilege) WHERE c.privilege = 'ALL'),
usage AS (SELECT DISTINCT a.pk, a.pn, g.on_kind, g.target FROM acting a JOIN g ON g.role = a.role
          WHERE g.privilege = 'USAGE' AND g.on_kind IN ('DATABASE', 'SCHEMA'))
SELECT DISTINCT a.pk AS principal_kind, a.pn AS principal_name, x.object_name, x.privilege
FROM acting a JOIN expanded x ON x.role = a.role JOIN schemas s ON s.schema_name = x.schema_name
WHERE EXISTS (SELECT 1 FROM usage u WHERE u.pk = a.pk AND u.pn = a.pn AND u.on_kind = 'DATABASE' AND u.target = s.database_name)
  AND EXISTS (SELECT 1 FROM usage u WHERE u.pk = a.pk AND u.pn = a.pn AND u.on_kind = 'SCHEMA' AND u.target = x.schema_name)
"""

# Walks every (grantee, role, time) that some chain gives, then takes the first time of each need.
PRIVILEGE_SINCE_SQL = """
WITH RECURSIVE e AS (SELECT upper(granted_to) AS k, upper(grantee_name) AS g, upper(object_name) AS r, MIN(seq) AS t
                     FROM grants WHERE upper(granted_on) = 'ROLE' GROUP BY 1, 2, 3),
walk(k, g, r, t) AS (SELECT k, g, r, t FROM e
  UNION SELECT w.k, w.g, e.r, greatest(w.t, e.t) FROM walk w JOIN e ON e.k = 'ROLE' AND e.g = w.r),
acting AS (SELECT k, g, r, MIN(t) AS t FROM (SELECT * FROM walk
           UNION ALL SELECT DISTINCT 'ROLE', upper(grantee_name), upper(grantee_name), 0 FROM grants WHERE upper(granted_to) = 'ROLE')
           GROUP BY 1, 2, 3),
p AS (SELECT seq, upper(grantee_name) AS r, upper(granted_on) AS on_kind, upper(object_name) AS target, upper(privilege) AS privilege
      FROM grants WHERE upper(granted_to) = 'ROLE' AND upper(granted_on) <> 'ROLE'),
usage AS (SELECT a.k, a.g, p.on_kind, p.target, MIN(greatest(a.t, p.seq)) AS t FROM acting a JOIN p USING (r)
          WHERE p.privilege = 'USAGE' GROUP BY 1, 2, 3, 4),
covered AS (SELECT p.r, upper(o.object_name) AS object_name, upper(o.parent) AS schema_name, greatest(p.seq, o.created_seq) AS t,
                   UNNEST(CASE p.privilege WHEN 'ALL' THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE'] ELSE [p.privilege] END) AS privilege
            FROM p JOIN catalog_objects o ON upper(o.kind) = 'TABLE' AND (
              (p.on_kind = 'TABLE' AND upper(o.object_name) = p.target)
              OR (p.on_kind = 'ALL_TABLES' AND upper(o.parent) = p.target AND o.created_seq < p.seq)
              OR (p.on_kind = 'FUTURE_TABLES' AND upper(o.parent) = p.target AND o.created_seq > p.seq)))
SELECT a.k AS principal_kind, a.g AS principal_name, c.object_name, c.privilege,
       MIN(greatest(a.t, c.t, s.t, d.t)) AS since_seq
FROM acting a JOIN covered c USING (r)
JOIN catalog_objects o ON upper(o.kind) = 'SCHEMA' AND upper(o.object_name) = c.schema_name
JOIN usage s ON s.k = a.k AND s.g = a.g AND s.on_kind = 'SCHEMA' AND s.target = c.schema_name
JOIN usage d ON d.k = a.k AND d.g = a.g AND d.on_kind = 'DATABASE' AND d.target = upper(o.parent)
GROUP BY 1, 2, 3, 4
"""

UNGRANTED_TABLES_SQL = f"""
SELECT object_name, created_seq FROM catalog_objects t
WHERE upper(kind) = 'TABLE'
  AND upper(object_name) NOT IN (SELECT object_name FROM ({EFFECTIVE_PRIVILEGES_SQL}))
"""

_DROPPED_SQL = ", ".join(f"'{r}'" for r in ROLES_TO_DROP)
REMAINING_GRANTS_SQL = f"""
SELECT * FROM grants WHERE NOT (upper(granted_to) = 'ROLE' AND upper(grantee_name) IN ({_DROPPED_SQL}))
                       AND NOT (upper(granted_on) = 'ROLE' AND upper(object_name) IN ({_DROPPED_SQL}))
"""

ROLE_DROP_IMPACT_SQL = f"""
SELECT * FROM (({EFFECTIVE_PRIVILEGES_SQL}) EXCEPT
               ({EFFECTIVE_PRIVILEGES_SQL.replace("FROM grants", f"FROM ({REMAINING_GRANTS_SQL})")}))
WHERE NOT (principal_kind = 'ROLE' AND principal_name IN ({_DROPPED_SQL}))
"""
