"""Column masks and row policies, applied as DataFrame transformations.

A policy tests the *active* role's own name, never roles it inherits, and no
role bypasses it.  Reads through policies follow one order: the row policy
filters raw values, then masks rewrite columns, then the caller's query runs.

Policies are transformations, not a security boundary: give untrusted readers
a written copy of the governed result, never the raw tables.

Multi-role reads add a ``role`` column so one scan serves every role: a row
policy joins the (role, allowed value) pairs, a table without one repeats each
row once per role through ``explode``; masks then test that column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.masks import hash_mask, text_mask

MaskFn = Callable[[Column, T.DataType], Column]


@dataclass(frozen=True)
class MaskPolicy:
    """Masks ``column`` for the listed roles; other roles see it clear."""
    column: str
    roles: tuple[str, ...]
    mask: MaskFn

    def expression(self, df: DataFrame, role: Column) -> Column:
        dtype = df.schema[self.column].dataType
        return F.when(role.isin(list(self.roles)), self.mask(F.col(self.column), dtype)) \
            .otherwise(F.col(self.column)).alias(self.column)


@dataclass(frozen=True)
class StaticRowPolicy:
    """Shows rows whose ``column`` is in ``values`` to the listed roles only."""
    column: str
    roles: tuple[str, ...]
    values: tuple[str, ...]

    def allowed_pairs(self, spark, roles: Sequence[str]) -> DataFrame:
        rows = [(r, v) for r in roles if r in self.roles for v in self.values]
        return spark.createDataFrame(rows, "role string, value string")

    def filter_one(self, df: DataFrame, role: str) -> DataFrame:
        if role not in self.roles:
            return df.where(F.lit(False))
        return df.where(F.col(self.column).isin(list(self.values)))


@dataclass(frozen=True)
class LookupRowPolicy:
    """Shows a row when the entitlement table pairs the role with its value.

    Values compare exactly; a NULL entitlement matches nothing and repeated
    entitlement rows change nothing (the pairs are de-duplicated and joined
    as a semi-join or a join on distinct pairs).
    """
    column: str
    entitlements: DataFrame
    role_column: str = "sales_mgr_role"
    value_column: str = "country"

    def allowed_pairs(self, spark, roles: Sequence[str]) -> DataFrame:
        return (self.entitlements
                .where(F.col(self.role_column).isin(list(roles))
                       & F.col(self.value_column).isNotNull())
                .select(F.col(self.role_column).alias("role"),
                        F.col(self.value_column).alias("value"))
                .distinct())

    def filter_one(self, df: DataFrame, role: str) -> DataFrame:
        allowed = (self.entitlements
                   .where(F.col(self.role_column) == F.lit(role))
                   .select(F.col(self.value_column).alias("__allowed")))
        return df.join(allowed, df[self.column] == allowed["__allowed"], "left_semi")

    def with_entitlements(self, entitlements: DataFrame) -> "LookupRowPolicy":
        return LookupRowPolicy(self.column, entitlements, self.role_column, self.value_column)


@dataclass(frozen=True)
class Governance:
    """The policies attached to one table."""
    masks: tuple[MaskPolicy, ...] = ()
    row_policy: StaticRowPolicy | LookupRowPolicy | None = None

    def read_as(self, df: DataFrame, role: str) -> DataFrame:
        """The table as ``role`` sees it: row policy, then masks."""
        if self.row_policy is not None:
            df = self.row_policy.filter_one(df, role)
        return apply_masks(df, self.masks, F.lit(role))

    def read_as_roles(self, df: DataFrame, roles: Sequence[str]) -> DataFrame:
        """One scan for several roles; output gains a leading ``role`` column."""
        spark = df.sparkSession
        if self.row_policy is None:
            tagged = df.withColumn("role", F.explode(F.array(*[F.lit(r) for r in roles])))
        else:
            pairs = self.row_policy.allowed_pairs(spark, roles)
            key = self.row_policy.column
            tagged = (df.join(pairs, df[key] == pairs["value"], "inner").drop("value"))
        tagged = tagged.select("role", *df.columns)
        return apply_masks(tagged, self.masks, F.col("role"))


def apply_masks(df: DataFrame, masks: Sequence[MaskPolicy], role: Column) -> DataFrame:
    by_column = {m.column: m for m in masks}
    return df.select(*[by_column[c].expression(df, role) if c in by_column else F.col(c)
                       for c in df.columns])


# Role names used by the sales-report policies.
JUNIOR_ROLE = "DBA_JUNIOR"
AMERICAS_ROLE = "SLS_AMERICAS"
ADMIN_ROLE = "ACCOUNTADMIN"
REPORT_ROLES = (JUNIOR_ROLE, AMERICAS_ROLE, ADMIN_ROLE)
# Nations the fixed row policy shows to its two roles.
STATIC_POLICY_NATIONS = ("NATION_24", "NATION_3")


def customer_governance(salt: str = "") -> Governance:
    """Name masked to text and balance masked to a hash, for the junior role."""
    return Governance(masks=(
        MaskPolicy("c_name", (JUNIOR_ROLE,), text_mask()),
        MaskPolicy("c_acctbal", (JUNIOR_ROLE,), hash_mask(salt)),
    ))


def nation_governance(entitlements: DataFrame) -> Governance:
    """Nations visible through the role-to-country entitlement table."""
    return Governance(row_policy=LookupRowPolicy("n_name", entitlements))


def static_nation_governance() -> Governance:
    return Governance(row_policy=StaticRowPolicy(
        "n_name", (JUNIOR_ROLE, AMERICAS_ROLE), STATIC_POLICY_NATIONS))


@dataclass(frozen=True)
class GovernedDataset:
    """A set of tables with the policies bound to each."""
    tables: dict = field(default_factory=dict)
    governance: dict = field(default_factory=dict)

    def read_as(self, name: str, role: str) -> DataFrame:
        gov = self.governance.get(name, Governance())
        return gov.read_as(self.tables[name], role)
