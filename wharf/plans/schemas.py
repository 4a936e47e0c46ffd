"""Schemas of staged CSV and JSON files, from one pass over all their values.

Every value says which types it fits.  Counts of these add up in any order, over files
and tasks, and the narrowest type that fits all values follows from them.  The counts
also show how many values stand in the way of a narrower type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.convert import to_timestamp_ntz
from wharf.functions.csv import clean_fields
from wharf.plans.people import valid_documents
from wharf.plans.trips import SPLIT_TRIP_LINES_SQL
from wharf.session import ensure_parallelism, materialize
from wharf.sources.tables import read_table

_WHOLE = r"^-?[0-9]+\z"
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def csv_schema(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per position that a line of CSV text (column ``line``) reaches, for each of ``keys``.

    ``type`` is the first of bigint, double and timestamp_ntz that fits every value,
    else string.  ``nullable`` tells whether a line has no value there, or ends before.
    """
    fields = ensure_parallelism(lines).select(*keys, clean_fields(F.col("line")).alias("_f"))
    value = F.col("value")
    counts = (fields.select(*keys, F.posexplode("_f").alias("pos", "value"))
              .groupBy(*keys, (F.col("pos") + 1).alias("position")).agg(
                  F.count("value").alias("n_values"),
                  F.count_if(value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull()).alias("n_bigint"),
                  F.count_if(value.rlike(_NUMBER)).alias("n_double"),
                  F.count_if(to_timestamp_ntz(value).isNotNull()).alias("n_timestamp")))
    # Every line has a first field, so that position's rows are the number of lines.
    total = fields.groupBy(*keys).agg(F.count("*").alias("lines"))
    counts = counts.join(total, list(keys)) if keys else counts.withColumn("lines", total.select("lines").scalar())
    fits = [(F.col("n_bigint"), "bigint"), (F.col("n_double"), "double"), (F.col("n_timestamp"), "timestamp_ntz")]
    kind = F.lit("string")
    for count, name in reversed(fits):
        kind = F.when((F.col("n_values") > 0) & (count == F.col("n_values")), name).otherwise(kind)
    return counts.select(*keys, "position", kind.alias("type"), (F.col("n_values") < F.col("lines")).alias("nullable"),
                         "n_values", "n_bigint", "n_double", "n_timestamp")


_NESTED = ("object", "array")


def _kind(value: Column) -> Column:
    """string, boolean, null, object, array, bigint or double; numbers beyond 64 bits are doubles."""
    name = F.schema_of_variant(value)
    return (F.when(F.startswith(name, F.lit("OBJECT")), "object").when(F.startswith(name, F.lit("ARRAY")), "array")
            .when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(name == "BIGINT", "bigint").otherwise("double"))


def json_schema(docs: DataFrame) -> DataFrame:
    """One row per path at which a document (variant column ``doc``) has a value, JSON null included.

    A path is the keys from the top joined by dots, with ``[]`` for the elements of an
    array.  ``type`` is the narrowest that fits all values but nulls: bigint, double,
    boolean, string, array or object; variant for mixed kinds, NULL without values.
    ``nullable`` tells whether a value is JSON null, or an enclosing object lacks the key.
    Each level of nesting is one pass over the objects and arrays of the level above.
    """
    level = docs.select(F.lit(None).cast("string").alias("parent"), F.lit("").alias("path"), F.col("doc").alias("value"))
    found = None
    while True:
        kinds = level.withColumn("kind", _kind(F.col("value")))
        kinds = materialize(kinds.withColumn("value", F.when(F.col("kind").isin(*_NESTED), F.col("value"))), "json-level")
        counts = kinds.groupBy("parent", "path", "kind").agg(F.count("*").alias("n"))
        found = counts if found is None else found.unionByName(counts)
        nested = kinds.where(F.col("kind").isin(*_NESTED)).select(F.col("path").alias("parent"), "value")
        if nested.isEmpty():
            break
        parts = docs.sparkSession.tvf.variant_explode(F.col("value").outer()).select("key", F.col("value").alias("part"))
        below = F.when(F.col("key").isNull(), F.concat("parent", F.lit("[]"))).otherwise(
            F.concat_ws(".", F.when(F.col("parent") != "", F.col("parent")), "key"))
        level = nested.lateralJoin(parts).select("parent", below.alias("path"), F.col("part").alias("value"))
    found = materialize(found, "json-kinds")
    objects = found.where("kind = 'object'").groupBy(F.col("path").alias("parent")).agg(F.sum("n").alias("objects"))
    some = F.col("kind") != "null"
    paths = (found.where("path != ''").groupBy("parent", "path").agg(
        F.sum("n").alias("present"), F.sum(F.when(some, F.col("n")).otherwise(0)).alias("n_values"), F.collect_set(F.when(some, F.col("kind"))).alias("kinds"))
        .join(objects, "parent", "left"))
    lacking = ~F.endswith("path", F.lit("[]")) & (F.col("present") < F.coalesce("objects", F.lit(0)))
    kinds = F.array_distinct(F.flatten(F.collect_list("kinds")))
    numbers = F.array_size(F.array_except(kinds, F.array(F.lit("bigint"), F.lit("double")))) == 0
    kind = (F.when(F.array_size(kinds) == 1, F.get(kinds, 0)).when((F.array_size(kinds) > 0) & numbers, "double")
            .when(F.array_size(kinds) > 0, "variant"))
    return paths.groupBy("path").agg(kind.alias("type"), F.bool_or((F.col("present") > F.col("n_values")) | lacking).alias("nullable"),
                                     F.sum("n_values").alias("n_values"))


def infer_csv_schema(spark: SparkSession, root: str, tables: tuple[str, ...] = ("trip_lines", "store_sales_lines")) -> DataFrame:
    """The column types of staged CSV lines without a header, for each table of lines."""
    stages = [read_table(spark, root, t).select(F.lit(t).alias("stage"), "line") for t in tables]
    return csv_schema(reduce(DataFrame.unionByName, stages), ("stage",)).withColumn("position", F.col("position").cast("int"))


def infer_people_schema(spark: SparkSession, root: str) -> DataFrame:
    """The nested schema of the valid person documents."""
    return json_schema(valid_documents(spark, root))


# Reference SQL (DuckDB) for the types of CSV fields.
INFER_CSV_SCHEMA_SQL = f"""
WITH lines AS ({" UNION ALL ".join(f"SELECT '{t}' AS stage, tx FROM ({SPLIT_TRIP_LINES_SQL.replace('trip_lines', t)})" for t in ("trip_lines", "store_sales_lines"))}),
fields AS (SELECT stage, UNNEST(tx) AS v, UNNEST(range(1, len(tx) + 1)) AS position FROM lines),
counts AS (
  SELECT stage, position, COUNT(v) AS n_values,
         COUNT(CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN TRY_CAST(v AS BIGINT) END) AS n_bigint,
         COUNT(*) FILTER (regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) AS n_double,
         COUNT(CASE WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{3}})?')
                    THEN TRY_CAST(replace(v, 'T', ' ') AS TIMESTAMP) END) AS n_timestamp
  FROM fields GROUP BY 1, 2)
SELECT stage, CAST(position AS INTEGER) AS position,
       CASE WHEN n_values = 0 THEN 'string' WHEN n_bigint = n_values THEN 'bigint' WHEN n_double = n_values THEN 'double'
            WHEN n_timestamp = n_values THEN 'timestamp_ntz' ELSE 'string' END AS type,
       n_values < (SELECT COUNT(*) FROM lines l WHERE l.stage = counts.stage) AS nullable, n_values, n_bigint, n_double, n_timestamp
FROM counts
"""
