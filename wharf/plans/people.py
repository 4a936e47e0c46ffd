"""Person JSON documents: landing, quarantine, shredding and flattening.

``people_docs`` lands one document text per row with its staged file name.
A document is valid when its text, ignoring surrounding white space, is one
JSON object; anything else is quarantined with its file name.  Valid
documents are kept as VARIANT and shredded by case-sensitive paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions import variant as V
from wharf.operators.fence import fence
from wharf.session import materialize, new_work_dir
from wharf.sources.stage import Stage
from wharf.sources.tables import read_table
from wharf.sources.typed_table import TypedTable

RAW_DOC_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("person_id", T.LongType()),
                               T.StructField("doc", T.VariantType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                  T.StructField("raw", T.StringType())])
LANGUAGES_SCHEMA = T.StructType([T.StructField("first_name", T.StringType()),
                                 T.StructField("first_language", T.StringType()),
                                 T.StructField("level_spoken", T.StringType())])
PEOPLE_SCHEMA = T.StructType([T.StructField("id", T.LongType())]
                             + [T.StructField(c, T.StringType()) for c in ("first_name", "last_name", "gender", "city")]
                             + [T.StructField("salary", T.DecimalType(38, 0)), T.StructField("title", T.StringType())])
COMPANIES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("id", T.LongType()),
                                 T.StructField("pos", T.IntegerType()), T.StructField("company", T.StringType())])
# Staged JSON files live under this prefix.  Each document in them ends with this
# control character, which JSON text can't hold, so documents may span lines.
PEOPLE_PREFIX = "people/"
RECORD_SEPARATOR = "\x1e"
# Number of spoken-language slots stacked by the fixed-slot report.
LANGUAGE_SLOTS = 3


def classify_documents(landed: DataFrame) -> DataFrame:
    """(file_name, raw) -> the same plus ``doc`` (variant, NULL when invalid).

    Fenced, so the valid/invalid filters use the parsed value instead of
    parsing every document a second time.
    """
    return fence(landed.select("file_name", "raw", V.parse_object(F.col("raw")).alias("doc")))


def raw_documents(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("doc").isNotNull())
            .select("file_name", V.get(F.col("doc"), "$.id", "bigint").alias("person_id"), "doc"))


def invalid_documents(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("doc").isNull()).select("file_name", "raw")


def valid_documents(spark: SparkSession, root: str) -> DataFrame:
    return raw_documents(classify_documents(read_table(spark, root, "people_docs")))


def stored_documents(landed: DataFrame) -> DataFrame:
    """Classify documents and write the result, so that both appends share one parse."""
    classified = classify_documents(landed)
    return materialize(classified.withColumn("raw", F.when(F.col("doc").isNull(), F.col("raw"))), "people-parse")


def load_documents(landed: DataFrame, docs: TypedTable, quarantine: TypedTable) -> None:
    classified = stored_documents(landed)
    docs.append(raw_documents(classified))
    quarantine.append(invalid_documents(classified))


def staged_documents(stage: Stage, files=None) -> DataFrame:
    """(file_name, raw) of the documents in the named files, or in all under ``people/``."""
    lines = stage.scan_lines(prefix=PEOPLE_PREFIX, files=files)
    return lines.select(stage.name_of(F.col("_path")).alias("file_name"), F.col("line").alias("raw"))


def load_people_json(spark: SparkSession, stage_root: str, files=None, record_delimiter: str = RECORD_SEPARATOR) -> DataFrame:
    """Append the valid documents of staged JSON files to a raw variant table, quarantine the rest.

    ``files`` names the staged files to load; without it, all under ``people/`` are.
    """
    work = new_work_dir(spark, "people-load")
    docs = TypedTable(spark, f"{work}/people_raw", RAW_DOC_SCHEMA).create()
    quarantine = TypedTable(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).create()
    load_documents(staged_documents(Stage(spark, stage_root, record_delimiter), files), docs, quarantine)
    return docs.read()


def company_rows(docs: DataFrame) -> DataFrame:
    """One row per previous company; a value that is no array counts as an array of one.

    ``company`` is the text of a string element, NULL for any other element.
    """
    d, element = F.col("doc"), F.col("_c")
    found = V.get(d, "$.prev_company")
    rows = docs.select("file_name", V.get(d, "$.id", "bigint").alias("id"),
                       F.posexplode(V.to_array(F.when(~F.is_variant_null(found), found))).alias("pos", "_c"))
    is_text = F.schema_of_variant(element) == "STRING"
    return rows.select("file_name", "id", F.col("pos").cast("int").alias("pos"),
                       F.when(is_text, V.get(element, "$", "string")).alias("company"))


class PeopleTables:
    """The people, languages and companies tables below ``path``, rebuilt together from staged files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.people = TypedTable(spark, f"{path}/people", PEOPLE_SCHEMA)
        self.languages = TypedTable(spark, f"{path}/languages", LANGUAGES_SCHEMA)
        self.companies = TypedTable(spark, f"{path}/companies", COMPANIES_SCHEMA)
        self.quarantine = TypedTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def refresh(self, stage: Stage, files=None) -> None:
        """Replace all tables by the documents of the named files, or of all under ``people/``."""
        classified = stored_documents(staged_documents(stage, files))
        docs = raw_documents(classified)
        self.people.replace(shred(docs))
        self.languages.replace(languages_rows(docs))
        self.companies.replace(company_rows(docs))
        self.quarantine.replace(invalid_documents(classified))


def refresh_people_tables(spark: SparkSession, stage_root: str, files=None, record_delimiter: str = RECORD_SEPARATOR) -> DataFrame:
    """Rebuild the people tables from staged JSON files; return the companies table."""
    tables = PeopleTables(spark, new_work_dir(spark, "people-tables"))
    tables.refresh(Stage(spark, stage_root, record_delimiter), files)
    return tables.companies.read()


def people_invalid_docs(spark: SparkSession, root: str) -> DataFrame:
    return invalid_documents(classify_documents(read_table(spark, root, "people_docs")))


def person_columns(doc) -> list:
    return [V.get(doc, "$.id", "bigint").alias("id"),
            V.get(doc, "$.first_name", "string").alias("first_name"),
            V.get(doc, "$.last_name", "string").alias("last_name"),
            V.get(doc, "$.gender", "string").alias("gender")]


def shred(docs: DataFrame, *keep: str) -> DataFrame:
    """Typed columns per document, after the columns to ``keep``."""
    d = F.col("doc")
    return docs.select(*keep, *person_columns(d),
                       V.get(d, "$.city", "string").alias("city"),
                       V.get(d, "$.job.salary", "decimal(38,0)").alias("salary"),
                       V.get(d, "$.job.title", "string").alias("title"))


def shred_people(spark: SparkSession, root: str) -> DataFrame:
    return shred(valid_documents(spark, root))


def language_rows(docs: DataFrame) -> DataFrame:
    """One row per element of $.spoken_languages, with its 0-based position."""
    d = F.col("doc")
    exploded = docs.select(*person_columns(d),
                           V.get(d, "$.job.salary", "decimal(38,0)").alias("salary"),
                           V.get(d, "$.job.title", "string").alias("title"),
                           F.posexplode(V.array_at(d, "$.spoken_languages")).alias("pos", "_e"))
    return exploded.select("id", "first_name", "last_name", "gender", "salary", "title",
                           F.col("pos").cast("int").alias("pos"),
                           V.get(F.col("_e"), "$.language", "string").alias("language"),
                           V.get(F.col("_e"), "$.level", "string").alias("level"))


def people_language_rows(spark: SparkSession, root: str) -> DataFrame:
    return language_rows(valid_documents(spark, root))


def languages_rows(docs: DataFrame) -> DataFrame:
    """(first_name, first_language, level_spoken) per spoken-language element."""
    return language_rows(docs).select("first_name", F.col("language").alias("first_language"),
                                      F.col("level").alias("level_spoken"))


def people_languages_table(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace the Languages table from the current documents."""
    table = TypedTable(spark, new_work_dir(spark, "languages"), LANGUAGES_SCHEMA)
    table.replace(languages_rows(valid_documents(spark, root)))
    return table.read()


def refresh_languages(table: TypedTable, docs: DataFrame) -> None:
    """Truncate the Languages table keeping its schema, then insert by position."""
    table.truncate()
    table.append(languages_rows(docs))


def people_languages_reload(spark: SparkSession, root: str, runs: int = 1) -> DataFrame:
    """Refresh a Languages table that already holds rows, ``runs`` times."""
    docs = valid_documents(spark, root)
    table = TypedTable(spark, new_work_dir(spark, "languages"), LANGUAGES_SCHEMA).create()
    table.append(languages_rows(docs))
    for _ in range(runs):
        refresh_languages(table, docs)
    return table.read()


def people_array_sizes(spark: SparkSession, root: str) -> DataFrame:
    d = F.col("doc")
    return valid_documents(spark, root).select(
        V.get(d, "$.id", "bigint").alias("id"),
        V.array_length(d, "$.prev_company").alias("n_prev_company"),
        V.array_length(d, "$.spoken_languages").alias("n_languages"))


def company_slots(docs: DataFrame) -> DataFrame:
    d = F.col("doc")
    return docs.select(*person_columns(d),
                       V.get(d, "$.prev_company[0]", "string").alias("company_0"),
                       V.get(d, "$.prev_company[1]", "string").alias("company_1"))


def prev_company_slots(spark: SparkSession, root: str) -> DataFrame:
    return company_slots(valid_documents(spark, root)).select("id", "company_0", "company_1")


def prev_company_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per previous company; a bare name counts as a list of one."""
    d = F.col("doc")
    found = valid_documents(spark, root).select(
        V.get(d, "$.id", "bigint").alias("id"), F.posexplode(V.to_array(V.get(d, "$.prev_company"))).alias("pos", "_c"))
    return (found.select("id", F.col("pos").cast("int").alias("pos"), V.get(F.col("_c"), "$", "string").alias("company"))
            .where(F.col("company").isNotNull()))


def prev_company_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Slots 0 and 1 stacked as rows, duplicates removed (NULLs compare equal)."""
    slots = company_slots(valid_documents(spark, root))
    keys = ["id", "first_name", "last_name"]
    first = slots.select(*keys, F.col("company_0").alias("company"))
    second = slots.select(*keys, F.col("company_1").alias("company"))
    return first.union(second).distinct()


def languages_union_all(spark: SparkSession, root: str, slots: int = LANGUAGE_SLOTS) -> DataFrame:
    """Spoken-language slots 0..slots-1 of every document, one row per slot.

    The slots are stacked from one scan by exploding a fixed array of structs
    rather than scanning the documents once per slot.
    """
    d = F.col("doc")
    docs = valid_documents(spark, root)
    slot_structs = [F.struct(V.get(d, f"$.spoken_languages[{i}].language", "string").alias("language"),
                             V.get(d, f"$.spoken_languages[{i}].level", "string").alias("level"))
                    for i in range(slots)]
    return (docs.select(*person_columns(d), F.explode(F.array(*slot_structs)).alias("_s"))
            .select("id", "first_name", "last_name", "gender", "_s.language", "_s.level"))


def language_level_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = languages_rows(valid_documents(spark, root))
    return (rows.groupBy("first_language", "level_spoken")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("first_name").alias("n_people")))


# Reference SQL (DuckDB JSON functions) for the shredding queries.
VALID_PEOPLE_SQL = r"""
SELECT file_name, trim(raw, ' ' || chr(9) || chr(13) || chr(10)) AS doc FROM people_docs
WHERE starts_with(trim(raw, ' ' || chr(9) || chr(13) || chr(10)), '{')
  AND json_valid(trim(raw, ' ' || chr(9) || chr(13) || chr(10)))
"""

PEOPLE_INVALID_DOCS_SQL = r"""
SELECT file_name, raw FROM people_docs
WHERE NOT coalesce(starts_with(trim(raw, ' ' || chr(9) || chr(13) || chr(10)), '{')
                   AND json_valid(trim(raw, ' ' || chr(9) || chr(13) || chr(10))), false)
"""

PERSON_COLUMNS_SQL = """
TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id,
json_extract_string(doc, '$.first_name') AS first_name,
json_extract_string(doc, '$.last_name') AS last_name,
json_extract_string(doc, '$.gender') AS gender
"""

SHRED_COLUMNS_SQL = f"""
{PERSON_COLUMNS_SQL}, json_extract_string(doc, '$.city') AS city,
TRY_CAST(json_extract_string(doc, '$.job.salary') AS DECIMAL(38,0)) AS salary,
json_extract_string(doc, '$.job.title') AS title
"""

SHRED_PEOPLE_SQL = f"SELECT {SHRED_COLUMNS_SQL} FROM ({VALID_PEOPLE_SQL})"

PEOPLE_LANGUAGE_ROWS_SQL = f"""
SELECT {PERSON_COLUMNS_SQL},
       TRY_CAST(json_extract_string(doc, '$.job.salary') AS DECIMAL(38,0)) AS salary,
       json_extract_string(doc, '$.job.title') AS title, CAST(pos AS INTEGER) AS pos,
       json_extract_string(doc, '$.spoken_languages[' || pos || '].language') AS language,
       json_extract_string(doc, '$.spoken_languages[' || pos || '].level') AS level
FROM (SELECT doc, UNNEST(range(CAST(CASE WHEN json_type(doc, '$.spoken_languages') = 'ARRAY'
                                    THEN json_array_length(doc, '$.spoken_languages') ELSE 0 END AS BIGINT))) AS pos
      FROM ({VALID_PEOPLE_SQL}))
"""

PEOPLE_LANGUAGES_TABLE_SQL = f"""
SELECT first_name, language AS first_language, level AS level_spoken FROM ({PEOPLE_LANGUAGE_ROWS_SQL})
"""

LANGUAGE_LEVEL_COUNTS_SQL = f"""
SELECT first_language, level_spoken, COUNT(*) AS n_rows, COUNT(DISTINCT first_name) AS n_people
FROM ({PEOPLE_LANGUAGES_TABLE_SQL}) GROUP BY 1, 2
"""

PEOPLE_ARRAY_SIZES_SQL = f"""
SELECT TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id,
       CAST(CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY' THEN json_array_length(doc, '$.prev_company') END AS INTEGER) AS n_prev_company,
       CAST(CASE WHEN json_type(doc, '$.spoken_languages') = 'ARRAY' THEN json_array_length(doc, '$.spoken_languages') END AS INTEGER) AS n_languages
FROM ({VALID_PEOPLE_SQL})
"""

PREV_COMPANY_SLOTS_SQL = f"""
SELECT TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id,
       CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY' THEN json_extract_string(doc, '$.prev_company[0]') END AS company_0,
       CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY' THEN json_extract_string(doc, '$.prev_company[1]') END AS company_1
FROM ({VALID_PEOPLE_SQL})
"""

PREV_COMPANY_ROWS_SQL = f"""
SELECT TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id, CAST(pos AS INTEGER) AS pos, company
FROM (SELECT doc, pos, json_extract_string(doc, CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY'
                                                     THEN '$.prev_company[' || pos || ']' ELSE '$.prev_company' END) AS company
      FROM (SELECT doc, UNNEST(range(CAST(CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY'
                                              THEN json_array_length(doc, '$.prev_company') ELSE 1 END AS BIGINT))) AS pos
            FROM ({VALID_PEOPLE_SQL})))
WHERE company IS NOT NULL
"""

PREV_COMPANY_UNION_DISTINCT_SQL = f"""
WITH s AS (SELECT {PERSON_COLUMNS_SQL},
                  CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY' THEN json_extract_string(doc, '$.prev_company[0]') END AS c0,
                  CASE WHEN json_type(doc, '$.prev_company') = 'ARRAY' THEN json_extract_string(doc, '$.prev_company[1]') END AS c1
           FROM ({VALID_PEOPLE_SQL}))
SELECT id, first_name, last_name, c0 AS company FROM s
UNION SELECT id, first_name, last_name, c1 FROM s
"""

LANGUAGES_UNION_ALL_SQL = f"""
WITH d AS (SELECT doc, CASE WHEN json_type(doc, '$.spoken_languages') = 'ARRAY' THEN 1 ELSE 0 END AS is_arr
           FROM ({VALID_PEOPLE_SQL})),
slots AS (SELECT * FROM d CROSS JOIN (VALUES (0), (1), (2)) s(i))
SELECT {PERSON_COLUMNS_SQL},
       CASE WHEN is_arr = 1 THEN json_extract_string(doc, '$.spoken_languages[' || i || '].language') END AS language,
       CASE WHEN is_arr = 1 THEN json_extract_string(doc, '$.spoken_languages[' || i || '].level') END AS level
FROM slots
"""


def people_city_changes(spark: SparkSession, root: str) -> DataFrame:
    """Person ids whose valid documents disagree on the city.

    Documents are resent, sometimes with a changed city; a person with more
    than one distinct non-NULL city needs the latest document picked before
    loading into a dimension table.
    """
    d = F.col("doc")
    docs = valid_documents(spark, root).select(V.get(d, "$.id", "bigint").alias("id"),
                                               V.get(d, "$.city", "string").alias("city"))
    return (docs.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("n_documents"),
                               F.count_distinct("city").alias("n_cities"))
            .where(F.col("n_cities") > 1))


PEOPLE_CITY_CHANGES_SQL = f"""
SELECT id, COUNT(*) AS n_documents, COUNT(DISTINCT city) AS n_cities FROM (
  SELECT TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id,
         json_extract_string(doc, '$.city') AS city FROM ({VALID_PEOPLE_SQL}))
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(DISTINCT city) > 1
"""

# Previous companies by staged file; elements other than strings have no text.
COMPANIES_SQL = f"""
SELECT file_name, TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(element) = 'VARCHAR' THEN json_extract_string(element, '$') END AS company
FROM (SELECT file_name, doc, UNNEST(elements) AS element, UNNEST(range(len(elements))) AS pos
      FROM (SELECT file_name, doc, CASE json_type(doc, '$.prev_company')
                     WHEN 'ARRAY' THEN json_extract(doc, '$.prev_company[*]') WHEN 'NULL' THEN []
                     ELSE list_filter([json_extract(doc, '$.prev_company')], lambda e: e IS NOT NULL) END AS elements
            FROM ({VALID_PEOPLE_SQL})))
"""
