"""Store sales: CSV loads into the declared 24-column table, monthly category report.

Uploaded sales files are CSV without a header row, split by the same rules as
trip files.  Text columns are ``varchar(255)`` (the sale date stays text),
counts and codes are bigint, money and volumes double.  Lines that do not
conform go to quarantine with their place and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column as SqlColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.csv import clean_fields
from wharf.operators.conform import Column, conform_text, schema_of
from wharf.operators.fence import fence
from wharf.session import materialize, new_work_dir
from wharf.sources.stage import SCAN_POSITION, Stage
from wharf.sources.typed_table import TypedTable


def _text(name: str) -> Column:
    return Column(name, "string", 255)


# Declared sales table, in column order.
STORE_SALES_COLUMNS = [
    _text("invoice_number"), _text("date"), Column("store_number", "bigint"), _text("store_name"),
    _text("address"), _text("city"), _text("zip_code"), _text("store_location"),
    Column("county_number", "bigint"), _text("county"), _text("category"), _text("category_name"),
    Column("vendor_number", "bigint"), _text("vendor_name"), Column("item_number", "bigint"),
    _text("item_description"), Column("pack", "bigint"), Column("bottle_volume", "bigint"),
    Column("state_bottle_cost", "double"), Column("state_bottle_retail", "double"),
    Column("bottle_sold", "bigint"), Column("sales", "double"), Column("volume_sold_litters", "double"),
    Column("volume_sold_gallons", "double"),
]
STORE_SALES_SCHEMA = schema_of(STORE_SALES_COLUMNS)
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                  T.StructField("line_no", T.LongType()),
                                  T.StructField("reason", T.StringType()),
                                  T.StructField("line", T.StringType())])


def parse_sales_lines(lines: DataFrame, place: tuple[str, ...]) -> DataFrame:
    """``place`` columns and ``line`` -> the same plus 24 typed fields, ``reason`` and ``rejected``."""
    split = lines.select(*place, "line", clean_fields(F.col("line")).alias("_f"))
    texts = split.select(*place, "line", *[F.get(F.col("_f"), i).alias(c.name)
                                           for i, c in enumerate(STORE_SALES_COLUMNS)])
    conformed = conform_text(texts, STORE_SALES_COLUMNS, keep=(*place, "line"))
    return fence(conformed.select(*place, "line", *STORE_SALES_SCHEMA.names, "reason", "rejected"))


def load_store_sales(stage: Stage, table: TypedTable, quarantine: TypedTable, prefix: str = "") -> DataFrame:
    """Parse staged sales files once, append accepted lines and quarantine the rest."""
    parsed = parse_sales_lines(stage.scan_lines(prefix=prefix), SCAN_POSITION)
    stored = materialize(parsed.withColumn("line", F.when(F.col("rejected"), F.col("line"))),
                         "sales-parse", ("rejected",))
    table.append(stored.where(~F.col("rejected")).select(*STORE_SALES_SCHEMA.names))
    quarantine.append(stage.numbered(stored).where(F.col("rejected")).select(*QUARANTINE_SCHEMA.names))
    return table.read()


def load_store_sales_csv(spark: SparkSession, stage_root: str) -> DataFrame:
    """Load every uploaded sales file below ``stage_root`` into a new sales table."""
    work = new_work_dir(spark, "store-sales")
    table = TypedTable(spark, f"{work}/sales", STORE_SALES_SCHEMA).create()
    quarantine = TypedTable(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).create()
    return load_store_sales(Stage(spark, stage_root), table, quarantine)


def sale_day(text: SqlColumn) -> SqlColumn:
    """The day written as ``MM/DD/YYYY`` or ``YYYY-MM-DD``; NULL for any other text."""
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def monthly_category_sales(sales: DataFrame) -> DataFrame:
    """Sales, bottles and litres per category and month; a sale exported again counts once."""
    return (sales.distinct()
            .groupBy("category", F.trunc(sale_day(F.col("date")), "month").alias("month"))
            .agg(F.max("category_name").alias("category_name"), F.count(F.lit(1)).alias("n_sales"),
                 F.sum("bottle_sold").alias("bottles"), F.sum("sales").alias("sales"),
                 F.sum("volume_sold_litters").alias("litres")))


def store_sales_monthly_report(spark: SparkSession, stage_root: str) -> DataFrame:
    """Load the uploaded sales files, then report them by category and month."""
    return monthly_category_sales(load_store_sales_csv(spark, stage_root))


# Reference SQL (DuckDB) for the sales parser and report over a table of the files' lines.
def _typed_sql(i: int, column: Column) -> str:
    text = f"tx[{i + 1}]"
    shape = {"bigint": "-?[0-9]+", "double": r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"}.get(column.type_name)
    if shape is None:
        return f"CASE WHEN length({text}) <= {column.max_length} THEN {text} END AS {column.name}"
    return (f"CASE WHEN regexp_full_match({text}, '{shape}') "
            f"THEN TRY_CAST({text} AS {column.type_name}) END AS {column.name}")


ACCEPTED_SALES_SQL = rf"""
SELECT {", ".join(STORE_SALES_SCHEMA.names)} FROM (
  SELECT tx, {", ".join(_typed_sql(i, c) for i, c in enumerate(STORE_SALES_COLUMNS))}
  FROM (SELECT list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|(?:[^,\\]|\\.)*)', 1),
                 lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"')
                                  ELSE regexp_replace(x, '\\(.)', '\1', 'g') END, '')) AS tx
        FROM store_sales_lines))
WHERE {" AND ".join(f"(tx[{i + 1}] IS NULL OR {c.name} IS NOT NULL)" for i, c in enumerate(STORE_SALES_COLUMNS))}
"""

STORE_SALES_MONTHLY_REPORT_SQL = f"""
SELECT category, CAST(date_trunc('month', coalesce(
         CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN TRY_CAST(date[7:10] || '-' || date[1:2] || '-' || date[4:5] AS DATE) END,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END)) AS DATE) AS month,
       MAX(category_name) AS category_name, COUNT(*) AS n_sales, CAST(SUM(bottle_sold) AS BIGINT) AS bottles,
       SUM(sales) AS sales, SUM(volume_sold_litters) AS litres
FROM (SELECT DISTINCT * FROM ({ACCEPTED_SALES_SQL})) GROUP BY 1, 2
"""
