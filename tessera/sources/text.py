"""Text exports and imports: delimited rows and SQL INSERT dumps.

Every value is turned into text by column expressions (no Python per row),
and the dump reader parses statements with Java regular expressions, so
both run at full speed on the executors.  The dump reader only reads
literal rows; it never executes anything in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ------------------------------------------------------------ delimited


def _needs_quotes(c: Column, sep: str) -> Column:
    return c.contains(sep) | c.contains('"') | c.contains("\r") | c.contains("\n")


def delimited_field(c: Column, dtype: T.DataType, sep: str = "|", null: str = "NULL") -> Column:
    """One field as delimited text: NULL for null, numbers in decimal, text
    as is unless it holds the separator, a quote or a line break, in which
    case it is quoted with inner quotes doubled."""
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(_needs_quotes(c, sep), quoted).otherwise(c)
    elif isinstance(dtype, T.BinaryType):
        text = F.hex(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(null))


def delimited_lines(df: DataFrame, sep: str = "|", null: str = "NULL") -> Column:
    """The whole row as one delimited line."""
    return F.concat_ws(sep, *[delimited_field(F.col(f.name), f.dataType, sep, null) for f in df.schema.fields])


def delimited_export(df: DataFrame, path: str, sep: str = "|", header: bool = False) -> None:
    """Writes one delimited record per row as text files (no header by default)."""
    lines = df.select(delimited_lines(df, sep).alias("value"))
    if header:
        head = df.sparkSession.createDataFrame([(sep.join(df.columns),)], "value string")
        lines = head.withColumn("_o", F.lit(0)).unionByName(lines.withColumn("_o", F.lit(1)))
        lines = lines.orderBy("_o").drop("_o")
    lines.write.mode("errorifexists").text(path)


# ------------------------------------------------------------- SQL dumps

_SQL_TYPES = {
    T.LongType: "INTEGER",
    T.IntegerType: "INTEGER",
    T.ShortType: "INTEGER",
    T.ByteType: "INTEGER",
    T.BooleanType: "INTEGER",
    T.DoubleType: "REAL",
    T.FloatType: "REAL",
    T.StringType: "TEXT",
    T.BinaryType: "BLOB",
}


def create_table_sql(table: str, schema: T.StructType) -> str:
    cols = ", ".join(f'"{f.name}" {_SQL_TYPES.get(type(f.dataType), "TEXT")}' for f in schema.fields)
    return f'CREATE TABLE "{table}" ({cols});'


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """A value as an SQL literal: bare numbers, quoted text (quotes doubled,
    newlines as ``' || char(10) || '``), ``X'..'`` blobs, ``NULL``."""
    if isinstance(dtype, T.StringType):
        body = F.replace(F.replace(c, F.lit("'"), F.lit("''")), F.lit("\n"), F.lit("' || char(10) || '"))
        lit = F.concat(F.lit("'"), body, F.lit("'"))
    elif isinstance(dtype, T.BinaryType):
        lit = F.concat(F.lit("X'"), F.upper(F.hex(c)), F.lit("'"))
    elif isinstance(dtype, T.BooleanType):
        lit = c.cast("int").cast("string")
    else:
        lit = c.cast("string")
    return F.coalesce(lit, F.lit("NULL"))


def insert_statement(df: DataFrame, table: str) -> Column:
    vals = F.concat_ws(",", *[sql_literal(F.col(f.name), f.dataType) for f in df.schema.fields])
    return F.concat(F.lit(f'INSERT INTO "{table}" VALUES('), vals, F.lit(");"))


def sql_dump_export(df: DataFrame, table: str, path: str, key: str | None = None) -> DataFrame:
    """Writes ``CREATE TABLE`` and then one INSERT per row as text files.

    The DDL sorts first (the output is range-sorted by ``key``), so the
    first line of the first file creates the table.  Returns ``key, line``.
    """
    spark = df.sparkSession
    lines = df.select(*([F.col(key)] if key else []), insert_statement(df, table).alias("line"))
    ddl = spark.createDataFrame([(create_table_sql(table, df.schema),)], "line string")
    order_key = F.col(key) if key else F.lit(0)
    body = lines.select(F.lit(1).alias("_o"), order_key.alias("_k"), "line")
    head = ddl.select(F.lit(0).alias("_o"), F.lit(None).cast(body.schema["_k"].dataType).alias("_k"), "line")
    head.unionByName(body).orderBy("_o", "_k").select(F.col("line").alias("value")).write.mode(
        "errorifexists"
    ).text(path)
    return lines


_STRING_SEG = r"'((?:[^']++|'')*+)'"
_TOKEN = (
    r"NULL|X'[0-9A-Fa-f]*+'|'(?:[^']++|'')*+'(?:\s*+\|\|\s*+char\(10\)\s*+\|\|\s*+'(?:[^']++|'')*+')*+"
    r"|[-+]?[0-9][0-9.eE+-]*+|[-+]?\.[0-9][0-9eE+-]*+"
)


class TruncatedDumpError(ValueError):
    """A dump statement for the table is cut short."""


def _value(token: Column, dtype: T.DataType) -> Column:
    is_null = token == F.lit("NULL")
    if isinstance(dtype, T.StringType):
        segs = F.regexp_extract_all(token, F.lit(_STRING_SEG), 1)
        text = F.replace(F.array_join(segs, "\n"), F.lit("''"), F.lit("'"))
        val = text
    elif isinstance(dtype, T.BinaryType):
        val = F.unhex(F.regexp_extract(token, r"^X'([0-9A-Fa-f]*)'$", 1))
    else:
        val = token.cast(dtype)
    return F.when(~is_null, val)


def read_dump(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of dump files (column ``value``).  Only line feeds end a line:
    a quoted value may hold a carriage return."""
    return spark.read.text(paths, lineSep="\n")


def sql_dump_import(lines: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Rows of the INSERT statements for ``table`` in a dump read as text
    (column ``value``).  Other statements are ignored.  A statement for the
    table that is cut short (even within its first words), or whose values do
    not match the schema, fails the job instead of giving partial rows."""
    prefix = f'INSERT INTO "{table}" VALUES('
    cut = (F.col("value") != "") & F.startswith(F.lit(prefix), F.col("value"))
    stmts = lines.filter(F.startswith(F.col("value"), F.lit(prefix)) | cut)
    complete = F.endswith(F.col("value"), F.lit(");"))
    inner = F.expr(f"substring(value, {len(prefix) + 1}, greatest(length(value) - {len(prefix) + 2}, 0))")
    toks = F.regexp_extract_all(inner, F.lit(f"({_TOKEN})"), 1)
    parsed = stmts.select(complete.alias("_ok"), inner.alias("_inner"), toks.alias("_t"), "value")
    well_formed = (
        F.col("_ok")
        & (F.size("_t") == len(schema.fields))
        & (F.array_join("_t", ",") == F.col("_inner"))
    )
    checked = parsed.withColumn(
        "_t",
        F.when(well_formed, F.col("_t")).otherwise(
            F.raise_error(F.concat(F.lit(f"truncated or malformed statement for {table}: "), F.substring("value", 1, 80)))
        ),
    )
    return checked.select(
        *[_value(F.get(F.col("_t"), i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


# Reference SQL: the INSERT line of each place, as the dump writes it.
PLACES_INSERT_LINES_SQL = """
SELECT fid, 'INSERT INTO "populated_places" VALUES(' ||
  coalesce(CAST(fid AS VARCHAR), 'NULL') || ',' ||
  coalesce('''' || replace(replace(geom, '''', ''''''), chr(10), ''' || char(10) || ''') || '''', 'NULL') || ',' ||
  coalesce('''' || replace(replace(name, '''', ''''''), chr(10), ''' || char(10) || ''') || '''', 'NULL') || ',' ||
  coalesce('''' || replace(replace(adm0_code, '''', ''''''), chr(10), ''' || char(10) || ''') || '''', 'NULL') || ',' ||
  coalesce(CAST(pop_max AS VARCHAR), 'NULL') || ',' ||
  coalesce(CAST(scalerank AS VARCHAR), 'NULL') || ');' AS line
FROM populated_places
"""

# Reference SQL: each road (without geometry) as one pipe-delimited line.
ROADS_DELIMITED_LINES_SQL = """
WITH q AS (
  SELECT fid, lanes, max_speed,
         list_transform([name, road_class, admin_code],
           lambda v: CASE WHEN v IS NULL THEN 'NULL'
                     WHEN contains(v, '|') OR contains(v, '"') OR contains(v, chr(13)) OR contains(v, chr(10))
                     THEN '"' || replace(v, '"', '""') || '"' ELSE v END) AS t
  FROM road_lines)
SELECT fid, CAST(fid AS VARCHAR) || '|' || t[1] || '|' || t[2] || '|' || t[3] || '|' ||
       coalesce(CAST(lanes AS VARCHAR), 'NULL') || '|' || coalesce(CAST(max_speed AS VARCHAR), 'NULL') AS line
FROM q
"""
