"""Training exports: CSV files with a header, written and read by column name.

Exported files may list the columns in any order (some add a trailing
``timestamp``). Reading binds each value to its header name, never to its
position. Two readers are provided:

* :func:`training_csv_scan` reads files already landed as a table of lines
  (``line_id, file_name, line_no, line``): each file's header is joined back
  onto its lines by file name, so any number of files with any column order
  are read in one distributed pass;
* :func:`read_training_csv` reads a folder of CSV files as text, finds
  each file's header line and binds that file's values by its names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.json_fields import DECIMAL_TEXT
from tradeflow.session import materialize

TRAINING_COLUMNS = ("price", "quantity", "is_buy", "target")


def csv_number(text: Column) -> Column:
    """Empty -> NULL, ``nan`` in any case -> NaN, else a decimal number."""
    return (F.when(F.lower(text) == F.lit("nan"), F.lit(float("nan")))
            .when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def csv_integer(text: Column) -> Column:
    """Empty -> NULL, else an integer."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def _bind_by_header(data: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Data lines (``_line``) with their file's header (``_header``) ->
    ``keep`` columns and the four typed values, taken by header name."""
    names = F.split("_header", ",")
    values = F.split("_line", ",", -1)

    def field(name: str) -> Column:
        pos = F.array_position(names, name).cast("int")
        return F.when(pos > 0, F.try_element_at(values, pos))

    return data.select(
        *keep,
        csv_number(field("price")).alias("price"),
        csv_number(field("quantity")).alias("quantity"),
        csv_number(field("is_buy")).alias("is_buy"),
        csv_integer(field("target")).alias("target"))


def training_csv_scan(lines: DataFrame) -> DataFrame:
    """Landed CSV lines -> ``line_id, file_name, line_no, price, quantity,
    is_buy, target``, one row per data line.

    A trailing carriage return is removed from every line; blank lines and
    repeats of the header are skipped. Each file's header (its line 0) is
    joined back onto its lines by file name. The headers, one row for each file,
    are written first, so that Spark knows their size and broadcasts them unless
    there are too many; the lines then stay where they are.
    """
    clean = lines.withColumn("_line", F.regexp_replace("line", "\r$", ""))
    headers = materialize(clean.where(F.col("line_no") == 0)
                          .select("file_name", F.col("_line").alias("_header")))
    data = (clean.where((F.col("line_no") != 0) & (F.trim("_line") != ""))
            .join(headers, on="file_name", how="inner")
            .where(F.col("_line") != F.col("_header")))
    return _bind_by_header(data, ("line_id", "file_name", "line_no"))


def write_training_csv(rows: DataFrame, path: str) -> str:
    """Write ``price, quantity, is_buy, target`` as a new CSV folder, one header
    per file. Doubles are written in their shortest exact text, so reading
    them back gives the same bits."""
    rows.select(*TRAINING_COLUMNS).write.option("header", True).csv(path)
    return path


#: Column names an export header may hold.
HEADER_NAMES = ("price", "quantity", "is_buy", "target", "timestamp")


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of training CSV files by each file's own header names.

    Spark's CSV reader names the columns after the first file's header and
    binds every other file by position, which is wrong when exports order
    their columns differently. Here the folder is read as text lines; a
    line made only of known column names is its file's header, joined back
    by file name, and every value is taken by name.
    """
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.regexp_replace("value", "\r$", "").alias("_line"))
    is_header = F.forall(F.split("_line", ","), lambda x: x.isin(*HEADER_NAMES))
    headers = materialize(lines.where(is_header).groupBy("file_name").agg(F.max("_line").alias("_header")))
    data = (lines.where(~is_header & (F.trim("_line") != ""))
            .join(headers, on="file_name", how="inner"))
    return _bind_by_header(data, ())


# Reference SQL (DuckDB) over the raw ``training_lines`` view.
TRAINING_CSV_SCAN_SQL = r"""
WITH clean AS (
  SELECT *, regexp_replace(line, '\r$', '') AS l FROM training_lines
), headers AS (
  SELECT file_name, l AS header, string_split(l, ',') AS names FROM clean WHERE line_no = 0
), data AS (
  SELECT c.line_id, c.file_name, c.line_no, string_split(c.l, ',') AS v, h.names
  FROM clean c JOIN headers h USING (file_name)
  WHERE c.line_no <> 0 AND trim(c.l) <> '' AND c.l <> h.header
), picked AS (
  SELECT line_id, file_name, line_no,
         v[list_position(names, 'price')] AS p, v[list_position(names, 'quantity')] AS q,
         v[list_position(names, 'is_buy')] AS b, v[list_position(names, 'target')] AS y
  FROM data
)
SELECT line_id, file_name, line_no,
  CASE WHEN lower(p) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(p, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(p AS DOUBLE) END AS price,
  CASE WHEN lower(q) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(q, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(q AS DOUBLE) END AS quantity,
  CASE WHEN lower(b) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(b, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS is_buy,
  CASE WHEN regexp_full_match(y, '[+-]?[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS target
FROM picked
"""
