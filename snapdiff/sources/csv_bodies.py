"""Reading CSV files delivered as text in a table column.

Spark's CSV reader works on files; here each row holds one whole file. Its records are found
with built-in functions: cut at every quote, a text alternates between parts outside and
inside quotes, so line ends and commas in the even parts are the ones that separate. Rules:

- a leading byte-order mark is ignored;
- a line feed ends a record unless it lies inside quotes, and a carriage return
  just before it belongs to the line end;
- commas outside quotes separate fields; a quoted field loses its outer quotes and
  its doubled quotes become single ones; other fields are kept as written;
- the first record is the header, and the others are numbered from 1;
- a record is bad when a quote is still open at the end of the body
  (``unterminated_quote``, only the last record can be) or when its field count
  differs from the header's (``field_count``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"
UNTERMINATED = "unterminated_quote"
FIELD_COUNT = "field_count"
EXPORT_COLUMNS = ["workspace_id", "doc_ref", "recipient", "status", "amount", "page_count", "updated_at", "title"]
#: Stands for a separator while a text is cut; no CSV text holds these control characters in a row.
CUT = "\x01\x02\x01"


def split_outside_quotes(text: Column, separator: str) -> Column:
    """The parts of a text between the separators that lie outside quotes."""
    parts = F.transform(F.split(text, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.replace(part, F.lit(separator), F.lit(CUT))).otherwise(part))
    return F.when(F.contains(text, F.lit('"')), F.split(F.array_join(parts, '"'), CUT, -1)).otherwise(F.split(text, separator, -1))


def unquoted(field: Column) -> Column:
    """A field's value: null if empty, without its outer quotes if it starts with one."""
    closed = (F.length(field) > 1) & F.endswith(field, F.lit('"'))
    inner = F.substring(field, F.lit(2), F.length(field) - F.when(closed, 2).otherwise(1))
    return F.when(field == "", None).when(F.startswith(field, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _without_return(line: Column) -> Column:
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def csv_rows(files: DataFrame, body: str, carry: Sequence[str]) -> DataFrame:
    """Every record of the CSV texts in column ``body``, the header included as number 0: the
    ``carry`` columns, ``record_no``, ``raw`` (without its line end), ``fields`` as written, the
    values of the ``header`` and ``problem``, null for good records. Null and empty texts have
    none."""
    text = F.when(F.startswith(body, F.lit(BOM)), F.substring(body, 2, 2**31 - 1)).otherwise(F.col(body))
    texts = files.select(*carry, text.alias("_text")).where("_text != ''")
    quotes = F.length("_text") - F.length(F.replace("_text", F.lit('"'), F.lit("")))
    lines = texts.select(*carry, split_outside_quotes(F.col("_text"), "\n").alias("_lines"), (quotes % 2 == 1).alias("_open"))
    lines = lines.withColumn("_ended", F.size("_lines") - 1)  # lines with a line end; the rest may be empty
    first = F.when(F.col("_ended") > 0, _without_return(F.col("_lines")[0])).otherwise(F.col("_lines")[0])
    lines = lines.withColumn("header", F.transform(split_outside_quotes(first, ","), unquoted))  # once a file, not once a record
    records = lines.select(*carry, "_open", "_ended", "header", F.posexplode("_lines").alias("record_no", "_line"))
    records = records.where((F.col("record_no") < F.col("_ended")) | (F.col("_line") != ""))
    raw = F.when(F.col("record_no") < F.col("_ended"), _without_return(F.col("_line"))).otherwise(F.col("_line"))
    records = records.withColumn("raw", raw).withColumn("fields", split_outside_quotes(F.col("raw"), ","))
    problem = F.when(F.col("_open") & (F.col("record_no") == F.col("_ended")), UNTERMINATED).when(
        F.size("fields") != F.size("header"), FIELD_COUNT)
    return records.select(*carry, F.col("record_no").cast("bigint").alias("record_no"), "raw", "fields", "header", problem.alias("problem"))


def csv_records(files: DataFrame, body: str, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """All records of the CSV texts in column ``body`` but the headers: the ``carry`` columns of
    the file, ``record_no``, ``raw``, ``problem`` (null for good records) and one text
    column per name in ``columns`` (null when empty or absent from the header)."""
    rows = csv_rows(files, body, carry).where("record_no > 0").select(
        *carry, "record_no", "raw", "problem", *[F.get("fields", (F.array_position("header", c) - 1).cast("int")).alias(c) for c in columns])
    return rows.select(*carry, "record_no", "raw", "problem", *[unquoted(F.col(c)).alias(c) for c in columns])


def without_copies(files: DataFrame, file_id: str) -> DataFrame:
    """One row per file id; rows sharing a file id are copies of one delivery."""
    return files.dropDuplicates([file_id])


def na_as_null(c: Column) -> Column:
    """The text NA read as a missing value."""
    return F.when(c == "NA", F.lit(None).cast("string")).otherwise(c)


TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parsed(c: Column, type_name: str) -> Column:
    """Text parsed as a type, null when it does not parse. Timestamps must be
    written exactly as YYYY-MM-DD HH:MM:SS."""
    if type_name == "timestamp_ntz":
        return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))
    return c.try_cast(type_name)
