"""Reading shop exports delivered as CSV files.

Spark's CSV reader binds a declared schema by position and, with
``inferSchema``, guesses types per run (``007`` becomes 7, small integers
become 32-bit). Exports are therefore read with a schema built from the
file's own header: every header name, lower-cased, gets the declared type
of that export column (unknown extra columns are read as strings), in the
header's order, and ``enforceSchema=False`` makes Spark check the header
against it. Quotes are doubled inside quoted fields, and a malformed row
fails the load (``FAILFAST``) instead of being padded or cut. An empty
field is null, quoted or not; all other text arrives unchanged.
Whole-number columns accept a trailing '.0' ('12.0' is 12); any other
text in them fails the load.

Only the header line is read on the driver; the rows are parsed by the
executors in parallel. ``multi_line=True`` allows quoted line breaks but
stops Spark from splitting one file across tasks, so it is opt-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from basketry.functions.csv_fields import BYTE_ORDER_MARK, to_bigint
from basketry.sources.exports import EXPORT_SCHEMAS, lower_case_columns

CANDIDATE_DELIMITERS = (",", ";", "\t", "|")

# Columns without which an export cannot feed the datasets.
REQUIRED_COLUMNS = {
    "shoppers": ("id", "email"),
    "order_headers": ("id", "customer__id", "total_price_usd", "cancelled_at"),
    "order_lines": ("id", "order_id", "name", "sku", "price", "quantity", "gift_card"),
}


def _declared_types(table: str) -> dict[str, object]:
    schema = StructType.fromDDL(EXPORT_SCHEMAS[table])
    types = {}
    for field in schema.fields:
        # Arrays have no CSV form; such a column is read as its text.
        types[field.name] = StringType() if isinstance(field.dataType, ArrayType) \
            else field.dataType
    return types


def choose_delimiter(header: str) -> str:
    """The candidate delimiter occurring most often in the header line."""
    counts = {d: header.count(d) for d in CANDIDATE_DELIMITERS}
    best = max(counts, key=counts.get)
    return best if counts[best] > 0 else ","


def header_fields(header: str, delimiter: str) -> list[str]:
    text = header[1:] if header.startswith(BYTE_ORDER_MARK) else header
    return [f.strip().strip('"') for f in text.split(delimiter)]


def read_csv_export(spark: SparkSession, path: str, table: str, sep: str | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Read a CSV export (file, folder or glob) with columns bound by header name."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    header = first[0][0]
    delimiter = sep or choose_delimiter(header)
    declared = _declared_types(table)
    names = header_fields(header, delimiter)
    missing = set(REQUIRED_COLUMNS.get(table, ())) - {name.lower() for name in names}
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    # Whole-number columns are read as text and converted below, so that a
    # value written as '12.0' still means 12.
    whole = {n for n in names if isinstance(declared.get(n.lower()), LongType)}
    schema = StructType([StructField(n, StringType() if n in whole
                                     else declared.get(n.lower(), StringType()), True)
                         for n in names])
    df = spark.read.csv(path, schema=schema, header=True, sep=delimiter, quote='"', escape='"',
                        mode="FAILFAST", enforceSchema=False, multiLine=multi_line,
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                        nullValue="", emptyValue="")
    converted = []
    for n in names:
        if n in whole:
            text = F.col(f"`{n}`")
            value = to_bigint(text)
            bad = F.raise_error(F.concat(F.lit(f"not a whole number in column {n}: "), text))
            converted.append(F.when(text.isNotNull() & value.isNull(), bad)
                             .otherwise(value).cast("bigint").alias(n))
        else:
            converted.append(F.col(f"`{n}`"))
    return lower_case_columns(df.select(*converted))
