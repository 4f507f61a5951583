"""Comma-separated exports with a header row, read into a declared schema.

Fields are taken by position (the header row is skipped, never interpreted),
quoted fields may hold commas and doubled quotes, an empty field is NULL unless it is quoted, blanks are kept, and
a line that cannot be converted fails the read. CRLF and LF line ends are both
accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketdeck.schemas import TableSpec

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
EMPTY = "\u0001"  # stands for a quoted empty field while reading, as an unquoted one is NULL
DATE_FORMAT = "yyyy-MM-dd"


def csv_options() -> dict[str, str]:
    return {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "dateFormat": DATE_FORMAT, "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV files at ``path`` into ``spec``'s declared schema, failing on bad lines."""
    rows = (spark.read.schema(spec.schema).options(**csv_options()).option("emptyValue", EMPTY)
            .option("mode", "FAILFAST").option("enforceSchema", "true").csv(path))
    return rows.withColumns({f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name))
                             for f in spec.schema.fields if f.dataType == StringType()})


def write_csv(df: DataFrame, path: str, line_sep: str = "\r\n") -> None:
    """Write ``df`` as CSV in the same format (header row, CRLF line ends)."""
    (df.write.mode("overwrite").options(**csv_options()).option("lineSep", line_sep)
       .option("quoteAll", "false").csv(path))
