"""Files of any bytes, written and read by Spark alone, so that they can lie in any store it reaches.

Spark's text writer copies the bytes of a string as they are and ends each row with a
separator. Rows of bytes thus become a binary file that Spark's commit protocol guards: a lost
executor or a repeated task leaves no half-written file behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SEPARATOR = b"\n"


def write_bytes(rows: DataFrame, path: str, separator: bytes = SEPARATOR, compression: str = "none") -> None:
    """Write the only column of ``rows`` (binary), one file for each partition that has rows."""
    column = rows.columns[0]
    text = rows.select(rows[column].cast("string").alias("value"))
    text.write.option("lineSep", separator.decode()).text(path, compression=compression)
