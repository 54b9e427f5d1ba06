"""Text expressions."""

import unicodedata
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_string(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_name(name: str) -> str:
    """Quote and escape a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def normalize_column_name(name: str) -> str:
    """Normalize a column name for lookup during loads: 'Zip Code' becomes 'zip_code'."""
    return name.strip(" ").lower().replace(" ", "_")


def is_blank(column: str) -> Column:
    """Return true for null, empty or space-only strings."""
    return F.expr(f"coalesce(trim(`{column}`), '') = ''")


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Convert ASCII letters to lowercase, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC.

    This uses a UDF because Spark has no built-in equivalent, so apply it to distinct values.
    """

    @F.arrow_udf("string")
    def nfc(values: pa.Array) -> pa.Array:
        normalized = (
            value and unicodedata.normalize("NFC", value)
            for value in values.to_pylist()
        )
        return pa.array(normalized, pa.string())

    return nfc(text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none is."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
