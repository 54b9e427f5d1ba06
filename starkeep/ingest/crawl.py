"""Make sense of landed CSV files: their records by column name, their types and their drift.

Every function takes chunks of records, as `starkeep.sources.csv_files` gives them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.parsing import parse_double, parse_integer, parse_stamp
from starkeep.functions.text import is_blank, sql_string
from starkeep.model import RECORD, SCHEMAS, SOURCE
from starkeep.sources.csv_files import field_count, split_records
from starkeep.sources.scratch import checkpoint
from starkeep.sources.table import replace_table

EXPECTED_COLUMNS = tuple(field.source_name for field in RECORD)

# The types that a column can be given, narrowest first, and the counts of their valid values.
_TYPE_COUNT_COLUMNS = {"bigint": "integers", "double": "numbers", "timestamp": "stamps"}
_PARSERS = {"bigint": parse_integer, "double": parse_double, "timestamp": parse_stamp}
_MIN_TYPE_MATCH_PERCENT = 95
_MAX_TABLE_COLUMNS = 10_000


def _is_well_formed() -> Column:
    """Whether a record has as many fields as its header; null on the row of a file itself."""
    return F.array_size("fields") == F.array_size("header")


def _filter_malformed() -> Column:
    """Those of a chunk's records that have more or fewer fields than the header."""
    return F.filter("records", lambda record: field_count(record) != F.size("header"))


def _parse_well_formed_records(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`file_path`, then as `c0`, `c1` and so on the field under the first header of each name.

    A field that is absent or empty is null. Header names can hold any character, hence the numbers.
    """
    names = f"CAST(array({', '.join(map(sql_string, columns))}) AS array<string>)"
    positions = F.expr(
        f"transform({names}, name -> int(array_position(header, name)) - 1)"
    )
    records = split_records(chunks.withColumn("positions", positions)).where(
        _is_well_formed()
    )
    values = (
        f"nullif(get(fields, positions[{at}]), '') AS c{at}"
        for at in range(len(columns))
    )
    return records.selectExpr("file_path", *values)


def parse_landed_rows(
    chunks: DataFrame, columns: Sequence[str] = tuple(SCHEMAS[SOURCE])
) -> DataFrame:
    """The regular records of all files as one text table, after `file_path` and `batch_id`.

    Those two get underscores in front where a file has a column of that name.
    """
    added = ["file_path", "batch_id"]
    while {*added} & {*columns}:
        added = [f"_{name}" if name in columns else name for name in added]
    records = _parse_well_formed_records(chunks, columns)
    batch_id = F.try_element_at(F.split("file_path", "/"), F.lit(-2))
    return records.select("file_path", batch_id, *records.columns[1:]).toDF(
        *added, *columns
    )


def ragged_records(chunks: DataFrame) -> DataFrame:
    """The records with too few or too many `fields`. No other record is cut into fields."""
    return split_records(chunks.withColumn("records", _filter_malformed()))


def register_landed_rows(
    chunks: DataFrame, view: str, quarantine_path: str
) -> DataFrame:
    """Expose the files' records to SQL, in place, as `view`, and set the ragged ones aside."""
    replace_table(ragged_records(chunks), quarantine_path)
    parse_landed_rows(chunks, EXPECTED_COLUMNS).createOrReplaceTempView(view)
    return chunks.sparkSession.table(view)


def column_names(columns: DataFrame) -> list[str]:
    """The values of `column_name`, sorted, if they are few enough to make a table of."""
    names = sorted(
        row[0] for row in columns.select("column_name").take(_MAX_TABLE_COLUMNS + 1)
    )
    if len(names) > _MAX_TABLE_COLUMNS:
        raise ValueError(
            f"Over {_MAX_TABLE_COLUMNS} column names; do some files lack a header?"
        )
    return names


def discover_columns(chunks: DataFrame) -> DataFrame:
    """Each column in any header, with the narrowest type that nearly all its values fit.

    A few bad values do not turn a numeric column into text, as they would with schema inference.
    """
    firsts = """transform(array_distinct(header), name ->
        struct(name AS column_name, int(array_position(header, name)) - 1 AS position))"""
    values = (
        split_records(chunks.withColumn("firsts", F.expr(firsts)))
        .select("header", "fields", F.inline("firsts"))
        .withColumn("value", F.when(_is_well_formed(), F.get("fields", "position")))
    )
    counts = values.groupBy("column_name").agg(
        F.count_if(F.isnull("fields")).alias("files"),
        F.count_if(~is_blank("value")).alias("filled"),
        *(
            F.count(_PARSERS[kind]("value")).alias(name)
            for kind, name in _TYPE_COUNT_COLUMNS.items()
        ),
    )
    fitting = (
        F.when(
            F.expr(
                f"filled > 0 AND 100 * {name} >= {_MIN_TYPE_MATCH_PERCENT} * filled"
            ),
            kind,
        )
        for kind, name in _TYPE_COUNT_COLUMNS.items()
    )
    data_type = F.coalesce(*fitting, F.lit("string")).alias("data_type")
    return counts.select("column_name", data_type, *counts.columns[1:])


def crawl(chunks: DataFrame, view: str) -> DataFrame:
    """Discover the files' columns and register, or update, `view` as a typed table over them.

    Values that do not fit their column's type read as null there. Returns the discovered columns.
    """
    discovered = checkpoint(discover_columns(chunks))
    names = column_names(discovered)
    types = dict(discovered.select("column_name", "data_type").collect())
    values = (
        _PARSERS.get(types[name], F.col)(f"c{at}") for at, name in enumerate(names)
    )
    typed = _parse_well_formed_records(chunks, names).select(*values)
    typed.toDF(*names).createOrReplaceTempView(view)
    return discovered


def detect_schema_drift(
    chunks: DataFrame, expected: Sequence[str] = EXPECTED_COLUMNS
) -> DataFrame:
    """Per file, how its header departs from the expected one and how many records are ragged."""
    files = chunks.groupBy("file_path", "header").agg(
        F.sum(F.size(F.array_compact("records"))).alias("records"),
        F.sum(F.size(_filter_malformed())).alias("ragged_records"),
    )
    wanted = F.array(*map(F.lit, expected))
    found = F.col("header")
    return files.select(
        "file_path",
        F.array_join(F.sort_array(F.array_except(wanted, found)), ",").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(F.array_except(found, wanted)), ",").alias(
            "extra_columns"
        ),
        (F.array_intersect(found, wanted) != F.array_intersect(wanted, found)).alias(
            "reordered"
        ),
        "records",
        "ragged_records",
    )
