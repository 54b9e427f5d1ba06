"""Read RFC 4180 CSV files whose headers may differ.

Spark's CSV source applies one column order to all files and does not expose a record's field
count, so it can neither handle schema drift nor report ragged records. The readers here only find
record boundaries and return the records in *chunks*:

    file_path, header: array<string>, records: array<string>

Each file's records include one null sentinel that represents the file itself. Header-dependent
expressions are evaluated once per chunk, and `split_records` then explodes the chunks into one row
per record. Header names are trimmed and lower-cased, with spaces replaced by underscores.

A record ends at an unquoted LF or at the end of the file, and a trailing CR is stripped. A
byte-order mark and empty records are skipped. A quoted multiline record may span at most
`LONGEST_RECORD` bytes; beyond that the quote is treated as unmatched, and each line becomes a
separate record.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.operators.groups import top_n_per_group
from starkeep.operators.joins import skew_join
from starkeep.sources.folders import Folder
from starkeep.sources.scratch import Store, materialize

LONGEST_RECORD = 32 << 20
_RECORDS_PER_CHUNK = 1000

# All quantifiers are possessive, so matching runs in linear time without growing the stack.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_QUOTED_PATTERN = r'"[^"]*+"?'


def extract_records(text: Column) -> Column:
    """Split a file's text into an array of records, starting with the header."""
    stripped = _strip_suffix(_strip_suffix(text, "\n"), "\r")
    return F.regexp_extract_all(_let(stripped, _strip_bom), F.lit(_RECORD_PATTERN), 0)


def fields_of(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)
    return F.when(record.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(record, ",")
    )


def field_count(record: Column) -> Column:
    """Count a record's fields without extracting them."""
    unquoted = F.when(
        record.contains('"'), F.regexp_replace(record, _QUOTED_PATTERN, "")
    ).otherwise(record)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def parse_header(record: Column) -> Column:
    names = F.transform(
        fields_of(record), lambda raw: F.translate(F.lower(F.trim(raw)), " ", "_")
    )
    return F.coalesce(names, F.array()).alias("header")


def split_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per record. `fields` is null on each file's sentinel row."""
    return chunks.withColumn(
        "fields", F.explode(F.transform("records", fields_of))
    ).drop("records")


def parse_csv_texts(files: DataFrame) -> DataFrame:
    """Parse rows of `file_path` and `csv_text` into chunks.

    A file's text can be arbitrarily large, so the chunks are repartitioned to avoid downstream skew.
    """
    return _split_into_chunks(files).repartition("file_path", "number").drop("number")


def numbered_values(files: DataFrame, name: str) -> DataFrame:
    """Return `file_path`, `number` and `value` for each record with a value in column `name`.

    `files` has the same schema as in `parse_csv_texts`. Ragged records are included, and `number`
    is the record's index in `extract_records`.
    """
    position = F.array_position("header", name).cast("int") - 1
    chunks = (
        _split_into_chunks(files)
        .repartition("file_path", "number")
        .withColumn("position", position)
    )
    values = F.transform("records", lambda record: F.get(fields_of(record), "position"))
    exploded = chunks.select(
        "file_path", "number", F.posexplode(values).alias("place", "value")
    )
    record_index = F.col("number") * _RECORDS_PER_CHUNK + F.col("place")
    return exploded.select("file_path", record_index.alias("number"), "value").where(
        "value IS NOT NULL"
    )


def drop_records(text: Column, indices: Column) -> Column:
    """Remove the records at `indices`, keeping the rest verbatim with LF line endings."""

    def filter_records(records: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(records) - 1), indices
        )
        return F.transform(retained_indices, lambda index: F.get(records, index))

    return F.concat(
        F.array_join(_let(extract_records(text), filter_records), "\n"), F.lit("\n")
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the non-empty files under `root` as `file_path` and `modified` (epoch microseconds)."""
    root = Folder(spark, root).uri
    return _files(spark, root).select(
        _relative_path("path", root),
        F.unix_micros("modificationTime").alias("modified"),
    )


def read_csv_folder(
    spark: SparkSession,
    root: str,
    whole_file_bytes: int = LONGEST_RECORD,
    modified_from: int | None = None,
    store: Store = materialize,
) -> DataFrame:
    """Read every non-empty UTF-8 file under `root` into chunks, with `file_path` relative to it.

    Files older than `modified_from` are not opened. Files larger than `whole_file_bytes` are read
    in parallel blocks, using `store` for intermediate tables; both paths yield the same records.
    Gzipped files are read line by line as one block, since their uncompressed size is unknown.
    """
    root = Folder(spark, root).uri
    is_recent = F.lit(True)
    if modified_from is not None:
        is_recent = F.unix_micros("_metadata.file_modification_time") >= modified_from
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    is_large = (F.col("_metadata.file_size") > whole_file_bytes) | is_gzipped
    files = _files(spark, root).where(is_recent)
    small_files = files.where(~is_large).selectExpr(
        "path AS file_path", "string(content) AS csv_text"
    )
    chunks = _split_into_chunks(small_files).drop("number")
    if not files.where(is_large).select("path").isEmpty():
        lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
        chunks = chunks.unionByName(
            _read_in_blocks(lines.where(is_recent & is_large), store)
        )
    return chunks.withColumn("file_path", _relative_path("file_path", root))


def _files(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )


def _relative_path(path: str, root: str) -> Column:
    return F.substr(path, F.lit(len(root) + 2)).alias("file_path")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _strip_suffix(text: Column, character: str) -> Column:
    def strip(value: Column) -> Column:
        truncated = F.left(value, F.length(value) - 1)
        return F.when(value.endswith(character), truncated).otherwise(value)

    return _let(text, strip)


def _strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\N{BOM}"), F.substr(text, F.lit(2))).otherwise(text)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_into_chunks(files: DataFrame) -> DataFrame:
    parsed = files.select(
        "file_path", F.explode(F.array(extract_records(files.csv_text))).alias("all")
    )
    with_header = parsed.select(
        "file_path",
        parse_header(F.get("all", 0)),
        F.array_prepend(F.slice("all", 2, F.size("all")), None).alias("all"),
    )
    starts = F.sequence(F.lit(1), F.size("all"), F.lit(_RECORDS_PER_CHUNK))
    chunks = F.transform(
        starts, lambda start: F.slice("all", start, _RECORDS_PER_CHUNK)
    )
    return with_header.select(
        "file_path", "header", F.posexplode(chunks).alias("number", "records")
    )


def _read_in_blocks(lines: DataFrame, store: Store) -> DataFrame:
    records = _join_lines(store(_with_quote_state(lines)), store)
    first_records = top_n_per_group(records, ["file_path"], ["place"], 1, "_rank")
    headers = store(
        first_records.select(
            "file_path",
            F.col("place").alias("header_place"),
            parse_header(F.col("record")),
        )
    )
    record = F.when(F.col("place") != F.col("header_place"), F.col("record"))
    with_header = skew_join(records, headers, ["file_path"])
    return with_header.select("file_path", "header", F.array(record).alias("records"))


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add quote state to each line. `flips` is 1 if an odd number of quotes toggles the state.

    `flips_before` is the running total over the file's preceding lines, including earlier blocks.
    """
    lines = lines.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
        "_metadata.file_block_start AS block",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) & 1 AS flips""",
    )
    blocks = lines.groupBy("file_path", "block").agg(F.sum("flips").alias("flips"))
    running_total = F.sum("flips").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    prefix_sums = blocks.select(
        "file_path", "block", (running_total - F.col("flips")).alias("carried")
    )

    block_window = Window.partitionBy("file_path", "block").orderBy("line_id")
    numbered = lines.withColumn("line_id", F.monotonically_increasing_id())
    return numbered.join(prefix_sums, ["file_path", "block"]).select(
        "file_path",
        F.struct("block", "line_id").alias("place"),
        "line",
        "flips",
        (F.col("carried") + F.sum("flips").over(block_window) - F.col("flips")).alias(
            "flips_before"
        ),
    )


def _join_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Reassemble lines into one row per record. Only multiline records are shuffled."""
    is_single_line = F.expr("flips = 0 AND flips_before & 1 = 0")
    span_keys = ["file_path", "span"]
    multiline = lines.where(~is_single_line).withColumn(
        "span", F.shiftright("flips_before", 1)
    )
    sizes = multiline.groupBy(*span_keys).agg(
        F.expr("sum(octet_length(line) + 1) - 1 AS excess")
    )
    oversized = store(sizes.where(F.col("excess") > LONGEST_RECORD))
    sorted_lines = F.array_sort(F.collect_list(F.struct("place", "line")))["line"]
    joined = (
        skew_join(multiline, oversized, span_keys, "left")
        .groupBy(
            *span_keys, F.when(F.isnotnull("excess"), F.col("place")).alias("alone")
        )
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
    )
    columns = ("file_path", "place", _strip_suffix(F.col("line"), "\r").alias("record"))
    records = (
        lines.where(is_single_line)
        .select(*columns)
        .unionByName(joined.select(*columns))
    )
    return records.where("record != ''")
