"""The landing zone: one directory of CSV files with headers per extract, named by run time."""

import json
from collections.abc import Container, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.text import normalize_column_name, sql_name
from starkeep.model import LANDING, SCHEMAS, MODIFIED_AT, Schema, ddl
from starkeep.sources.folders import Folder

# RFC 4180 quoting. Spark's defaults would trim strings, escape with backslashes, truncate
# timestamps to milliseconds and convert a quoted CRLF to LF.
_CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS: Mapping[str, str] = {
    **_CSV_FORMAT,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so cap the size of each file.
    "maxRecordsPerFile": "500000",
}
CSV_READ_OPTIONS: Mapping[str, str] = {
    **_CSV_FORMAT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
_MANIFEST = "_manifest.json"
# Holds one empty marker directory per landing attempt, named by batch ID and max timestamp.
_ENDS = "_ends"


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as landing does, so source and landed rows are comparable."""
    return df.replace("", None)


@dataclass(frozen=True)
class Batch:
    """A landed batch, as described by its manifest."""

    batch_id: str
    folder: Folder
    schema: Schema
    row_count: int
    greatest_stamp: datetime | None

    def read(self) -> DataFrame:
        """Read the batch with its original types and add `batch_id`.

        All values round-trip except empty strings, which CSV cannot distinguish from null.
        """
        reader = self.folder.spark.read.options(**CSV_READ_OPTIONS).schema(
            ddl(self.schema)
        )
        return reader.csv(self.folder.path).withColumn("batch_id", F.lit(self.batch_id))

    def read_text(self) -> DataFrame:
        """Read the batch in the landing table's schema: string columns with normalized names."""
        reader = self.folder.spark.read.options(**CSV_READ_OPTIONS)
        df = reader.schema(ddl(dict.fromkeys(self.schema, "string"))).csv(
            self.folder.path
        )
        columns = {
            normalize_column_name(name): F.col(sql_name(name)) for name in self.schema
        }
        columns["batch_id"] = F.lit(self.batch_id)
        null_string = F.lit(None).cast("string")
        return df.select(
            *(columns.get(name, null_string).alias(name) for name in SCHEMAS[LANDING])
        )


class LandingZone:
    """A directory of immutable, atomically published batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def batch_ids(self) -> list[str]:
        return [name for name in self.folder.names() if name.isdigit()]

    def batch(self, batch_id: str) -> Batch:
        folder = self.folder / batch_id
        manifest = json.loads(folder.read_note(_MANIFEST))
        max_ts = manifest["greatest_stamp"] and datetime.fromisoformat(
            manifest["greatest_stamp"]
        )
        return Batch(
            batch_id, folder, manifest["schema"], manifest["row_count"], max_ts
        )

    def batches(self, without: Container[str] = ()) -> list[Batch]:
        """List batches, skipping IDs in `without` and other systems' directories (no manifest)."""
        candidates = (
            batch_id for batch_id in self.batch_ids() if batch_id not in without
        )
        return [
            self.batch(name)
            for name in candidates
            if (self.folder / name / _MANIFEST).exists()
        ]

    def batches_after(self, watermark: datetime) -> list[Batch]:
        """Return the batches that contain a row modified after `watermark`.

        One directory listing prunes batches known to end by then, without reading their manifests.
        """
        markers = [name.split("_") for name in (self.folder / _ENDS).names()]
        pruned_ids = {batch_id for batch_id, _ in markers}
        pruned_ids -= {
            batch_id
            for batch_id, max_ts in markers
            if datetime.fromisoformat(max_ts) > watermark
        }
        batches = self.batches(without=pruned_ids)
        return [
            batch
            for batch in batches
            if (batch.greatest_stamp or watermark) > watermark
        ]

    def land(self, df: DataFrame, batch_id: str, gzipped: bool = False) -> Batch:
        """Write a batch idempotently, skipping the write if the batch already exists.

        Manifest metrics are observed during the write, because re-reading a live source could
        return different rows.
        """
        target = self.folder / batch_id
        if not target.exists():
            observation = Observation()
            observed = df.observe(
                observation,
                F.count("*").alias("row_count"),
                F.max(MODIFIED_AT).cast("string").alias("greatest_stamp"),
            )
            with self.folder.temporary_child() as temp_dir:
                writer = observed.write.options(**CSV_WRITE_OPTIONS)
                writer.csv(temp_dir.path, compression="gzip" if gzipped else None)
                manifest = {**observation.get, "schema": dict(df.dtypes)}
                temp_dir.write_note(_MANIFEST, json.dumps(manifest))
                max_ts = datetime.fromisoformat(
                    manifest["greatest_stamp"] or str(datetime.min)
                )
                (
                    self.folder
                    / _ENDS
                    / f"{batch_id}_{max_ts.isoformat().replace(':', '')}"
                ).create()
                temp_dir.move_to(target)
        return self.batch(batch_id)
