"""Write a corpus as bit-packed token ids in ascending `doc_id` order, and read it back.

The output directory contains one shard file per `doc_id` range (see `packed_shards`) and a Parquet
`manifest`, written last, that lists them. Each task attempt writes to a unique file name, and the
manifest lists only the attempts that Spark committed. A lost executor may therefore leave an orphan
file, but never a corrupt or duplicate shard. The directory must be accessible to both Spark and
PyArrow from every executor.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from starkeep.llm.arrays import lengths_to_offsets, run_offsets
from starkeep.llm.ordering import partition_by_id_range
from starkeep.llm.packed_shards import Shard, bits_for, write_shard
from starkeep.llm.texts import iter_chunks, select_id_and_text, prepare_workers
from starkeep.llm.vocabulary import (
    ENCODING_CHUNK_BYTES,
    library_encoder,
    read_tokenizer_definition,
)
from starkeep.sources.folders import Folder

_MANIFEST_SCHEMA = "shard long, file string, n_tokens long"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory at `path`.

    Writes at most one shard per shuffle partition. Rows with the same `doc_id` are ordered by text,
    and null ids sort first. A null or empty text is encoded as just `end_id`.
    """
    folder = Folder(docs.sparkSession, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files.")
    folder.create()
    uri = folder.uri
    definition = read_tokenizer_definition(tokenizer_path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition)
        bit_width = bits_for(max(encoder.vocabulary.size, end_id + 1))
        fs, root = _open_folder(uri)
        chunks = iter_chunks(batches, ENCODING_CHUNK_BYTES)
        for shard_id, shard_chunks in groupby(
            chunks, lambda chunk: chunk["id_range"][0].as_py()
        ):
            filename = f"shard-{shard_id:06}-{uuid4().hex[:12]}.bin"
            encoded_chunks = (
                (chunk["doc_id"], encoder.encode(chunk["text"]).padded(end_id, after=1))
                for chunk in shard_chunks
            )
            with fs.open_output_stream(f"{root}/{filename}") as file:
                num_tokens = write_shard(file, bit_width, encoded_chunks)
            yield pa.record_batch(
                {"shard": [shard_id], "file": [filename], "n_tokens": [num_tokens]}
            )

    manifest_df = partition_by_id_range(select_id_and_text(docs)).mapInArrow(
        write_shards, _MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into a DataFrame of `doc_id`, `start`, `n_tokens` and `id_bytes`.

    `start` is the total number of tokens in all preceding documents. `id_bytes` contains the token
    ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    uri = Folder(spark, path).uri
    shards = sorted(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest").collect()
    )
    filenames = [shard.file for shard in shards]
    shard_offsets = lengths_to_offsets([shard.n_tokens for shard in shards])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_folder(uri)
        for shard_idx in (
            shard_idx for batch in batches for shard_idx in batch["id"].to_pylist()
        ):
            with fs.open_input_file(f"{root}/{filenames[shard_idx]}") as file:
                yield from _read_shard_documents(Shard(file), shard_offsets[shard_idx])

    schema = "doc_id long, start long, n_tokens long, id_bytes binary"
    return spark.range(len(shards), numPartitions=len(shards) or 1).mapInArrow(
        read_shards, schema
    )


def _read_shard_documents(shard: Shard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(run_offsets(shard.doc_offsets[:-1] // _IDS_PER_BATCH)):
        ids = shard.documents(start, end)
        columns = {
            "doc_id": shard.doc_ids[start:end],
            "start": shard_offset + shard.doc_offsets[start:end],
            "n_tokens": ids.lengths(),
            "id_bytes": ids.to_binaries(),
        }
        yield pa.record_batch(columns)


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path.

    Local paths bypass the URI parser, which would reject characters that Hadoop leaves unescaped.
    """
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri)
