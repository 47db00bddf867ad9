"""Store a corpus as compressed token files with random access to individual documents.

A dataset is a directory of ``tokens-*.zst`` files (see ``seekable``) sorted by ``doc_id``, plus two Parquet tables:
``index`` maps each document to its file, and ``manifest`` records each file's starting token offset. The manifest is
written last as a commit marker, so a dataset without one is incomplete and cannot be read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridledger.llm.arrays import lengths_to_bounds, run_bounds
from gridledger.llm.documents import deduplicate_by_id, sanitize_text
from gridledger.llm.encoding import ENCODING_CHUNK_BYTES, broadcast_encoder
from gridledger.llm.seekable import TokenFileReader, TokenFileWriter
from gridledger.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_chunks,
    map_stream,
)
from gridledger.llm.texts import Texts
from gridledger.operators.ordering import with_running_totals, assign_range_partitions
from gridledger.sources.storage import SharedPath, publish, write_table
from gridledger.sources.task_files import resolve_filesystem

_INDEX_SCHEMA = "doc_id bigint, file string, n_tokens bigint"
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_file: str,
    end_id: int,
    files: int | None = None,
    compression_level: int = 1,
) -> None:
    """Encode each document, append ``end_id``, and write the dataset to ``dataset_dir``, which must not exist yet.

    Each task writes one file; by default Spark chooses the partition count. Files are written to a temporary path
    and renamed when complete, so task retries are idempotent. Null or empty text is encoded as just ``end_id``. Rows
    are deduplicated by id, null ids are dropped, and other columns are ignored. Empty input writes no token files.
    """
    spark = docs.sparkSession
    output_path = SharedPath(spark, dataset_dir)
    if output_path.exists():
        raise FileExistsError(dataset_dir)
    dataset_dir = output_path.qualified()
    encoder = broadcast_encoder(spark, tokenizer_file)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        fs, base_path = resolve_filesystem(dataset_dir)
        file_name = f"tokens-{TaskContext.get().partitionId():08d}.zst"
        temp_path = f"{base_path}/_{file_name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            writer = TokenFileWriter(stream, id_bytes, compression_level)
            for chunk in iter_chunks(
                chain([first_batch], batches), ENCODING_CHUNK_BYTES
            ):
                token_ids, bounds = encoder().encode_terminated(chunk["text"], end_id)
                for doc_id, (start, end) in zip(
                    chunk["doc_id"].to_pylist(), pairwise(bounds.tolist())
                ):
                    writer.add(doc_id, token_ids[start:end])
                yield {
                    "doc_id": chunk["doc_id"],
                    "file": pa.repeat(file_name, len(chunk)),
                    "n_tokens": np.diff(bounds),
                }
            writer.finish()
        fs.move(temp_path, f"{base_path}/{file_name}")

    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    partitioned = (
        texts.repartitionByRange(files, "doc_id")
        if files
        else texts.repartitionByRange("doc_id")
    )
    sorted_texts = partitioned.sortWithinPartitions("doc_id").withColumn(
        "text", sanitize_text(F.col("text"))
    )
    index = write_table(
        map_stream(sorted_texts, write_partition, _INDEX_SCHEMA), f"{dataset_dir}/index"
    )
    tokens_per_file = assign_range_partitions(
        index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")), "file"
    )
    manifest = with_running_totals(
        tokens_per_file, [], ["file"], {"through": F.col("n_tokens")}
    )
    manifest = manifest.selectExpr("file", "through - n_tokens AS start", "n_tokens")
    publish(spark, f"{dataset_dir}/manifest", manifest.write.parquet)


def read_token_files(
    spark: SparkSession, dataset_dir: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those whose ``doc_id`` is in ``requested_docs``. A corrupt frame raises an error.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids`` as little-endian
    32-bit integers. Null and unknown ids in ``requested_docs`` are ignored, and duplicates are read once.
    """
    dataset_dir = SharedPath(spark, dataset_dir).qualified()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{dataset_dir}/manifest")
    if requested_docs is None:
        requests = manifest.withColumn("doc_ids", F.lit(None).cast("array<bigint>"))
    else:
        index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{dataset_dir}/index")
        matched = index.join(requested_docs.select("doc_id"), "doc_id", "left_semi")
        requests = manifest.join(
            matched.groupBy("file").agg(F.collect_list("doc_id").alias("doc_ids")),
            "file",
        )

    def read_files(chunk: pa.RecordBatch) -> Iterator[Columns]:
        fs, base_path = resolve_filesystem(dataset_dir)
        for request in chunk.to_pylist():
            with fs.open_input_file(f"{base_path}/{request['file']}") as stream:
                yield from _read_documents(
                    TokenFileReader(stream), request["start"], request["doc_ids"]
                )

    return map_chunks(
        requests.repartitionByRange(max(manifest.count(), 1), "file"),
        read_files,
        _DOCUMENTS_SCHEMA,
    )


def _read_documents(
    reader: TokenFileReader, file_start: int, doc_ids: list[int] | None
) -> Iterator[Columns]:
    frames = (
        np.arange(len(reader.doc_ids))
        if doc_ids is None
        else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
    )
    lengths = np.diff(reader.token_bounds)
    for start, end in pairwise(
        run_bounds(lengths_to_bounds(lengths[frames])[:-1] // CHUNK_BYTES)
    ):
        chunk_frames = frames[start:end]
        token_ids = np.concatenate(
            [reader.ids(frame) for frame in chunk_frames.tolist()], dtype="<u4"
        )
        yield {
            "doc_id": reader.doc_ids[chunk_frames],
            "start": file_start + reader.token_bounds[chunk_frames],
            "n_tokens": lengths[chunk_frames],
            "ids": Texts(
                token_ids.view(np.uint8), 4 * lengths_to_bounds(lengths[chunk_frames])
            ).column(),
        }
