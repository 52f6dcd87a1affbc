"""Write a corpus as bit-packed token ids, sorted by ``doc_id``, and read it back.

A token directory contains numbered shards (see ``token_format``) and a manifest, written last, that
lists each shard with its global token offset.
"""

import bisect
import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide import files
from gridtide.cluster import ship_package
from gridtide.llm import storage
from gridtide.llm.arrays import binary_array, list_array, iter_batch_ranges
from gridtide.llm.runtime import to_utf8_bytes
from gridtide.llm.texts import iter_batch_chunks
from gridtide.llm.token_encoder import TokenEncoder
from gridtide.llm.token_format import TokenFile, TokenFileWriter, bits_per_token

MANIFEST_FILE = "manifest.json"

_ENCODE_CHUNK_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 20


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 4096,
    shard_ids: int = 1 << 27,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the ids to an empty or new ``output_dir``.

    Ids use the minimum bit width that fits both the vocabulary and ``end_id``. A task starts a new
    shard once it has written ``shard_ids`` ids; documents never span shards. ``tokenizer_file`` is a
    ``tokenizers`` JSON file that only needs to be readable from the driver.

    Each row is one document, with no deduplication. Rows with the same ``doc_id`` are sorted by text
    hash, and null ids sort last. A null or empty text produces only ``end_id``, and invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with storage.open_file(tokenizer_file) as source:
        encoder = TokenEncoder(source.read().decode())
    bits = bits_per_token(max(encoder.vocabulary_size, end_id + 1))
    output_dir = storage.prepare_output_dir(spark, output_dir)
    # Workers reuse broadcast values, so the encoder's cache persists across tasks.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encoded(batches, broadcast_encoder.value, end_id)
        for first_chunk in chunks:
            staging_file, stream = storage.open_staging_file(output_dir)
            with stream:
                writer = TokenFileWriter(stream, bits, block_ids)
                for chunk in itertools.chain([first_chunk], chunks):
                    writer.add(*chunk)
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "draft": [staging_file],
                    "n_documents": [writer.n_documents],
                    "n_ids": [writer.n_ids],
                }
            )

    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    staged_shards = (
        documents.select(
            F.col("doc_id").cast("long"),
            to_utf8_bytes(F.make_valid_utf8("text")).alias("text"),
        )
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, "draft string, n_documents long, n_ids long")
        .collect()
    )
    broadcast_encoder.destroy()
    file_names = storage.publish(
        spark, output_dir, (row.draft for row in staged_shards), ".ids"
    )
    shard_offsets = list(
        itertools.accumulate((row.n_ids for row in staged_shards), initial=0)
    )
    shards = [
        {
            "file": name,
            "start": start,
            "n_ids": row.n_ids,
            "n_documents": row.n_documents,
        }
        for name, start, row in zip(file_names, shard_offsets, staged_shards)
    ]
    manifest = {
        "bits": bits,
        "end_id": end_id,
        "n_ids": shard_offsets[-1],
        "shards": shards,
    }
    files.create_text(
        spark, files.join(output_dir, MANIFEST_FILE), json.dumps(manifest)
    )


def read_tokens(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or with ``as_bytes`` a binary column of little-endian uint32 values.
    """
    ship_package(spark)
    shards = json.loads(files.read_text(spark, files.join(input_dir, MANIFEST_FILE)))[
        "shards"
    ]
    input_dir = files.qualify_path(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                with storage.open_file(
                    files.join(input_dir, shards[shard_index]["file"])
                ) as source:
                    yield from _iter_document_batches(
                        TokenFile(source), shards[shard_index]["start"], as_bytes
                    )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return spark.range(0, len(shards), 1, max(len(shards), 1)).mapInArrow(
        read_shards, schema
    )


class TokenStream:
    """Random-access reader over all shards in a token directory, for training loops. Does not use Spark."""

    def __init__(self, input_dir: str):
        self._folder = input_dir
        with storage.open_file(files.join(input_dir, MANIFEST_FILE)) as source:
            self._manifest = json.loads(source.read())

    def __len__(self) -> int:
        return self._manifest["n_ids"]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, which may span documents and shards."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(
                f"[{start}, {stop}) is not within the folder's {len(self)} ids"
            )
        shards = self._manifest["shards"]
        parts = [np.empty(0, np.uint32)]
        while start < stop:
            shard = shards[
                bisect.bisect_right(shards, start, key=lambda entry: entry["start"]) - 1
            ]
            with storage.open_file(files.join(self._folder, shard["file"])) as source:
                parts.append(
                    TokenFile(source).ids(
                        start - shard["start"],
                        min(stop - shard["start"], shard["n_ids"]),
                    )
                )
            start += len(parts[-1])
        return np.concatenate(parts)


def _encoded(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, end_id: int
) -> Iterator[tuple]:
    """Yield ``(doc_ids, token_ids, offsets)`` for ``TokenFileWriter.add``, ending each document with ``end_id``."""
    for batch in batches:
        for rows, texts in iter_batch_chunks(batch, _ENCODE_CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            yield rows["doc_id"], np.insert(
                ids, offsets[1:], end_id
            ), offsets + np.arange(len(offsets))


def _iter_document_batches(
    shard: TokenFile, shard_start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for start, stop in iter_batch_ranges(shard.bounds, _IDS_PER_BATCH):
        offsets = shard.bounds[start : stop + 1]
        ids = shard.ids(offsets[0], offsets[-1])
        batch_offsets = offsets - offsets[0]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:stop],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    binary_array(ids, batch_offsets)
                    if as_bytes
                    else list_array(ids.view(np.int32), batch_offsets)
                ),
            }
        )
