"""Compressed on-disk storage for token ids, where any single document can be read with one small request.

Each document is a separate Zstandard frame. Short frames compress poorly on their own, so all frames share a
dictionary trained on serialized ids. A store is a folder containing:

- `shard-NNNNN.zst`: a skippable frame with the dictionary's SHA-256, then the documents' frames in id order;
- `dictionary.zstd`: the compression dictionary;
- `index`: Parquet with each document's `doc_id`, `start`, `n_tokens`, `shard`, `offset` and `length`;
- `manifest.json`: the dictionary and tokenizer hashes, the id dtype, the end-of-document id and the totals. It
  is written last, so a store without it is incomplete.
"""

import hashlib
import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.errors import CheckFailed
from footfall.llm.corpus import doc_id, deterministic_uniform, clean_text
from footfall.llm.tasks import (
    Columns,
    create_file,
    map_partitions,
    create_output_folder,
    open_file,
    slice_batch,
)
from footfall.llm.tokenizing import Encoder, get_shared_encoder
from footfall.llm.words import lengths_to_offsets
from footfall.sources.storage import SharedPath, stage

DICTIONARY_BYTES = 110 * 2**10

_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard int, offset bigint, length bigint"
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SLICE_BYTES = 4 * 2**20
# Long frames have enough history to compress well alone, so train the dictionary only on documents up to this size.
_SHORT_BYTES = 4096


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sample_size: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new folder in ascending `doc_id` order.

    The dictionary is trained on at most `sample_size` short documents; it affects the compressed size, never the ids.
    A null or empty text is stored as just `end_id`. Null ids sort first, rows with the same id are ordered by a
    hash of their text, and duplicate rows are preserved. Other columns are ignored, and empty input produces an
    empty store.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    if not 0 <= end_id < encoder.id_limit:
        raise ValueError(f"the tokenizer has no id {end_id}")
    target = create_output_folder(spark, folder)
    texts = docs.select(doc_id(), clean_text().alias("text"))
    ending = np.array([end_id], encoder.id_type).tobytes()
    dictionary = _train_dictionary(
        [ids + ending for ids in encoder.encode(_sample_texts(texts, sample_size))]
    )
    (target / "dictionary.zstd").write_bytes(dictionary)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_fn = partial(
        _write_shard,
        str(target),
        spark.sparkContext.broadcast(definition),
        ending,
        dictionary,
        level,
    )
    entries = stage(map_partitions(sorted_df, write_fn, _INDEX_SCHEMA))

    # There is only one row per shard, so the unpartitioned window fits in a single task.
    shards = entries.groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    shards = stage(
        shards.withColumn(
            "before", F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        )
    )
    index = entries.join(shards, "shard").withColumn(
        "start", F.col("start") + F.col("before")
    )
    index.select(*entries.columns).sortWithinPartitions("start").write.parquet(
        str(target / "index")
    )

    totals = shards.agg(
        F.count("*").alias("shards"),
        *[F.sum(name).alias(name) for name in ("documents", "tokens")],
    )
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
        "id_type": encoder.id_type.str,
        "end_id": end_id,
        **totals.fillna(0).first().asDict(),
    }
    (target / "manifest.json").write_text(json.dumps(manifest, indent=2))


def read_tokens(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read each stored document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is binary: little-endian unsigned 32-bit integers. `predicate` filters the index, for example by a list
    of ids or a range of starts; only the matching frames are read. Fails if the store is incomplete, corrupt or
    has a mismatched dictionary.
    """
    source = SharedPath(spark, folder).qualified()
    manifest = json.loads((source / "manifest.json").read_text() or "{}")
    dictionary = (source / "dictionary.zstd").read_bytes()
    if manifest.get("dictionary_sha256") != hashlib.sha256(dictionary).hexdigest():
        raise CheckFailed(
            f"{source} has no manifest, or not the dictionary that its manifest names"
        )
    index = (source / "index").read_parquet(_INDEX_SCHEMA)
    filtered_df = index if predicate is None else index.where(predicate)
    partitioned_df = filtered_df.repartitionByRange(
        max(manifest["shards"], 1), "start"
    ).sortWithinPartitions("start")
    read_fn = partial(
        _read_frames, str(source), dictionary, manifest["id_type"], predicate is None
    )
    return map_partitions(
        partitioned_df,
        read_fn,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _sample_texts(texts: DataFrame, sample_size: int) -> pa.Array:
    candidates = texts.where(F.octet_length("text") <= _SHORT_BYTES).select(
        deterministic_uniform("doc_id", "text").alias("lot"), "text"
    )
    sample = (
        candidates.where(F.col("lot") * texts.count() < sample_size)
        .orderBy("lot")
        .limit(sample_size)
    )
    return pa.array([row.text for row in sample.collect()], pa.string())


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, for which Zstandard accepts any bytes.
        return bytes(8) + b"".join(samples)[:DICTIONARY_BYTES]


def _shard_name(shard: int) -> str:
    return f"shard-{shard:05d}.zst"


def _shard_header(dictionary: bytes) -> bytes:
    digest = hashlib.sha256(dictionary).digest()
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


def _write_shard(
    folder: str,
    definition: Broadcast,
    ending: bytes,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write a partition as one shard and yield its index entries, with `start` relative to the shard."""
    chunks = (chunk for batch in batches for chunk in slice_batch(batch, _SLICE_BYTES))
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    encoder = get_shared_encoder(definition.value)
    shard = TaskContext.get().partitionId()
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    with create_file(folder, _shard_name(shard)) as file:
        start, offset = 0, file.write(_shard_header(dictionary))
        for chunk in chain([first_chunk], chunks):
            documents = [ids + ending for ids in encoder.encode(chunk["text"])]
            frames = [compressor.compress(ids) for ids in documents]
            file.write(b"".join(frames))
            starts = start + lengths_to_offsets(
                [len(ids) // len(ending) for ids in documents]
            )
            offsets = offset + lengths_to_offsets([len(frame) for frame in frames])
            start, offset = starts[-1], offsets[-1]
            yield [
                chunk["doc_id"],
                starts[:-1],
                np.diff(starts),
                [shard] * len(chunk),
                offsets[:-1],
                np.diff(offsets),
            ]


def _read_frames(
    folder: str,
    dictionary: bytes,
    id_type: str,
    read_ahead: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    expected_header = _shard_header(dictionary)
    rows = []
    buffered_bytes = 0
    for shard, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("shard")
    ):
        with open_file(f"{folder}/{_shard_name(shard)}", read_ahead) as file:
            if file.read(len(expected_header)) != expected_header:
                raise CheckFailed(
                    f"{_shard_name(shard)} in {folder} was written with another dictionary"
                )
            for entry in entries:
                file.seek(entry["offset"])
                ids = np.frombuffer(
                    decompressor.decompress(file.read(entry["length"])), id_type
                ).astype("<u4")
                rows.append((entry["doc_id"], entry["start"], len(ids), ids.tobytes()))
                buffered_bytes += ids.nbytes + entry["length"]
                if buffered_bytes >= _SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    yield list(zip(*rows))
