import json
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.errors import CheckFailed
from footfall.llm.queries import END_ID, TOKENIZER, stored_tokens
from footfall.llm.token_store import read_tokens, write_tokens
from footfall.llm.tokenizing import Encoder
from tests.llm.corpora import (
    make_frame,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,_é×日😀7",
    " ",
    "\n",
    "the",
    "'s",
    "'",
    "«",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> Encoder:
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def decode_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(["skipped ", *texts]).slice(1))
    assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_file):
    other_encoder = Encoder(
        Path(tokenizer_file).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    (ids,) = other_encoder.encode(pa.array(["Two  Words"]))
    assert not other_encoder.by_word
    assert (
        np.frombuffer(ids, other_encoder.id_type).tolist()
        == other_encoder.tokenizer.encode("two words", None, False, False).ids
    )


def test_query_matches_reference_tokenizer(spark, small_dir, plain_ids, many_tasks):
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    token_arrays = [np.array([*plain_ids(doc.text), END_ID], "<u4") for doc in docs]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc.doc_id, start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, token_arrays)
    ]
    assert sorted(stored_tokens(spark, small_dir).collect()) == expected


def test_document_is_stored_as_one_dictionary_compressed_zstd_frame(
    spark, tmp_path, tokenizer_file, plain_ids
):
    rng = random.Random(1)
    phrases = [random_text(rng, 6) for _ in range(200)]
    texts = [". ".join(rng.sample(phrases, 5)) for _ in range(1500)]
    write_tokens(
        make_frame(spark, list(enumerate(texts))), str(tmp_path), tokenizer_file, END_ID
    )

    (row,) = read_tokens(spark, str(tmp_path), F.col("doc_id") == 77).collect()
    assert decode_token_ids(row) == [*plain_ids(texts[77]), END_ID]
    entry = spark.read.parquet(str(tmp_path / "index")).where("doc_id = 77").first()
    compressed = (tmp_path / f"shard-{entry.shard:05d}.zst").read_bytes()[
        entry.offset :
    ][: entry.length]
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert np.frombuffer(decompressed, "<u2").tolist() == decode_token_ids(row)
    assert len(compressed) < len(zstandard.compress(decompressed)) / 2

    (tmp_path / "manifest.json").write_text(
        json.dumps({"dictionary_sha256": "of another dictionary"})
    )
    (tmp_path / ".manifest.json.crc").unlink(missing_ok=True)
    with pytest.raises(CheckFailed):
        read_tokens(spark, str(tmp_path))


def test_handles_edge_case_rows(spark, tmp_path, tokenizer_file, plain_ids, many_tasks):
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "b"),
        (2, "a"),
        (2, "a"),
        (3, random_text(random.Random(2), 200_000)),
    ]
    write_tokens(
        with_conflicting_columns(make_frame(spark, rows[::-1])),
        str(tmp_path),
        tokenizer_file,
        END_ID,
    )
    stored = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    expected = sort_rows((doc_id, [*plain_ids(text), END_ID]) for doc_id, text in rows)
    assert sort_rows((row.doc_id, decode_token_ids(row)) for row in stored) == expected


def test_handles_empty_input(spark, tmp_path, tokenizer_file):
    write_tokens(make_frame(spark, []), str(tmp_path), tokenizer_file, END_ID)
    assert read_tokens(spark, str(tmp_path)).collect() == []
