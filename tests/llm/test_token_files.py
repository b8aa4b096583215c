import os
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demarc.llm import tokenizing
from demarc.llm.token_files import (
    ShardLayout,
    export_tokens,
    read_tokens,
    token_export,
    write_tokens,
)
from demarc.llm.tokenizing import Encoder, load_word_encoder
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    sample_dir,
    sample_rows,
    table,
)
from tests.support.compare import assert_same_rows, nulls_last, collect_rows

ROWS = [(3 * i - 50, generate_text(i, 150)) for i in range(600)] + edge_case_documents()
TEXT_FRAGMENTS = [
    *"aZ9'.,!ÀßΣİ\x01 \n\t\x1c\x85\u00a0\u0301\u2000\U0001f600",
    "'s",
    "<|endoftext|>",
    "hello",
]


@pytest.fixture(scope="module")
def encoder():
    return load_word_encoder()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    layout = ShardLayout(
        n_shards=3, row_group_bytes=64 << 10, page_bytes=4 << 10, page_rows=16
    )
    write_tokens(
        table(spark, ROWS, clashing=["shard", "offset", "origin"]),
        str(output_dir),
        load_word_encoder(),
        layout,
    )
    return output_dir


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [*map(plain_ids, texts)]


def test_full_cache_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 4000)
    encoder = load_word_encoder()
    for text in (generate_text(seed, 100) for seed in range(5)):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_byte_level_vocabulary_round_trips():
    encoder = Encoder(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
    )
    text = "Two  spaces\n é"
    [[*ids, eos_id]] = encoder.encode(pa.array([text])).to_pylist()
    assert (Tokenizer.from_str(encoder.definition).decode(ids), eos_id) == (text, 50256)


def test_shards_contain_all_documents_in_order(spark, folder, plain_ids):
    stored_rows = sorted(
        collect_rows(read_tokens(spark, folder)), key=lambda row: row.start
    )
    assert_same_rows(
        [(row.doc_id, row.input_ids) for row in stored_rows],
        [(i, plain_ids(text)) for i, text in ROWS],
    )
    assert nulls_last(row.doc_id for row in stored_rows) == sorted(
        nulls_last(doc_id for doc_id, _ in ROWS)
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.input_ids) for row in stored_rows[:-1]),
    ]


def test_shards_have_expected_encodings_row_groups_and_page_indexes(folder):
    footers = [
        pq.read_metadata(path) for path in sorted(folder.glob("shards/*.parquet"))
    ]
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    doc_id_column, *_, ids_column = (
        footers[0].row_group(0).column(i) for i in range(5)
    )
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and "RLE_DICTIONARY" in ids_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_selective_reads(spark, folder):
    all_rows = collect_rows(read_tokens(spark, folder))
    for positions in (range(0, 1), range(70_000, 170_000), range(10**9, 10**9 + 1)):
        assert_same_rows(
            read_tokens(spark, folder, positions),
            [row for row in all_rows if row.start in positions],
        )
    filtered_df = read_tokens(spark, folder).where("doc_id BETWEEN 400 AND 420")
    assert_same_rows(
        filtered_df, [row for row in all_rows if 400 <= (row.doc_id or 0) <= 420]
    )
    plan = filtered_df.select("start")._jdf.queryExecution().executedPlan().toString()
    assert "input_ids" not in plan and "GreaterThanOrEqual(doc_id,400)" in plan


def test_sample_document_checksums_match_reference(spark, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows("documents", "doc_id", "text")):
        ids = plain_ids(text)
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(token_export(spark, sample_dir()), expected)


def test_empty_input_exports_no_rows(spark):
    assert export_tokens(table(spark, []), load_word_encoder()).collect() == []
