from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from artloom.llm import tokenization
from artloom.llm.token_files import (
    DICTIONARY_FILE,
    TokenFile,
    read_document,
    read_token_files,
    write_token_files,
)
from artloom.llm.tokenization import Encoder, tokenizer_file
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

WORD_BPE = tokenizer_file("word_bpe_49k.json")
ENCODER = Encoder(Path(WORD_BPE).read_text(), 1)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZéÖßÿ.,' \n\t1́̌\x1c\x85  Σİ", "'s", "<|endoftext|>"]
)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(EDGE_CASE_FRAGMENTS).map("".join)), max_size=4
    )
)
def test_cached_words_match_full_text_encoding(texts):
    assert encode_to_lists(ENCODER, texts) == list(map(brute_force.token_ids, texts))


def test_cache_overflow_and_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenization, "CACHED_IDS", 2000)
    encoder = Encoder(Path(WORD_BPE).read_text(), 1)
    assert encoder.remembers_words
    for text in (prose(seed, 300) for seed in range(20)):
        assert encode_to_lists(encoder, [text]) == [brute_force.token_ids(text)]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    encoder = Encoder(Path(tokenizer_file("byte_bpe_50k.json")).read_text(), 50256)
    expected = [
        brute_force.token_ids(text, "byte_bpe_50k.json", 50256)
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_to_lists(encoder, EDGE_CASE_TEXTS) == expected


def test_documents_round_trip_in_id_order(spark, table, tmp_path):
    docs = [
        (None, "no id"),
        (-5, "negative"),
        (7, "twice"),
        (7, "twice"),
        *EDGE_CASE_DOCS,
    ]
    docs += [(doc_id, prose(doc_id, 30)) for doc_id in range(2000, 2300)]
    input_df = with_conflicting_columns(table(DOCS_SCHEMA, docs[::-1]), "start", "file")
    folder = str(tmp_path / "corpus")
    assert (
        write_token_files(
            input_df.repartition(3), folder, WORD_BPE, 1, file_bytes=15_000
        ).count()
        > 2
    )

    token_ids = [brute_force.token_ids(text) for _, text in docs]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, brute_force.pack_ids(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert_rows(read_token_files(spark, folder), expected)
    assert read_document(spark, folder, 2299).tolist() == token_ids[-1]
    assert read_document(spark, folder, -5).tolist() == token_ids[1]
    for missing_id in (0, 9999):
        with pytest.raises(KeyError):
            read_document(spark, folder, missing_id)


def test_dictionary_compresses_short_documents_and_mismatch_is_rejected(
    table, tmp_path
):
    docs = [
        (doc_id, f"{prose(doc_id % 7, 25)} {prose(doc_id, 5)}") for doc_id in range(500)
    ]
    (manifest_row,) = write_token_files(
        table(DOCS_SCHEMA, docs), str(tmp_path / "corpus"), WORD_BPE, 70_000
    ).collect()
    token_file = TokenFile(f"file:{tmp_path}/corpus", manifest_row.file)
    assert token_file.document(3).tolist() == brute_force.token_ids(
        docs[3][1], end_id=70_000
    )
    assert token_file.index["size"].sum() < 0.5 * sum(
        len(zstandard.compress(token_file.document(i).tobytes())) for i in range(500)
    )

    Path(tmp_path, "corpus", DICTIONARY_FILE).write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenFile(f"file:{tmp_path}/corpus", manifest_row.file)


def test_trains_dictionary_on_long_documents(table, tmp_path):
    write_token_files(
        table(DOCS_SCHEMA, [(n, prose(n, 6000)) for n in range(20)]),
        str(tmp_path / "corpus"),
        WORD_BPE,
        1,
    )
    dictionary = zstandard.ZstdCompressionDict(
        Path(tmp_path, "corpus", DICTIONARY_FILE).read_bytes()
    )
    held_out_bytes = np.array(brute_force.token_ids(prose(99, 100)), "<u2").tobytes()
    assert dictionary.dict_id() and len(dictionary) > 10_000
    assert len(
        zstandard.ZstdCompressor(dict_data=dictionary).compress(held_out_bytes)
    ) < 0.8 * len(zstandard.compress(held_out_bytes))


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, table, tmp_path):
    folder = str(tmp_path / "corpus")
    with pytest.warns(UserWarning, match="No dictionary can be trained"):
        assert write_token_files(table(DOCS_SCHEMA, []), folder, WORD_BPE, 1).isEmpty()
    assert read_token_files(spark, folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(table(DOCS_SCHEMA, []), folder, WORD_BPE, 1)
