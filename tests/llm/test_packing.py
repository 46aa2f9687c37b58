"""Tests for sequence packing, checked against a brute-force packer and the reference tokenizer."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.corpus import PACKING_TOKENIZER
from tallyhouse.llm.packing import (
    ChunkTokenCache,
    tokenize_and_split,
    pack,
    build_sequences,
    shortest_pack_first,
)
from tallyhouse.llm.texts import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import make_df, collect_tuples

CAPACITY, END, PAD = 64, 1, 70_000
LENGTHS_SCHEMA = "doc_id long, start long, length long"


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_shortest_pack_first_matches_naive_greedy_packing(histogram):
    expected_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        expected_lengths.sort()
        if expected_lengths and expected_lengths[0] + length <= 30:
            expected_lengths[0] += length
        else:
            expected_lengths.append(length)
    patterns = shortest_pack_first(histogram, 30)
    assert sorted(p.used for p in patterns for _ in range(p.count)) == sorted(
        expected_lengths
    )
    piece_lengths = [
        length for p in patterns for length, n in p.runs for _ in range(n * p.count)
    ]
    assert Counter(piece_lengths) == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_packs_every_token_exactly_once_without_gaps(spark):
    whitespace_text = (
        prose(1, 3000, "a ' s 7 . é \x1c _").replace("_", "  ").replace(".", " \n")
    )
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, whitespace_text, *(prose(n, n % 50) for n in range(150))]
        )
    )
    path = get_tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack(
        tokenize_and_split(make_documents_df(spark, rows), path, CAPACITY, END),
        CAPACITY,
    )
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, CAPACITY, PAD).collect()
    }
    actual = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        sequence = ids_of(sequences[piece.sequence_id].ids)
        assert piece.start == len(actual[piece.doc_id, piece.doc_tokens])
        actual[piece.doc_id, piece.doc_tokens] += sequence[piece.offset :][
            : piece.length
        ]
    encode = Tokenizer.from_file(path).encode
    expected = {
        n: encode(text or "", add_special_tokens=False).ids + [END] for n, text in rows
    }
    assert actual == {(n, len(ids)): ids for n, ids in expected.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        assert ids_of(row.ids)[sum(row.lengths) :] == [PAD] * (
            CAPACITY - sum(row.lengths)
        )
    assert sum(map(len, expected.values())) > 0.98 * CAPACITY * len(sequences)


def test_trailing_whitespace_is_tokenized_independently_of_next_text(spark, tmp_path):
    # A synthetic vocabulary with tokens for runs of whitespace, as in source code tokenizers.
    merges = [("Ġ", "Ġ"), ("Ċ", "Ġ"), ("Ġ", "a")]
    tokens = [*sorted(ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(BPE({token: n for n, token in enumerate(tokens)}, merges))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    rows = list(
        enumerate(
            ["a  ", "b\n ", "a\u3000  a", "я  я é  ", "a", *EDGE_CASE_TEXTS[1:-1]]
        )
    )
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows).coalesce(1), path, 1000, END
    )
    actual = {piece.doc_id: ids_of(piece.ids) for piece in pieces_df.collect()}
    assert actual == {n: tokenizer.encode(text).ids + [END] for n, text in rows}


def test_token_ids_are_unchanged_with_single_row_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    configure("spark.sql.execution.arrow.maxBytesPerBatch", 1)
    rows = list(enumerate([*EDGE_CASE_TEXTS, *(prose(n, 20) for n in range(5))] * 2))
    path = get_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows).coalesce(1), path, 10**7, END
    )
    actual = {piece.doc_id: ids_of(piece.ids) for piece in pieces_df.collect()}
    encode = Tokenizer.from_file(path).encode
    assert actual == {
        n: encode(text or "", add_special_tokens=False).ids + [END] for n, text in rows
    }


@pytest.mark.parametrize(("max_bytes", "expected"), [(1000, b"abcd"), (0, b"abcdaa")])
def test_chunk_is_tokenized_once_while_cache_has_capacity(max_bytes, expected):
    tokenized_chunks = []

    def fake_tokenize(chunks: pa.Array) -> pa.ListArray:
        tokenized_chunks.extend(chunks.to_pylist())
        return pa.array(map(list, chunks.to_pylist()), pa.list_(pa.uint32()))

    cache = ChunkTokenCache(fake_tokenize, max_bytes)
    for batch in ([b"a", b"bc"], [], [b"d", b"a"], [b"a"]):
        ids = cache.ids_of(pa.array(batch, pa.large_binary()))
        assert ids.to_pylist() == list(map(list, batch))
    assert b"".join(tokenized_chunks) == expected


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    documents_df = make_documents_df(spark, [(7, None)] * 100 + [(None, "")] * 30)
    packed_df = pack(
        tokenize_and_split(
            documents_df, get_tokenizer_path(PACKING_TOKENIZER), CAPACITY, END
        ),
        CAPACITY,
    )
    positions = sorted(collect_tuples(packed_df.select("sequence_id", "offset")))
    assert positions == [divmod(n, CAPACITY) for n in range(130)]


def test_positions_do_not_depend_on_partitioning_or_extra_columns(spark):
    pieces_df = make_df(
        spark, [(n, 0, n * n % 9 + 1) for n in range(200)], LENGTHS_SCHEMA
    )
    expected_df = pack(pieces_df.coalesce(1), 10)
    actual_df = pack(with_clashing_columns(pieces_df).repartition(7), 10)
    assert sorted(collect_tuples(actual_df.select(*expected_df.columns))) == sorted(
        collect_tuples(expected_df)
    )
    assert set(collect_tuples(actual_df.select("rank", "piece"))) == {
        ("extra", "extra")
    }


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack(make_df(spark, [(1, 0, length)], LENGTHS_SCHEMA), CAPACITY)


def test_empty_input_produces_no_pieces(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []),
        get_tokenizer_path(PACKING_TOKENIZER),
        CAPACITY,
        END,
    )
    assert pack(pieces_df, CAPACITY).collect() == []


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            make_documents_df(spark, []),
            get_tokenizer_path("word_bpe_49k.json"),
            CAPACITY,
            END,
        )
