"""Tests for sequence packing against the reference tokenizer and a brute-force search of all windows."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from taplake.llm import tokens
from taplake.llm.best_fit import BestFitPacker
from taplake.llm.jobs import TOKENIZER_FILE, packed_sequences
from taplake.llm.packing import assemble_sequences, pack_documents
from taplake.llm.tokens import Encoder, pack_ids, load_tokenizer_definition
from tests.llm.support import edge_case_texts, generate_text, read_stored_rows, table
from tests.support import bag


def expected_pieces(rows, window_size):
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(TOKENIZER_FILE))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(token_ids), window_size):
            yield doc_id, start, len(token_ids), pack_ids(
                token_ids[start : start + window_size]
            )


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_window(capacity):
    rng = random.Random(capacity)
    packer = BestFitPacker(capacity)
    free_space = {}
    for size in (rng.randint(1, capacity) for _ in range(600)):
        best_fit_space = min(
            (space for space in free_space.values() if space >= size), default=capacity
        )
        window, offset = packer.place(size)
        assert free_space.get(window, capacity) == best_fit_space == capacity - offset
        free_space[window] = best_fit_space - size


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_with_word_cache_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 64)
    rng = random.Random(1)
    definition = load_tokenizer_definition(name)
    parts = [*"    \t\n\x0b\x1c\x85\xa0.,!'1_ßÀíÿ×", "Ka", "lo", "'s", "J"]
    parts += ["\N{COMBINING CARON}", "ΟΣ", "İ", "\U0001f37a", "<|endoftext|>"]
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for text in (
        "".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2_000)
    ):
        assert encoder.encode(text.encode()) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_edge_cases_pack_independently_of_row_order_and_assemble_into_sequences(spark):
    rows = [
        *edge_case_texts(3_000),
        (1, "a " * 47),
        (2, "a " * 48),
        *((n, generate_text(n, n % 23)) for n in range(10, 200)),
    ]
    first, second = (
        pack_documents(
            table(spark, input_rows),
            load_tokenizer_definition(TOKENIZER_FILE),
            2,
            window=48,
            group_documents=70,
        )
        for input_rows in (rows, rows[::-1])
    )
    chunks = first.collect()
    assert Counter(map(tuple, chunks)) == bag(second)
    assert Counter((c.doc_id, c.start, c.doc_tokens, c.ids) for c in chunks) == Counter(
        expected_pieces(rows, 48)
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(first, pad_id=9, window=48).collect()
    }
    assert {
        sequence_id: row.length for sequence_id, row in sequences.items()
    } == sequence_lengths(chunks)
    assert all(
        sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    for row in sequences.values():
        padding = [
            value for (value,) in struct.iter_unpack("<I", row.ids[4 * row.length :])
        ]
        assert padding == [9] * (0 if row.length.bit_count() == 1 else 48 - row.length)


def test_sample_corpus_packs_with_little_padding(spark, sample_dir):
    chunks = packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 4_096
    )
    assert {chunk[:5] for chunk in chunks} == {
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), token_count)
        for doc_id, start, token_count, ids in expected
    }
    lengths = sequence_lengths(chunks).values()
    assert max(lengths) <= 4_096 and sum(lengths) > 0.99 * 4_096 * len(lengths)
