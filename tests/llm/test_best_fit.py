"""Best-fit packing: ids against the tokenizer, gapless sequences, and the plan against one piece at a time."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import best_fit, tokens

# Texts made up for the test.
TEXTS = ["", None, "one two", "One, TWO!", "x" * 300, "word " * 90, "a\tb \r\n c\x1cd", "<|endoftext|> x <|STARTOFTEXT|>",
         "ΟΔΟΣ ΣΑΣ é é İstanbul 'S don'T 123 ٣", "one two", "  ", *["tok " * n for n in range(40)]]


def check_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_every_id_is_packed_once(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(3, "same id", "clash", 1), (None, "no id", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, part int").repartition(5)
    got = best_fit.pack_best_fit(docs, tokens.word_tokenizer(), capacity=32).collect()
    tokenizer = Tokenizer.from_file(tokens.word_tokenizer())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 32)):
            expected[doc_id, piece, start, tuple(ids[start:start + 32])] += 1
    assert Counter((p.doc_id, p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4").tolist())) for p in got) == expected
    total = sum(p.length for p in got)
    assert check_sequences(got, 32) <= -(-total // 32) + 1


def test_no_documents(spark):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), tokens.word_tokenizer()).count() == 0


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 20), max_size=12))
def test_plan_uses_as_many_sequences_as_best_fit_piece_by_piece(counts):
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [r for r in rooms if r >= length]
            room = min(fitting) if fitting else 30
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
    filled = Counter()
    ranks = Counter()
    for length, low, high, each, first, offset in best_fit.plan_slots(counts, 30):
        assert low == ranks[length]
        ranks[length] = high
        for rank in range(low, high):
            filled[first + (rank - low) // each] += length
    assert ranks == Counter(counts)
    assert sorted(filled.values()) == sorted(30 - r for r in rooms)
