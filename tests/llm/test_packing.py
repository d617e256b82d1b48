import os
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitrine.llm import packing

TEXTS = [
    None, "", "   ", "It's 3 o'clock\n\nNOW", "tab\tand hard space\x1cunit", "é ́ Ω ǅ İ", "ﬁ <|endoftext|> x<|startoftext|>",
    "漢字 かな 🙂🙂", "word " * 9000, "x" * 3000, "a\r\nb\x85c",
]


@given(st.integers(1, 40000))
def test_lengths_are_powers_of_two_and_add_up(n):
    lengths = packing.piece_lengths(n)
    assert sum(lengths) == n and all(x & (x - 1) == 0 and x <= 4096 for x in lengths)
    small = [x for x in lengths if x < 4096]
    assert len(set(small)) == len(small)


def test_pieces_put_together_are_the_documents_tokens(spark):
    rows = [(i, t, "s") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = packing.pack(docs, packing.read_tokenizer()).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        assert p.offset == 0 and p.length == 1 << p.bucket
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text, _ in rows:
        mine = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in mine]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in mine] == [sum(q.length for q in mine[:k]) for k in range(len(mine))]
        assert {p.doc_tokens for p in mine} == {len(ids)}


@given(st.lists(st.text(max_size=40), max_size=4))
def test_word_by_word_equals_whole_text(texts):
    for text in texts:
        ids = np.frombuffer(words().of(text), "<u4").tolist()
        assert ids == words().tokenizer.encode(text, add_special_tokens=False).ids


@cache
def words():
    return packing.WordIds(packing.read_tokenizer())


def test_letters_of_many_scripts_keep_their_ids():
    for first in range(0x21, 0x3000):
        word = chr(first) + "aÉ" + chr(first) + "?!"
        if not 0xD800 <= first < 0xE000:
            assert np.frombuffer(words().of(word), "<u4").tolist() == words().tokenizer.encode(word, add_special_tokens=False).ids, word


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, packing.read_tokenizer()).count() == 0


def test_text_without_spaces_is_not_kept():
    known = packing.WordIds(packing.read_tokenizer())
    for i in range(50):
        known.of("漢字かな" * 200 + str(i))
    assert not known
