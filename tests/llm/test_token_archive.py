import os
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitrine.llm import packing, token_archive
from vitrine.llm.token_archive import Frequencies
from vitrine.plans.sizing import checkpoint_dir, checkpointed


def frequencies(ids):
    return Frequencies.from_counts(np.bincount(ids).tolist())


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 2**32), st.integers(1, 200), st.integers(1, 60000), st.sampled_from([1, 3, 64]), st.sampled_from([1, 7]))
def test_round_trip_from_every_checkpoint(seed, n, kinds, lanes, steps):
    rng = np.random.default_rng(seed)
    ids = np.minimum(rng.pareto(0.5, n), kinds).astype(np.uint32)
    table = frequencies(ids)
    stream, places, states = token_archive.encode(ids, table, lanes, steps)
    assert len(places) == len(states) == -(-n // (lanes * steps))
    for i, (place, state) in enumerate(zip(places.tolist(), states)):
        rest = ids[i * lanes * steps :]
        assert (token_archive.decode(stream[place:], state, len(rest), table) == rest).all()


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 10**16)), min_size=1, max_size=300).filter(any))
def test_frequencies_fill_the_range(counts):
    f = Frequencies.from_counts(counts).of
    assert f.sum() == 1 << token_archive.PRECISION and ((f > 0) == (np.array(counts, object) > 0)).all()


def test_many_rare_ids_beside_frequent_ones():
    f = Frequencies.from_counts([10**9, 10**9, *[1] * 900_000]).of
    assert f.sum() == 1 << token_archive.PRECISION and f.min() == 1


def test_size_is_near_the_entropy():
    ids = np.random.default_rng(1).geometric(0.05, 1 << 20).astype(np.uint32)
    p = np.bincount(ids) / len(ids)
    entropy = -(p[p > 0] * np.log2(p[p > 0])).sum() * len(ids) / 8
    block = token_archive.write_block(0, [(1, ids)], frequencies(ids))
    assert len(block) < 1.04 * entropy


def test_damage_is_noticed():
    ids = np.arange(5000, dtype=np.uint32)
    table = frequencies(ids)
    block = bytearray(token_archive.write_block(3, [(None, ids[:1000]), (-5, ids[1000:])], table) + b"\n")
    ((start, names, lengths, found),) = token_archive.read_blocks(bytes(block), table)
    assert (start, names, lengths.tolist()) == (3, [None, -5], [1000, 4000]) and (found == ids).all()
    block[-9] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_archive.read_blocks(bytes(block), table))


def test_archive_holds_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(token_archive, "BLOCKS_PER_FILE", 3)
    texts = [None, "", " ", "New\nYORK, it's 5", "漢字 🙂", "word " * 9000, "a b c"] + [f"{i} of many texts" for i in range(400)]
    rows = [((i * 37) % 1000 - 200, t, i, "x") for i, t in enumerate(texts)] + [(7777, "twice", 1, ""), (7777, "twice", 2, ""), (None, "no id", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(7)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    to = str(tmp_path / "archive")
    got = [tuple(r) for r in token_archive.archive_documents(spark, str(tmp_path), to).collect()]

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(got, key=lambda r: r[1]) == want
    assert len([f for f in os.listdir(f"{to}/blocks") if f.startswith("part-")]) > 1


def test_ids_are_stored_once_on_the_way(spark, tmp_path):
    docs = spark.range(300).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 500), i -> hash(id, i)), ' ') AS text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scratch = Path(urlparse(checkpoint_dir(spark)).path)
    stored = lambda: sum(f.stat().st_size for f in scratch.rglob("part-*"))
    tokens = token_archive.document_tokens(docs, packing.read_tokenizer(), id_bytes=2)
    sizes = [stored()]
    checkpointed(tokens)
    sizes.append(stored())
    token_archive.write_archive(token_archive.document_tokens(docs, packing.read_tokenizer(), id_bytes=2), str(tmp_path / "archive"), 2)
    sizes.append(stored())
    assert sizes[2] - sizes[1] < 1.5 * (sizes[1] - sizes[0])


def test_rows_of_one_id_lie_in_several_parts(spark):
    rows = spark.range(0, 4000, 1, 4).selectExpr("IF(id < 3000, NULL, id) AS doc_id", "id AS row")
    later = token_archive.later_parts(rows)
    assert len(later) == 3 and later == sorted(later)
    assert sum(not has_id for has_id, *_ in later) >= 2


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert token_archive.archive_documents(spark, str(tmp_path)).count() == 0
