import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from placeworks.llm.packing import B, K1, WINDOW, Shard, pack_documents
from placeworks.llm.token_files import TokenFile, read_token_files, write_token_files
from placeworks.llm.tokens import END_ID
from placeworks.session import new_run_dir

# Made-up texts with odd white space, marks, scripts and a special token's name.
TEXTS = [None, "", " ", "a\x1cb c", "İstanbul ΑΣ foo<|endoftext|>bar don't it's.... x's", "é ́a naïve 中文字 12a ½ ǅ",
         "'tis we'll.", "WORDS!! words,", "word " * 9000]


def _rows():
    rng = random.Random(5)
    texts = TEXTS + [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(1500))) for _ in range(60)]
    return [(i * 3, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "again")]


TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ids(text):
    return np.array(TOKENIZER.encode(text or "", add_special_tokens=False).ids + [END_ID], "<u4")


def test_token_files_give_back_what_the_tokenizer_encodes(spark):
    rows = _rows()
    manifest = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "test"))
    got = read_token_files(manifest).orderBy("start").collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_crc32) for r in got) == \
        sorted((i or -1, len(_ids(t)), zlib.crc32(_ids(t).tobytes())) for i, t in rows)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    ids = [r.doc_id for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    first = manifest.first()
    held = TokenFile(first.file, first.dictionary)
    assert (held.find(12) == _ids(TEXTS[4])).all() and held.find(13) is None


def test_every_id_lies_in_one_piece(spark):
    rows = _rows()
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(p.length for p in pieces) == sum(len(_ids(t)) for _, t in rows)
    parts = sorted((p for p in pieces if p.doc_id not in (None, 3)), key=lambda p: (p.doc_id, p.start))
    texts = {}
    for p in parts:
        assert p.start * 4 == len(texts.get(p.doc_id, b"")) and p.ids_crc32 == zlib.crc32(p.ids)
        texts[p.doc_id] = texts.get(p.doc_id, b"") + p.ids
    assert texts == {i: _ids(t).tobytes() for i, t in rows if i not in (None, 3)}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= WINDOW and sum(n < WINDOW for n in ends.values()) <= 8


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty).collect() == []
    assert read_token_files(write_token_files(empty, new_run_dir(spark, "test"))).collect() == []


def test_neighbours_rank_as_bm25_over_all_terms():
    rng = np.random.Generator(np.random.PCG64(2))
    docs = [(i, (rng.zipf(1.5, rng.integers(1, 60)) % 50).astype("<u4")) for i in range(40)]
    idf, mean = rng.random(50).astype(np.float32), 30.0
    shard = Shard(docs, idf, mean)
    for _, query in docs:
        def score(ids):
            return sum(idf[t] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(ids) / mean))
                       for t in set(query.tolist()) if (tf := int((ids == t).sum())))
        want = np.array([score(ids) for _, ids in docs])
        assert np.allclose(want[shard.neighbours(shard.among(np.unique(query)))], np.sort(want)[::-1], rtol=1e-5)
    assert len(shard.neighbours(shard.among(np.array([60, 70])))) == 40
