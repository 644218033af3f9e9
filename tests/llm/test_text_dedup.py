import collections
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from placeworks.llm.exact_dedup import exact_duplicates
from placeworks.llm.line_dedup import remove_repeated_runs
from placeworks.llm.near_dedup import near_duplicates
from placeworks.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string"


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, copies with edits, short, empty, null and long ones."""
    rng, out = random.Random(1), []
    for _ in range(25):
        base = _words(rng, rng.choice([3, 5, 60, 400]))
        for edits in (0, 0, 1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            out.append(" ".join(copy))
    out += [None, "", "  ", "Ä Ä", "ä Ä", "A b", "a B", "a  b", "x" * 3000, "X" * 3000, "x" * 3001]
    out.append(" ".join(_words(rng, 30_000)))
    rng.shuffle(out)
    return out


def test_exact_copies_match_grouping_by_text(spark, texts):
    lower = [(t or "").encode().lower() for t in texts]
    groups = collections.defaultdict(list)
    for i, t in enumerate(lower):
        groups[t].append(i)
    rows = exact_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[lower[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
            max(group), len(group), r.doc_id == max(group), hashlib.sha256(lower[r.doc_id]).hexdigest())


def test_near_copies_match_comparing_all_pairs(spark, texts):
    sets = list(shingle_sets(pa.array(texts), 5))
    root = list(range(len(texts)))
    changed = True
    links = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a]) and len(sets[b])
             and 100 * (i := len(np.intersect1d(sets[a], sets[b]))) >= 85 * (len(sets[a]) + len(sets[b]) - i)]
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA), 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_copies_are_found_among_longer_pages_that_quote_them(spark):
    """Made-up pages; those that quote come first, so that they lead most buckets."""
    rng, quoting, pages = random.Random(6), [], []
    for _ in range(25):
        page = _words(rng, 100)
        quoting += [" ".join(page + _words(rng, 150)) for _ in range(120)]
        pages += [" ".join(page), " ".join([*page[:-2], "other", "end"])]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(quoting + pages)), SCHEMA), 85).collect()
    n = len(quoting)
    assert {r.doc_id: r.component_id for r in rows} == {i: i if i < n else i - (i - n) % 2 for i in range(n + len(pages))}


def test_large_family_with_texts_far_from_its_first(spark):
    """Made-up copies that drift away from the first one, word by word, and many close to it."""
    rng = random.Random(8)
    page = _words(rng, 120)
    rows, drifting = [" ".join(page)], list(page)
    for i in range(0, 120, 3):
        drifting[i] = f"drift{i}"
        rows.append(" ".join(drifting))
    for i in range(300):
        rows.append(" ".join([*page[:-1], f"end{i}"]))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (r.split() for r in rows)]
    root = list(range(len(rows)))
    links = [[j for j, t in enumerate(sets) if 100 * len(s & t) >= 85 * len(s | t)] for s in sets]
    while (reached := [min(root[j] for j in near) for near in links]) != root:
        root = reached
    found = near_duplicates(spark.createDataFrame(list(enumerate(rows)), SCHEMA), 85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_shingles_of_words_as_python_splits_them():
    text = "One two\tthree FOUR\nfive one TWO three four five"
    words = text.lower().split()
    assert len(next(shingle_sets(pa.array([text]), 5))) == len({tuple(words[i:i + 5]) for i in range(len(words) - 4)})


def test_later_copies_of_a_passage_are_cut(spark):
    rng = random.Random(2)
    sentence = lambda: " ".join(_words(rng, 10)).capitalize() + "."
    own = [sentence() for _ in range(12)]
    passage = " ".join(sentence() for _ in range(6))
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]} {passage} {own[3]}"), (3, f"{own[4]}\n{own[5]}"),
            (4, f"{own[4]}\n{own[6]}"), (5, None), (6, ""), (7, f"{passage}\n{own[7]}\n{passage}"), (None, passage)]
    df = spark.createDataFrame([(*r, "kept", 7) for r in rows], SCHEMA + ", lines string, removed_lines int")
    out = remove_repeated_runs(df)
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == ["doc_id", "text", "lines", "removed_lines"]
    assert got == {**dict(rows), 2: f"{own[2]} {own[3]}", 7: f"{own[7]}\n"}


def _without_earlier_runs(rows, n):
    """The words that stay if each run of ``n`` words goes that an earlier text holds, or its own before it."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = text.split()
        runs = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        gone = set()
        for i, run in enumerate(runs):
            if run in seen or runs.index(run) + n <= i:
                gone.update(range(i, i + n))
        seen.update(runs)
        out[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return out


def test_runs_of_uneven_sentences_go_as_a_whole(spark):
    """Made-up texts that share one to four sentences of 3 to 40 words, at sentence ends."""
    rng = random.Random(4)
    sentence = lambda: " ".join(_words(rng, rng.randint(3, 40))) + "."
    pool = [sentence() for _ in range(40)]
    rows = [(1, f"{sentence()} {(a := ' '.join(_words(rng, 40)) + '.')} {(b := ' '.join(_words(rng, 35)) + '.')} {sentence()}"),
            (2, f"Own start. {a} {b} Own end.")]
    for i in range(3, 80):
        at = rng.randrange(37)
        rows.append((i, " ".join([sentence(), *pool[at:at + rng.randint(1, 4)], sentence()])))
    rows += [(80, "again and " * 100), (81, rows[5][1]), (81, rows[6][1] + " more")]
    got = remove_repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert next(r.text for r in got if r.doc_id == 2) == "Own start. Own end."
    want = _without_earlier_runs(rows[:-2], 40)
    assert {r.doc_id: r.text.split() for r in got if r.doc_id < 81} == want
    assert sorted(r.text for r in got if r.doc_id == 81) == ["", "more"]


def test_a_passage_behind_an_unfinished_sentence_goes(spark):
    """Made-up texts: 15 words of the passage stand in one sentence with the text before it."""
    rng = random.Random(5)
    passage = " ".join(" ".join(_words(rng, n)) + "." for n in (15, 20, 17))
    rows = [(1, f"One start {passage} One end."), (2, f"Another beginning {passage} Another end.")]
    got = {r.doc_id: r.text for r in remove_repeated_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "Another beginning Another end."}


@pytest.mark.parametrize("job", [exact_duplicates, near_duplicates, remove_repeated_runs])
def test_empty_table_and_repeated_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(_words(random.Random(3), 80))
    rows = [(1, text), (1, text), (None, text), (None, None), (2, None)]
    assert job(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", row int")).count() == len(rows)
