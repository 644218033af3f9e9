import hashlib
import re

import pytest
from pyspark.sql import functions as F

from placeworks.llm import chat, fill_middle

#: Made up for the tests: texts that hold the template's own marks, escaped, cut or nested.
MARKED = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s> <s>", "[INST", "a</s", "<<SYS>>x<</SYS>>", "[ROLE]user[SAYS]", "[\\INST]<",
          "<<s>>", "", "\n", "é</s></s>"]


@pytest.mark.parametrize("unit", [None, r"\S+", r"(?s).", "x"])
def test_cuts_match_counting_from_the_start(unit):
    text = "ab é\U0001F600 cxx\n\n" * 40 + "end"
    pattern = re.compile(unit) if unit else None
    starts = [m.start() for m in re.finditer(unit or "(?s).", text)]
    starts[0] = 0
    for block in (1, 7, 64, 4096):
        index = fill_middle.CutIndex(text.encode(), pattern, block)
        assert (index.n, index.n_points) == (len(starts), len(text))
        assert [index.find(i) for i in range(index.n + 1)] == [
            (len(text[:at].encode()), at) for at in [*starts, len(text)]]
    assert fill_middle.CutIndex(b"").find(0) == (0, 0)
    assert fill_middle.CutIndex(b"abc", re.compile("x")).find(0) == (3, 3)


def _expected(doc_id, text):
    """The layout by plain string work."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return "plain", text
    p, m = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if d % 100 < 20:
        return "spm", f"<S>{text[m:]}<P>{text[:p]}<M>{text[p:m]}"
    return "psm", f"<P>{text[:p]}<S>{text[m:]}<M>{text[p:m]}"


def test_middles_are_laid_out_and_restored(spark):
    texts = ["", None, "a", "<P>", "x<S", "<", "é\U0001F600" * 5000, "two words", "two words", "line\r\nline\0"] * 12
    rows = [(i if i % 9 else None, t, "form?") for i, t in enumerate(texts)] + [(3, "again", ""), (3, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(5)
    done = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored_text(F.col("output"), F.col("form")))
    got = [(r.doc_id, r.form, r.output, r.back, r.n) for r in done.collect()]
    key = lambda row: tuple(map(str, row))
    assert sorted(got, key=key) == sorted(((i, *_expected(i, t or ""), t or "", len(t or "")) for i, t, _ in rows), key=key)
    assert {g[1] for g in got} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []
    words = fill_middle.fill_in_middle(docs, unit=r"\S+").filter("form <> 'plain'")
    assert {r.back for r in words.withColumn("back", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()} \
        <= {t for t in texts if t} | {"again"}


def test_marks_inside_texts_are_told_from_the_templates():
    template = chat.ChatTemplate()
    for role in ("user", "assistant", "system", "", "to[SAYS]ol"):
        for text in MARKED + [a + b for a in MARKED for b in MARKED]:
            formatted, begin, end = template.turn(role, text)
            assert template.unescape(formatted[begin:end]) == text
            assert [(r, template.unescape(formatted[b:e])) for r, b, e in template.parse(formatted)] == [(role, text)]
    for broken in ("no end", "[INST]x</s>", "<s>", "[INST]x[/INST][/INST]", "[ROLE]x[/ROLE]"):
        with pytest.raises(ValueError):
            list(template.parse(broken))
    with pytest.raises(ValueError):
        chat.ChatTemplate(reserved=("s><",))


def test_conversations_read_back_as_they_were(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 60)  # several parts for a long conversation
    roles, rows = ["system", "user", "assistant", None, "tool"], []
    for conv in [0, 1, 2, 3, None]:
        for turn in range(7 * (conv or 1)):
            rows.append((conv, turn if turn != 5 else None, roles[(turn + (conv or 0)) % 5], MARKED[turn % 12] or None, "x"))
    rows += [rows[2], rows[2]]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, loss string").repartition(7)
    parts = chat.format_conversations(df)
    assert parts.filter("conv_id = 3").count() > 2
    got = {r.conv_id: r.asDict() for r in chat.conversation_digests(parts).collect()}
    assert set(got) == {0, 1, 2, 3, None}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, found in got.items():
        turns = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x, _ in rows if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert found["n_turns"] == len(turns)
        assert found["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for _, r, x in turns))
        assert (found["loss_chars"], found["loss_sha256"]) == (len(learned), sha(learned))
    assert sum(r["formatted_chars"] for r in got.values()) == sum(len(r.text) for r in parts.collect())
    assert chat.conversation_digests(chat.format_conversations(df.limit(0))).collect() == []
