"""Paid requests are sent once: within a task, over tries of a task, and over runs."""

import tracemalloc
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from placeworks.plans import content, profiles
from placeworks.sources.replies import PART_BYTES, ReplyStore, put_together, reads_files, request_key, send_unanswered
from placeworks.sources.sinks import RunSink
from placeworks.sources.tables import Tables


def service(folder, last=None):
    """A made-up service that notes each request in ``folder``, as tasks run in other processes.

    It fails from the ``last`` request on.
    """
    folder.mkdir(exist_ok=True)

    def reply(texts, params):
        if last is not None and sum(f.read_text().count("\n") for f in folder.iterdir()) >= last:
            raise ConnectionError("the service is gone")
        (folder / uuid.uuid4().hex).write_text("".join(f"{t}\n" for t in texts))
        return pd.DataFrame({"response": texts.str.upper(), "input_tokens": 1, "output_tokens": 2})
    return reply


def sent(folder):
    return sorted(text for f in folder.iterdir() for text in f.read_text().splitlines())


def test_a_task_tried_again_sends_the_rest(tmp_path):
    asked = pd.DataFrame({"key": [f"k{i}" for i in range(10)], "request": [f"r{i}" for i in range(10)]})
    calls = tmp_path / "calls"
    run = lambda last: pd.concat(send_unanswered(iter([asked[:4], asked[4:]]), str(tmp_path / "store"), service(calls, last), {}, 3))
    with pytest.raises(ConnectionError):
        run(6)
    assert len(sent(calls)) == 7
    got = run(None)
    assert sent(calls) == sorted(asked["request"])
    assert dict(zip(got["key"], got["response"])) == {f"k{i}": f"R{i}" for i in range(10)}
    assert len(run(0)) == 10  # nothing is left to send


def test_runs_share_replies(spark, tmp_path):
    store, calls = ReplyStore(spark, str(tmp_path / "store")), tmp_path / "calls"
    asked = lambda n: spark.range(n).select(F.concat(F.lit("r"), F.col("id") % 12).alias("request")) \
        .withColumn("key", request_key(F.col("request"), {"t": 1}))
    with pytest.raises(Exception, match="the service is gone"):
        store.answer(asked(12), service(calls, 4), {"t": 1}, parallelism=1, at_once=2)
    assert len(sent(calls)) == 4 == store.replies().count()
    assert store.answer(asked(24), service(calls), {"t": 1}, at_once=2).count() == 12
    assert sent(calls) == sorted(f"r{i}" for i in range(12))
    assert store.answer(asked(5), service(calls, 0), {"t": 1}).count() == 5
    assert store.answer(asked(0), service(calls, 0)).count() == 0


def test_copy_paid_for_by_a_broken_run_is_used(spark, sf001, tmp_path):
    store, calls = ReplyStore(spark, str(tmp_path / "store")), tmp_path / "calls"
    calls.mkdir()

    def counted(texts, params):
        (calls / f"{uuid.uuid4().hex}-{len(texts)}").touch()
        return content.extractive_backend(texts, params)
    paid = lambda: sum(int(f.name.rpartition("-")[2]) for f in calls.iterdir())
    first = content.copy_generation_run(spark, sf001, counted, store=store).count()
    assert paid() == first
    assert content.copy_generation_run(spark, sf001, counted, store=store).count() == first == paid()
    # Judged and refused copy is asked for anew.
    sink = RunSink.fresh(spark, "copy-retry")
    content.copy_generation_run(spark, sf001, counted, sink, store=store)
    refused = sink.read_ledger().filter("status = 'failed'").count()
    ledger = Tables(spark, sf001).run_ledger.unionByName(sink.read_ledger())
    assert content.copy_generation_run(spark, sf001, counted, ledger=ledger, store=store).count() == refused
    assert paid() == first + refused


def test_names_are_translated_once(spark, sf001, tmp_path):
    store, calls = ReplyStore(spark, str(tmp_path / "store")), tmp_path / "calls"
    calls.mkdir()

    def translator(names):
        for name in names:
            (calls / name.replace("/", "_")).touch(exist_ok=False)
        return profiles.spelled_letters(names)
    rows = profiles.name_translation_run(spark, sf001, translator, store).collect()
    assert len(list(calls.iterdir())) == len({r.name_clean for r in rows}) > 0
    want = {r.name_clean for r in profiles.names_clean(spark, sf001).filter("flagged").collect()}
    assert {r.name_clean for r in rows} == want and len({(r.code, r.name_clean) for r in rows}) == len(rows)
    english = {r.name_clean: r.englishname for r in profiles.names_english(spark, sf001, translator, store).collect()}
    assert all(english[r.name_clean] == (r.englishname or None) for r in rows)
    names = spark.createDataFrame([("花 Bar (Bar)",), ("☕ (",)], "name_clean string")
    got = profiles.translations(names, profiles.spelled_letters, store).collect()
    assert {r.name_clean: r.englishname for r in got} == {"花 Bar (Bar)": "82b1 Bar", "☕ (": ""}


def test_long_requests_arrive_whole(spark, tmp_path):
    texts = ["", "é 花" * (PART_BYTES // 3), "x" * PART_BYTES, "a\r\nb", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "key string, request string")

    def reply(read):
        def backend(got, params):
            got = [t if t is None else read(t) for t in got]
            return pd.DataFrame({"response": got, "input_tokens": len(got), "output_tokens": 0})
        return backend
    for name, backend in {"strings": reply(str), "files": reads_files(reply(lambda f: f.read()))}.items():
        rows = ReplyStore(spark, str(tmp_path / name)).answer(asked, backend, parallelism=1, at_once=2).collect()
        assert {int(r.key): r.response for r in rows} == dict(enumerate(texts))
        assert max(r.input_tokens for r in rows) == 2


def test_memory_does_not_grow_with_a_prompt():
    head, tail = "Business: B\nReviews: ", "\nPick its category from this list: Cafe, Bar\n"
    review = b"made-up review text " * (PART_BYTES // 20)

    def parts(n):
        for i, data in enumerate([head.encode(), *[review] * n, tail.encode()]):
            yield pd.DataFrame({"key": ["k"], "part": [i], "data": [data]})

    def peak(n):
        tracemalloc.start()
        (batch,) = [content.extractive_backend(f["request"], {"max_tokens": 4}) for f in put_together(parts(n), True, 16)]
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert batch["input_tokens"][0] == len(head.split() + tail.split()) + 3 * n * (PART_BYTES // 20)
        assert "made-up review text made-up\nBrand Category: Cafe\n" in batch["response"][0]
        return top
    assert peak(12) < 1.2 * peak(3)
