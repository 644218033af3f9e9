"""FAQ threads -> cleaned texts -> (question, answer) pairs -> Qn / Qn.Am tags -> long table.

Numbering needs each place's questions in thread order.  Threads are first
reduced to one row each, and the per-place windows run over threads rather
than over every block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRANSLATED = "(Translated) "
ORIGINAL = "(Original)"


def clean_faq_text(c: Column) -> Column:
    """Keep the translated part of translated blocks; delete quotes, commas, CR, tab and LF;
    a bare 'And' becomes ''."""
    text = F.coalesce(c, F.lit(""))
    translated = F.replace(F.substring_index(text, ORIGINAL, 1), F.lit(TRANSLATED), F.lit(""))
    text = F.when(text.contains(TRANSLATED), translated).otherwise(text)
    text = F.translate(text, '",\r\t\n', "")
    return F.when(text == "And", F.lit("")).otherwise(text)


def unique_blocks(blocks: DataFrame) -> DataFrame:
    """FAQ blocks with exact copies collapsed (copies share thread_id and pos)."""
    return blocks.dropDuplicates(["thread_id", "pos"])


def faq_text_clean(blocks: DataFrame) -> DataFrame:
    return unique_blocks(blocks).select("code", "thread_id", "pos", clean_faq_text(F.col("text")).alias("text"))


def faq_pairs(blocks: DataFrame) -> DataFrame:
    """One row per answer block with its thread's question (pos 0), texts as given."""
    blocks = unique_blocks(blocks)
    questions = blocks.filter(F.col("pos") == 0).groupBy("thread_id") \
        .agg(F.min(F.col("text")).alias("question"))
    answers = blocks.filter(F.col("pos") > 0)
    return answers.join(questions, "thread_id", "left").select(
        "code", "thread_id", "pos", "question", F.col("text").alias("answer"))


def numbered_threads(blocks: DataFrame) -> DataFrame:
    """One row per answered thread with its question, the question's number and its first answer's place.

    Questions are numbered per code by first appearance of their text, threads ordered by fetched_at then
    thread_id. A thread without a question block counts as one with an empty question.
    """
    threads = blocks.groupBy("code", "thread_id").agg(
        F.min("fetched_at").alias("_t"), F.min(F.when(F.col("pos") == 0, F.col("text"))).alias("question"),
        F.count_distinct(F.when(F.col("pos") > 0, F.col("pos"))).alias("_n"))
    whole = Window.partitionBy("thread_id")
    threads = threads.select("code", "thread_id", "_n", F.min("_t").over(whole).alias("_t"),
                             F.coalesce(F.min("question").over(whole), F.lit("")).alias("question")).filter("_n > 0")
    same = Window.partitionBy("code", "question")
    in_order = same.orderBy("_t", "thread_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    threads = threads.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .withColumn("_first", F.row_number().over(in_order) == 1)
    place = Window.partitionBy("code").orderBy("_t", "thread_id").rowsBetween(Window.unboundedPreceding, 0)
    threads = threads.withColumn("_so_far", F.count_if("_first").over(place))
    number = F.min(F.when(F.col("_first"), F.col("_so_far"))).over(same)
    return threads.select("code", "thread_id", "question", number.alias("_q"), "_offset")


def faq_tag(blocks: DataFrame) -> DataFrame:
    """Tag questions Q1, Q2, ... per code and answers A1, A2, ... per question, in thread order then pos.

    ``blocks`` hold cleaned texts. All numbering across threads is done on one row per thread, so no task
    sorts all answers of a place.
    """
    answers = unique_blocks(blocks.filter(F.col("pos") > 0)).select("code", "thread_id", "pos", F.col("text").alias("answer"))
    rank = F.row_number().over(Window.partitionBy("code", "thread_id").orderBy("pos"))
    tagged = answers.withColumn("_rank", rank).join(numbered_threads(blocks), ["code", "thread_id"])
    qtag = F.concat(F.lit("Q"), F.col("_q").cast("string"))
    number = F.col("_offset") + F.col("_rank")
    return tagged.select("code", "thread_id", "pos", qtag.alias("question_tag"),
                         F.concat(qtag, F.lit(".A"), number.cast("string")).alias("answer_tag"),
                         "question", "answer", (number == 1).alias("is_first"))


def faq_long(tagged: DataFrame) -> DataFrame:
    """One Question row per tag, given by its first answer, and one Answer row per answer; likes ''."""
    def row(kind: str, section: str, content: str) -> Column:
        return F.struct(F.lit(kind).alias("type"), F.col(section).alias("section"), F.lit("").alias("likes"),
                        F.col(content).alias("content"))
    answer = row("Answer", "answer_tag", "answer")
    question = row("Question", "question_tag", "question")
    return tagged.select("code", F.inline(F.when(F.col("is_first"), F.array(question, answer)).otherwise(F.array(answer))))
