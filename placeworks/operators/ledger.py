"""The run ledger: finished keys, pending work, latest outcomes and progress.

The ledger is append-only; a key is finished for a stage once any row (or,
for the copy stages, any success row) names it.  Pending work is always a
left anti join of the source keys against the finished keys, so a rerun over
the same input does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.functions.bloom import bloom_filter
from placeworks.operators.keys import valid_key_filter

# Stages whose finished keys count only success rows: failed copy is retried.
SUCCESS_ONLY_STAGES = ("overview", "photo_copy", "menu_copy")


def done_keys(ledger: DataFrame, stage: str | None = None, success_only: bool = False) -> DataFrame:
    """Distinct non-NULL (stage, key) pairs the ledger records as finished."""
    rows = ledger.filter(F.col("key").isNotNull())
    if stage is not None:
        rows = rows.filter(F.col("stage") == stage)
    if success_only:
        rows = rows.filter(F.col("status") == "success")
    return rows.select("stage", "key").distinct()


#: From this size on, a ledger's finished keys get a Bloom filter; smaller ones Spark can broadcast.
FILTERED_BYTES = 256 << 20


def _planned_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of a result, from the sizes of its files; runs nothing."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def pending_work(source: DataFrame, ledger: DataFrame, stage: str, key: str = "code",
                 success_only: bool | None = None) -> DataFrame:
    """Source rows whose key is not finished for ``stage`` (exact comparison, no trimming).

    Against a large ledger, rows that a Bloom filter over the finished keys rules out skip the join, so they
    aren't shuffled; only the rest is compared exactly.
    """
    if success_only is None:
        success_only = stage in SUCCESS_ONLY_STAGES
    done = done_keys(ledger, stage, success_only).select(F.col("key").alias("_done_key"))
    if _planned_bytes(done) < FILTERED_BYTES:
        return source.join(done, source[key] == done["_done_key"], "left_anti")
    may_be_done = bloom_filter(done, done.count())(F.col(key))
    maybe = source.filter(may_be_done)
    return source.filter(~may_be_done).unionByName(maybe.join(done, maybe[key] == done["_done_key"], "left_anti"))


def ledger_latest_status(ledger: DataFrame) -> DataFrame:
    """Latest outcome per (stage, key), with the number of attempts.

    Ties on ``written_at`` go to success, then the greatest run id, then the
    smallest reason (NULL first).  The pick is one aggregate: the minimum of a
    struct whose fields order rows exactly that way, so a key written many
    times is reduced map-side before the shuffle.
    """
    rows = ledger.filter(F.col("key").isNotNull())
    order = F.struct(
        (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") - F.col("written_at")).alias("w"),
        F.when(F.col("status") == "success", 0).otherwise(1).alias("s"),
        (-F.col("run_id")).alias("r"),
        F.col("reason").isNotNull().alias("n"),
        F.col("reason").alias("x"),
        F.col("status").alias("status"), F.col("reason").alias("reason"), F.col("run_id").alias("run_id"),
        F.col("written_at").alias("written_at"))
    picked = rows.groupBy("stage", "key").agg(F.min(order).alias("_p"), F.count(F.lit(1)).alias("attempts"))
    return picked.select("stage", "key", "_p.status", "_p.reason", "_p.run_id", "_p.written_at",
                         F.col("attempts").cast("bigint"))


def stage_progress(sources: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Per stage: distinct valid source codes, how many a rerun skips, how many are pending,
    and the number of failed ledger rows.

    All sources are stacked as (stage, code) and matched against the finished
    keys in one join, then counted in one aggregate.
    """
    keys = None
    for stage, source in sources.items():
        part = valid_key_filter(source.select("code")).select(F.lit(stage).alias("stage"), "code")
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.distinct()
    finished = ledger.filter(F.col("key").isNotNull() & (
        ~F.col("stage").isin(*SUCCESS_ONLY_STAGES) | (F.col("status") == "success"))) \
        .select(F.col("stage").alias("_stage"), F.col("key").alias("_key")).distinct()
    marked = keys.join(finished, (keys["stage"] == finished["_stage"]) & (keys["code"] == finished["_key"]), "left")
    counts = marked.groupBy("stage").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if(F.col("_key").isNull()).alias("pending"))
    failed = ledger.filter(F.col("status") == "failed").groupBy("stage") \
        .agg(F.count(F.lit(1)).alias("failed_rows"))
    # Every stage gets a row, also one whose source holds no valid code.
    stages = ledger.sparkSession.createDataFrame([(s,) for s in sources], "stage string")
    zero = F.lit(0).cast("bigint")
    out = stages.join(counts, "stage", "left").join(failed, "stage", "left")
    total = F.coalesce(F.col("total"), zero)
    pending = F.coalesce(F.col("pending"), zero)
    return out.select("stage", total.cast("bigint").alias("total"), (total - pending).cast("bigint").alias("skipped"),
                      pending.cast("bigint").alias("pending"),
                      F.coalesce(F.col("failed_rows"), zero).cast("bigint").alias("failed_rows"))
