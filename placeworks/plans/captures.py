"""Jobs over stored page captures: validation, place state, featured reviews, contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.operators import captures as cap
from placeworks.sources.sinks import RunSink
from placeworks.sources.tables import Tables


def captures_validate(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    """Classify every capture and write it, with its problem, to ``captures`` partitioned by
    ``valid``: the ``valid=true`` folder is the clean table, ``valid=false`` the quarantine.

    One pass, no shuffle: each capture is parsed once and written where it
    belongs.  A bad capture never fails the job.
    """
    t = Tables(spark, data_dir)
    checked = cap.captures_validate(t.page_captures, keep_columns=True)
    sink = sink or RunSink.fresh(spark, "captures_validate")
    written = sink.write_table("captures", checked, partition_by=["valid"])
    return written.select("capture_id", "kind", "valid", "problem")


def _checked(spark: SparkSession, sink: RunSink) -> DataFrame:
    rows = spark.read.parquet(sink.table_path("captures"))
    return rows.withColumn("valid", F.col("valid").cast("boolean"))


def clean_captures(spark: SparkSession, sink: RunSink) -> DataFrame:
    """The usable captures a validation run wrote."""
    return _checked(spark, sink).filter("valid").drop("valid", "problem")


def quarantined_captures(spark: SparkSession, sink: RunSink) -> DataFrame:
    """The unusable captures a validation run wrote, with their problem."""
    return _checked(spark, sink).filter(~F.col("valid")).drop("valid")


def place_state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.place_state_extract(Tables(spark, data_dir).page_captures)


def featured_reviews_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.featured_reviews_extract(Tables(spark, data_dir).page_captures).select(cap.FEATURED_COLUMNS)


def discovery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    places = cap.place_fields(Tables(spark, data_dir).page_captures)
    return cap.discovery_gate(places).select("capture_id", "place_id", "name", "rating", "reviews", "address")


def places_filter(spark: SparkSession, data_dir: str, has_website: bool | None = None,
                  min_reviews: int | None = None) -> DataFrame:
    places = cap.place_fields(Tables(spark, data_dir).page_captures)
    return cap.places_filter(places, has_website, min_reviews).select(
        "capture_id", "place_id", "website", F.col("reviews_raw").alias("reviews"))


def featured_reviews_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured reviews of places that pass the discovery gate; the gate is checked before reviews are unfolded."""
    gated = cap.discovery_gate(cap.place_fields(Tables(spark, data_dir).page_captures))
    return cap.featured_reviews_layout(cap.featured_reviews_from_fields(gated))


def website_contacts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.website_contacts(Tables(spark, data_dir).page_captures)


def contact_responses_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.contact_responses_classify(Tables(spark, data_dir).page_captures)


def contact_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.contact_request_plan(cap.latest_place_per_id(Tables(spark, data_dir).page_captures))


def review_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.review_request_plan(cap.latest_place_per_id(Tables(spark, data_dir).page_captures))


def place_code_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.place_code_assign(cap.place_state_extract(Tables(spark, data_dir).page_captures))


def place_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return cap.place_records_export(Tables(spark, data_dir).page_captures)


def contact_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored contact replies fell in each class: data, or each known error kind."""
    return cap.contact_error_counts(cap.contact_responses_classify(Tables(spark, data_dir).page_captures))
