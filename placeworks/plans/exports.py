"""Final tables as CSV files for the listing site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.plans.places import FAQ_LONG_COLUMNS, faq_table
from placeworks.plans.profiles import hours_table
from placeworks.session import new_run_dir
from placeworks.sources.csv import OutcomeTables, csv_publish
from placeworks.sources.tables import Tables

HOURS_COLUMNS = ["code", "day", "openingHour", "openingType", "closingHour", "closingType", "orignalname"]


def site_tables_csv_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the hours and FAQ tables as CSV; returns the records that a reader of the files gets."""
    t = Tables(spark, data_dir)
    folder = folder or new_run_dir(spark, "site_tables")
    tables = {"hours": (hours_table(t.place_profiles), HOURS_COLUMNS), "faq": (faq_table(t.faq_blocks), FAQ_LONG_COLUMNS)}
    records = [csv_publish(rows, f"{folder}/{name}", columns)
               .select(F.lit(name).alias("table_name"), F.array(*columns).alias("fields"))
               for name, (rows, columns) in tables.items()]
    return records[0].unionByName(records[1])


def outcomes_csv_append(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the ledger rows of each run to the CSV tables of their stage and status, and read all tables back.

    The last run is appended twice, as after a lost confirmation, which must add nothing.
    """
    ledger = Tables(spark, data_dir).run_ledger
    tables = OutcomeTables(spark, folder or new_run_dir(spark, "outcomes_csv"))
    runs = sorted(r.run_id for r in ledger.select("run_id").distinct().collect())
    for run_id in runs + runs[-1:]:
        tables.append(ledger, run_id)
    return tables.read()
