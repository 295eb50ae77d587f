"""Streaming job that updates the sales profile as CSV files land in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CODE_COLUMNS, QUANTITY_COLUMNS
from shelfcast.operators.cleaning import clean_lines
from shelfcast.operators.profile import as_subtotals, subtotal_measures
from shelfcast.sources.csv_records import TEXT_OPTIONS, located_lines
from shelfcast.sources.run_folder import OUTPUT_TABLES
from shelfcast.sources.sales_files import parse_sales_files
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.stored_table import read_or_empty, write_once
from shelfcast.streaming.job import INBOX_OPTIONS, StreamJob

PROFILE_SCHEMA = f"n_accepted_files bigint, {OUTPUT_TABLES['eda_summary'].columns}"

_ALL_LINES = "all"


class FileProfileJob(StreamJob):
    """Profiles all clean lines in the files accepted so far, with exact distinct counts.

    Each micro-batch appends its totals and any previously unseen codes to `additions`, then merges
    them with the previous profile and appends the result to `profiles`. Both are append-only.
    """

    def changes(self) -> DataFrame:
        """Return the stream of text lines from new files."""
        reader = self.spark.readStream.options(**INBOX_OPTIONS).options(**TEXT_OPTIONS)
        return located_lines(reader.text(self.inbox))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate each file's header and add the lines from accepted files to the profile."""
        with scratch_scope(self.spark):
            parsed = parse_sales_files(batch_df)
            additions = self._store_additions(
                clean_lines(parsed.well_formed()), batch_id
            )
            n_files = parsed.files.agg(F.count_if("accepted")).scalar()
            delta = _aggregate_profile(additions).withColumn(
                "n_accepted_files", n_files
            )
            previous = (
                self._profiles().filter(F.col("batch") == batch_id - 1).drop("batch")
            )
            write_once(
                _merge_profiles(previous.unionByName(delta)),
                f"{self.folder}/profiles/batch={batch_id}",
            )

    def result(self) -> DataFrame:
        """Return the latest profile. Counts and totals are zero until the first file arrives."""
        profiles = self._profiles()
        latest = profiles.filter(
            F.col("batch") == profiles.agg(F.max("batch")).scalar()
        )
        return _merge_profiles(latest.drop("batch"))

    def _profiles(self) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.folder}/profiles", f"{PROFILE_SCHEMA}, batch long"
        )

    def _store_additions(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write a subtotal for each new code, and one of kind `_ALL_LINES` for the whole batch."""
        folder = f"{self.folder}/additions"
        seen = read_or_empty(self.spark, folder, "kind string, code string, batch long")
        codes = F.map_from_arrays(
            F.lit([*CODE_COLUMNS, _ALL_LINES]), F.array(*CODE_COLUMNS, F.lit(None))
        )
        subtotals = (
            as_subtotals(lines)
            .select("*", F.explode(codes).alias("kind", "code"))
            .groupBy("kind", "code")
            .agg(*subtotal_measures())
        )
        additions = subtotals.join(
            seen.filter(F.col("batch") < batch_id), ["kind", "code"], "left_anti"
        )
        return write_once(additions, f"{folder}/batch={batch_id}")


def _aggregate_profile(additions: DataFrame) -> DataFrame:
    def col_if_kind(kind: str, name: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(name))

    return additions.agg(
        F.min("sale_date").alias("date_min"),
        F.max("last_date").alias("date_max"),
        F.sum(col_if_kind(_ALL_LINES, "n_rows")).alias("n_rows"),
        F.count(col_if_kind("customer_code", "code")).alias("n_customers"),
        F.count(col_if_kind("item_code", "code")).alias("n_items"),
        F.count(col_if_kind("route_code", "code")).alias("n_routes"),
        *(
            F.sum(col_if_kind(_ALL_LINES, name)).alias(f"total_{name}")
            for name in QUANTITY_COLUMNS
        ),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profiles into one. Their distinct counts must cover disjoint sets of codes."""
    date_bounds = {"date_min": F.min("date_min"), "date_max": F.max("date_max")}
    return profiles.agg(
        *(
            date_bounds.get(name, F.coalesce(F.sum(name), F.lit(0))).alias(name)
            for name in profiles.columns
        )
    )
