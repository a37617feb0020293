"""Readers for archived input tables, each a Parquet file or folder named ``<name>.parquet``."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicktide import schemas
from clicktide.files import Folder
from clicktide.operators.clicks import complete_clicks
from clicktide.sinks.catalog import BLACKLIST
from clicktide.sources.feed import ParquetSource

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``schemas.ARCHIVE_SCHEMAS``, without any cleaning."""
        return self.spark.read.schema(schemas.ARCHIVE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def clicks(self) -> DataFrame:
        """Read the click log, dropping rows that contain nulls."""
        return complete_clicks(self.table("click_log"))

    def blacklist(self) -> DataFrame:
        """Read the blacklisted users, or return an empty DataFrame if the table is missing."""
        if not Folder(self.spark, self.path("user_blacklist")).exists():
            logger.warning(
                "%s has no blacklist, so nobody counts as banned", self.folder
            )
            return BLACKLIST.empty(self.spark).select("user_id")
        return self.table("user_blacklist")

    def reviews(self) -> DataFrame:
        return self.table("fraud_reviews")

    def source(self, *names: str) -> ParquetSource:
        """Create a source that streams same-schema tables in place, in no guaranteed file order."""
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        files = ",".join(f"{name}.parquet" for name in names)
        return ParquetSource(
            f"{self.folder}/{{{files}}}", schemas.ARCHIVE_SCHEMAS[names[0]]
        )
