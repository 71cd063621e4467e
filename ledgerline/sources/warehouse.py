"""Storage for job output tables and exports."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.errors import MissingInputError
from ledgerline.plans.scratch import create_scratch_folder
from ledgerline.sources import files
from ledgerline.sources.csv_files import csv_writer, read_csv
from ledgerline.sources.incremental import IncrementalTable

GZIP_SETTING = "spark.ledgerline.gzipLineExports"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under `<root>/tables` and CSV exports under `<root>/exports`.

    Only directories written by the warehouse are overwritten, never `root` or anything else
    under it. If `database` is set, tables are also registered in the session's catalog.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, defaulting to a temporary one in shared scratch space."""
        return cls(spark, root or create_scratch_folder(spark, "warehouse"))

    def path(self, subdir: str, name: str) -> str:
        """Validate `name` and return the path `<root>/<subdir>/<name>`."""
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"{name!r} is not a plain name of letters, digits and underscores"
            )
        return files.join_path(self.root, f"{subdir}/{name}")

    def table_path(self, name: str) -> str:
        """Return the directory of a table."""
        return self.path("tables", name)

    def export_path(self, name: str) -> str:
        """Return the directory of a CSV export."""
        return self.path("exports", name)

    def replace(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""
        writer = df.write.format("parquet").mode("overwrite")
        writer.options(path=self._claim("tables", name), **(options or {}))
        if self.database:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database]
            )
            writer.saveAsTable(f"{self.database}.{name}")
        else:
            writer.save()
        return self.read(name, df.schema)

    def replace_from_sql(
        self, name: str, query: str, tables: Sequence[str]
    ) -> DataFrame:
        """Rebuild a table from a Spark SQL query with table placeholders like `{orders_clean}`."""
        if name in tables:
            raise ValueError(f"table {name} cannot be rebuilt from itself")
        inputs = {table: self.read(table) for table in tables}
        return self.replace(name, self.spark.sql(query, **inputs))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. A missing or partially written table raises instead of appearing empty."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self._finished(self.table_path(name)))

    def incremental(
        self, name: str, keys: Sequence[str] = (), **settings
    ) -> IncrementalTable:
        """Return an incrementally updated table under `<root>/incremental`."""
        return IncrementalTable(
            self.spark, self.path("incremental", name), keys, **settings
        )

    def export(self, name: str, df: DataFrame, compressed: bool = False) -> None:
        """Overwrite a CSV export. Sort order is preserved when its files are read in name order."""
        csv_writer(df, compressed).mode("overwrite").save(self._claim("exports", name))

    def export_lines(self, name: str, lines: DataFrame) -> None:
        """Overwrite a CSV export of order lines, gzipped unless disabled in the session config.

        Uncompressed, one such export is larger than all tables of a refresh combined.
        """
        self.export(
            name, lines, self.spark.conf.get(GZIP_SETTING, "true").lower() != "false"
        )

    def read_export(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV export back with its declared schema."""
        return read_csv(self.spark, self._finished(self.export_path(name)), schema)

    def _claim(self, subdir: str, name: str) -> str:
        """Mark an output directory as owned by the warehouse and return its path."""
        folder = self.path(subdir, name)
        marker_path = self.path(f"written/{subdir}", name)
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, folder):
                raise FileExistsError(f"{folder} was not written by this warehouse")
            files.write_text(self.spark, marker_path, "")
        return folder

    def _finished(self, folder: str) -> str:
        if not files.is_complete(self.spark, folder):
            raise MissingInputError(
                f"{folder} is missing or was not written to its end"
            )
        return folder
