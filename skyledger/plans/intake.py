"""Track which landed files a lake has ingested, so that each load processes only new ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup, union_all
from skyledger.schemas import LANDED_FILES, conform_to_schema, build_schema
from skyledger.sources.landing import Landing
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import checkpoint

# One row per file or, for response tables, one row per file and run ID.
_MANIFEST_SCHEMA = build_schema(LANDED_FILES, run_id="bigint")


class IncrementalLoader:
    """Load a landed table's files whose name, size or modification time isn't in the manifest.

    Responses land out of order, so a watermark would miss some. A run is evaluated as a whole, so
    a new response reloads the rest of its run, reading only the files that contain that run.

    Attributes:
        rows: the rows to ingest, or None if there are no new files.
    """

    def __init__(self, landing: Landing, lake: Lake, name: str):
        self._ledger = lake.table(f"history/merged_files/{name}", _MANIFEST_SCHEMA)
        files_df = landing.files(name)
        if not self._ledger.exists():
            self.rows = landing[name]
            self._entries = (
                _with_run_ids(files_df, self.rows) if landing.has(name) else files_df
            )
            return
        manifest_df = self._ledger.read()
        new_files_df = checkpoint(
            files_df.join(manifest_df, LANDED_FILES.names, "left_anti")
        )
        if not (file_names := _collect_file_names(new_files_df)):
            self.rows = None
            return
        self.rows = landing.read_files(name, file_names)
        new_entries_df = checkpoint(_with_run_ids(new_files_df, self.rows))
        self._entries = union_all(
            [
                manifest_df.join(files_df, LANDED_FILES.names, "left_semi"),
                new_entries_df,
            ]
        )
        if "run_id" in new_entries_df.columns:
            run_ids_df = new_entries_df.select("run_id").distinct()
            responses_df = landing.read_files(
                name, _collect_file_names(self._entries.join(run_ids_df, "run_id"))
            )
            self.rows = join_lookup(responses_df, run_ids_df, ["run_id"], "left_semi")

    def confirm(self) -> None:
        """Mark the files as processed. If the job stops before this, they are merged again."""
        if self.rows is not None:
            self._ledger.replace(conform_to_schema(self._entries, _MANIFEST_SCHEMA))


def _with_run_ids(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    if "run_id" not in records_df.columns:
        return files_df
    file_runs_df = records_df.select(
        F.col("_metadata.file_path").alias("file"), "run_id"
    ).distinct()
    return files_df.join(file_runs_df, "file", "left")


def _collect_file_names(files_df: DataFrame) -> list[str]:
    """Collect distinct file names to the driver, which has to list them for any scan anyway."""
    return [row.file for row in files_df.select("file").distinct().collect()]
