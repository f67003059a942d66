"""Track processed log files for incremental ingestion.

A ``loaded_at`` watermark is not enough: a later file may contain equal or earlier timestamps.
Log files must not be modified or renamed once they have landed.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsemart import storage
from pulsemart.schemas import FEED, FEED_LOG_SCHEMA, MESSAGE_LOG_SCHEMA, MESSENGER
from pulsemart.sources.logs import Logs

# Log file paths, keyed by service.
FileManifest = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class ManifestStore:
    """A directory of JSON manifests, each listing the files of one ingested increment."""

    spark: SparkSession
    folder: str

    def increments(self) -> list[str]:
        """List the IDs of the committed increments, oldest first."""
        names = storage.list_dir(self.spark, self.folder)
        return sorted(
            name.removesuffix(".json") for name in names if name.endswith(".json")
        )

    def next_name(self) -> str:
        """Generate the next increment ID, with a unique suffix to distinguish failed attempts."""
        return f"{len(self.increments()):08d}-{uuid.uuid4().hex}"

    def files_of(self, increment_id: str) -> FileManifest:
        """Load the file manifest of a committed increment."""
        return json.loads(
            storage.read_text(self.spark, f"{self.folder}/{increment_id}.json")
        )

    def unread(self, logs: Logs) -> FileManifest:
        """Return the input files of ``logs`` that are not listed in any manifest."""
        manifests = map(self.files_of, self.increments())
        processed = {
            file
            for manifest in manifests
            for files in manifest.values()
            for file in files
        }
        by_service = {FEED: logs.feed, MESSENGER: logs.messages}
        return {
            service: sorted({*df.inputFiles()} - processed)
            for service, df in by_service.items()
        }

    def record(self, increment_id: str, manifest: FileManifest) -> None:
        """Atomically commit an increment's manifest."""
        base_path = f"{self.folder}/{increment_id}"
        storage.write_note(self.spark, f"{base_path}.draft", json.dumps(manifest))
        storage.move(self.spark, f"{base_path}.draft", f"{base_path}.json")

    def read(self, manifest: FileManifest) -> Logs:
        """Read the log files listed in ``manifest``."""

        def read_log(service: str, schema: StructType) -> DataFrame:
            return (
                self.spark.read.schema(schema)
                .parquet(*manifest[service])
                .select(*schema.names)
            )

        return Logs.of(
            read_log(FEED, FEED_LOG_SCHEMA), read_log(MESSENGER, MESSAGE_LOG_SCHEMA)
        )
