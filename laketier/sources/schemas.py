"""Schemas stored as JSON documents, in the format of ``StructType.json()``."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from laketier.sources.files import Location, ManagedFolder

_SCHEMA_FILE = "schema.json"


def parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def read_schema(spark: SparkSession, path: str) -> StructType:
    return parse_schema(Location(spark, path).read_text())


class SchemaStore:
    """Persists a feed's schema between runs, storing each revision in a numbered folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)

    def load(self) -> StructType | None:
        """Return the latest saved schema, or ``None`` if there is none."""
        revisions = self._revisions()
        if not revisions:
            return None
        return parse_schema((self.root / revisions[-1] / _SCHEMA_FILE).read_text())

    def save(self, schema: StructType) -> None:
        staging_folder = ManagedFolder(self.root, "_staging")
        (staging_folder / _SCHEMA_FILE).write_text(schema.json())
        staging_folder.publish(self.root / f"{len(self._revisions()) + 1:08d}")

    def _revisions(self) -> list[str]:
        return [name for name in self.root.names() if name.isdigit()]
