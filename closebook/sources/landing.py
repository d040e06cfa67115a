"""The landing area, where source systems deliver their extracts.

Files are stored in ``<entity>/<delivery>/source=<name>/`` or ``<entity>/<delivery>/batch=<id>/``. Deliveries
are numbered and become visible once their ``_SUCCESS`` marker exists, so an interrupted one is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.functions.sql import is_in
from closebook.sources.files import FileSystem, read_parquet

SOURCE_FILE = "_metadata.file_path AS source_file"

_PARTIAL = "-partial"


class LandingArea:
    """Writes and reads landed files under ``root``."""

    def __init__(self, files: FileSystem, root: str):
        self.files = files
        self.root = root

    def land(self, entity: str, df: DataFrame, *, partial: bool = False) -> None:
        """Write ``df`` unchanged, partitioned by source system. It supersedes all the entity's data, even if empty.

        A ``partial`` delivery supersedes only earlier data from the same sources. Each task writes its
        own files, so skew towards one source needs no shuffle.
        """
        with_source_df = df.selectExpr("*", "url_encode(source_system) AS source")
        self._deliver(entity, with_source_df, "source", _PARTIAL if partial else "")

    def has_landed(self, entity: str) -> bool:
        """Return whether the entity has at least one completed delivery."""
        return bool(self._deliveries(entity))

    def read(self, entity: str, schema: str) -> DataFrame:
        """Read the latest full delivery with later partial ones applied, adding ``source_file``. Empty if none exist."""
        latest_full = max(
            (path for path in self._deliveries(entity) if not path.endswith(_PARTIAL)),
            default="",
        )
        path_by_source = {
            source: path
            for source, path in self._folders(entity, "source")
            if path >= latest_full
        }
        return self._read(list(path_by_source.values()), schema)

    def land_batches(
        self, entity: str, df: DataFrame, batch_id_expr: str, batch_ids: Sequence[str]
    ) -> None:
        """Write the batches that have not landed yet. ``batch_id_expr`` is the SQL expression for a row's batch id.

        A landed batch is immutable: reruns replay its files, regardless of what the source sends later.
        """
        landed_ids = self.landed_batches(entity)
        new_ids = [batch_id for batch_id in batch_ids if batch_id not in landed_ids]
        if new_ids:
            self._deliver(
                entity,
                df.selectExpr("*", f"{batch_id_expr} AS batch").filter(
                    is_in("batch", new_ids)
                ),
                "batch",
            )

    def landed_batches(self, entity: str) -> list[str]:
        """Return the sorted ids of the batches that have landed."""
        return sorted({batch_id for batch_id, _ in self._folders(entity, "batch")})

    def read_batches(
        self, entity: str, schema: str, batch_ids: Sequence[str]
    ) -> DataFrame:
        """Read the landed rows of the given batches, adding ``source_file``."""
        path_by_batch = dict(reversed(self._folders(entity, "batch")))
        return self._read(
            [
                path_by_batch[batch_id]
                for batch_id in batch_ids
                if batch_id in path_by_batch
            ],
            schema,
        )

    def _deliver(
        self, entity: str, df: DataFrame, partition_column: str, suffix: str = ""
    ) -> None:
        previous_path = self.files.last(f"{self.root}/{entity}/[0-9]*")
        delivery_number = (
            int(previous_path.rsplit("/", 1)[1].removesuffix(_PARTIAL)) + 1
            if previous_path
            else 1
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(partition_column).parquet(
            f"{self.root}/{entity}/{delivery_number:010d}{suffix}"
        )

    def _deliveries(self, entity: str) -> set[str]:
        """Return the paths of the completed deliveries."""
        return {
            marker.rsplit("/", 1)[0]
            for marker in self.files.glob(f"{self.root}/{entity}/*/_SUCCESS")
        }

    def _folders(self, entity: str, partition_column: str) -> list[tuple[str, str]]:
        """Return the value and path of each partition in the completed deliveries, oldest delivery first."""
        completed = self._deliveries(entity)
        partition_paths = self.files.glob(
            f"{self.root}/{entity}/*/{partition_column}=*"
        )
        return [
            (path.rsplit("=", 1)[1], path)
            for path in sorted(partition_paths)
            if path.rsplit("/", 1)[0] in completed
        ]

    def _read(self, paths: Sequence[str], schema: str) -> DataFrame:
        lineage_expr = SOURCE_FILE if paths else "CAST(NULL AS string) AS source_file"
        return read_parquet(self.files.spark, paths, schema).selectExpr(
            "*", lineage_expr
        )
