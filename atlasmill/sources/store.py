"""A versioned Parquet store with atomic multi-table commits.

Tables are staged in new folders that are not yet visible to readers. They go live atomically when
a small numbered manifest listing those folders is written::

    <root>/tables/<table>/<random id>/part-*.parquet
    <root>/versions/000000000007.json

An interrupted run leaves the live version unchanged. Files are never modified or deleted, so readers
of older versions are unaffected. Once a commit declares the tables' star schema, it and every later
commit also point the summary view at the new tables before returning.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from atlasmill.operators.frames import Tables, create_local_dataframe
from atlasmill.session import map_concurrently
from atlasmill.sources.catalog import CatalogDatabase, build_parquet_query
from atlasmill.sources.files import Folder
from atlasmill.sources.views import create_view
from atlasmill.spec import StarSpec

PARTITION_COLUMN = "_partition"


class NotPublishedError(LookupError):
    """The store has no such version, or the version has no such table."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed a version after this writer read its base version."""


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and its data folders, relative to the store root."""

    schema: dict[str, Any]
    folders: list[str]

    def __add__(self, other: TableFiles) -> TableFiles:
        return replace(other, folders=self.folders + other.folders)

    @property
    def labels(self) -> set[str]:
        """The partition labels of a partitioned table."""
        return {
            _basename(folder).removeprefix(f"{PARTITION_COLUMN}=")
            for folder in self.folders
        }

    def has_labels_like(self, pattern: str) -> bool:
        """Return whether every folder is a partition whose label matches the regex."""
        return all(
            re.fullmatch(f"{PARTITION_COLUMN}=({pattern})", _basename(folder))
            for folder in self.folders
        )

    def partition(self, label: object) -> TableFiles:
        """Return only the files in the partition with this label."""
        return self.partitions([label])

    def partitions(self, labels: Iterable[object]) -> TableFiles:
        included = {f"{PARTITION_COLUMN}={label}" for label in labels}
        return replace(
            self,
            folders=[
                folder for folder in self.folders if _basename(folder) in included
            ],
        )

    def parts(self) -> dict[str, TableFiles]:
        """Group the table's files by the write that produced them, keyed by its output folder."""
        parts: dict[str, TableFiles] = {}
        for folder in self.folders:
            part = folder.partition(f"/{PARTITION_COLUMN}=")[0]
            parts.setdefault(part, replace(self, folders=[])).folders.append(folder)
        return parts

    def without_column(self, name: str) -> TableFiles:
        """Return the same files with one column dropped from the read schema."""
        fields = [column for column in self.schema["fields"] if column["name"] != name]
        return replace(self, schema={**self.schema, "fields": fields})

    def without_partitions(self, labels: Iterable[object]) -> TableFiles:
        excluded = {f"{PARTITION_COLUMN}={label}" for label in labels}
        return replace(
            self,
            folders=[
                folder for folder in self.folders if _basename(folder) not in excluded
            ],
        )


@dataclass(frozen=True)
class Version:
    """The state of all tables at one commit, with commit metadata in ``notes``. Version 0 is empty.

    Later versions inherit the ``star`` spec and the database that holds its permanent view.
    """

    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    star: StarSpec | None = None
    view_database: str | None = None


class Store:
    """A folder of published tables that supports one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def live(self) -> Version:
        """Return the latest version. Numbers are contiguous, so no directory listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_manifest_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self.version(latest) if latest else Version()

    def version(self, number: int) -> Version:
        if not self._folder.exists(_manifest_name(number)):
            raise NotPublishedError(f"{self.root} has no version {number}")
        manifest = json.loads(self._folder.read_text(_manifest_name(number)))
        tables = {
            name: TableFiles(**files) for name, files in manifest["tables"].items()
        }
        star = StarSpec.from_dict(manifest["star"]) if manifest.get("star") else None
        return Version(
            number, tables, manifest["notes"], star, manifest.get("view_database")
        )

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        """Read a table at the given version, which defaults to the live version."""
        tables = (version or self.live()).tables
        if name not in tables:
            raise NotPublishedError(f"{self.root} has no published table {name}")
        return self.read(tables[name])

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        """Read all tables at the given version, which defaults to the live version."""
        return {
            name: self.read(files)
            for name, files in (version or self.live()).tables.items()
        }

    def read(self, files: TableFiles) -> DataFrame:
        schema = StructType.fromJson(files.schema)
        if not files.folders:
            return create_local_dataframe(self.spark, [], schema.toDDL())
        paths = [f"{self.root}/{folder}" for folder in files.folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, name: str, df: DataFrame) -> TableFiles:
        """Stage a DataFrame's rows. They are not visible to readers until committed.

        If present, :data:`PARTITION_COLUMN` partitions the table into one folder per value and is
        not stored in the files. Its values must be numbers or plain ASCII words.
        """
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        schema = df.drop(PARTITION_COLUMN).schema.jsonValue()
        if PARTITION_COLUMN not in df.columns:
            df.write.parquet(f"{self.root}/{folder}")
            return TableFiles(schema, [folder])
        df.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.root}/{folder}")
        partitions = self._folder.matches(f"{folder}/{PARTITION_COLUMN}=*")
        return TableFiles(schema, [f"{folder}/{partition}" for partition in partitions])

    def write_all(self, tables: Tables) -> dict[str, TableFiles]:
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def commit(
        self,
        base: Version,
        changed: Mapping[str, TableFiles],
        star: StarSpec | None = None,
        **notes: Any,
    ) -> Version:
        """Commit the changed tables atomically, carrying over the other tables from ``base``."""
        tables = {**base.tables, **changed}
        version = Version(
            base.number + 1, tables, notes, star or base.star, base.view_database
        )
        try:
            self._folder.create_text(
                _manifest_name(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root} moved past version {base.number}"
            ) from exc
        self._point_view(version)
        return version

    def publish(
        self,
        tables: Tables,
        base: Version | None = None,
        star: StarSpec | None = None,
        **notes: Any,
    ) -> Version:
        """Replace these tables atomically. Pass the version they were derived from as ``base``."""
        return self.commit(base or self.live(), self.write_all(tables), star, **notes)

    def restore(self, number: int) -> Version:
        """Restore the tables of an earlier version in a new commit, without copying data."""
        target_version = self.version(number)
        if not all(map(self._folder.exists, _referenced_parts(target_version))):
            raise NotPublishedError(
                f"the files of version {number} are gone from {self.root}"
            )
        return self.commit(
            self.live(), target_version.tables, target_version.star, restored=number
        )

    def register_view(self, star: StarSpec, database: str | None = None) -> None:
        """Point the summary view at the live tables. Jobs must call this after a restart.

        If a catalog ``database`` is given, a permanent view is also maintained there. This setting
        is committed as a separate version, so later writers update the view automatically.
        """
        live = self.live()
        if database in (None, live.view_database):
            self._point_view(replace(live, star=live.star or star))
        else:
            CatalogDatabase(self.spark, database).create()
            self.commit(
                replace(live, view_database=database),
                {},
                live.star or star,
                view=database,
            )

    def unused_folders(self, keep: int) -> list[str]:
        """Return the folders referenced only by versions older than the latest ``keep`` versions.

        They are safe to delete once all readers of those older versions have finished. The store
        does not track readers, so it never deletes them itself.
        """
        if keep < 1:
            raise ValueError("the live version must be kept")
        numbers = range(1, self.live().number + 1)

        def get_referenced_folders(version_range: range) -> set[str]:
            derived = filter(self._folder.exists, map(_derived_name, version_range))
            return set(derived).union(
                *(_referenced_parts(self.version(number)) for number in version_range)
            )

        unused = get_referenced_folders(numbers[:-keep]) - get_referenced_folders(
            numbers[-keep:]
        )
        return [f"{self.root}/{folder}" for folder in sorted(unused)]

    def derived_from(self, version: Version) -> Store:
        """Return a store that caches tables derived from ``version`` for reuse by its readers."""
        return Store(self.spark, f"{self.root}/{_derived_name(version.number)}")

    def _point_view(self, version: Version) -> None:
        star = version.star
        if star is None or not version.tables.keys() >= set(star.tables):
            return
        files_by_table = {name: version.tables[name] for name in star.tables}
        if version.view_database:
            queries = {
                name: build_parquet_query(
                    self.root, files.folders, StructType.fromJson(files.schema)
                )
                for name, files in files_by_table.items()
            }
            CatalogDatabase(self.spark, version.view_database).point_view(queries, star)
        create_view(
            {name: self.read(files) for name, files in files_by_table.items()}, star
        )


def _referenced_parts(version: Version) -> set[str]:
    return {part for files in version.tables.values() for part in files.parts()}


def _derived_name(number: int) -> str:
    return f"derived/{number:012d}"


def _manifest_name(number: int) -> str:
    return f"versions/{number:012d}.json"


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
