"""Commit a job's output tables atomically.

Spark's overwrite mode deletes a table before it writes the new one, and its append mode duplicates
rows when a job is retried. Every write here therefore goes to a new directory, and a versioned JSON
manifest lists the directories that make up each table. If a job fails midway, the previous manifest
stays current, so readers never see a partial transaction. Old table versions are never deleted.

Dashboards cannot read manifests, so each committed CSV table is also copied to a fixed path,
overwriting the previous copy. The export fails if that path contains unrelated files.

    <root>/_manifests/00000007.json
    <root>/fact_transactions/<generation>-<random id>/part=202401/part-*.parquet
    <root>/attribution_results/<generation>-<random id>/part-*.csv
    <root>/reports/attribution_results/part-*.csv

Large tables are partitioned by an integer: a yyyyMM month or an ID hash bucket.
"""

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelflift.operators.joins import bloom_filtered_join
from shelflift.session import (
    run_concurrently,
    create_empty_df,
    estimate_size_bytes,
    get_shuffle_partitions,
    tune_partitioning,
)
from shelflift.sources.csv_files import read_csv, write_csv
from shelflift.sources.files import FileSystem, child
from shelflift.sources.scratch import create_scratch_folder

DEFAULT_PARTITION = 0
NUM_ID_BUCKETS = 16
REPORTS_DIR = "reports"

# Once a partition has this many directories of one generation, they are compacted into one of the
# next. This keeps directory counts low for long-running streams and limits write amplification.
FOLDERS_PER_MERGE = 32

_MANIFESTS_DIR = "_manifests"
_PARTITION_COLUMN = "part"
_REGISTERED_VIEWS_KEY = "spark.shelflift.views"
_PUBLISH_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to one of the same tables first."""


class Snapshot:
    """A point-in-time view of a store's tables and the progress markers committed with them."""

    def __init__(
        self, spark: SparkSession, root: str, tables: dict, marks: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.tables = tables
        self.marks = marks

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        if name not in self.tables:
            raise KeyError(
                f"{self.root} has no table {name}, only {sorted(self.tables)}"
            )
        return StructType.fromJson(self.tables[name]["schema"])

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return a table's data paths, optionally pruned to ``partitions``."""
        return [
            child(self.root, folder)
            for folder in self.tables[name]["folders"]
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``."""
        schema = self.schema(name)
        folders = self.folders(name, partitions)
        if not folders:
            return create_empty_df(self.spark, schema)
        if self.tables[name]["format"] == "csv":
            return read_csv(self.spark, folders, schema)
        df = self.spark.read.schema(schema).parquet(*folders)
        tune_partitioning(self.spark, estimate_size_bytes(df))
        return df

    def _contents(self, folder: str) -> list[str]:
        return FileSystem(self.spark, self.root).visible_names(child(self.root, folder))


class Transaction(Snapshot):
    """A set of uncommitted writes. Reads within the transaction see its own writes."""

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, _build_manifest_entry("parquet", schema, []))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition: Column | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite a table with ``df``, partitioned by ``partition`` if given.

        ``regroup`` shuffles the rows to reduce the file count. Without it, each task writes one
        file per table partition it holds, which suits tasks that already have enough data.
        """
        folders = self._write(name, df, partition, regroup=regroup)
        self.tables[name] = _build_manifest_entry("parquet", df.schema, folders)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition: Column | int | None = None,
        regroup: bool = True,
    ) -> None:
        """Append rows, matching columns by name. See ``replace`` for ``regroup``."""
        self.create(name, df.schema)
        entry = self.tables[name]
        schema = self.schema(name)
        if set(df.columns) != set(schema.names):
            raise ValueError(f"{name} has the columns {schema.names}, not {df.columns}")
        folders = entry["folders"] + self._write(
            name, df.to(schema), partition, regroup=regroup
        )
        self.tables[name] = {**entry, "folders": self._merged(name, folders, schema)}

    def take_out(
        self, name: str, keys: DataFrame, partitions: Collection[int]
    ) -> DataFrame:
        """Remove files in ``partitions`` containing ``keys`` from the table and return their rows.

        The lookup scans only the key column and uses min/max statistics to skip out-of-range data.
        """
        entry, matched_files = self.tables[name], set()
        if self.folders(name, partitions):
            (key,) = keys.columns
            in_range = F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())
            file = F.substring_index("_metadata.file_path", "/", -4).alias("file")
            candidates_df = (
                self.read(name, partitions).filter(in_range).select(file, key)
            )
            matched_df = (
                bloom_filtered_join(candidates_df, keys, key, "semi")
                .select("file")
                .distinct()
            )
            matched_files = {row.file for row in matched_df.collect()}
        expanded_dirs = {file.rpartition("/")[0] for file in matched_files} & set(
            entry["folders"]
        )
        expanded_files = [
            child(folder, file)
            for folder in expanded_dirs
            for file in self._contents(folder)
        ]
        remaining_paths = (
            {*entry["folders"], *expanded_files} - expanded_dirs - matched_files
        )
        self.tables[name] = {**entry, "folders": sorted(remaining_paths)}
        # Spark lists a directory much faster than it lists each file individually.
        removed_dirs = expanded_dirs - {
            file.rpartition("/")[0] for file in remaining_paths
        }
        removed_paths = removed_dirs | {
            file
            for file in matched_files
            if file.rpartition("/")[0] not in removed_dirs
        }
        return Snapshot(
            self.spark, self.root, {name: {**entry, "folders": removed_paths}}, {}
        ).read(name)

    def export(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df`` as CSV with headers, copied to ``reports`` on commit."""
        existing_files = self._contents(get_report_path(name))
        if unexpected_files := [
            file for file in existing_files if not file.startswith("part-")
        ]:
            raise FileExistsError(
                f"{child(self.root, get_report_path(name))} holds {unexpected_files[0]}"
            )
        folder = _new_generation_path(name)
        write_csv(df, child(self.root, folder))
        self.tables[name] = _build_manifest_entry("csv", df.schema, [folder])

    def report(
        self, name: str, summary_df: DataFrame, *sort_columns: Column | str
    ) -> None:
        """Export a small summary (e.g. one row per campaign or channel) as a single sorted file."""
        self.export(name, summary_df.coalesce(1).sortWithinPartitions(*sort_columns))

    def model_folder(self, name: str) -> str:
        """Register a model under ``name`` and return a new directory path to save it to."""
        self.tables[name] = _build_manifest_entry(
            "model", StructType(), [_new_generation_path(name)]
        )
        return self.folders(name)[0]

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition: Column | int | None,
        generation: int = 0,
        regroup: bool = True,
    ) -> list[str]:
        folder = _new_generation_path(name, generation)
        if isinstance(partition, int):
            folder = child(folder, f"{_PARTITION_COLUMN}={partition}")
        path = child(self.root, folder)
        if not isinstance(partition, Column):
            df.write.parquet(path)
            return [folder]
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, F.coalesce(partition, F.lit(DEFAULT_PARTITION))
        )
        if regroup:
            # Salt to spread each partition across tasks, then rebalance to even out file sizes.
            num_salts = max(get_shuffle_partitions(self.spark) // NUM_ID_BUCKETS, 1)
            salted_df = partitioned_df.withColumn(
                "_salt", F.pmod(F.xxhash64(df.columns[0]), F.lit(num_salts))
            )
            partitioned_df = salted_df.hint(
                "rebalance", _PARTITION_COLUMN, "_salt"
            ).drop("_salt")
        # Sort by date so that min/max statistics let readers skip most of a monthly partition.
        sort_columns = [_PARTITION_COLUMN, *({"date_sk"} & set(df.columns))]
        sorted_df = partitioned_df.sortWithinPartitions(*sort_columns)
        sorted_df.write.parquet(path, partitionBy=_PARTITION_COLUMN, compression="zstd")
        return [
            child(folder, partition_dir) for partition_dir in self._contents(folder)
        ]

    def _merged(self, name: str, folders: list[str], schema: StructType) -> list[str]:
        compaction_groups = defaultdict(list)
        for folder in folders:
            compaction_groups[
                _parse_partition(folder), _parse_generation(folder)
            ].append(folder)
        for (partition, generation), group in compaction_groups.items():
            if len({folder.split("/")[1] for folder in group}) >= FOLDERS_PER_MERGE:
                paths = (child(self.root, folder) for folder in group)
                df = self.spark.read.schema(schema).parquet(*paths)
                group[:] = self._write(name, df, partition, generation + 1)
        return [folder for group in compaction_groups.values() for folder in group]


class Store:
    """A table store at ``root``. Defaults to scratch space that lasts until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = create_scratch_folder(spark) if root is None else str(root)
        self._files = FileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return the latest committed state. Use one snapshot for consistent multi-table reads."""
        return self._load(self._newest_version())

    def has(self, name: str) -> bool:
        return name in self.snapshot().tables

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes and progress markers if the block succeeds."""
        base = self.snapshot()
        txn = Transaction(self.spark, self.root, dict(base.tables), dict(base.marks))
        yield txn
        tables = _get_changed_entries(base.tables, txn.tables)
        marks = _get_changed_entries(base.marks, txn.marks)
        reports = [name for name, entry in tables.items() if entry["format"] == "csv"]
        # Progress markers signal completion, so commit them only after any reports are copied.
        self._publish(base, tables, {} if reports else marks)
        self._refresh_views(tables)
        if reports:
            run_concurrently(
                self.spark, *(partial(_copy_report, txn, name) for name in reports)
            )
            self._publish(base, {}, marks)

    def register_views(self, names: Collection[str]) -> None:
        """Register tables as temp views that are refreshed on this session's own commits."""
        self.spark.conf.set(
            _REGISTERED_VIEWS_KEY, json.dumps({self._files.location(): list(names)})
        )
        self._refresh_views(names)

    def superseded(self) -> list[str]:
        """List old manifests and unreferenced files. Delete them only while no job is running."""
        tables = self.snapshot().tables
        referenced_paths = {
            folder for entry in tables.values() for folder in entry["folders"]
        }
        parents = {
            ancestor
            for folder in referenced_paths
            for ancestor in accumulate(folder.split("/")[:-1], child)
        }
        listed_paths = {
            child(parent, name)
            for parent in parents | tables.keys()
            for name in self._files.visible_names(child(self.root, parent))
        }
        manifests = [
            self._manifest(version) for version in self._versions_from_newest()
        ]
        return sorted(
            [
                *manifests[1:],
                *(
                    child(self.root, path)
                    for path in listed_paths - referenced_paths - parents
                ),
            ]
        )

    def _refresh_views(self, changed_tables: Collection[str]) -> None:
        registered_views = json.loads(self.spark.conf.get(_REGISTERED_VIEWS_KEY, "{}"))
        if names := set(registered_views.get(self._files.location(), ())) & set(
            changed_tables
        ):
            snapshot = self.snapshot()
            for name in names:
                snapshot.read(name).createOrReplaceTempView(name)

    def _publish(self, base: Snapshot, tables: dict, marks: dict) -> None:
        """Commit the next manifest on top of any non-conflicting commits made since ``base``."""
        while tables or marks:
            version = self._newest_version()
            latest = self._load(version)
            conflicts = (
                tables.keys() & _get_changed_entries(base.tables, latest.tables).keys()
            )
            if conflicts:
                raise ConcurrentWriteError(
                    f"changed meanwhile in {self.root}: {sorted(conflicts)}"
                )
            manifest = {"tables": latest.tables | tables, "marks": latest.marks | marks}
            with _PUBLISH_LOCK, suppress(FileExistsError):
                self._files.create_text(
                    self._manifest(version + 1), json.dumps(manifest, indent=1)
                )
                return

    def _manifest(self, version: int) -> str:
        return child(self.root, _MANIFESTS_DIR, f"{version:08d}.json")

    def _versions_from_newest(self) -> Iterator[int]:
        names = self._files.names_matching(child(self.root, _MANIFESTS_DIR, "*.json"))
        return (int(name.removesuffix(".json")) for name in names)

    def _newest_version(self) -> int:
        return next(self._versions_from_newest(), 0)

    def _load(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self.spark, self.root, {}, {})
        manifest = json.loads(self._files.read_text(self._manifest(version)))
        return Snapshot(self.spark, self.root, manifest["tables"], manifest["marks"])


def get_quarantine_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``name``."""
    return f"{name}_quarantine"


def get_report_path(name: str) -> str:
    """Return the fixed path of a CSV report, relative to the output directory."""
    return child(REPORTS_DIR, name)


def hash_bucket(key: str) -> Column:
    """Return the hash bucket of ``key``, used to partition a table by ID."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_ID_BUCKETS)).cast("int")


def _copy_report(published: Snapshot, name: str) -> None:
    """Copy a CSV table to its report path as strings, to avoid parsing and reformatting values."""
    string_schema = StructType(
        [StructField(column, StringType()) for column in published.schema(name).names]
    )
    df = read_csv(published.spark, published.folders(name), string_schema)
    write_csv(df, child(published.root, get_report_path(name)), mode="overwrite")


def _new_generation_path(name: str, generation: int = 0) -> str:
    return child(name, f"{generation}-{uuid.uuid4().hex}")


def _parse_generation(folder: str) -> int:
    return int(folder.split("/")[1].partition("-")[0])


def _build_manifest_entry(
    file_format: str, schema: StructType, folders: list[str]
) -> dict:
    return {
        "format": file_format,
        "schema": schema.toNullable().jsonValue(),
        "folders": folders,
    }


def _parse_partition(folder: str) -> int:
    match = re.search(rf"/{_PARTITION_COLUMN}=(-?\d+)", folder)
    return int(match[1]) if match else DEFAULT_PARTITION


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}
