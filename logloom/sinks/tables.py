"""Parquet tables with idempotent writes, safe for streams in which Spark may replay a batch.

Each write is staged in a hidden directory and renamed to ``commit=<number>`` once complete, so
readers never see a partial write. A write whose token is already committed is skipped. Files are
never overwritten or deleted, and writes never list the table's commits. Like Spark checkpoints,
this requires a file system with atomic renames and a single writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.operators.joins import prefilter_by_batch_keys
from logloom.operators.ordered import last_per_key
from logloom.session import NO_SUCCESS_FILE_OPTIONS
from logloom.sources import files

_COMMIT_DIR_FORMAT = "commit={:010d}"

# Minimum number of change commits before a keyed table is compacted into a snapshot.
MIN_LAYERS_TO_FOLD = 8

# Estimated cost of opening one more change commit, as the equivalent number of bytes scanned.
LAYER_OPEN_COST_BYTES = 32 << 20


@dataclass(frozen=True)
class AppendTable:
    """An append-only table whose directory is readable by any Parquet reader."""

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Append rows unless ``token`` is already committed, and return the commit number."""
        return self.commit(
            df.sparkSession, lambda folder: self.write(df, folder), token
        )

    def create(self, df: DataFrame, token: str | None = None) -> None:
        """Like :meth:`append`, but fail if the table was last written with a different token."""
        if self.last_token(df.sparkSession) not in (None, token):
            raise FileExistsError(f"{self.path} already holds a table")
        self.append(df, token)

    def write(self, df: DataFrame, folder: str) -> None:
        writer = df.to(StructType.fromDDL(self.schema)).write.options(
            **NO_SUCCESS_FILE_OPTIONS
        )
        writer.partitionBy(*self.partition_by).parquet(folder)

    def commit(
        self, spark: SparkSession, fill: Callable[[str], object], token: str | None
    ) -> int:
        """Like :meth:`append`, but commit the files that ``fill`` writes to a staging directory."""
        token = token or uuid4().hex
        if (commit_no := self.commit_of(spark, token)) is not None:
            return commit_no
        commit_no = self.commit_count(spark)
        staging_dir = f"{self.path}/_staged-{uuid4().hex}"
        if not commit_no and any(
            name[0] not in "_." for name in files.children(spark, self.path)
        ):
            # Spark would ignore the existing files once a commit directory was added next to them.
            raise FileExistsError(
                f"{self.path} holds files that are not part of a table"
            )
        fill(staging_dir)
        files.make_directory(spark, f"{staging_dir}/_token/{token}")
        files.make_directory(spark, f"{self.path}/_tokens/{token}/{commit_no}")
        files.rename(spark, staging_dir, self.folder(commit_no))
        return commit_no

    def commit_of(self, spark: SparkSession, token: str) -> int | None:
        """Return the commit number for ``token``, or None if it has not been committed.

        Tokens are indexed before committing, so an entry is only valid if its commit has the token.
        """
        candidates = map(int, files.children(spark, f"{self.path}/_tokens/{token}"))
        matches = (
            n
            for n in candidates
            if files.exists(spark, f"{self.folder(n)}/_token/{token}")
        )
        return next(matches, None)

    def folder(self, commit_no: int) -> str:
        return f"{self.path}/{_COMMIT_DIR_FORMAT.format(commit_no)}"

    def commit_count(self, spark: SparkSession) -> int:
        return files.count_numbered_entries(spark, self.path, _COMMIT_DIR_FORMAT)

    def last_token(self, spark: SparkSession) -> str | None:
        count = self.commit_count(spark)
        return (
            files.children(spark, f"{self.folder(count - 1)}/_token")[0]
            if count
            else None
        )

    def read(
        self, spark: SparkSession, commits: Sequence[int] | None = None
    ) -> DataFrame:
        """Read all currently committed rows, or only those in ``commits``."""
        return self.read_with_commit(spark, commits).drop("commit")

    def read_last(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, range(self.commit_count(spark))[-1:])

    def read_with_commit(
        self, spark: SparkSession, commits: Sequence[int] | None
    ) -> DataFrame:
        """Like :meth:`read`, but include each row's ``commit`` number."""
        schema = f"{self.schema}, commit BIGINT"
        paths = [self.path] if commits is None else list(map(self.folder, commits))
        if not (paths and files.exists(spark, self.folder(0))):
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.columns, "commit")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    The change with the highest ``version`` columns wins, with ties going to the latest commit. A
    merge writes only its changes, and a read applies them to the latest snapshot. The table is
    compacted into a new snapshot once the changes cost more to read than the existing snapshot.
    """

    path: str
    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...] = ()

    @property
    def changes(self) -> AppendTable:
        return AppendTable(f"{self.path}/changes", f"{self.schema}, deleted BOOLEAN")

    def merge(self, changes_df: DataFrame, token: str | None = None) -> int:
        """Upsert one row per key, or delete the key if the optional ``deleted`` column is true."""
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", F.lit(False))
        commit_no = self.changes.append(changes_df, token)
        if commit_no and commit_no % MIN_LAYERS_TO_FOLD == 0:
            self._fold_if_due(changes_df.sparkSession)
        return commit_no

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally prefiltered by the key column values in ``keys``.

        The prefilter is approximate, so some non-matching rows may be returned.
        """
        return self._latest(spark, keys).filter("NOT deleted").drop("deleted")

    @property
    def _snapshots(self) -> AppendTable:
        """Compacted snapshots. Each one's token is the number of merges it includes."""
        return AppendTable(f"{self.path}/snapshots", self.changes.schema)

    def _unfolded(self, spark: SparkSession) -> range:
        return range(
            int(self._snapshots.last_token(spark) or 0),
            self.changes.commit_count(spark),
        )

    def _latest(self, spark: SparkSession, keys: DataFrame | None) -> DataFrame:
        uncompacted = self._unfolded(spark)
        df = self.changes.read_with_commit(spark, uncompacted)
        if uncompacted.start:
            df = df.unionByName(
                self._snapshots.read_last(spark), allowMissingColumns=True
            )
        if keys is not None:
            df = prefilter_by_batch_keys(df, keys, keys.columns)
        if len(uncompacted) + bool(uncompacted.start) > 1:
            df = last_per_key(df, self.key, [*self.version, "commit"])
        return df.drop("commit")

    def _fold_if_due(self, spark: SparkSession) -> None:
        uncompacted = self._unfolded(spark)
        n_snapshots = self._snapshots.commit_count(spark)
        change_sizes = (
            files.size_in_bytes(spark, self.changes.folder(n)) for n in uncompacted
        )
        snapshot_size = n_snapshots and files.size_in_bytes(
            spark, self._snapshots.folder(n_snapshots - 1)
        )
        if sum(size + LAYER_OPEN_COST_BYTES for size in change_sizes) > snapshot_size:
            # Versioned tables keep tombstones so a late-arriving older change cannot undo a delete.
            snapshot_df = self._latest(spark, None).filter(
                "true" if self.version else "NOT deleted"
            )
            self._snapshots.append(snapshot_df, str(uncompacted.stop))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions using it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) row) WHERE false"
    )
