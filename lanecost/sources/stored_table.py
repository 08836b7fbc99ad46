"""Versioned Parquet tables that support overwrites, plus appends and upserts without a full rewrite."""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lanecost.functions.columns import with_derived_columns, comma_separated
from lanecost.sources.key_filter import anti_join_keys
from lanecost.sources.outputs import Output, Version, version_name
from lanecost.sources.tables import parquet_writer

# Compaction fan-in: this many delta batches, each covering the same number of upserts, are merged into one.
BATCHES_PER_FOLD = 4
_LAYOUT_METADATA_KEYS = ("schema", "key", "base", "earlier_changes", "upserts")


class StoredTable(Output):
    """A merge-on-read table: base files from ``replace`` and ``append``, plus delta batches from ``upsert``.

    Updates hit random keys and therefore nearly every file of a large table. Writing only the changed
    rows and merging them on read keeps an update's cost proportional to its size. Deltas use
    tiered compaction, so both the number of batches and the write amplification grow
    logarithmically with the number of upserts.
    """

    def replace(self, rows: DataFrame, **notes: Any) -> Version:
        """Overwrite the table with the given rows."""
        return self.publish(
            parquet_writer(rows), schema=rows.schema.jsonValue(), **notes
        )

    def append(self, rows: DataFrame, **notes: Any) -> Version:
        """Append rows, or upsert them if the table has a key from an earlier upsert."""
        latest = self.latest()
        if latest is None:
            return self.replace(rows, **notes)
        if "key" in latest.notes:
            return self.upsert(rows, latest.notes["key"], **notes)
        rows = rows.select(*_stored_schema(latest).names)
        return self.publish(
            parquet_writer(rows),
            schema=latest.notes["schema"],
            base=_base_version_ranges(latest),
            **notes,
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        deleted: DataFrame | None = None,
        **notes: Any,
    ) -> Version:
        """Insert or replace rows by key and remove the ``deleted`` keys. Keys must be unique across both inputs.

        Upserts are idempotent, so a job can safely retry one.
        """
        latest = self.latest()
        if latest is None:
            return self.replace(rows, **notes)
        changes_df = rows.selectExpr(*_stored_schema(latest).names, "false AS _deleted")
        if deleted is not None:
            changes_df = changes_df.unionByName(
                deleted.selectExpr(*key, "true AS _deleted"), allowMissingColumns=True
            )
        delta_names = _delta_version_names(latest)
        upsert_count = latest.notes.get("upserts", 0) + 1
        retained_count = len(delta_names) - (BATCHES_PER_FOLD - 1) * _compaction_level(
            upsert_count
        )
        return self.publish(
            parquet_writer(
                _latest_by_key(
                    [
                        *self._change_batches(latest, delta_names[retained_count:]),
                        changes_df,
                    ],
                    key,
                )
            ),
            schema=latest.notes["schema"],
            key=list(key),
            base=_base_version_ranges(latest),
            earlier_changes=delta_names[:retained_count],
            upserts=upsert_count,
            **notes,
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of the given version, defaulting to the current one."""
        version = version or self.current()
        base_df = self._scan(_base_version_names(version), _stored_schema(version))
        if "key" not in version.notes:
            return base_df
        key = version.notes["key"]
        batches = self._change_batches(version, _delta_version_names(version))
        unchanged_df = anti_join_keys(
            base_df, reduce(DataFrame.union, batches).select(*key)
        )
        return unchanged_df.unionByName(
            _latest_by_key(batches, key).filter("NOT _deleted").drop("_deleted")
        )

    def compact(self) -> Version:
        """Rewrite the table with all deltas applied, so reads become a plain scan again."""
        current = self.current()
        user_metadata = {
            name: value
            for name, value in current.notes.items()
            if name not in _LAYOUT_METADATA_KEYS
        }
        return self.replace(self.read(current), **user_metadata)

    def superseded(self) -> list[str]:
        """List older folders that the current version does not reference, for a retention policy to remove."""
        current = self.current()
        referenced = {*_base_version_names(current), *_delta_version_names(current)}
        unreferenced = (
            name
            for name in self.version_names()
            if name < current.name and name not in referenced
        )
        return [f"{self.folder.path}/{name}" for name in unreferenced]

    def _change_batches(self, version: Version, names: list[str]) -> list[DataFrame]:
        schema = _stored_schema(version).add("_deleted", "boolean")
        return [self._scan([name], schema) for name in names]

    def _scan(self, names: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{name}" for name in names)
        )


def _stored_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])


def _base_version_ranges(version: Version) -> list[list[int]]:
    """Return the base versions as inclusive ranges, which keep the metadata from growing with each append."""
    ranges = version.notes.get("base", [])
    if "key" in version.notes:
        return ranges
    if ranges and ranges[-1][1] == version.number - 1:
        return [*ranges[:-1], [ranges[-1][0], version.number]]
    return [*ranges, [version.number, version.number]]


def _base_version_names(version: Version) -> list[str]:
    return [
        version_name(number)
        for first, last in _base_version_ranges(version)
        for number in range(first, last + 1)
    ]


def _delta_version_names(version: Version) -> list[str]:
    return (
        [*version.notes["earlier_changes"], version.name]
        if "key" in version.notes
        else []
    )


def _compaction_level(upsert_count: int) -> int:
    return (
        0
        if upsert_count % BATCHES_PER_FOLD
        else 1 + _compaction_level(upsert_count // BATCHES_PER_FOLD)
    )


def _latest_by_key(batches: list[DataFrame], key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row from the latest batch. Keys must be unique within each batch."""
    if len(batches) == 1:
        return batches[0]
    combined_df = reduce(
        DataFrame.unionByName,
        (with_derived_columns(df, _batch=str(i)) for i, df in enumerate(batches)),
    )
    ranked_df = with_derived_columns(
        combined_df,
        _age=f"row_number() OVER (PARTITION BY {comma_separated(key)} ORDER BY _batch DESC)",
    )
    return ranked_df.filter("_age = 1").drop("_batch", "_age")
