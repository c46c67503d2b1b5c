"""Batch and streaming readers for the input tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caregap.errors import InputError
from caregap.functions.headers import clean_column_names
from caregap.operators.columns import create_empty_df, find_first_match, require_columns
from caregap.registries import ARRIVAL_COLUMNS, CCN, REGISTRIES, STATE, Registry
from caregap.session import get_broadcast_threshold, map_concurrently, materialize
from caregap.sources import geojson
from caregap.sources.delimited import read_text_columns
from caregap.sources.files import Folder, escape_glob
from caregap.sources.tables import TABLES, TableSpec

_REGISTRY_BY_FEED = {registry.feed: registry for registry in REGISTRIES}

# Assumed ratio of a lookup table's in-memory size to its compressed size on disk.
_MAX_EXPANSION_FACTOR = 10


class Inputs:
    """The input tables in a directory, validated and conformed to their declared schemas.

    A table is ``<name>.parquet`` or text (``<name>.csv`` with a header, ``zcta_overlaps.txt``,
    ``county_shapes.geojsonl``), and either may be a single file or a directory of files.

    Args:
        state: Filter the geography tables, and therefore the providers, to this state.
            Raises :class:`InputError` if the state is not in ``state_codes``.
    """

    def __init__(self, spark: SparkSession, path: str, state: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.state = state
        self._tables: dict[str, DataFrame] = {}
        self._state_code = None if state is None else self._code_of(state)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._within_state(self._load(name), TABLES[name])
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists as Parquet or text."""
        return bool(self._files_of(name))

    def size(self, *names: str) -> int:
        """Return the total file size of the given tables in bytes."""
        return sum(
            self.folder.size(file) for name in names for file in self._files_of(name)
        )

    def are_small(self, *names: str) -> bool:
        """Return whether lookups built from these tables fit within the broadcast threshold."""
        return self.size(*names) * _MAX_EXPANSION_FACTOR <= get_broadcast_threshold(
            self.spark
        )

    def require(self, *names: str) -> None:
        """Load the tables concurrently; raise :class:`InputError` for a missing table or column."""
        unloaded_names = [
            name for name in dict.fromkeys(names) if name not in self._tables
        ]
        map_concurrently(self.spark, self.__getitem__, unloaded_names)

    def parse_once(self, name: str) -> None:
        """Materialize a text table as Parquet so that later reads benefit from column pruning."""
        if not self.folder.has(f"{name}.parquet"):
            self._tables[name] = materialize(self[name])

    def raw(self, name: str) -> DataFrame:
        """Read a table with all of its source rows and columns."""
        spec = TABLES[name]
        parquet_name = f"{name}.parquet"
        text_name = f"{name}.{spec.suffix}"
        if self.folder.has(parquet_name):
            return self.spark.read.parquet(self.folder / parquet_name)
        if self.folder.has(text_name):
            if spec.suffix == geojson.SUFFIX:
                return geojson.read_boundaries(self.spark, self.folder / text_name)
            return read_text_columns(self.spark, self.folder / text_name, spec.sep)
        if spec.optional:
            return create_empty_df(self.spark, spec.schema)
        raise InputError(
            f"Missing input {name}: found no {parquet_name} or {text_name} in {self.folder.path}"
        )

    def _files_of(self, name: str) -> list[str]:
        return list(
            filter(
                self.folder.has, [f"{name}.parquet", f"{name}.{TABLES[name].suffix}"]
            )
        )

    def _code_of(self, state: str) -> str:
        state_row = self._load("state_codes").filter(col("state") == state).first()
        if state_row is None:
            raise InputError(f"State {state!r} is not in state_codes")
        return state_row.state_code

    def _load(self, name: str) -> DataFrame:
        if name in _REGISTRY_BY_FEED:
            return select_registry_columns(self.raw(name), _REGISTRY_BY_FEED[name])
        return select_declared_columns(self.raw(name), name)

    def _within_state(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        if self.state is None:
            return df
        if spec.state_key:
            return df.filter(col(spec.state_key) == self.state)
        if spec.code_key:
            return df.filter(col(spec.code_key).startswith(self._state_code))
        return df


class IncrementalSource:
    """A streaming source over an input table that receives new Parquet files over time.

    The schema is inferred from the initial files, and columns are resolved and validated as in a
    batch read. Registry feeds keep their raw columns for :func:`select_registry_columns`.
    """

    def __init__(self, inputs: Inputs, name: str):
        self._spark = inputs.spark
        self._folder = inputs.folder
        self._name = name
        self._typed = f"{name}.parquet"
        if not self._folder.has(self._typed):
            raise InputError(
                f"Missing input {name}: found no {self._typed} in {self._folder.path}"
            )
        existing_df = self._listed()
        self._schema = (
            inputs.raw(name) if existing_df.inputFiles() else existing_df
        ).schema
        self._checked: set[str] = set()

    def stream(self, max_bytes_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over existing and newly arriving files."""
        # The file source needs a directory or a glob; the braces turn a single file into a glob.
        # The default maxFileAge would skip files more than a week older than the newest one.
        df = (
            self._spark.readStream.schema(self._schema)
            .option("maxBytesPerTrigger", max_bytes_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(f"{escape_glob(self._folder.path)}/{{{self._typed}}}")
        )
        return (
            df
            if self._name in _REGISTRY_BY_FEED
            else select_declared_columns(df, self._name)
        )

    def check_new_files(self) -> None:
        """Raise :class:`InputError` if a new file has renamed columns that would be read as null.

        Only Parquet footers are read. Files are checked individually only if their merged schema
        differs from the stream's. A file may add columns (ignored) or omit columns (read as null),
        but doing both is treated as a rename.
        """
        new_files = sorted(set(self._listed().inputFiles()) - self._checked)
        expected = {column.lower() for column in self._schema.names}
        if new_files and self._columns_of(*new_files) != expected:
            columns_per_file = map_concurrently(
                self._spark, self._columns_of, new_files
            )
            for file, columns in zip(new_files, columns_per_file, strict=True):
                if (unexpected := columns - expected) and (
                    missing := expected - columns
                ):
                    raise InputError(
                        f"{file} has {sorted(unexpected)} in place of {sorted(missing)}"
                    )
        self._checked.update(new_files)

    def _listed(self) -> DataFrame:
        reader = self._spark.read.schema(TABLES[self._name].schema)
        return reader.parquet(self._folder / self._typed)

    def _columns_of(self, *uris: str) -> set[str]:
        paths = [escape_glob(unquote(uri)) for uri in uris]
        return set(
            map(str.lower, self._spark.read.parquet(*paths, mergeSchema=True).columns)
        )


def select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select and cast an input table's declared columns. Values that fail to cast become null.

    Columns are matched by name, ignoring case and word separators.
    """
    spec = TABLES[name]
    declared_names = {column.replace("_", ""): column for column in spec.columns}
    source_names = clean_column_names(df.columns)
    df = _rename_columns(
        df,
        [
            declared_names.get(column.replace("_", ""), column)
            for column in source_names
        ],
    )
    require_columns(df, spec.required, name)
    if spec.layouts and not any(
        set(layout) <= set(df.columns) for layout in spec.layouts
    ):
        raise InputError(f"{name} has none of the known column layouts: {spec.layouts}")
    return _project(
        df, {column: (column, dtype) for column, dtype in spec.columns.items()}
    )


def select_registry_columns(feed_df: DataFrame, registry: Registry) -> DataFrame:
    """Select a feed's fields as raw strings under their standard names, plus its arrival columns.

    Each field maps to the first of its candidate headers present in the feed, even where that
    column is null. Only the CCN, the state and the registry's locator field are required.
    """
    feed_df = _rename_columns(feed_df, clean_column_names(feed_df.columns))
    header_by_field = {
        field: find_first_match(field.headers, feed_df.columns)
        for field in registry.fields
    }
    for field in (CCN, STATE, registry.locator):
        if header_by_field[field] is None:
            raise InputError(
                f"{registry.feed} has no {field.name} column; expected one of {field.headers}"
            )
    dtypes = TABLES[registry.feed].columns
    field_mapping = {
        field.name: (header, "string") for field, header in header_by_field.items()
    }
    arrival_mapping = {
        name: (name, dtypes[name])
        for name in ARRIVAL_COLUMNS
        if name in feed_df.columns
    }
    return _project(feed_df, field_mapping | arrival_mapping)


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df if names == df.columns else df.toDF(*names)


def _project(df: DataFrame, mapping: dict[str, tuple[str | None, str]]) -> DataFrame:
    """Select columns from a ``{name: (source, dtype)}`` mapping. Missing sources become null."""
    source_dtypes = dict(df.dtypes)

    def build_expr(name: str, source: str | None, dtype: str) -> str:
        # A redundant cast or alias can prevent Spark from reusing this scan across plans.
        if source == name and source_dtypes.get(source) == dtype:
            return name
        return f"try_cast({source if source in source_dtypes else 'NULL'} AS {dtype}) AS {name}"

    return df.selectExpr(
        *[build_expr(name, *source_spec) for name, source_spec in mapping.items()]
    )
