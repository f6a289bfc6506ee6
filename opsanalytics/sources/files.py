"""File sources and sinks: headed CSV extracts, JSON lines and report exports."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsanalytics.functions.dates import parse_mixed_date
from opsanalytics.operators.relational import normalize_headers, q
from opsanalytics.operators.reshape import typed_value
from opsanalytics.session import move_path, path_exists
from opsanalytics.sources.tables import write_table

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "FAILFAST"}


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted CSV value runs over a line's end: some line then holds an odd number of quotes."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = False,
             line_breaks: bool | None = None) -> DataFrame:
    """Headed CSV with quoted commas and doubled quotes; a leading byte-order mark is dropped.

    Without ``schema`` every column is text unless ``infer`` is set, because
    identifiers with leading zeros look numeric.  A large file is split over
    many tasks unless quoted values hold line breaks.  Say in ``line_breaks``
    whether they do; otherwise the file is read once more to find out.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, path)
    reader = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One nested JSON record per line, in a single read of the files.

    With ``schema``, its fields are columns; a value is read as its field's type
    even where records differ (``typed_value``).  Without it, each record is
    one variant in the column ``record``.
    """
    records = spark.read.option("singleVariantColumn", "record").json(path)
    return records if schema is None else records.select(typed_value(F.col("record"), schema).alias("record")).select("record.*")


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a result with a header row and no index column, in parallel part files."""
    if fmt == "csv":
        df.write.mode("overwrite").options(header="true", quote='"', escape='"').csv(path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unsupported report format {fmt!r}")


def table_name_for(file_name: str) -> str:
    """Table name from a file name: the stem with spaces and hyphens turned into '_'."""
    stem = file_name.rsplit(".", 1)[0]
    return stem.replace(" ", "_").replace("-", "_")


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> list[str]:
    """File names directly inside ``folder`` ending with ``suffix`` (via the cluster file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isFile()]
    return sorted(n for n in names if n.lower().endswith(suffix) and not n.startswith("~"))


@dataclass
class LoadStatus:
    file_name: str
    table_name: str
    row_count: int | None
    ok: bool
    error: str | None


LOAD_STATUS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def clean_extract(df: DataFrame, date_cols: Iterable[str]) -> DataFrame:
    """Normalise headers, then parse the listed date columns that are present."""
    cleaned = normalize_headers(df)
    present = [c for c in date_cols if c in cleaned.columns]
    return cleaned.withColumns({c: parse_mixed_date(q(c)) for c in present})


def load_csv_folder(spark: SparkSession, folder: str, target_root: str, date_cols: Iterable[str] = (),
                    schemas: Mapping[str, T.StructType] | None = None, parallel_files: int = 4,
                    line_breaks: bool | None = None) -> DataFrame:
    """Load every ``.csv`` in ``folder`` into its own Parquet table below ``target_root``.

    Each file is read, cleaned and written by Spark; up to ``parallel_files``
    files run as concurrent jobs.  A table of the same name is replaced once the
    new one is complete; the earlier one moves to ``_replaced`` below ``target_root``.
    A failing file is recorded and the rest go on; files that would fill the same
    table all fail.  Returns one status row per file.
    """
    date_cols, root, names = list(date_cols), target_root.rstrip("/"), list_files(spark, folder)
    claims = Counter(table_name_for(name).lower() for name in names)

    def load(name: str) -> LoadStatus:
        table, run = table_name_for(name), uuid.uuid4().hex
        try:
            if claims[table.lower()] > 1:
                raise ValueError(f"several files would fill table {table}")
            raw = read_csv(spark, f"{folder.rstrip('/')}/{name}", (schemas or {}).get(table), line_breaks=line_breaks)
            rows = write_table(clean_extract(raw, date_cols), f"{root}/_loading/{table}-{run}").count()
            if path_exists(spark, f"{root}/{table}"):
                move_path(spark, f"{root}/{table}", f"{root}/_replaced/{table}-{run}")
            move_path(spark, f"{root}/_loading/{table}-{run}", f"{root}/{table}")
            return LoadStatus(name, table, rows, True, None)
        except Exception as exc:  # record the failure, keep loading the other files
            return LoadStatus(name, table, None, False, f"{type(exc).__name__}: {exc}"[:2000])

    with ThreadPoolExecutor(max_workers=max(1, parallel_files)) as pool:
        statuses = list(pool.map(load, names))
    return spark.createDataFrame([tuple(s.__dict__.values()) for s in statuses], LOAD_STATUS_SCHEMA)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Tag rows with the name of the file they were read from."""
    return df.withColumn(name, F.try_url_decode(F.col("_metadata.file_name")))
