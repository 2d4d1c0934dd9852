"""Lossless readers and writers for the agencies' file formats."""

from __future__ import annotations

import csv
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, transform, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from platewatch.functions.columns import select_exprs, union_all
from platewatch.storage import files
from platewatch.storage.tables import Schema, to_ddl, empty_table

RECORDS_PER_DOCUMENT = 1000
FILE_PATH = "_file_path"


@dataclass(frozen=True)
class FileFormat(ABC):
    """Base file format. Fields resolve by schema name or agency alias at any depth; missing fields are null."""

    agency_names: Mapping[str, str] = field(
        default_factory=dict, kw_only=True, repr=False
    )

    @abstractmethod
    def write(self, df: DataFrame, path: str, compression: str | None = None) -> None:
        """Write the DataFrame, overwriting existing output. Compressed files are decompressed automatically on read."""

    @abstractmethod
    def read_with_paths(
        self, spark: SparkSession, path: str, schema: Schema
    ) -> DataFrame:
        """Read a file or directory with a ``FILE_PATH`` column, preserving record order within each file."""

    def read(self, spark: SparkSession, path: str, schema: Schema) -> DataFrame:
        """Read a file or directory into a single DataFrame."""
        return self.read_with_paths(spark, path, schema).drop(FILE_PATH)

    def _spellings(self, name: str) -> list[str]:
        return [name, self.agency_names[name]] if name in self.agency_names else [name]


@dataclass(frozen=True)
class Csv(FileFormat):
    """CSV with quotes escaped by doubling. An unquoted empty field is null; a quoted one is an empty string.

    With a header, the columns and their order may vary between files.
    Without a header, lines must end in a line feed, and a leading U+FEFF is treated as a byte order mark.
    """

    header: bool = True

    def _options(self) -> dict[str, str | bool]:
        options = {
            "header": self.header,
            "escape": '"',
            # With the default value, the reader drops NUL characters from quoted fields.
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        # The reader infers the line separator from the first line break, which without a header may be inside a field.
        return options if self.header else {**options, "lineSep": "\n"}

    def write(self, df: DataFrame, path: str, compression: str | None = None) -> None:
        df.write.mode("overwrite").options(**self._options()).csv(
            path, compression=compression
        )

    def read_with_paths(
        self, spark: SparkSession, path: str, schema: Schema
    ) -> DataFrame:
        if not self.header:
            return self._read_layout(spark, path, schema, list(schema))
        paths_by_header = _files_by_header(spark, path)
        dfs = [
            self._read_layout(spark, path, schema, next(csv.reader([header])))
            for header in paths_by_header
        ]
        if len(dfs) > 1:
            dfs = [
                df.filter(col(FILE_PATH).isin(paths))
                for df, paths in zip(dfs, paths_by_header.values())
            ]
        return union_all(dfs or [empty_table(spark, {**schema, FILE_PATH: "string"})])

    def _read_layout(
        self, spark: SparkSession, path: str, schema: Schema, headers: list[str]
    ) -> DataFrame:
        read_schema = {f"_cell{index}": "string" for index in range(len(headers))}
        column_exprs = {}
        raw_col_by_header = {
            header.strip(): raw_col
            for header, raw_col in reversed(list(zip(headers, read_schema)))
        }
        for name, data_type in schema.items():
            raw_col = next(
                filter(None, map(raw_col_by_header.get, self._spellings(name))), None
            )
            column_exprs[name] = raw_col or f"CAST(NULL AS {data_type})"
            if raw_col:
                read_schema[raw_col] = data_type
        # By default the reader also parses "" as null. A unique nullValue sentinel keeps the two distinct.
        options = {
            **self._options(),
            "multiLine": True,
            "nullValue": uuid.uuid4().hex,
            "recursiveFileLookup": True,
        }
        df = spark.read.schema(to_ddl(read_schema)).options(**options).csv(path)
        return select_exprs(df, **column_exprs, **{FILE_PATH: "_metadata.file_path"})


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header line. Spark only lists the files, since a scan cannot stop after the first line."""
    input_files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    paths_by_header = defaultdict(list)
    for file_path, header in files.read_first_lines(spark, input_files).items():
        paths_by_header[header].append(file_path)
    return paths_by_header


@dataclass(frozen=True)
class JsonDocuments(FileFormat):
    """JSON files that each contain one array of records, at the top level or under the ``wrapper`` key."""

    wrapper: str | None = None

    def write(self, df: DataFrame, path: str, compression: str | None = None) -> None:
        """Write records as JSON documents, batching within each partition to avoid a shuffle."""
        prefix, suffix = (f'{{"{self.wrapper}":[', "]}") if self.wrapper else ("[", "]")

        def build_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = batch.column(0).to_numpy(zero_copy_only=False)
                for start in range(0, len(records), RECORDS_PER_DOCUMENT):
                    body = ",".join(records[start : start + RECORDS_PER_DOCUMENT])
                    yield pa.record_batch({"document": [prefix + body + suffix]})

        records = df.selectExpr(
            """to_json(struct(*), map('timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))"""
        )
        documents = records.mapInArrow(build_documents, "document string")
        documents.write.mode("overwrite").option("maxRecordsPerFile", 1).text(
            path, compression=compression
        )

    def read_with_paths(
        self, spark: SparkSession, path: str, schema: Schema
    ) -> DataFrame:
        """Read records with their ``FILE_PATH``. A malformed file fails the job rather than dropping records."""
        target_schema = StructType.fromDDL(to_ddl(schema))
        read_schema = self._under_both_names(target_schema)
        reader = spark.read.options(
            multiLine=True, mode="FAILFAST", recursiveFileLookup=True
        )
        file_path_expr = f"_metadata.file_path AS {FILE_PATH}"
        if self.wrapper:
            # A wrapped array is read as a single row; a top-level array is read as one row per record.
            raw_df = reader.schema(
                StructType(
                    [StructField(self.wrapper, ArrayType(read_schema)), *read_schema]
                )
            ).json(path)
            is_record = " OR ".join(f"{name} IS NOT NULL" for name in read_schema.names)
            singleton_array = f"CASE WHEN {is_record} THEN array(struct({', '.join(read_schema.names)})) END"
            records = raw_df.selectExpr(
                file_path_expr, f"inline(coalesce({self.wrapper}, {singleton_array}))"
            )
        else:
            records = (
                reader.schema(read_schema).json(path).selectExpr(file_path_expr, "*")
            )
        return records.select(*self._declared_fields(col, target_schema), FILE_PATH)

    def _under_both_names(self, data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(self._under_both_names(data_type.elementType))
        if isinstance(data_type, StructType):
            types = {f.name: self._under_both_names(f.dataType) for f in data_type}
            return StructType(
                [
                    StructField(alias, types[name])
                    for name in types
                    for alias in self._spellings(name)
                ]
            )
        return data_type

    def _declared_fields(
        self, get_field: Callable[[str], Column], schema: StructType
    ) -> list[Column]:
        resolved_cols = (
            coalesce(*map(get_field, self._spellings(name))) for name in schema.names
        )
        return [
            self._as_declared(column, f.dataType).alias(f.name)
            for column, f in zip(resolved_cols, schema)
        ]

    def _as_declared(self, column: Column, target_type: DataType) -> Column:
        if self._under_both_names(target_type) == target_type:
            return column
        if isinstance(target_type, ArrayType):
            return transform(
                column,
                lambda element: self._as_declared(element, target_type.elementType),
            )
        return when(
            column.isNotNull(),
            struct(*self._declared_fields(column.getField, target_type)),
        )


# File format of each feed, with warehouse field names mapped to agency field names where they differ.
SOURCE_FORMATS: dict[str, FileFormat] = {
    "fda_enforcement": JsonDocuments("results"),
    "fsis_recalls": Csv(agency_names={"recall_class": "class"}),
    "fsis_sheets": Csv(header=False),
    "rasff_hist": Csv(
        agency_names={
            "reference": "REFERENCE",
            "date_text": "Date",
            "product_type": "Type",
            "product_category": "product category",
            "action_taken": "Action taken",
            "distribution_status": "distribution status",
            "hazard_category": "hazard category",
            "substance_finding": "substance/finding",
        }
    ),
    "rasff_current": Csv(agency_names={"date_text": "date", "product_type": "type"}),
    "uk_alerts": JsonDocuments(
        "items",
        agency_names={
            "short_title": "shortTitle",
            "alert_url": "alertURL",
            "alert_types": "type",
            "product_details": "productDetails",
            "product_name": "productName",
            "risk_statement": "riskStatement",
        },
    ),
    "cdc_outbreaks": JsonDocuments(
        agency_names={"onset_year": "year", "onset_month": "month"}
    ),
    "adverse_reports": JsonDocuments("results"),
}
