"""Reading clinic extracts under their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DateType, DecimalType, IntegerType, LongType, ShortType, StringType, TimestampNTZType,
)

from clinicflow.sources.schemas import CODE_COLUMNS, JOB_SCHEMAS, SOURCE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of one extract: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def table_files(base: str, name: str) -> str:
    """Pattern that only the extract ``<base>/<name>.parquet`` matches, whether it is one file or a folder of files.

    Streams need it: they read folders and patterns, but not the path of a single file.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def widens(stored: DataType, declared: DataType) -> bool:
    """Whether every value of the ``stored`` type is read as the ``declared`` one without loss."""
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return declared.scale >= stored.scale and declared.precision - declared.scale >= stored.precision - stored.scale
    if isinstance(declared, LongType):
        return isinstance(stored, (ByteType, ShortType, IntegerType, LongType))
    return stored == declared or (isinstance(stored, DateType) and isinstance(declared, TimestampNTZType))


def check_schema(spark: SparkSession, base: str, name: str) -> None:
    """Fail when the stored columns cannot take the declared types.

    Only the Parquet footer is read.  Every declared column must be present
    with the declared type, or one that widens to it without loss.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(base, name)).schema.fields}
    problems = []
    for field in SOURCE_SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not widens(stored[field.name], field.dataType):
            problems.append(f"{field.name}: stored {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"extract {name} does not match its declared schema: " + "; ".join(problems))


def read_source(spark: SparkSession, base: str, name: str, clean: bool = False) -> DataFrame:
    """Read one extract under its declared schema; optionally clean its text."""
    schema = SOURCE_SCHEMAS.get(name) or JOB_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return clean_text(df) if clean else df


def clean_text(df: DataFrame) -> DataFrame:
    """Trim every text value, turn empty text into NULL and upper-case codes.

    Non-text columns pass through unchanged; no row is dropped.
    """
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            trimmed = F.trim(c)
            if field.name in CODE_COLUMNS:
                trimmed = F.upper(trimmed)
            c = F.when(trimmed != F.lit(""), trimmed)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def latest_versions(df: DataFrame, key: str, order: list[str], columns: Sequence[str] = ()) -> DataFrame:
    """Keep, per ``key``, the row that is greatest by ``order`` then by all other columns.

    One ``max(struct)`` aggregate, so versions combine before the shuffle and no
    window is needed.  NULL sorts lowest; exact repeats collapse into one row.
    With ``columns``, only these are returned, and columns that can't influence
    them are neither read nor shuffled; the chosen version stays the same.
    """
    others = [c for c in df.columns if c != key and c not in order]
    if columns:
        # The greatest row's first values don't depend on the columns after them.
        others = others[: max((k + 1 for k, c in enumerate(others) if c in columns), default=0)]
    packed = F.struct(*[F.col(c) for c in order + others])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("_latest"))
        .select(*[F.col(key) if c == key else F.col(f"_latest.{c}").alias(c) for c in columns or df.columns])
    )


def latest_appointments(appointments: DataFrame, *columns: str) -> DataFrame:
    """Current version of every appointment in the change feed (all columns, or only ``columns``).

    The greatest ``updated_date`` wins; ties go to the greatest
    ``created_date``, then the greatest status text (NULL lowest).
    """
    return latest_versions(appointments, "appointment_id", ["updated_date", "created_date", "status"], columns)


@dataclass
class Sources:
    """The twelve clinic source tables as DataFrames."""

    specialties: DataFrame
    insurance_plans: DataFrame
    services: DataFrame
    patients: DataFrame
    providers: DataFrame
    patient_insurance: DataFrame
    appointments: DataFrame
    visits: DataFrame
    visit_services: DataFrame
    visit_diagnoses: DataFrame
    bills: DataFrame
    visit_documents: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str, clean: bool = True) -> "Sources":
        """Read every extract below ``base``; cleaned unless ``clean`` is false."""
        return cls(**{f.name: read_source(spark, base, f.name, clean) for f in fields(cls)})

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changes: DataFrame) -> "Sources":
        data = self.as_dict()
        data.update(changes)
        return Sources(**data)
