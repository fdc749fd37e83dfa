"""Bronze: one flat JSON document per row, a folder of JSON Lines per table.

The document store of a deployment can be any Spark data source that holds
JSON-like records (``format`` and ``options`` pass through); the default is
JSON Lines files, which need no connector. They are compressed, because every
document repeats its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.missing import normalize_missing

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "compression": "gzip"}


def rows_to_documents(df: DataFrame) -> DataFrame:
    """One JSON object text per row, keyed by column name.

    NULL cells stay as explicit ``null`` values, so every key is present.
    """
    return df.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("doc"))


def typed_bronze(raw_text: DataFrame, schema: T.StructType) -> DataFrame:
    """Map a raw all-text table to bronze values.

    Missing tokens become NULL (no trimming), then each declared column is
    cast by name; NaN in a number becomes NULL. Text that is no number in a
    number column fails the load. Columns that are not declared follow as text.
    """
    cleaned = normalize_missing(raw_text)
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if not isinstance(field.dataType, T.StringType):
            number = c.try_cast(field.dataType)
            problem = F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), c)
            c = F.when(c.isNull() | number.isNotNull(), number).otherwise(F.raise_error(problem))
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                c = F.nanvl(c, F.lit(None).cast(field.dataType))
        out.append(c.alias(field.name))
    declared = set(schema.fieldNames())
    return cleaned.select(*out, *[c for c in cleaned.columns if c not in declared])


def bronze_path(bronze_dir: str, name: str) -> str:
    return f"{bronze_dir.rstrip('/')}/{name}"


def write_documents(df: DataFrame, path: str, fmt: str = "json",
                    options: dict[str, str] | None = None) -> None:
    """Replace a collection with one document per row, NULL fields included."""
    opts = dict(JSON_WRITE_OPTIONS) if fmt == "json" else {}
    opts.update(options or {})
    df.write.mode("overwrite").format(fmt).options(**opts).save(path)


def scan_documents(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Read a collection under a declared schema.

    Fields absent from a document read as NULL and extra fields are ignored.
    Always pass a schema: an empty collection has none to infer.
    """
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
