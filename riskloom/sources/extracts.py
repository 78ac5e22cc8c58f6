"""Headed CSV extracts: good records typed, malformed ones set aside as they were received.

Text may hold quote marks, separators and line breaks, so one file can't be split; deliver large
extracts as a folder of files, each with the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quote marks within text are doubled, and everything else in it stays as it is.
FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "nullValue": ""}
#: With the offset, so that a reader's time zone doesn't matter.
INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MISSING_FIELD, EXTRA_FIELD, BAD_NUMBER, BAD_TIME = "missing_field", "extra_field", "bad_number", "bad_time"
REASON, RECORD = "reject_reason", "record"


def as_strings(df: DataFrame) -> DataFrame:
    """Every column as the text that an extract holds for it; NULL and NaN are empty fields."""
    def written(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return F.date_format(value, INSTANT)
        if isinstance(field.dataType, T.DoubleType):
            value = F.when(~F.isnan(value), value)
        return value.cast("string")

    return df.select(*(written(f).alias(f.name) for f in df.schema.fields))


def write_extract(df: DataFrame, path: str) -> None:
    """Write the rows to a new folder of headed CSV files, which :func:`read_extract` reads back equal.

    Empty text comes back as NULL and NaN as NULL.
    """
    as_strings(df).write.options(header=True, **FORMAT).csv(path)


def _reason(schema: T.StructType) -> Column:
    """Why a record is malformed, or NULL. Quoted parts are cut out before separators are counted."""
    plain = F.regexp_replace(RECORD, '"[^"]*"', "")
    fields = F.length(plain) - F.length(F.regexp_replace(plain, ",", "")) + 1
    unread = {kind: F.lit(False) for kind in (BAD_NUMBER, BAD_TIME)}
    for field in schema.fields:
        if not isinstance(field.dataType, T.StringType):
            kind = BAD_NUMBER if isinstance(field.dataType, T.NumericType) else BAD_TIME
            unread[kind] |= F.col(field.name).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull()
    wrong = F.when(fields < len(schema), F.lit(MISSING_FIELD)).otherwise(F.lit(EXTRA_FIELD))
    return F.when(F.col(RECORD).isNotNull(), wrong).when(unread[BAD_NUMBER], F.lit(BAD_NUMBER)).when(unread[BAD_TIME], F.lit(BAD_TIME))


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per record: the typed columns of ``schema``, ``reject_reason`` and ``record``.

    A malformed record has NULL in all typed columns, its reason, and in ``record`` the text received.
    A file whose header differs from the schema's names ends in an error.
    """
    strings = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema.fields), T.StructField(RECORD, T.StringType())])
    options = {"header": True, "multiLine": True, "enforceSchema": False, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, **FORMAT}
    rows = spark.read.schema(strings).options(**options).csv(path).withColumn(REASON, _reason(schema))
    good = F.col(REASON).isNull()
    typed = [F.when(good, F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema.fields]
    received = F.coalesce(RECORD, F.to_csv(F.struct(*schema.names), FORMAT))
    return rows.select(*typed, REASON, F.when(~good, received).alias(RECORD))
