"""Load a mixed delivery of CSV records into the tables they are for.

Every record is one line of text, so the lines are split and typed by column expressions; nothing is
written out to be read again as a file. A line's fate depends on the tables (is the key new, does the
reference exist) and on other lines (a loan may come before its borrower). Key and reference checks
look up only the values that the delivery mentions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.quality import CHECKED_TABLES, FOREIGN_KEYS
from lendwise.schema import KEYS, RAW_SCHEMAS
from lendwise.session import materialize

# A field after its comma: quoted with inner quotes doubled, or free of quotes and commas.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _number_text(places: int) -> str:
    return r"\A[+-]?[0-9]+" + (rf"(?:\.[0-9]{{1,{places}}})?" if places else "") + r"\z"


def typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; NULL if it isn't written exactly as that type's values are delivered."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        pattern = DATE_TEXT
    elif isinstance(kind, T.TimestampType):
        pattern = TIME_TEXT
    else:
        pattern = _number_text(kind.scale if isinstance(kind, T.DecimalType) else 0)
    return F.when(text.rlike(pattern), text.try_cast(kind))


def _field(position: int) -> Column:
    return F.get(F.col("_fields"), F.lit(position))


def split_lines(lines: DataFrame) -> DataFrame:
    """The lines with ``_fields`` (unquoted texts, empty ones NULL) and ``Reason``: the first of
    'table', 'columns' and 'type' that keeps a line from being a record of its table."""
    line = F.concat(F.lit(","), F.col("Line"))

    def unquoted(field: Column) -> Column:
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))

    known = F.coalesce(F.col("Table_Name").isin(*CHECKED_TABLES), F.lit(False))
    width, misfit = F.lit(None).cast("int"), F.lit(False)
    for table in CHECKED_TABLES:
        fields = RAW_SCHEMAS[table].fields
        broken = F.lit(False)
        for position, field in enumerate(fields):
            text = _field(position)
            broken = broken | (text.isNotNull() & typed(text, field.dataType).isNull())
        width = F.when(F.col("Table_Name") == table, len(fields)).otherwise(width)
        misfit = F.when(F.col("Table_Name") == table, broken).otherwise(misfit)
    well_formed = F.coalesce(line.rlike(rf"\A(?:{FIELD})++\z"), F.lit(False))
    return lines.withColumn("_fields", F.transform(F.regexp_extract_all(line, F.lit(FIELD)), unquoted)).withColumn(
        "Reason",
        F.when(~known, "table").when(~well_formed | (F.size("_fields") != width), "columns").when(misfit, "type"),
    )


def records(lines: DataFrame, table: str) -> DataFrame:
    """The split lines of ``table`` as its typed rows, with their ``Line_ID``."""
    columns = [typed(_field(i), f.dataType).alias(f.name) for i, f in enumerate(RAW_SCHEMAS[table].fields)]
    return lines.filter(F.col("Table_Name") == table).select("Line_ID", *columns)


def _mentioned(present: DataFrame, wanted: DataFrame) -> DataFrame:
    """The values of the one-column frame ``wanted`` that ``present`` holds, each once."""
    column = wanted.columns[0]
    return present.select(F.col(present.columns[0]).alias(column)).join(wanted.distinct(), column, "left_semi").distinct()


def _fresh(rows: DataFrame, key: str, target: DataFrame) -> DataFrame:
    """Rows whose key is set, not in ``target`` and on no earlier line."""
    keyed = rows.filter(F.col(key).isNotNull())
    # One line per key, found by its number: a key repeated on many lines gathers nowhere.
    first = keyed.groupBy(key).agg(F.min("Line_ID").alias("Line_ID"))
    new = first.join(_mentioned(target.select(key), first.select(key)), key, "left_anti")
    return keyed.join(new.select("Line_ID"), "Line_ID", "left_semi")


def load_extracts(
    lines: DataFrame, tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Decide every line's fate against the current ``tables``.

    Returns one row per line (Line_ID, Table_Name, Status 'loaded' or 'rejected', Reason) and the
    rows to append per table.
    """
    split = materialize(split_lines(lines))
    sound = split.filter(F.col("Reason").isNull())
    loaded: dict[str, DataFrame] = {}
    fates = []
    # Parents come before their children, so a reference can be checked against loaded lines.
    for table in CHECKED_TABLES:
        fresh = _fresh(records(sound, table), KEYS[table], tables[table])
        kept = fresh
        for child, column, parent in FOREIGN_KEYS:
            if child == table:
                key = KEYS[parent]
                present = tables[parent].select(key).unionByName(loaded[parent].select(key))
                kept = kept.join(_mentioned(present, fresh.select(column)), column, "left_semi")
        loaded[table] = materialize(kept.select("Line_ID", *RAW_SCHEMAS[table].names))
        fates.append(fresh.select("Line_ID", F.lit("reference").alias("_fate")))
        fates.append(loaded[table].select("Line_ID", F.lit("loaded").alias("_fate")))
    stages = fates[0]
    for fate in fates[1:]:
        stages = stages.unionByName(fate)
    # 'loaded' sorts before 'reference', so the smallest is how far a line came.
    reached = stages.groupBy("Line_ID").agg(F.min("_fate").alias("_fate"))
    reason = F.coalesce(F.col("Reason"), F.nullif(F.coalesce("_fate", F.lit("key")), F.lit("loaded")))
    report = (
        split.select("Line_ID", "Table_Name", "Reason")
        .join(reached, "Line_ID", "left")
        .withColumn("Reason", reason)
        .withColumn("Status", F.when(F.col("Reason").isNull(), "loaded").otherwise("rejected"))
        .select("Line_ID", "Table_Name", "Status", "Reason")
    )
    return report, {table: rows.drop("Line_ID") for table, rows in loaded.items()}
