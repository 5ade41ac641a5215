"""Copies of a bundle for others: cleaned and typed, or without personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import NULL_WORDS_CSV, finite_or_null, parse_datetime, parse_number, utrim
from .frames import col_of, union_all

#: Text columns that hold amounts or times.
AMOUNTS = {("purchases", "amount")}
TIMES = {("customers", "created_at"), ("payments", "paid_at")}

HIDDEN = "[REDACTED]"
#: Columns with names of people, hidden besides those in the personal role.
PEOPLE = (("customers", "customer_name"), ("staffs", "first_name"), ("staffs", "last_name"))
#: E-mail addresses. A match starts where a run of address characters starts, so long words are read once.
_MAIL = r"(?:(?<![\p{L}0-9._%+-])|\G)[\p{L}0-9._%+-]++@[\p{L}0-9.-]+\.\p{L}{2,}"
#: Social security, phone and card numbers.
_NUMBER = (r"(?<![0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}"
           r"|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])")


def without_contacts(text: Column) -> Column:
    """Text with e-mail addresses and phone, card and social security numbers hidden."""
    return F.regexp_replace(F.regexp_replace(text, _MAIL, HIDDEN), _NUMBER, HIDDEN)


def _redacted_cell(field: T.StructField, hidden: set[str]) -> Column:
    cell = col_of(field.name)
    if field.name == "id" or field.name.endswith("_id"):
        return cell
    if field.name in hidden:
        return F.when(cell.isNotNull(), F.lit(HIDDEN))
    return without_contacts(cell) if isinstance(field.dataType, T.StringType) else cell


def redacted(table: DataFrame, hidden: set[str]) -> DataFrame:
    """``table`` with the ``hidden`` columns covered and contacts cut out of all other text. Ids stay, so that tables still join."""
    return table.select(*[_redacted_cell(field, hidden).alias(field.name) for field in table.schema.fields])


def _report(counts: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per column from one row with a struct of figures for each."""
    rows = F.array(*[F.struct(F.lit(c).alias("column"), col_of(c).alias("figures")) for c in columns])
    return counts.select(F.inline(rows)).select(F.lit(name).alias("table"), "column", "figures.*")


def redaction_report(table: DataFrame, name: str, hidden: set[str]) -> DataFrame:
    """Per column of ``table``: its values, how many of them :func:`redacted` changes, and whether there are any."""
    figures = []
    for field in table.schema.fields:
        old, new = col_of(field.name), _redacted_cell(field, hidden)
        text = isinstance(field.dataType, T.StringType) or field.name in hidden
        changed = F.count_if(old.cast("string") != new.cast("string")) if text else F.lit(0).cast("long")
        figures.append(F.struct((changed > 0).alias("sensitive"), F.count(old).alias("values"), changed.alias("redacted")).alias(field.name))
    return _report(table.agg(*figures), name, table.columns)


def cleaned(table: DataFrame, name: str) -> DataFrame:
    """Each different row of ``table`` once, every column as a struct: ``value`` (cleaned), ``emptied`` (a null
    word, NaN or an infinity became null) and ``unread`` (raw text that is no amount or time, though it should be).

    Text is trimmed; null words are empty text, null, none, nan, na and n/a in any case. Amounts may have a
    leading dollar sign and thousands separators.
    """
    cells = []
    for field in table.schema.fields:
        cell = value = col_of(field.name)
        unread = F.lit(None).cast("string")
        if isinstance(field.dataType, T.StringType):
            text = utrim(cell)
            value = text = F.when((text != "") & ~F.lower(text).isin(*NULL_WORDS_CSV), text)
            if (name, field.name) in AMOUNTS:
                value = parse_number(F.regexp_replace(F.regexp_replace(text, r"^\$", ""), ",", ""))
            elif (name, field.name) in TIMES:
                value = parse_datetime(text)
            unread = F.when(text.isNotNull() & value.isNull(), cell)
            if (name, field.name) in AMOUNTS:
                value = finite_or_null(value)
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = finite_or_null(cell)
        emptied = cell.isNotNull() & value.isNull() & unread.isNull()
        cells.append(F.struct(value.alias("value"), emptied.alias("emptied"), unread.alias("unread")).alias(field.name))
    return table.dropDuplicates().select(*cells)


def clean_values(clean: DataFrame) -> DataFrame:
    """The typed table of :func:`cleaned` rows."""
    return clean.select(*[col_of(c)["value"].alias(c) for c in clean.columns])


def quarantine(clean: DataFrame, name: str) -> DataFrame:
    """``table``, ``row_id`` (first column as text), ``column`` and ``raw`` of every value that couldn't be read."""
    row_id = col_of(clean.columns[0])["value"].cast("string").alias("row_id")
    read_as = [c for table, c in sorted(AMOUNTS | TIMES) if table == name and c in clean.columns]
    return union_all([clean.where(col_of(c)["unread"].isNotNull()).select(
        F.lit(name).alias("table"), row_id, F.lit(c).alias("column"), col_of(c)["unread"].alias("raw"))
        for c in read_as or clean.columns[:1]])


def cleaning_report(clean: DataFrame, name: str) -> DataFrame:
    """Per column of the cleaned table: type, rows, nulls, and values emptied and quarantined."""
    figures = [F.struct(F.lit(field.dataType["value"].dataType.simpleString()).alias("data_type"), F.count(F.lit(1)).alias("rows"),
                        F.count_if(col_of(field.name)["value"].isNull()).alias("nulls"),
                        F.count_if(col_of(field.name)["emptied"]).alias("emptied"),
                        F.count(col_of(field.name)["unread"]).alias("quarantined")).alias(field.name)
               for field in clean.schema.fields]
    return _report(clean.agg(*figures), name, clean.columns)
