"""The table registry: declared columns, keys and deletion rule of each managed table."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

# Declared type names and their Spark types.
SPARK_TYPES = {"int": LongType(), "float": DoubleType(), "datetime": TimestampType(), "string": StringType()}


@dataclass
class TableEntry:
    name: str
    table: str
    type: str
    deletion_strategy: str
    primary_keys: list[str]
    columns: list[dict]
    display_name: str = ""
    date_column: str | None = None
    category_column: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c["name"] for c in self.columns]

    def visible_columns(self) -> list[str]:
        return [c["name"] for c in self.columns if not c.get("is_hidden")]

    def schema(self, raw_dates: bool = False) -> StructType:
        """Declared columns as a Spark schema; ``raw_dates`` keeps datetime columns as text."""
        fields = []
        for c in self.columns:
            t = StringType() if (raw_dates and c["type"] == "datetime") else SPARK_TYPES[c["type"]]
            fields.append(StructField(c["name"], t, True))
        return StructType(fields)


class Registry:
    def __init__(self, entries: dict[str, TableEntry]):
        self.entries = entries

    def __getitem__(self, name: str) -> TableEntry:
        if name not in self.entries:
            raise KeyError(f"table {name!r} is not registered")
        return self.entries[name]

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def to_json(self) -> str:
        out = {}
        for name, e in self.entries.items():
            d = {"table": e.table, "display_name": e.display_name, "type": e.type,
                 "deletion_strategy": e.deletion_strategy, "primary_keys": e.primary_keys, "columns": e.columns}
            if e.date_column:
                d["date_column"] = e.date_column
            if e.category_column:
                d["category_column"] = e.category_column
            d.update(e.extra)
            out[name] = d
        return json.dumps(out, indent=2, ensure_ascii=False)


_KNOWN = {"table", "display_name", "type", "deletion_strategy", "primary_keys", "columns", "date_column",
          "category_column"}


def parse_registry(text: str) -> Registry:
    raw = json.loads(text)
    entries = {}
    for name, d in raw.items():
        entries[name] = TableEntry(name=name, table=d.get("table", name), type=d.get("type", ""),
                                   deletion_strategy=d.get("deletion_strategy", ""),
                                   primary_keys=list(d.get("primary_keys", [])), columns=list(d["columns"]),
                                   display_name=d.get("display_name", ""), date_column=d.get("date_column"),
                                   category_column=d.get("category_column"),
                                   extra={k: v for k, v in d.items() if k not in _KNOWN})
    return Registry(entries)


def default_registry() -> Registry:
    """The registry shipped with the library (store sales and products)."""
    return parse_registry(resources.files("martlens.sources").joinpath("registry.json").read_text("utf-8"))


def load_registry(path: str) -> Registry:
    with open(path, encoding="utf-8") as fh:
        return parse_registry(fh.read())


def save_registry(registry: Registry, path: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(registry.to_json())


def template(spark: SparkSession, entry: TableEntry) -> DataFrame:
    """An empty frame with the declared columns of a table."""
    return spark.createDataFrame([], entry.schema())


def visible(df: DataFrame, entry: TableEntry) -> DataFrame:
    """Drop the columns the registry marks hidden."""
    hidden = {c["name"] for c in entry.columns if c.get("is_hidden")}
    return df.select(*[c for c in df.columns if c not in hidden])


def apply_types(df: DataFrame, entry: TableEntry, parse_dates=None) -> DataFrame:
    """Cast declared columns to their declared types; other columns pass unchanged.

    ``parse_dates`` turns a text column into a timestamp (default: plain cast).
    """
    types = {c["name"]: c["type"] for c in entry.columns}
    cols = []
    for name in df.columns:
        t = types.get(name)
        if t is None:
            cols.append(F.col(name))
        elif t == "datetime" and parse_dates is not None and dict(df.dtypes)[name] == "string":
            cols.append(parse_dates(name).alias(name))
        else:
            cols.append(F.col(name).cast(SPARK_TYPES[t]).alias(name))
    return df.select(*cols)
