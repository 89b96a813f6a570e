"""Schema evolution: columns for payload fields beyond the eight in the event schema."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from shoptrail.functions.messages import (
    decode_events,
    tag_json_strings,
    with_json_object,
)
from shoptrail.schemas import EVENT_FIELDS

COLUMN_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "long": LongType(),
    "double": DoubleType(),
    "strings": ArrayType(StringType()),
}


@dataclass(frozen=True)
class AddedColumn:
    """A column extracted from a dotted JSON ``path``, with a type from `COLUMN_TYPES`."""

    name: str
    path: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in COLUMN_TYPES or self.name.lower() in EVENT_FIELDS:
            raise ValueError(
                f"{self.name} must be a new column of a kind in {', '.join(COLUMN_TYPES)}"
            )

    def value(self) -> Column:
        """Extract the field from ``body``, or null if it is missing or has the wrong type.

        ``body`` must be parsed from the output of `tag_json_strings`.
        """
        field = reduce(
            lambda parent, key: parent[f"s{key}"], self.path.split("."), F.col("body")
        )
        if self.kind == "string":
            return F.when(_is_string(field), _strip_string_tag(field))
        if self.kind == "strings":
            return F.when(
                F.forall(field, _is_string), F.transform(field, _strip_string_tag)
            )
        return field


def decode_events_with_added_columns(
    records: DataFrame, added_columns: Sequence[AddedColumn]
) -> DataFrame:
    """Decode records with `decode_events` and append the added columns."""
    if not added_columns:
        return decode_events(records)
    added_struct = F.struct(
        *(column.value().alias(column.name) for column in added_columns)
    ).alias("added")
    extended_df = with_json_object(
        records, tag_json_strings(), _build_json_schema(added_columns)
    ).select("msg_value", added_struct)
    return decode_events(extended_df, keep=["added"]).select(*EVENT_FIELDS, "added.*")


def _build_json_schema(columns: Sequence[AddedColumn]) -> StructType:
    children_by_key = defaultdict(list)
    for column in columns:
        key, _, subpath = column.path.partition(".")
        children_by_key[key].append(replace(column, path=subpath))
    schema = StructType()
    for key, children in children_by_key.items():
        is_object = all(column.path for column in children)
        if len(children) > 1 and not is_object:
            raise ValueError(f"the key {key} is read in more than one way")
        schema.add(
            f"s{key}",
            (
                _build_json_schema(children)
                if is_object
                else COLUMN_TYPES[children[0].kind]
            ),
        )
    return schema


def _is_string(value: Column) -> Column:
    return value.startswith("s")


def _strip_string_tag(value: Column) -> Column:
    return F.substr(value, F.lit(2))
