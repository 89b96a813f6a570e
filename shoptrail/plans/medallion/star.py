"""A star schema for dashboards: event facts, with user, product and date dimensions.

Key 0 of each dimension is the unknown member. Every other user and product is assigned the next
surrogate key when it is first loaded, and that key never changes.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.events import has
from shoptrail.functions.time import start_of_week, utc_date
from shoptrail.operators.expectations import DataQualityError
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import add_global_row_numbers
from shoptrail.schemas import EVENT_FIELDS
from shoptrail.sources import dataset
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import create_literal_df, read_table, replace_table
from shoptrail.sources.workspace import ScratchSpace, new_workspace

SECOND_LOAD_START = datetime(2026, 3, 2, tzinfo=UTC)

# Table schemas as DDL. The first column of each dimension is its primary key.
DIMENSION_SCHEMAS = {
    "users": "user_key long, user_id string, user_first_seen timestamp",
    "products": "product_key long, product_id string, product_category string",
    "dates": "date_key int, event_date date, week_start date, month_start date",
}
FACT_SCHEMA = (
    "event_id string, event_time timestamp, event_type string, session_id string, "
    "category string, price double, user_key long, product_key long, date_key int"
)


@dataclass(frozen=True)
class StarSchema:
    """A fact table and three dimensions in one folder. Concurrent loads are not supported."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read ``facts`` or one of the dimensions in `DIMENSION_SCHEMAS`.

        Before the first load, ``facts`` is empty and each dimension contains only key 0.
        """
        ddl = {**DIMENSION_SCHEMAS, "facts": FACT_SCHEMA}[name]
        path = f"{self.folder}/{name}"
        schema = StructType.fromDDL(ddl)
        if Folder(self.spark, path).holds("{part-*,date_key=*}"):
            return read_table(self.spark, path, schema)
        unknown_member = (0, *[None] * (len(schema) - 1))
        return create_literal_df(
            self.spark, [unknown_member] if name in DIMENSION_SCHEMAS else [], ddl
        )

    def load(self, events: DataFrame) -> None:
        """Append the distinct events that are not stored yet, and update the dimensions.

        Dimensions are written before facts to preserve referential integrity, and product
        categories are then recomputed from the stored facts. Loads are idempotent, so a failed or
        completed one can be rerun. Only the events' date partitions are checked for existing facts.
        """
        event_date = utc_date("event_time")
        date_key = F.zeroifnull(
            F.year(event_date) * 10_000 + F.month(event_date) * 100 + F.day(event_date)
        )
        dated_events = events.select(
            *EVENT_FIELDS, date_key.alias("date_key"), event_date.alias("event_date")
        )
        with ScratchSpace() as scratch:
            members = scratch.stage(_extract_dimension_members(dated_events))
            first_seen = members.select("user_id", "seen").dropna()
            users = replace_table(
                lookup_join(
                    self._with_keys("users", members), first_seen, ["user_id"], "left"
                )
                .withColumn("user_first_seen", F.least("user_first_seen", "seen"))
                .drop("seen"),
                f"{self.folder}/users",
            )
            products = self._with_keys("products", members)
            products = replace_table(products, f"{self.folder}/products").drop(
                "product_category"
            )
            dates = members.filter(has("date_key")).select("date_key", "event_date")
            calendar = dates.select(
                "*", start_of_week("event_date"), F.trunc("event_date", "month")
            )
            replace_table(
                self.table("dates").union(calendar).distinct(), f"{self.folder}/dates"
            )
            date_keys = [row.date_key for row in dates.select("date_key").collect()]

        facts = self.table("facts")
        keyed_events = lookup_join(
            lookup_join(dated_events.distinct(), users, ["user_id"]),
            products,
            ["product_id"],
        )
        facts_for_dates = facts.filter(F.col("date_key").isin(date_keys))
        new_facts = lookup_join(
            keyed_events.select(*facts.columns), facts_for_dates, facts.columns, "anti"
        )
        writer = new_facts.hint("rebalance", "date_key").write.partitionBy("date_key")
        writer.parquet(f"{self.folder}/facts", mode="append")

        product_categories = _usual_categories(self.table("facts"))
        replace_table(
            products.join(product_categories, "product_key", "left"),
            f"{self.folder}/products",
        )

    def check(self) -> None:
        """Raise `DataQualityError` unless every fact matches exactly one row in each dimension."""
        dimensions = [self.table(name) for name in DIMENSION_SCHEMAS]
        keys = [dimension.columns[0] for dimension in dimensions]
        foreign_keys = self.table("facts").unpivot([], keys, "column", "key").distinct()
        primary_keys = (
            table.unpivot([], key, "column", "key")
            for table, key in zip(dimensions, keys)
        )
        key_counts = (
            reduce(DataFrame.union, primary_keys).groupBy("column", "key").count()
        )
        unmatched = foreign_keys.join(
            key_counts.filter(F.col("count") == 1), ["column", "key"], "anti"
        )
        violation_counts = dict(unmatched.groupBy("column").count().collect())
        for name, key in zip(DIMENSION_SCHEMAS, keys):
            if violation_count := violation_counts.get(key):
                raise DataQualityError(
                    f"{violation_count} keys of the facts do not find exactly one of {name}"
                )

    def events(self) -> DataFrame:
        """Return the facts joined to all three dimensions."""
        joined = self.table("facts")
        for dimension in map(self.table, DIMENSION_SCHEMAS):
            joined = lookup_join(joined, dimension, dimension.columns[:1])
        return joined

    def _with_keys(self, name: str, members: DataFrame) -> DataFrame:
        """Return a dimension with its new members added, each assigned the next surrogate key."""
        dimension = self.table(name)
        surrogate_key, natural_key, _ = dimension.columns
        new_members = (
            members.select(natural_key)
            .filter(has(natural_key))
            .join(dimension, natural_key, "anti")
        )
        next_key = F.col("position") + dimension.select(F.max(surrogate_key)).scalar()
        new_rows = add_global_row_numbers(new_members, [natural_key]).select(
            next_key.alias(surrogate_key), natural_key
        )
        return dimension.unionByName(new_rows, allowMissingColumns=True)


def _extract_dimension_members(events: DataFrame) -> DataFrame:
    """Return one row for each user, product and date, with its earliest event time as ``seen``.

    In each row, the columns of the other two dimensions are null.
    """
    grouping_sets = (["user_id"], ["product_id"], ["date_key", "event_date"])
    columns = (name for grouping_set in grouping_sets for name in grouping_set)
    return events.groupingSets(grouping_sets, *columns).agg(
        F.min("event_time").alias("seen")
    )


def _usual_categories(facts: DataFrame) -> DataFrame:
    most_frequent = F.min(F.struct((-F.col("count")).alias("rank"), "category"))[
        "category"
    ]
    return (
        facts.filter((F.col("product_key") > 0) & has("category"))
        .groupBy("product_key", "category")
        .count()
        .groupBy("product_key")
        .agg(most_frequent.alias("product_category"))
    )


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into a new star schema in two batches, and return the joined facts."""
    star = StarSchema(spark, new_workspace(spark, "star"))
    events = dataset.bronze(spark, data_dir)
    in_first_load = has("event_time") & (F.col("event_time") < SECOND_LOAD_START)
    star.load(events.filter(in_first_load))
    star.load(events.filter(~in_first_load))
    star.check()
    keys = ("user_key", "product_key", "date_key")
    return star.events().select(
        *EVENT_FIELDS, *keys, "user_first_seen", "product_category"
    )
