"""Star schema for views: a narrow fact table with device, title and location dimensions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from viewlytics.operators.cleaning import derive_location
from viewlytics.operators.numbering import assign_ids
from viewlytics.operators.views import fill_view_defaults, with_event_time
from viewlytics.scratch import lookup_side
from viewlytics.sinks.store import Commit, TableStore

STAR_FACT = "view_facts"
# Maps each dimension table to the source column that holds its natural key.
DIMENSIONS = {"device": "session_id", "title": "event_type", "location": "location"}
_MEASURES = ("user_id", "event_time", "content_type", "device_type", "play_time_ms")


def add_to_star(delivery: DataFrame, target: str, name: str) -> bool:
    """Append a delivery to the star schema at ``target``, unless ``name`` was already loaded.

    Nulls are filled, and province and city are title-cased. Each dimension has ``member_key``,
    ``member`` and ``added_in`` (the load number that inserted the member). New members get
    sequential surrogate keys, and existing keys never change. All four tables are updated in one
    commit, so an interrupted load is safe to retry. Returns whether the delivery was loaded.
    """
    store = TableStore(delivery.sparkSession, target)
    if name in store.snapshot().notes.get("star_loads", []):
        return False
    views = derive_location(fill_view_defaults(with_event_time(delivery)))
    with store.commit() as commit:
        load_history = commit.notes.setdefault("star_loads", [])
        load_history.append(name)
        fact = views
        for dimension, column in DIMENSIONS.items():
            members = lookup_side(views.select(col(column).alias("member")).distinct())
            key_lookup = _get_or_create_dimension_keys(
                commit, dimension, members, load=len(load_history)
            )
            fact = fact.join(
                lookup_side(key_lookup.toDF(column, f"{dimension}_key")), column
            )
        commit.append(
            STAR_FACT, fact.select(*[f"{dim}_key" for dim in DIMENSIONS], *_MEASURES)
        )
    return True


def _get_or_create_dimension_keys(
    commit: Commit, dimension: str, members: DataFrame, load: int
) -> DataFrame:
    """Insert new dimension members and return ``member`` and ``member_key`` for all ``members``."""
    dimension_table = commit.read_or_empty(
        dimension, members.withColumn("member_key", lit(0))
    )
    existing_members = dimension_table.join(members, "member", "semi").select(
        "member", "member_key"
    )
    new_members = members.join(existing_members, "member", "anti").withColumn(
        "added_in", lit(load)
    )
    inserted = commit.append(
        dimension,
        assign_ids(new_members, "member_key", first=dimension_table.count() + 1),
    )
    return existing_members.union(inserted.select("member", "member_key"))


def dimension_report(spark: SparkSession, target: str) -> DataFrame:
    """Return ``view_count`` and ``user_count`` for every member of each ``dimension``."""
    snapshot = TableStore(spark, target).snapshot()

    def summarize_dimension(dimension: str) -> DataFrame:
        usage = (
            snapshot.read(STAR_FACT)
            .groupBy(col(f"{dimension}_key").alias("member_key"))
            .agg(
                count("*").alias("view_count"),
                count_distinct("user_id").alias("user_count"),
            )
        )
        columns = ["member", "member_key", "added_in", "view_count", "user_count"]
        members = snapshot.read(dimension).join(usage, "member_key")
        return members.select(lit(dimension).alias("dimension"), *columns)

    return reduce(DataFrame.union, map(summarize_dimension, DIMENSIONS))
