"""Load a JSON document of researcher profiles into researchers, posts and follow edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from helixnet.operators.ordering import global_positions
from helixnet.session import cut_lineage

PROFILE_SCHEMA = StructType([
    StructField("researcher_name", StringType()), StructField("email", StringType()),
    StructField("about_me", StringType()), StructField("following", ArrayType(StringType())),
    StructField("posts", ArrayType(StringType())),
])


def read_profiles(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Profiles from a JSON array document (``multiline``) or from JSON lines (splittable)."""
    return spark.read.schema(PROFILE_SCHEMA).option("multiLine", multiline).json(path)


def profiles_to_tables(profiles: DataFrame, loaded_at, first_id: int = 1) -> dict[str, DataFrame]:
    """Flatten profiles into researchers, posts and follows, and list those refused.

    Researchers are numbered in name order; an absent bio becomes ''. Posts take the load
    time and are numbered by (author, position). A followed name resolves through the new
    researchers; unknown names and self-follows are dropped and repeats collapse. Profiles
    without a name or email, and all but the first of those that share a name (by email, then
    bio), come back as ``refused`` with a reason.
    """
    t = F.lit(loaded_at).cast("timestamp")
    named = Window.partitionBy("researcher_name").orderBy(F.col("email").asc_nulls_last(), "about_me", "posts", "following")
    reason = F.when(F.col("researcher_name").isNull(), "missing_name").when(F.col("email").isNull(), "missing_email") \
        .when(F.row_number().over(named) > 1, "repeated_name")
    checked = cut_lineage(profiles.withColumn("reason", reason))
    people = checked.filter(F.col("reason").isNull()).drop("reason")
    placed = global_positions(people, ["researcher_name"])
    researchers = placed.select(
        (F.col("pos") + first_id).alias("id"), "researcher_name", "email",
        F.coalesce("about_me", F.lit("")).alias("about_me"),
        F.lit(None).cast("timestamp").alias("last_seen"), F.lit(None).cast("timestamp").alias("last_message_read_time"))
    with_ids = placed.select((F.col("pos") + first_id).alias("researcher_id"), "following", "posts")
    bodies = with_ids.select("researcher_id", F.posexplode_outer("posts").alias("n", "body")).filter(F.col("body").isNotNull())
    posts = global_positions(bodies, ["researcher_id", "n"]).select(
        (F.col("pos") + 1).alias("id"), "body", F.lit(None).cast("string").alias("language"),
        t.alias("timestamp"), "researcher_id")
    names = researchers.select(F.col("id").alias("followed_id"), F.col("researcher_name").alias("_name"))
    follows = (with_ids.select(F.col("researcher_id").alias("follower_id"), F.explode("following").alias("_name"))
               .join(names, "_name").filter(F.col("follower_id") != F.col("followed_id"))
               .select("follower_id", "followed_id").dropDuplicates())
    return {"researchers": researchers, "posts": posts, "follows": follows, "refused": checked.filter(F.col("reason").isNotNull())}


def ingest_profiles(spark: SparkSession, profiles: DataFrame, existing_researchers: DataFrame, output_dir: str,
                    loaded_at) -> DataFrame | None:
    """Write the tables under ``output_dir`` unless a researcher already exists.

    Returns (table, rows) counts of what was written, or None when skipped.
    """
    if not existing_researchers.isEmpty():
        return None
    counts = None
    for name, df in profiles_to_tables(profiles, loaded_at).items():
        df.write.parquet(f"{output_dir}/{name}")
        n = spark.read.parquet(f"{output_dir}/{name}").agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
        counts = n if counts is None else counts.unionByName(n)
    return counts
