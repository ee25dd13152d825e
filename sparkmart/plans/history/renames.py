"""Link breeds that have shared a name at any point in their history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lower

from sparkmart.functions.text import clean_text
from sparkmart.operators.components import connected_components
from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import materialize_to_parquet
from sparkmart.sources.tables import read_table

# Placeholders that the source reuses across unrelated breeds.
PLACEHOLDER_NAMES = ("unknown", "unnamed cross")


def link_renamed_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that have shared a name, directly or transitively through renames, to explain duplicate names.

    Names are trimmed and lowercased before matching; placeholders and single-character names are ignored. The
    cluster id is the smallest breed id in the cluster.
    """
    raw = read_table(spark, data_dir, "breed_raw").filter("id is not null")
    names = materialize_to_parquet(
        raw.select("id", lower(clean_text("name")).alias("name")).distinct(), "names"
    )
    valid_names = names.filter(
        (length("name") >= 2) & ~col("name").isin(*PLACEHOLDER_NAMES)
    )
    # Link each id only to the smallest id with the same name, so a common name adds just one edge per id.
    min_id_per_name = valid_names.groupBy("name").agg(
        F.min("id").alias("first"), count("*").alias("holders")
    )
    edges = skew_aware_join(
        valid_names,
        materialize_to_parquet(min_id_per_name.filter("holders > 1"), "shared-names"),
        ["name"],
    )
    return (
        names.selectExpr("id as node")
        .distinct()
        .join(connected_components(edges, "id", "first"), "node", "left")
        .selectExpr(
            "node as breed_id",
            "coalesce(component, node) as cluster_id",
            "coalesce(size, 1) as cluster_size",
        )
    )
