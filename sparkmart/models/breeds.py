"""A denormalized view of the models with one row per breed, used as the input to the analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode_outer, sort_array

from sparkmart.models.marts import MARTS, join_marts, listed_traits, with_measures
from sparkmart.models.scores import with_scores
from sparkmart.models.staging import build_staging
from sparkmart.sources.tables import read_table
from sparkmart.sources.warehouse import Warehouse


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model from the raw table in ``data_dir``."""
    return build_staging(read_table(spark, data_dir, "breed_raw"))


def has_marts(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` is a warehouse with published marts rather than a directory of input tables."""
    published = Warehouse(spark, data_dir).draft()
    return all(name in published for name in MARTS)


def read_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-null breed id, with the dimension and fact columns and sorted, distinct ``traits``.

    Joins the published marts if they exist, to avoid restaging the raw history. Otherwise falls back to staging it.
    """
    if has_marts(spark, data_dir):
        marts = map(Warehouse(spark, data_dir).draft().read, MARTS)
        return join_marts(*marts).withColumn("traits", array_distinct("traits"))
    return breed_profiles(read_staging(spark, data_dir))


def breed_profiles(staging: DataFrame) -> DataFrame:
    """Return the staged rows with a non-null id, enriched with scores, averages, weight class and traits.

    The result includes everything in the join of the three marts. Spark prunes any columns a query doesn't use.
    """
    return with_traits(
        with_measures(with_scores(staging.filter("breed_id is not null")))
    )


def with_traits(breeds: DataFrame) -> DataFrame:
    """Add the sorted, distinct ``traits`` parsed from ``temperament``."""
    return breeds.withColumn("traits", sort_array(array_distinct(listed_traits())))


def explode_traits(breeds: DataFrame) -> DataFrame:
    """Explode ``traits`` into ``temperament``, giving one row per breed and trait."""
    # With an inner explode, Spark would evaluate the traits a second time just to filter out empty arrays.
    return breeds.withColumn("temperament", explode_outer("traits")).filter(
        "temperament is not null"
    )
