"""Frequency and co-occurrence of temperament traits. Traits are deduplicated within each breed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, expr, lit

from sparkmart.functions.text import title_case, trim_white_space
from sparkmart.models.breeds import read_breeds, explode_traits
from sparkmart.operators.baskets import frequent_itemsets, pair_lift
from sparkmart.operators.ordering import Ranking, with_ranks
from sparkmart.scratch import materialize_to_parquet


def friendly_trait_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breeds per trait, and rank the traits by number of family-friendly breeds."""
    counts = (
        explode_traits(read_breeds(spark, data_dir))
        .groupBy("temperament")
        .agg(
            expr("count(*) as breeds"),
            expr("count_if(is_family_friendly) as friendly_breeds"),
        )
    )
    return with_ranks(
        materialize_to_parquet(counts, "trait-counts"),
        {"friendly_rank": Ranking("friendly_breeds")},
    )


def breeds_with_trait(
    spark: SparkSession, data_dir: str, trait: str = "Friendly"
) -> DataFrame:
    """List the breeds with ``trait`` (case-insensitive exact match), and count their other traits."""
    normalized_trait = title_case(trim_white_space(lit(trait)))
    breeds = read_breeds(spark, data_dir).filter(
        array_contains("traits", normalized_trait)
    )
    return breeds.selectExpr(
        "breed_id",
        "breed_name",
        "breed_group",
        "bigint(size(traits) - 1) as other_traits",
    )


def trait_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each trait pair co-occurs in a breed. A ``lift`` above 1 means more often than by chance."""
    pairs = pair_lift(read_breeds(spark, data_dir), "traits")
    return pairs.toDF("trait_a", "trait_b", "breeds", "breeds_a", "breeds_b", "lift")


def frequent_trait_sets(
    spark: SparkSession, data_dir: str, min_breeds: int = 10, min_percent: float = 1.0
) -> DataFrame:
    """Find all trait itemsets, of any size, that meet the minimum support among breeds with at least one trait."""
    itemsets = frequent_itemsets(
        read_breeds(spark, data_dir), "traits", min_breeds, min_percent
    )
    return itemsets.selectExpr(
        "items as traits", "size(items) as size", "baskets as breeds", "support"
    )
