"""Entity resolution and fuzzy matching on company names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.functions.text import is_digits, name_key, trigrams, strip_leading_zeros
from filingmill.operators.affiliations import AffiliationGraph
from filingmill.operators.similarity import find_similar_pairs


def resolve_entities(raw: DataFrame) -> DataFrame:
    """Group CIKs into likely entities, transitively linking those that share a name key or differ only in padding."""
    cik = F.col("cik")
    filer_names = raw.select(cik, "company_name").distinct().filter(is_digits(cik))
    # Name keys never contain '#', so the prefix prevents collisions between CIKs and names.
    match_keys = F.array(
        name_key(F.col("company_name")), F.concat(F.lit("#"), strip_leading_zeros(cik))
    )
    memberships = filer_names.select(
        F.explode(match_keys).alias("group"), cik.alias("node")
    ).filter(F.col("group") != "")
    return (
        AffiliationGraph(memberships)
        .components()
        .select("node", "group", "size")
        .toDF("cik", "group_cik", "group_size")
    )


def find_similar_names(raw: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of name keys whose trigram Jaccard similarity is at least ``threshold``."""
    name_keys = (
        raw.select("company_name")
        .distinct()
        .select(name_key(F.col("company_name")).alias("item"))
        .distinct()
    )
    # Trigrams are alphanumeric, so parsing them as base 36 gives compact integer token ids.
    tokens = F.transform(
        trigrams(F.col("item")), lambda trigram: F.conv(trigram, 36, 10).cast("int")
    )
    tokenized_names = name_keys.filter(F.length("item") >= 3).withColumn(
        "tokens", tokens
    )
    return find_similar_pairs(tokenized_names, threshold).toDF(
        "name_a", "name_b", "similarity"
    )
