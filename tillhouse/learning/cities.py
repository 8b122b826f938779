"""Map customer and seller city spellings to one canonical name per city.

Spellings that differ only in accents, spacing, punctuation or a suffix share a normalized key. A
rare key is treated as a typo of a much more frequent one if the two are one edit apart and occur in
the same zip area. Blocking by area avoids merging distinct cities with similar names. Names with no
valid zip fall back to blocking by state, and those with no state are compared with all names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    length,
    lit,
    max_by,
    nullif,
    octet_length,
    posexplode,
    regexp_substr,
    struct,
    when,
)

from tillhouse.functions import names
from tillhouse.functions.cells import NULL_TOKENS
from tillhouse.functions.money import sum_cents, from_cents
from tillhouse.operators.joins import join_on
from tillhouse.sources.scratch import materialize

# Minimum frequency ratio between a name and a candidate typo of it.
MIN_FREQUENCY_RATIO = 2
ZIP_AREA_DIGITS = 3


def match_city_names(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per ``city`` spelling in the clean tables, with its ``matched_city``.

    ``match`` is ``same``, ``variant``, ``typo`` or ``blank``. Blank values contain no city name and
    have a null ``matched_city``. A canonical name never maps to a different name.
    """
    locations = customers.select(
        "customer_city", "customer_zip_code_prefix", "customer_state"
    ).union(sellers.select("seller_city", "seller_zip_code_prefix", "seller_state"))
    state = when(~col("state").isin("", *map(str.upper, NULL_TOKENS)), col("state"))
    city = col("city")
    zip_area = regexp_substr("zip", lit(rf"\d{{{ZIP_AREA_DIGITS}}}"))
    name = when(
        ~city.isin([token.lower() for token in NULL_TOKENS]), names.strip_suffix(city)
    )
    spellings = materialize(
        locations.toDF("city", "zip", "state")
        .filter(city.isNotNull())
        .groupBy(city, zip_area.alias("area"), state.alias("state"))
        .agg(count("*").alias("n_rows"))
        .withColumn("name", name)
        .withColumn("key", nullif(names.normalize_name(col("name")), lit("")))
    )

    spelling_counts = spellings.groupBy(city, "key").agg(
        F.sum("n_rows").alias("n_rows")
    )
    corrected = join_on(spelling_counts, _find_typos(spellings), "key", "left")
    corrected = corrected.withColumn("key", coalesce("meant", "key"))
    match_type = (
        when(col("key").isNull(), "blank")
        .when(col("meant").isNotNull(), "typo")
        .when(city == col("matched_city"), "same")
        .otherwise("variant")
    )
    return join_on(corrected, _select_canonical_names(spellings), "key", "left").select(
        city, "matched_city", match_type.alias("match"), "n_rows"
    )


def sales_by_city(sales: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate order count and GMV by matched city, which is null for customers without one.

    ``sales`` must include ``customer_city``. ``n_spellings`` counts the spellings merged per city.
    """
    sales_by_spelling = sales.groupBy(col("customer_city").alias("city")).agg(
        count_distinct("order_id").alias("n_orders"),
        sum_cents("item_price").alias("cents"),
    )
    return (
        sales_by_spelling.join(matches, "city", "left")
        .groupBy("matched_city")
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n_orders").alias("n_orders"),
            from_cents(F.sum("cents")).alias("gmv"),
        )
    )


def _select_canonical_names(spellings: DataFrame) -> DataFrame:
    """Select the most frequent name per key. Ties prefer the accented name in composed form."""
    sort_key = struct("n_rows", -length("name"), octet_length("name"), "name")
    return (
        spellings.dropna(subset="key")
        .groupBy("key", "name")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("key")
        .agg(max_by("name", sort_key).alias("matched_city"))
    )


def _find_typos(spellings: DataFrame) -> DataFrame:
    """Return each misspelled ``key`` with its correction in ``meant``.

    Only names that share a signature are compared. The number of candidates per name is bounded by
    the alphabet size and the name's length, regardless of table size.
    """
    valid_spellings = spellings.dropna(subset="key")
    regions = array("area", "state", lit("anywhere"))
    region_level = when(isnotnull("area"), 0).when(isnotnull("state"), 1).otherwise(2)
    key_stats = valid_spellings.groupBy("key").agg(
        F.sum("n_rows").alias("total"), F.min(region_level).alias("narrowest")
    )
    key_regions = valid_spellings.select(
        "key", posexplode(regions).alias("width", "region")
    )
    key_regions = key_regions.dropna().distinct()
    signatures = join_on(key_regions, key_stats, "key").withColumn(
        "signature", explode(array_distinct(names.typo_signatures(col("key"))))
    )
    blocking_keys = ["width", "region", "signature"]
    candidates = signatures.filter(col("total") >= MIN_FREQUENCY_RATIO)
    candidates = candidates.select(
        *blocking_keys, struct("total", "key").alias("holder")
    )
    return _resolve_typo_chains(
        join_on(signatures.filter("width = narrowest"), candidates, blocking_keys)
        .filter(col("holder.total") >= col("total") * MIN_FREQUENCY_RATIO)
        .filter(names.is_one_typo_apart(col("key"), col("holder.key")))
        .groupBy("key")
        .agg(F.max("holder")["key"].alias("meant"))
    )


def _resolve_typo_chains(typos: DataFrame) -> DataFrame:
    """Resolve corrections transitively. Frequency rises at each step, so there are no cycles."""
    while True:
        typos = materialize(typos)
        next_hops = join_on(typos, typos.toDF("meant", "further"), "meant", "left")
        if next_hops.dropna(subset="further").isEmpty():
            return typos
        typos = next_hops.select("key", coalesce("further", "meant").alias("meant"))
