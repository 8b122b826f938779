"""Recommend products that a buyer hasn't bought yet.

Three kinds of ranked lists are built from past baskets, each scored as a probability:

* ``bought_together``: per product, the products that repeatedly co-occur with it;
* ``same_category``: per category, its best sellers, weighted by category loyalty;
* ``best_seller``: the global best sellers, as a fallback so that every buyer gets a full list.

A product's score for a buyer is its maximum across the lists matching the buyer's purchases. The
top k are therefore among the first k + (products purchased) entries of these lists. Reading only
those entries gives the exact top k without a cross join of buyers and products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnull,
    length,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from tillhouse.functions.cells import is_non_empty
from tillhouse.functions.money import ratio
from tillhouse.marts.buyers import BUYER_KEY
from tillhouse.operators.cooccurrence import find_cooccurring_pairs
from tillhouse.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    join_on,
    join_salted,
    estimate_size_bytes,
    salt_bitmask,
)
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.reshape import explode_structs, named_struct, union_all
from tillhouse.sources.scratch import materialize

CATEGORY = "product_category_name"
TOGETHER = "bought_together"
SAME_CATEGORY = "same_category"
BEST_SELLER = "best_seller"

# Pseudo-count added to each denominator, so that a small sample such as 2 of 2 doesn't score 1.
SMOOTHING = 10

_LIST_KEY = ("reason", "because_of")
_FIRST_PAGE_SIZE = 16

# Buyers with more purchases than this are scored across many tasks to avoid skew.
SMALL_HISTORY_THRESHOLD = 128

# Each purchase fans out to about 20 candidates within a task, which shuffle size doesn't reflect.
_PURCHASES_PER_TASK = 25_000


def recommend(
    sales: DataFrame, per_buyer: int = 10, few_purchases: int = SMALL_HISTORY_THRESHOLD
) -> DataFrame:
    """Return ranked recommendations per buyer, each with its score and source list.

    ``sales`` must include ``customer_unique_id`` and ``product_category_name``.

    Most candidates come from the top entries of a few lists shared by all buyers. These are
    broadcast, so a buyer's candidates are generated, ranked and truncated in one task without being
    shuffled. Buyers with more than ``few_purchases`` purchases use a paged join instead, as do all
    buyers if the shared entries are too large to broadcast. Both strategies return the same rows.
    """
    purchases = materialize(
        sales.select(BUYER_KEY, "order_id", "product_id", CATEGORY).distinct()
    )
    buyer_purchases = purchases.filter(is_non_empty(col(BUYER_KEY))).drop("order_id")
    frequent_buyers = (
        buyer_purchases.groupBy(BUYER_KEY).count().filter(col("count") > few_purchases)
    )
    frequent_buyers = broadcast_if_small(materialize(frequent_buyers.select(BUYER_KEY)))
    small_histories, large_histories = (
        join_on(buyer_purchases, frequent_buyers, BUYER_KEY, how)
        for how in ("anti", "semi")
    )
    ranked_lists = build_ranked_lists(
        purchases,
        _compute_category_loyalty(
            small_histories.repartition(BUYER_KEY), large_histories
        ),
    )
    entries = materialize(
        with_running_totals(
            ranked_lists, _ranking_order(), {"entries": lit(1)}, _LIST_KEY
        )
    )
    top_entries = entries.filter(col("running_entries") <= few_purchases + per_buyer)
    if (
        estimate_size_bytes(top_entries.filter(col("reason") != TOGETHER))
        > BROADCAST_LIMIT_BYTES
    ):
        return _rank_candidates(
            _paged_candidates(buyer_purchases, entries, per_buyer), per_buyer
        )

    n_cores = sales.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, purchases.count() // _PURCHASES_PER_TASK)
    local_recommendations = _rank_candidates(
        _partition_local_candidates(
            small_histories, top_entries, per_buyer, n_partitions
        ),
        per_buyer,
    )
    return local_recommendations.unionByName(
        _rank_candidates(
            _paged_candidates(large_histories, entries, per_buyer), per_buyer
        )
    )


def build_ranked_lists(purchases: DataFrame, loyalty: float | None = None) -> DataFrame:
    """Build all lists as rows of ``reason``, ``because_of``, ``product_id`` and ``score``.

    ``loyalty`` is the same-category repeat purchase rate, computed from ``purchases`` if omitted.
    """
    if loyalty is None:
        loyalty = _compute_category_loyalty(
            purchases.filter(is_non_empty(col(BUYER_KEY)))
        )
    product_counts = purchases.groupBy("product_id", CATEGORY).agg(
        count("*").alias("n_baskets")
    )
    directed_pairs = (
        named_struct(because_of=col(source_col), product_id=col(target_col))
        for source_col, target_col in ("ab", "ba")
    )
    pairs = find_cooccurring_pairs(
        purchases.select("order_id", "product_id").toDF("group", "member")
    )
    bought_together = join_on(
        pairs.select(explode_structs(directed_pairs), "n_shared"),
        product_counts.select(col("product_id").alias("because_of"), "n_baskets"),
        "because_of",
    ).select(
        lit(TOGETHER).alias("reason"),
        "because_of",
        "product_id",
        _smoothed_probability(col("n_shared"), col("n_baskets")).alias("score"),
    )

    category_counts = purchases.groupBy(CATEGORY).agg(count("*").alias("in_category"))
    category_score = (
        _smoothed_probability(col("n_baskets"), col("in_category")) * loyalty
    )
    global_score = _smoothed_probability(col("n_baskets"), lit(purchases.count()))
    popularity_entries = explode_structs(
        [
            named_struct(
                reason=SAME_CATEGORY, because_of=col(CATEGORY), score=category_score
            ),
            named_struct(reason=BEST_SELLER, because_of=None, score=global_score),
        ]
    )
    best_sellers = join_on(product_counts, category_counts, CATEGORY).select(
        "product_id", popularity_entries
    )
    return bought_together.unionByName(best_sellers)


def backtest(sales: DataFrame, cutoff: date, per_buyer: int = 10) -> DataFrame:
    """Train on sales before ``cutoff`` and compare the later hit rate with a best-seller baseline.

    The result is one row, covering buyers who purchased before the cutoff and bought a product new
    to them on or after it.
    """
    sales = materialize(
        sales.select(BUYER_KEY, "order_id", "product_id", CATEGORY, "date_id")
    )
    train_sales = sales.filter(col("date_id") < cutoff)
    buyer_product_keys = [BUYER_KEY, "product_id"]
    identified_sales = sales.filter(is_non_empty(col(BUYER_KEY)))
    first_purchases = identified_sales.groupBy(*buyer_product_keys).agg(
        F.min("date_id").alias("day")
    )
    is_returning = ((F.min("date_id") < cutoff) & (F.max("date_id") >= cutoff)).alias(
        "returned"
    )
    returning_buyers = materialize(
        identified_sales.groupBy(BUYER_KEY)
        .agg(is_returning)
        .filter("returned")
        .select(BUYER_KEY)
    )
    new_purchases = join_on(
        first_purchases.filter(col("day") >= cutoff),
        returning_buyers,
        BUYER_KEY,
        "semi",
    )
    # A plain join on the buyer key runs in the task that generated the recommendations, so only
    # those with a later purchase to compare against are shuffled.
    recommendations = recommend(train_sales, per_buyer).join(
        returning_buyers.hint("shuffle_hash"), BUYER_KEY, "semi"
    )
    recommendations = recommendations.select(
        *buyer_product_keys, lit(True).alias("is_suggested")
    )
    buyer_hits = join_on(
        new_purchases, recommendations, buyer_product_keys, "left"
    ).groupBy(BUYER_KEY)
    buyer_hits = buyer_hits.agg((count("is_suggested") > 0).alias("is_hit"))
    baseline_hits = _best_seller_hits(
        train_sales,
        first_purchases.filter(col("day") < cutoff),
        new_purchases,
        per_buyer,
    )
    return buyer_hits.join(baseline_hits, BUYER_KEY, "left").agg(
        count("*").alias("n_buyers"),
        ratio(count_if("is_hit"), count("*")).alias("hit_rate"),
        ratio(count_if("is_baseline_hit"), count("*")).alias("baseline_hit_rate"),
    )


def _best_seller_hits(
    train_sales: DataFrame,
    owned_products: DataFrame,
    new_purchases: DataFrame,
    per_buyer: int,
) -> DataFrame:
    """Flag whether each buyer bought one of the top best sellers that they didn't already own."""
    basket_counts = train_sales.groupBy("product_id").agg(
        count_distinct("order_id").alias("n_baskets")
    )
    ranked_products = with_running_totals(
        basket_counts, [desc("n_baskets"), "product_id"], {"rank": lit(1)}
    )
    product_ranks = ranked_products.select("product_id", "running_rank")
    rank = col("running_rank")
    best_ranks = (
        join_on(new_purchases, product_ranks, "product_id")
        .groupBy(BUYER_KEY)
        .agg(F.min(rank).alias("best"))
    )
    rank_excluding_owned = F.min("best") - count_if(rank < col("best"))
    return (
        join_on(
            join_on(owned_products, product_ranks, "product_id"), best_ranks, BUYER_KEY
        )
        .groupBy(BUYER_KEY)
        .agg((rank_excluding_owned <= per_buyer).alias("is_baseline_hit"))
    )


def select_top_candidates(
    owned_products: DataFrame, entries: DataFrame, per_buyer: int
) -> DataFrame:
    """Select the top entries of the lists matching each buyer's purchases.

    The join key includes the page, so a long list is joined only to the depth that a buyer needs.
    The join is salted because the first best-seller page is a hot key shared by every buyer.
    """
    seed_by_reason = {
        TOGETHER: col("product_id"),
        SAME_CATEGORY: col(CATEGORY),
        BEST_SELLER: None,
    }
    buyer_lists = owned_products.select(
        BUYER_KEY,
        explode_structs(
            named_struct(reason=reason, because_of=seed)
            for reason, seed in seed_by_reason.items()
        ),
    ).distinct()
    depths = owned_products.groupBy(BUYER_KEY).agg(
        (count("*") + per_buyer).alias("depth")
    )
    depth = col("depth")
    position = col("running_entries")
    buyer_pages = join_on(buyer_lists, depths, BUYER_KEY).withColumn(
        "page", explode(sequence(lit(0), _page_index(depth)))
    )
    paged_entries = entries.withColumn("page", _page_index(position))
    join_keys = [*_LIST_KEY, "page"]
    required_entries = join_on(
        paged_entries,
        buyer_pages.groupBy(*join_keys).agg(salt_bitmask(BUYER_KEY)),
        join_keys,
    )
    return join_salted(buyer_pages, required_entries, join_keys, BUYER_KEY).filter(
        position <= depth
    )


def _paged_candidates(
    buyer_purchases: DataFrame, entries: DataFrame, per_buyer: int
) -> DataFrame:
    """Return each buyer's candidates and owned products, distributed across all partitions."""
    owned_products = buyer_purchases.distinct()
    candidates = select_top_candidates(owned_products, entries, per_buyer).select(
        BUYER_KEY, "product_id", "score", *_LIST_KEY
    )
    return candidates.unionByName(
        owned_products.drop(CATEGORY), allowMissingColumns=True
    )


def _partition_local_candidates(
    buyer_purchases: DataFrame,
    top_entries: DataFrame,
    per_buyer: int,
    n_partitions: int,
) -> DataFrame:
    """Generate the same rows as ``_paged_candidates`` within each buyer's partition."""
    sorted_entries = sort_array(
        collect_list(struct("running_entries", "product_id", "score"))
    )
    top_products = transform(
        sorted_entries, lambda entry: entry.dropFields("running_entries")
    )
    top_lists = top_entries.groupBy(*_LIST_KEY).agg(top_products.alias("head"))
    is_shared = col("reason") != TOGETHER
    cooccurrence_lists = top_lists.filter(~is_shared).select(
        col("because_of").alias("product_id"), "head"
    )
    shared_lists = broadcast(
        top_lists.filter(is_shared).withColumnRenamed("head", "shared_head")
    )

    depth = (count("*").over(Window.partitionBy(BUYER_KEY)) + max(per_buyer, 0)).cast(
        "int"
    )
    owned_products = (
        buyer_purchases.repartition(BUYER_KEY).distinct().withColumn("depth", depth)
    )
    owned_marker = array(named_struct(product_id=col("product_id"), score=None))
    candidate_sources = [
        named_struct(reason=TOGETHER, because_of=col("product_id"), head=col("head")),
        named_struct(reason=SAME_CATEGORY, because_of=col(CATEGORY), head=None),
        named_struct(reason=BEST_SELLER, because_of=None, head=None),
        named_struct(reason=None, because_of=None, head=owned_marker),
    ]
    buyer_lists = (
        join_on(owned_products, cooccurrence_lists, "product_id", "left")
        .withColumn("head", F.slice("head", 1, col("depth")))
        .repartition(n_partitions, BUYER_KEY)
        .select(BUYER_KEY, "depth", explode_structs(candidate_sources))
        .distinct()
    )
    candidates = inline(coalesce("head", F.slice("shared_head", 1, col("depth"))))
    return join_on(buyer_lists, shared_lists, _LIST_KEY, "left").select(
        BUYER_KEY, candidates, *_LIST_KEY
    )


def _rank_candidates(candidates: DataFrame, per_buyer: int) -> DataFrame:
    # Owned products have a null reason, so the same aggregation can flag them for exclusion.
    best_candidate = F.max(struct("score", *_LIST_KEY))
    is_owned = bool_or(isnull("reason"))
    position = row_number().over(
        Window.partitionBy(BUYER_KEY).orderBy(*_ranking_order())
    )
    return (
        candidates.groupBy(BUYER_KEY, "product_id")
        .agg(best_candidate.alias("offer"), is_owned.alias("is_owned"))
        .filter(~col("is_owned"))
        .select(BUYER_KEY, "product_id", "offer.*")
        .withColumn("position", position)
        .filter(col("position") <= per_buyer)
        .select(BUYER_KEY, "position", "product_id", "score", *_LIST_KEY)
    )


def _ranking_order() -> list[Column]:
    return [desc("score"), col("product_id")]


def _smoothed_probability(successes: Column, trials: Column) -> Column:
    return successes / (trials + SMOOTHING)


def _compute_category_loyalty(*purchase_dfs: DataFrame) -> float:
    """Compute the share of buyers' subsequent products in a category they already bought from.

    All of a buyer's purchases must be in one input. Inputs partitioned by buyer aren't shuffled.
    """
    buyer_counts = union_all(
        df.groupBy(BUYER_KEY, CATEGORY)
        .agg(count_distinct("product_id").alias("n_products"))
        .groupBy(BUYER_KEY)
        .agg(F.sum("n_products").alias("n_products"), count("*").alias("n_categories"))
        for df in purchase_dfs
    )
    n_products = F.sum("n_products")
    loyalty = _smoothed_probability(
        n_products - F.sum("n_categories"), n_products - count("*")
    )
    return buyer_counts.agg(loyalty).first()[0] or 0.0


def _page_index(position: Column) -> Column:
    """Return the zero-based page index of a list position. Page size doubles with each page."""
    return length(F.bin(floor((position - 1) / _FIRST_PAGE_SIZE) + 1)) - 1
