"""Join customers to cards, receipts and lines, as the basis for every report.

Large tables are always the streamed side of an inner or left join, where adaptive execution can
split partitions skewed by a card, receipt or product. Unreferenced customers, cards and receipts
are found by anti joins on distinct keys and added as padding rows, because an outer join towards
the large table could not be split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import money
from tillwise.skew.keyed import top_n_per_key, union_by_name
from tillwise.skew.sliced_window import Measure, SlicedWindow
from tillwise.sources.dataset import RetailData
from tillwise.sources.scratch import materialize

PAIR_KEY = ["customer_id", "group_id"]
RECEIPT_KEY = ["customer_id", "transaction_id", "transaction_datetime"]
HISTORY_KEY = ["customer_id", "transaction_id", "group_id"]
# A store's receipts are salted into buckets of about RECEIPTS_PER_LOT, each with a price list copy.
STORE_BUCKET_KEY = ["transaction_store_id", "lot"]
RECEIPTS_PER_LOT = 10_000

# How each tally from :func:`with_line_tallies` rolls up, from lines to purchases and then to pairs.
_TALLY_AGG_FUNCTIONS = {
    "line_count": F.sum,
    "group_summ": F.sum,
    "summ_paid": F.sum,
    "paid_over_list": F.sum,
    "discounted_lines": F.sum,
    "discounted_summ": F.sum,
    "discounted_paid": F.sum,
    "paid_ratio_sum": F.sum,
    "paid_ratio_count": F.sum,
    "least_positive_discount": F.min,
    "least_nonzero_discount": F.min,
}


def get_customer_cards(data: RetailData) -> DataFrame:
    """Return the cards that belong to a known customer."""
    return data.cards.join(data.customers, "customer_id", "left_semi")


def _with_customer_id(receipts: DataFrame, cards: DataFrame) -> DataFrame:
    has_customer_id = "customer_id" in receipts.columns
    return receipts if has_customer_id else receipts.join(cards, "customer_card_id")


def get_customer_receipts(data: RetailData) -> DataFrame:
    """Return receipts with their ``customer_id``, dropping those with no matching customer."""
    return _with_customer_id(data.receipts, get_customer_cards(data))


def materialize_customer_receipts(data: RetailData) -> RetailData:
    """Return the dataset with its receipts replaced by materialized :func:`get_customer_receipts`.

    Reports that share the result avoid repeating the shuffle of receipts by card.
    """
    return data.replace(receipts=materialize(get_customer_receipts(data)))


def filter_dated(df: DataFrame) -> DataFrame:
    return df.filter(F.col("transaction_datetime").isNotNull())


def filter_known_groups(df: DataFrame) -> DataFrame:
    """Keep rows that have a product group, which excludes padding and unknown products."""
    return df.filter(F.col("group_id").isNotNull())


def get_latest_receipts(data: RetailData, count: int) -> DataFrame:
    """Return each customer's latest ``count`` dated receipts, breaking ties by highest ID."""
    newest_first = [F.desc("transaction_datetime"), F.desc("transaction_id")]
    return top_n_per_key(
        filter_dated(get_customer_receipts(data)), ["customer_id"], newest_first, count
    )


def build_timeline_window(data: RetailData, *tie_breakers: str) -> SlicedWindow:
    """Build a time-ordered window over each customer's purchases, sliced for skewed customers."""
    return SlicedWindow.fit(
        data.receipts,
        ["customer_id"],
        ["transaction_datetime", *tie_breakers],
        spread_ties_by="transaction_id",
        prepare=lambda sample: _with_customer_id(sample, data.cards),
    )


def with_timeline_measures(
    data: RetailData,
    history: DataFrame,
    *tie_breakers: str,
    stored: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add measures over :func:`build_timeline_window` to history rows.

    A sliced window reads its input twice, so with a skewed customer the history is materialized
    first, unless it is already ``stored``. Either way, lines are joined to their receipts only once.
    """
    window = build_timeline_window(data, *tie_breakers)
    if window.cuts and not stored:
        history = materialize(history)
    return window.apply(history, **measures)


def get_customer_lines(data: RetailData) -> DataFrame:
    """Return lines with their receipt, customer and ``group_id`` (null for unknown products)."""
    lines = data.receipt_lines.join(
        data.skus.select("sku_id", "group_id"), "sku_id", "left"
    )
    # Both sides grow with the data and compress so well that Spark would wrongly pick a broadcast.
    return lines.join(get_customer_receipts(data).hint("merge"), "transaction_id")


def with_prices(lines: DataFrame, data: RetailData) -> DataFrame:
    """Add store purchase and retail prices to lines, null for unknown and unlisted products."""
    prices = data.store_prices.join(data.skus, "sku_id", "left_semi")
    return lines.join(prices, ["transaction_store_id", "sku_id"], "left")


def price_lines_by_store_bucket(
    data: RetailData,
    price_column: str = "sku_purchase_price",
    line_filter: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Add one store price to the :func:`get_customer_lines` rows that pass ``line_filter``.

    A join on store and product would spread each receipt's lines across partitions. Here lines and
    prices are co-partitioned by ``STORE_BUCKET_KEY``, so aggregations that also group by that key
    need no further shuffle.
    """
    store_key = "transaction_store_id"
    bucket_counts = data.receipts.groupBy(store_key).agg(
        F.ceil(F.count("*") / RECEIPTS_PER_LOT).alias("lots")
    )
    large_stores = materialize(bucket_counts.filter("lots > 1"))
    num_buckets = F.coalesce("lots", F.lit(1))

    def with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        return df.join(large_stores, store_key, "left").select(
            *df.columns, bucket.alias("lot")
        )

    receipts = with_bucket(
        data.receipts, F.pmod(F.xxhash64("transaction_id"), num_buckets)
    )
    prices = data.store_prices.join(data.skus, "sku_id", "left_semi").select(
        store_key, "sku_id", price_column
    )
    all_buckets = F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
    lines = line_filter(get_customer_lines(data.replace(receipts=receipts)))
    return (
        union_by_name([lines, with_bucket(prices.dropna(), all_buckets)])
        .repartition(*STORE_BUCKET_KEY)
        .withColumn(
            price_column,
            F.max(price_column).over(Window.partitionBy("sku_id", *STORE_BUCKET_KEY)),
        )
        .filter(F.col("transaction_id").isNotNull())
    )


def collect_product_sets(data: RetailData, **conditions: Column) -> DataFrame:
    """Collect the sorted set of known products on matching lines, per customer and condition."""
    product_set_aggs = [
        F.sort_array(F.collect_set(F.when(condition, F.col("sku_id")))).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        filter_known_groups(get_customer_lines(data))
        .groupBy("customer_id")
        .agg(*product_set_aggs)
    )


def find_empty_receipts(data: RetailData) -> DataFrame:
    """Return customer receipts that have no lines."""
    ids_with_lines = data.receipt_lines.select("transaction_id").distinct()
    return get_customer_receipts(data).join(
        ids_with_lines.hint("merge"), "transaction_id", "left_anti"
    )


def find_idle_holders(data: RetailData) -> DataFrame:
    """Return one ``customer_id`` per card without a receipt and per customer without a card."""
    used_cards = data.receipts.select("customer_card_id").distinct()
    unused_cards = get_customer_cards(data).join(
        used_cards, "customer_card_id", "left_anti"
    )
    cardholder_ids = data.cards.select("customer_id").distinct()
    customers_without_cards = data.customers.join(
        cardholder_ids, "customer_id", "left_anti"
    )
    return unused_cards.select("customer_id").union(
        customers_without_cards.select("customer_id")
    )


def build_padding_rows(data: RetailData) -> DataFrame:
    """Build a row for every customer without cards, unused card and receipt without lines."""
    receipts = find_empty_receipts(data).select(*RECEIPT_KEY, "transaction_store_id")
    return union_by_name([receipts, find_idle_holders(data)])


def build_purchase_lines(data: RetailData) -> DataFrame:
    """Return every line with its customer, time, store, group and prices, plus padding rows.

    ``sku_id`` refers to the price list entry, so it is null on a line without a price.
    """
    lines = with_prices(get_customer_lines(data), data).select(
        *RECEIPT_KEY,
        "transaction_store_id",
        "group_id",
        "sku_amount",
        F.when(F.col("sku_purchase_price").isNotNull(), F.col("sku_id")).alias(
            "sku_id"
        ),
        "sku_retail_price",
        "sku_purchase_price",
        "sku_summ_paid",
        "sku_summ",
        "sku_discount",
    )
    return union_by_name([lines, build_padding_rows(data)])


def with_line_tallies(lines: DataFrame) -> DataFrame:
    """Add the tally columns: each line's inputs to the sums and minimums behind the group metrics.

    Spark prunes the tallies that a report doesn't read. Sparse tallies are null on lines that don't
    contribute, because wide decimals are costly to carry and nulls are not.
    """
    list_amount = F.col("sku_summ")
    paid_amount = F.col("sku_summ_paid")
    is_discounted = F.col("sku_discount") != 0
    same_sign = (F.col("sku_discount") > 0) == (list_amount > 0)
    has_paid_ratio = (
        is_discounted & (list_amount != 0) & F.col("transaction_datetime").isNotNull()
    )
    return lines.withColumns(
        {
            "line_count": F.lit(1),
            "group_summ": list_amount.cast(money.TOTAL),
            "summ_paid": paid_amount.cast(money.TOTAL),
            "paid_over_list": F.when(
                paid_amount != list_amount,
                (paid_amount - list_amount).cast(money.TOTAL),
            ),
            "discounted_lines": is_discounted.cast("int"),
            "discounted_summ": F.when(is_discounted, list_amount.cast(money.TOTAL)),
            "discounted_paid": F.when(is_discounted, paid_amount.cast(money.TOTAL)),
            "paid_ratio_sum": F.when(
                has_paid_ratio, money.ratio(paid_amount, list_amount)
            ),
            "paid_ratio_count": has_paid_ratio.cast("int"),
            "least_positive_discount": F.when(
                is_discounted & same_sign, money.discount_rate()
            ),
            "least_nonzero_discount": F.when(is_discounted, money.discount_rate()),
        }
    )


def tally_rollup_aggs(*names: str) -> list[Column]:
    """Return aggregates that roll up the named tallies (all by default) to a coarser grain."""
    return [
        _TALLY_AGG_FUNCTIONS[name](name).alias(name)
        for name in names or _TALLY_AGG_FUNCTIONS
    ]


def get_tally_columns(history: DataFrame) -> list[str]:
    """Return the names of the tally columns present in ``history``."""
    return [name for name in _TALLY_AGG_FUNCTIONS if name in history.columns]


def aggregate_purchases(
    data: RetailData, *extra_aggs: Column, priced: bool = False
) -> DataFrame:
    """Aggregate tallies per receipt and product group; unknown products form the null group.

    ``priced`` adds ``group_cost`` and ``margin``, both null if no line has a price. It costs one
    more shuffle of the lines. ``extra_aggs`` are additional aggregates over the lines.
    """
    aggs = [*tally_rollup_aggs(), *extra_aggs]
    if not priced:
        return (
            with_line_tallies(get_customer_lines(data))
            .groupBy(*RECEIPT_KEY, "group_id")
            .agg(*aggs)
        )
    return (
        with_line_tallies(price_lines_by_store_bucket(data))
        .groupBy(*RECEIPT_KEY, "group_id", *STORE_BUCKET_KEY)
        .agg(*aggs, F.sum(money.line_cost()).alias("group_cost"))
        .drop(*STORE_BUCKET_KEY)
        # Receipt-level values repeat across rows and only compress well if those rows are adjacent.
        .sortWithinPartitions("customer_id", "transaction_id")
        .withColumn("margin", purchase_margin())
    )


def purchase_margin() -> Column:
    """Return the margin of a priced history row, or null if none of its lines has a price."""
    return money.margin(F.col("summ_paid"), F.col("group_cost"))


def build_receipt_history(
    data: RetailData, *extra_aggs: Column, priced: bool = False
) -> DataFrame:
    """Union :func:`aggregate_purchases` with one row per empty receipt (null group and tallies)."""
    return union_by_name(
        [
            aggregate_purchases(data, *extra_aggs, priced=priced),
            find_empty_receipts(data).select(*RECEIPT_KEY),
        ]
    )


def with_idle_holders(
    history: DataFrame, data: RetailData, idle_holders: DataFrame | None = None
) -> DataFrame:
    """Add one padding row for each customer who has an unused card, or no card at all.

    Pass ``idle_holders`` to reuse a precomputed :func:`find_idle_holders` result for the dataset.
    """
    idle_holders = find_idle_holders(data) if idle_holders is None else idle_holders
    return union_by_name([history, idle_holders.distinct()])


def build_history_report(history: DataFrame) -> DataFrame:
    """Select the output columns from priced history rows."""
    amounts = [
        F.col(name).cast("double") for name in ("group_cost", "group_summ", "summ_paid")
    ]
    return history.select(*RECEIPT_KEY, "group_id", *amounts)


def purchase_history(data: RetailData) -> DataFrame:
    """Return cost, list amount and amount paid per receipt and group, including every customer."""
    return build_history_report(
        with_idle_holders(build_receipt_history(data, priced=True), data)
    )


def restrict_to_lines(data: RetailData, lines: DataFrame) -> RetailData:
    """Restrict the dataset to the given lines and their receipts."""
    receipt_ids = lines.select("transaction_id").distinct()
    return data.replace(receipt_lines=lines).narrow(receipt_ids, "receipts")


def restrict_to_receipts(data: RetailData, receipts: DataFrame) -> RetailData:
    """Restrict the dataset to the given receipts and their lines."""
    return data.narrow(receipts.select("transaction_id"), "receipts", "receipt_lines")


def restrict_to_customers(data: RetailData, customers: DataFrame) -> RetailData:
    """Restrict the dataset to the receipts and lines of a small set of customers.

    Their receipts are materialized so that Spark knows their size and can avoid shuffling the lines.
    """
    customer_id_table = (
        "receipts" if "customer_id" in data.receipts.columns else "cards"
    )
    customer_data = data.narrow(customers.select("customer_id"), customer_id_table)
    receipts = materialize(
        get_customer_receipts(customer_data).select(*data.receipts.columns)
    )
    receipt_ids = receipts.select("transaction_id")
    return data.replace(receipts=receipts).narrow(receipt_ids, "receipt_lines")
