"""Restartable end-to-end pipelines from incoming files or change logs to published reports."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import (
    cross_sell,
    customers,
    groups,
    loading,
    offers,
    prices,
    purchases,
    receipt_changes,
)
from tillwise.operators.cross_sell import (
    ANY_STORE_LIMITS,
    PRIMARY_STORE_LIMITS,
    CrossSellLimits,
)
from tillwise.operators.loading import Warehouse
from tillwise.operators.offers import (
    DEFAULT_MULTIPLIER,
    DEFAULT_PERIOD,
    DEFAULT_REWARD_LIMITS,
    RewardLimits,
)
from tillwise.operators.purchases import PAIR_KEY
from tillwise.plans.loading import load_dataset
from tillwise.session import once, run_concurrently
from tillwise.skew.keyed import union_by_name
from tillwise.sources.catalog import open_reports
from tillwise.sources.dataset import RetailData, inherit_missing_tables
from tillwise.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillwise.sources.tables import Table, create_single_row_df


@dataclass(frozen=True)
class RunSettings:
    """Report and offer parameters for a pipeline run."""

    margin_days: float = 5000
    margin_months: int = 0
    period: str | None = DEFAULT_PERIOD
    recent_rows: int = 100
    multiplier: float = DEFAULT_MULTIPLIER
    reward: RewardLimits = DEFAULT_REWARD_LIMITS
    primary_store: CrossSellLimits = PRIMARY_STORE_LIMITS
    any_store: CrossSellLimits = ANY_STORE_LIMITS


DEFAULT_SETTINGS = RunSettings()
REPORTS = ("customer_profile", "purchase_history", "group_periods", "groups_report")
OFFER_LISTS = (
    "check_offer_period",
    "check_offer_recent",
    "cross_sell_primary_store",
    "cross_sell_any_store",
)


def _get_output_builders(
    data: RetailData, settings: RunSettings, output_names: Sequence[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per output, all sharing one receipt line scan and the same pair metrics."""

    @once
    def get_materialized_data() -> RetailData:
        return purchases.materialize_customer_receipts(data)

    @once
    def get_idle_holders() -> DataFrame:
        return materialize(purchases.find_idle_holders(get_materialized_data()))

    @once
    def get_history() -> DataFrame:
        unused_cols = (
            []
            if "ranked_groups" in output_names
            else ["paid_ratio_sum", "paid_ratio_count"]
        )
        return materialize(
            purchases.build_receipt_history(get_materialized_data(), priced=True).drop(
                "margin", *unused_cols
            )
        )

    @once
    def get_metrics() -> DataFrame:
        period_args = (data, settings.margin_days, settings.margin_months)
        row_margin = F.when(
            groups.in_margin_period(*period_args), purchases.purchase_margin()
        )
        history = get_history().withColumn("margin", row_margin)
        group_margin = groups.period_margin(*period_args)
        metrics = groups.pair_metrics(
            get_materialized_data(),
            history,
            stored=True,
            group_margin=group_margin,
            padded_lines=groups.padded_lines(),
        )
        unused_cols = ["group_summ", "summ_paid", "discounted_summ", "discounted_paid"]
        unused_cols += ["paid_ratio_sum", "paid_ratio_count"]
        return materialize(metrics.drop(*unused_cols))

    offer_args = (settings.multiplier, settings.reward)
    return {
        "customer_profile": lambda: customers.build_customer_profiles(
            get_materialized_data()
        ),
        "purchase_history": lambda: purchases.build_history_report(
            purchases.with_idle_holders(
                get_history(), get_materialized_data(), get_idle_holders()
            )
        ),
        "group_periods": lambda: groups.periods_from_metrics(
            get_metrics(), get_idle_holders()
        ),
        "groups_report": lambda: groups.build_groups_report(
            get_metrics(), data, stored=True
        ),
        "ranked_groups": lambda: groups.rank_groups(get_metrics()),
        "check_offer_period": lambda: offers.select_offer_columns(
            offers.build_full_history_offers(
                data, get_metrics(), *offer_args, history=get_history()
            )
        ),
        "check_offer_recent": lambda: offers.select_offer_columns(
            offers.build_latest_history_offers(
                get_materialized_data(),
                get_metrics(),
                settings.recent_rows,
                *offer_args,
            )
        ),
        "cross_sell_primary_store": lambda: cross_sell.primary_store_offers(
            get_materialized_data(), get_metrics(), settings.primary_store
        ),
        "cross_sell_any_store": lambda: cross_sell.any_store_offers(
            get_materialized_data(), get_metrics(), settings.any_store
        ),
    }


def _publish_run(
    data: RetailData,
    settings: RunSettings,
    output_names: Sequence[str],
    output_path: str,
    run_name: str,
) -> dict[str, DataFrame]:
    """Write the run's missing outputs, then publish all outputs atomically."""
    spark = data.spark
    builders = _get_output_builders(data, settings, output_names)
    reports_path = f"{output_path}/reports/{run_name}"

    def write_if_missing(name: str) -> None:
        table = Table(spark, f"{reports_path}/{name}")
        if not table.current():
            table.replace(builders[name]())

    with scratch_scope(spark):
        run_concurrently(spark, write_if_missing, output_names)
    marker = create_single_row_df(
        spark, F.lit(reports_path), F.lit(repr(settings))
    ).toDF("reports", "settings")
    Table(spark, f"{output_path}/completed_run").replace(marker)
    return open_reports(spark, output_path)


def _derive_run_name(
    warehouse: Warehouse, segments: DataFrame, settings: RunSettings
) -> str:
    """Fingerprint the run's inputs. Loads are append-only, so row counts identify table state."""
    row_counts = sorted(loading.count_table_rows(warehouse).collect())
    segments_checksum = segments.agg(F.bit_xor(F.xxhash64(*segments.columns))).first()[
        0
    ]
    return hashlib.sha256(
        repr((row_counts, segments_checksum, settings)).encode()
    ).hexdigest()[:16]


def _build_customer_overview(reports: dict[str, DataFrame]) -> DataFrame:
    group_totals = (
        reports["groups_report"]
        .groupBy("customer_id")
        .agg(
            F.count("group_id").alias("group_count"),
            F.sum("group_margin").alias("total_margin"),
        )
    )
    cross_sell_totals = (
        union_by_name(
            [reports["cross_sell_primary_store"], reports["cross_sell_any_store"]]
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("cross_sell_offers"))
    )
    return (
        reports["customer_profile"]
        .select("customer_id", "customer_segment", "customer_primary_store")
        .join(group_totals, "customer_id")
        .join(reports["check_offer_period"], "customer_id", "left")
        .join(cross_sell_totals, "customer_id", "left")
        .fillna({"cross_sell_offers": 0})
    )


def files_to_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load incoming files, write four reports and four offer lists, and summarize by customer.

    Each output is registered as a SQL view of the same name. Outputs already written for the same
    data and settings are reused. The ``completed_run`` table records their directory and is written
    only after all eight are complete.
    """
    offers.parse_period(settings.period)
    output_path = output_dir or new_scratch_path(spark)
    warehouse = Warehouse(spark, f"{output_path}/warehouse")
    with scratch_scope(spark):
        load_dataset(
            spark, data_dir, delivery_dir=delivery_dir, output_dir=warehouse.path
        )
    segments = RetailData.read(spark, data_dir).segments
    data = RetailData(spark, warehouse.rows).replace(segments=segments)

    run_name = _derive_run_name(warehouse, segments, settings)
    return _build_customer_overview(
        _publish_run(data, settings, REPORTS + OFFER_LISTS, output_path, run_name)
    )


def _build_pair_overview(reports: dict[str, DataFrame]) -> DataFrame:
    profile_cols = [
        "customer_average_check",
        "customer_segment",
        "customer_primary_store",
    ]
    costs = (
        reports["purchase_history"]
        .groupBy(*PAIR_KEY)
        .agg(F.sum("group_cost").alias("total_cost"))
    )
    return (
        reports["groups_report"]
        .select(*PAIR_KEY, "group_churn_rate", "group_margin")
        .join(
            reports["customer_profile"].select("customer_id", *profile_cols),
            "customer_id",
        )
        .join(
            reports["group_periods"].select(*PAIR_KEY, "group_purchase_count"),
            PAIR_KEY,
            "left",
        )
        .join(
            reports["ranked_groups"].select(*PAIR_KEY, "group_rank"), PAIR_KEY, "left"
        )
        .join(costs, PAIR_KEY, "left")
    )


def changes_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    margin_months: int = 6,
    margin_days: float = 0,
) -> DataFrame:
    """Merge price and receipt changes, publish five reports, and summarize by customer and group.

    The output is a data directory containing the merged tables and rejected changes. The reports
    atomically replace those of the previous run and are registered as SQL views of the same names.
    Use ``tillwise.sources.catalog.open_reports`` to restore the views in a later session.
    """
    data = RetailData.read(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    inherit_missing_tables(spark, output_path, data_dir)
    with scratch_scope(spark):
        data = data.replace(
            store_prices=prices.merge_revisions(data, output_path).drop("change_id")
        )
        data = data.replace(
            receipts=receipt_changes.merge_change_log(data, output_path).drop(
                "change_id"
            )
        )
    settings = RunSettings(margin_days=margin_days, margin_months=margin_months)
    output_names = (*REPORTS, "ranked_groups")
    return _build_pair_overview(
        _publish_run(data, settings, output_names, output_path, uuid.uuid4().hex)
    )
