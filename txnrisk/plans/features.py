"""Feature engineering jobs that build full feature tables or single feature groups from raw gateway messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnrisk.features import card_history, cards, categories
from txnrisk.features.card_history import with_card_history
from txnrisk.features.card_state import CardState
from txnrisk.features.history import fit_on_all_history, split_history
from txnrisk.features.inputs import stored_sources
from txnrisk.features.lookups import AMOUNT_CAP_QUANTILE
from txnrisk.features.skew import feature_skew
from txnrisk.features.tables import scoring_features_by_split, training_features
from txnrisk.functions import row_features
from txnrisk.functions.sql import to_aliased_columns, with_columns
from txnrisk.operators.cleaning import clean_holdout, clean_training
from txnrisk.operators.ranks import exact_quantiles
from txnrisk.runtime import run_concurrently, materialize
from txnrisk.schema import CARD_COLUMN, CATEGORY_FEATURES, VELOCITY_DAYS
from txnrisk.sources import tables
from txnrisk.sources.output import OutputFolder

_VELOCITY_FEATURES = (
    *[f"card_txn_{days}d" for days in VELOCITY_DAYS],
    "hours_since_last_txn",
    *row_features.BURST_FEATURES,
)
_AMOUNT_FEATURES = (
    "euramount",
    "euramount_capped",
    "log_euramount",
    "card_avg_amount",
    *row_features.AMOUNT_DEVIATION_FEATURES,
)


def build_training_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 47 features for the training split (earliest 80% of transactions) and the lookups fitted on it."""
    out = OutputFolder.for_job(spark, out_dir, "build_training_features")
    history = split_history(tables.read_training_messages(spark, data_dir), out)
    return (out / "tables").write_table(
        "train_features", training_features(history.train, history.lookups)
    )


def build_scoring_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 47 features for validation and holdout transactions, using lookups fitted on the training split."""
    out = OutputFolder.for_job(spark, out_dir, "build_scoring_features")
    history = split_history(tables.read_training_messages(spark, data_dir), out)
    holdout_df = clean_holdout(
        tables.read_holdout_messages(spark, data_dir)
    ).selectExpr("*", "int(null) as label")
    splits = {"val": history.val, "test": holdout_df}
    keep_columns = ("row_id", "label")
    source_dfs = run_concurrently(
        spark,
        {
            name: partial(stored_sources, df, keep_columns)
            for name, df in splits.items()
        },
    )
    features_df = materialize(
        scoring_features_by_split(source_dfs, history.lookups, keep_columns)
    )

    def write_features(split_name: str) -> DataFrame:
        split_df = features_df.filter(features_df.split_name == split_name).drop(
            "split_name"
        )
        written_df = (out / "tables").write_table(f"{split_name}_features", split_df)
        return written_df.selectExpr(f"'{split_name}' as split_name", "*")

    written_dfs = run_concurrently(
        spark, {name: partial(write_features, name) for name in splits}
    )
    return written_dfs["val"].unionByName(written_dfs["test"])


def training_serving_skew(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure per-feature skew between training values and those served from lookups to validation and holdout rows."""
    out = OutputFolder.for_job(spark, out_dir, "training_serving_skew")
    history = split_history(tables.read_training_messages(spark, data_dir), out)
    holdout_df = stored_sources(
        clean_holdout(tables.read_holdout_messages(spark, data_dir)), keep=["row_id"]
    )
    val_df = stored_sources(history.val, keep=["row_id"])
    serving_df = scoring_features_by_split(
        {"val": val_df, "test": holdout_df}, history.lookups
    )
    return feature_skew(
        training_features(history.train, history.lookups),
        serving_df,
        history.lookups.features,
    )


def fit_lookup_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the scoring lookup store on the full history, save it and return a one-row summary."""
    out = OutputFolder.for_job(spark, out_dir, "fit_lookup_store")
    return fit_on_all_history(
        tables.read_training_messages(spark, data_dir), out
    ).figures()


def _load_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_training(tables.read_training_messages(spark, data_dir)).select(
        "row_id", *columns
    )


def _load_holdout(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_holdout(tables.read_holdout_messages(spark, data_dir)).select(
        "row_id", *columns
    )


def calendar_country_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute UTC calendar features and flag card and GeoIP countries that differ from the billing country."""
    df = _load_history(
        spark,
        data_dir,
        "authtimestamp",
        "cardcountry",
        "billing_country",
        "geoip_country_code",
    )
    return df.select(
        "row_id",
        *to_aliased_columns(
            **row_features.CALENDAR_FEATURES, **row_features.COUNTRY_MISMATCH_FEATURES
        ),
    )


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount capped at the 99.5% quantile, the log amount and the deviation from the card's average."""
    df = materialize(_load_history(spark, data_dir, CARD_COLUMN, "euramount"))
    cap = exact_quantiles({"cap": (df.select("euramount"), AMOUNT_CAP_QUANTILE)})["cap"]
    card_avg_df = materialize(
        df.groupBy(CARD_COLUMN).agg(
            *to_aliased_columns(card_avg_amount="avg(euramount)")
        )
    )
    feature_exprs = {
        **row_features.scaled_amount_features(cap),
        **row_features.AMOUNT_DEVIATION_FEATURES,
    }
    return with_columns(
        df.join(card_avg_df, CARD_COLUMN, "left"), feature_exprs
    ).select("row_id", *_AMOUNT_FEATURES)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card transaction counts over 1- to 30-day lookback windows, plus recency and burst features."""
    df = materialize(
        _load_history(spark, data_dir, CARD_COLUMN, "authtimestamp", "euramount")
    )
    velocity_df = with_card_history(df, card_history.add_velocity_features)
    return with_columns(velocity_df, row_features.BURST_FEATURES).select(
        "row_id", *_VELOCITY_FEATURES
    )


def card_merchant_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant volume, card-merchant first use, distinct merchants per card and email domain frequency."""
    category_columns = ("merchant", "cardholderdomain")
    df = materialize(
        _load_history(
            spark,
            data_dir,
            "label",
            CARD_COLUMN,
            "txntimestamp",
            "authtimestamp",
            *category_columns,
        )
    )
    lookup = categories.category_lookup(categories.level_counts(df, category_columns))
    df = categories.with_own_category_features(
        with_card_history(df, card_history.add_merchant_diversity_features), lookup
    )
    return df.select(
        "row_id",
        "merchant_txn_count",
        "card_merchant_first",
        "card_unique_merchants",
        "distinct_merchants_1d",
        "domain_freq",
    )


def expanding_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation and max/min ratio of each card's amounts over an expanding window."""
    df = materialize(
        _load_history(spark, data_dir, CARD_COLUMN, "authtimestamp", "euramount")
    )
    return with_card_history(df, card_history.add_spending_features).select(
        "row_id", "amount_std_7d", "amount_max_min_ratio"
    )


def leave_one_out_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode merchant and issuing bank with the smoothed fraud rate, excluding each row's own label."""
    df = materialize(
        _load_history(spark, data_dir, "label", *categories.ENCODED_COLUMNS)
    )
    lookup = categories.category_lookup(
        categories.level_counts(df, categories.ENCODED_COLUMNS)
    )
    return categories.with_own_category_features(df, lookup).select(
        "row_id", "merchant_te", "issuingbank_te"
    )


def rare_category_binning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bin the rare and null levels of each categorical feature into one level, and save the frequent levels."""
    out = OutputFolder.for_job(spark, out_dir, "rare_category_binning")
    df = materialize(_load_history(spark, data_dir, "label", *CATEGORY_FEATURES))
    frequent_levels_df = categories.frequent_levels(
        categories.level_counts(df, CATEGORY_FEATURES)
    )
    return categories.bin_rare_levels(
        df.drop("label"), out.write_table("frequent_levels", frequent_levels_df)
    )


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card features over true sliding windows: 7-day amount statistics and 24-hour distinct merchants."""
    df = materialize(
        _load_history(
            spark, data_dir, CARD_COLUMN, "authtimestamp", "euramount", "merchant"
        )
    )
    return with_card_history(
        df,
        card_history.add_rolling_24h_merchant_count,
        card_history.add_rolling_7d_amount_stats,
    ).select(
        "row_id",
        "prior_txn_7d",
        "amount_std_7d",
        "amount_max_min_ratio",
        "distinct_merchants_1d",
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card average amount, distinct merchants per card and merchant volume from prior transactions only."""
    df = materialize(
        _load_history(
            spark, data_dir, CARD_COLUMN, "authtimestamp", "euramount", "merchant"
        )
    )
    df = materialize(
        with_card_history(df, card_history.add_prior_card_features).drop(
            CARD_COLUMN, "euramount"
        )
    )
    return card_history.with_prior_merchant_txns(df).select(
        "row_id", "prior_card_avg_amount", "prior_card_merchants", "prior_merchant_txns"
    )


def card_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction history into one row per card."""
    return cards.card_lookup(
        _load_history(
            spark, data_dir, CARD_COLUMN, "authtimestamp", "euramount", "merchant"
        )
    )


def category_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the volume, frequency and smoothed fraud rate lookup for merchants, issuing banks and email domains."""
    history_df = _load_history(spark, data_dir, "label", *categories.LOOKUP_COLUMNS)
    return categories.category_lookup(
        categories.level_counts(history_df, categories.LOOKUP_COLUMNS)
    ).table


def holdout_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and recency features for holdout transactions using only the training history."""
    history_df = materialize(
        _load_history(spark, data_dir, CARD_COLUMN, "authtimestamp")
    )
    last_txn_df = materialize(
        history_df.groupBy(CARD_COLUMN).agg(
            *to_aliased_columns(last_authtimestamp="max(authtimestamp)")
        )
    )
    df = materialize(
        _load_holdout(spark, data_dir, CARD_COLUMN, "authtimestamp", "euramount")
    )
    df = cards.with_stored_velocity(
        df, cards.recent_card_times(history_df, cards.history_end(history_df))
    )
    df = cards.with_card_lookup(df, last_txn_df, cards.STORED_RECENCY)
    return with_columns(df, row_features.BURST_FEATURES).select(
        "row_id", *_VELOCITY_FEATURES
    )


def holdout_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout amount and card features from the training history, with defaults for unseen cards."""
    history_df = materialize(
        _load_history(
            spark, data_dir, CARD_COLUMN, "authtimestamp", "euramount", "merchant"
        )
    )
    lookup_df = materialize(cards.card_lookup(history_df))
    defaults = exact_quantiles(
        {
            "mean": (lookup_df.select("card_avg_amount"), 0.5),
            "cap": (history_df.select("euramount"), AMOUNT_CAP_QUANTILE),
        }
    )
    df = _load_holdout(spark, data_dir, CARD_COLUMN, "euramount", "merchant")
    df = cards.with_card_lookup(df, lookup_df, cards.stored_habits(defaults["mean"]))
    df = cards.with_first_use(df, cards.card_merchant_pairs(history_df))
    df = with_columns(
        df,
        {
            **row_features.scaled_amount_features(defaults["cap"]),
            **row_features.AMOUNT_DEVIATION_FEATURES,
        },
    )
    return df.select(
        "row_id",
        *_AMOUNT_FEATURES,
        "amount_std_7d",
        "amount_max_min_ratio",
        "card_unique_merchants",
        "distinct_merchants_1d",
        "card_merchant_first",
    )


def holdout_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout merchant, bank, domain and categorical features from the training history."""
    columns = (*categories.LOOKUP_COLUMNS, *CATEGORY_FEATURES)
    counts = categories.level_counts(
        _load_history(spark, data_dir, "label", *columns), columns
    )
    lookup = categories.category_lookup(counts)
    default_volume = exact_quantiles(
        {"volume": (categories.merchant_volumes(lookup), 0.5)}
    )["volume"]
    df = categories.with_stored_category_features(
        _load_holdout(spark, data_dir, *columns), lookup, default_volume
    )
    return categories.bin_rare_levels(df, categories.frequent_levels(counts)).select(
        "row_id",
        "merchant_txn_count",
        "merchant_te",
        "issuingbank_te",
        "domain_freq",
        *CATEGORY_FEATURES,
    )


def card_lookup_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the saved card state from the training history, then merge the holdout batch into it."""
    state = CardState(
        OutputFolder.for_job(spark, out_dir, "card_lookup_refresh") / "card_state"
    )
    state.rebuild(clean_training(tables.read_training_messages(spark, data_dir)))
    state.merge(clean_holdout(tables.read_holdout_messages(spark, data_dir)), "holdout")
    return state.read()
