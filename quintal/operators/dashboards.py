"""Build the datasets for the dashboard's pages and charts.

``flag_summary`` is the output of ``summarize_flags`` on the quotes. Several panels and pages reuse
it, so materialize it with ``settle`` first.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quintal.functions.averages import mean_from_total, pooled_mean, merge_totals
from quintal.functions.calendar import season, year_month
from quintal.functions.checks import is_flagged_anomaly
from quintal.functions.labels import shortened
from quintal.functions.text import apply_aliases
from quintal.operators.enrichment import (
    SERIES_KEY,
    with_anomaly_scores,
    with_volatility,
)
from quintal.operators.measures import busiest_markets
from quintal.operators.profile import QuoteProfile
from quintal.operators.quantiles import exact_quantiles
from quintal.operators.ranking import position, top_n_per_group
from quintal.operators.sieve import filter_possible_matches
from quintal.operators.summaries import (
    merged_count,
    merged_sum_of_squares,
    summarize_prices,
)
from quintal.rules import ALL, MAP_STATE_ALIASES, MIN_SUPPORT, SEASONS
from quintal.schema import MARKET_KEY
from quintal.scratch import settle

PANEL_BARS = 8
MARKET_LABEL_WIDTH = 25
SMALLEST_BUBBLE, BUBBLE_GROWTH = 25, 220
SCATTER_POINTS = 2_500
SCATTER_SEED = 42
SCATTER_CEILING = 20_000.0
BOX_QUANTILES = {
    "lowest": 0,
    "lower_quartile": 0.25,
    "median_price": 0.5,
    "upper_quartile": 0.75,
    "highest": 1,
}
MAP_SCALE_QUANTILES = [0.05, 0.95]


def national_overview(flag_summary: DataFrame, markets: DataFrame) -> DataFrame:
    """Return national KPIs and each commodity's monthly, overall and seasonal prices and anomalies.

    ``flag_summary`` must include volatile quote counts. ``markets`` can be any DataFrame that
    contains every market name.
    """
    monthly_totals = flag_summary.groupBy("commodity", "arrival_date").agg(
        merge_totals().alias("total"),
        F.sum("anomalies").alias("anomalies"),
        F.sum("volatile").alias("volatile"),
    )
    commodity_stats = monthly_totals.groupBy("commodity").agg(
        pooled_mean().alias("price"), F.sum("anomalies").alias("anomalies")
    )
    kpis = _aggregate_metrics(
        monthly_totals,
        [],
        {
            "avg_modal_price": pooled_mean(),
            "market_entries": merged_count("total.entries"),
            "anomaly_flags": merged_count("anomalies"),
            "volatility_flags": merged_count("volatile"),
        },
    )
    market_count = _aggregate_metrics(
        markets, [], {"markets": count_distinct("market")}
    )
    return _union_panels(
        ["panel", "commodity", "label"],
        {
            "kpi": kpis.unionByName(market_count).withColumn("commodity", lit(ALL)),
            "monthly": _with_label_and_figure(
                monthly_totals, year_month("arrival_date"), mean_from_total()
            ),
            "crop": _with_label_and_figure(
                commodity_stats, lit("avg_modal_price"), col("price")
            ),
            "season": _build_season_panel(monthly_totals),
            "anomalies": _build_anomaly_panel(commodity_stats, lit("anomaly_flags")),
        },
    )


def state_comparison(flag_summary: DataFrame) -> DataFrame:
    """Return each state's average price, quote and anomaly counts, and chart highlight flags."""
    state_stats = flag_summary.groupBy("state").agg(
        pooled_mean().alias("avg_price"),
        F.sum("total.entries").alias("entries"),
        F.sum("anomalies").alias("anomalies"),
    )
    max_anomalies = greatest(F.max("anomalies").over(Window.partitionBy()), lit(1))
    price_rank = position([desc("avg_price"), "state"])
    return state_stats.withColumns(
        {
            "bubble_size": SMALLEST_BUBBLE
            + BUBBLE_GROWTH * col("anomalies") / max_anomalies,
            "price_position": price_rank,
            "in_top_ten": price_rank <= 10,
            "annotated": price_rank <= 4,
            "most_anomalies": position([desc("anomalies"), "state"]) == 1,
        }
    )


def crop_deep_dive(profile: QuoteProfile, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Return each commodity's KPIs, seasonal prices, cheapest states and most quoted markets."""
    flag_summary = profile.cells
    variance = try_divide(merged_sum_of_squares(), F.sum("total.entries") - 1)
    kpis = _aggregate_metrics(
        flag_summary,
        ["commodity"],
        {
            "mean": pooled_mean(),
            "volatility": try_divide(sqrt(variance), pooled_mean()),
            "anomalies": F.sum("anomalies"),
            "states": count_distinct("state"),
        },
    )
    medians = _with_label_and_figure(
        profile.medians, lit("median"), col("commodity_median")
    )
    state_totals = flag_summary.groupBy("commodity", "state").agg(
        merge_totals().alias("total")
    )
    eligible_states = _with_label_and_figure(
        state_totals.filter(col("total.entries") >= min_support),
        col("state"),
        mean_from_total(),
    )
    top_markets = busiest_markets(profile.markets, PANEL_BARS)
    panels = _union_panels(
        ["commodity", "panel", "label"],
        {
            "kpi": kpis.unionByName(medians.drop("commodity_median")),
            "season": _build_season_panel(flag_summary),
            "states": top_n_per_group(
                eligible_states, PANEL_BARS, ["figure", "label"], ["commodity"]
            ),
            "markets": _with_label_and_figure(
                top_markets, col("market"), col("market_entries")
            ),
        },
    )
    label = col("label")
    market_label = when(col("panel") == "markets", shortened(label, MARKET_LABEL_WIDTH))
    return panels.select(
        "commodity",
        "panel",
        "label",
        market_label.otherwise(label).alias("display_label"),
        "figure",
    )


def market_intelligence(flag_summary: DataFrame) -> DataFrame:
    """Return anomaly KPIs and anomaly counts for the top states and each affected commodity."""
    kpis = _aggregate_metrics(
        flag_summary,
        [],
        {
            "anomalies": merged_count("anomalies"),
            "anomaly_rate": F.sum("anomalies") / F.sum("total.entries"),
            "high_spikes": merged_count("high_spikes"),
            "low_drops": merged_count("anomalies") - merged_count("high_spikes"),
            "range_inconsistencies": merged_count("inconsistent"),
        },
    )
    state_panel, commodity_panel = (
        _build_anomaly_panel(
            flag_summary.groupBy(key).agg(F.sum("anomalies").alias("anomalies")),
            col(key),
        )
        for key in ("state", "commodity")
    )
    return _union_panels(
        ["panel", "label"],
        {
            "kpi": kpis,
            "states": state_panel.orderBy(desc("figure"), "label").limit(PANEL_BARS),
            "commodities": commodity_panel,
        },
    )


def state_price_map(
    df: DataFrame, shapes: DataFrame, aliases: Mapping[str, str] = MAP_STATE_ALIASES
) -> DataFrame:
    """Return every map feature with its state's average price, a shade in [0, 1] and its geometry.

    The colour scale spans the 5th to 95th percentile of the state averages, so that one outlier
    does not compress the range for the others. ``df`` can be quotes or a summary by state.
    """
    state_prices = settle(
        summarize_prices(df, "state").select(
            "state", mean_from_total().alias("avg_price")
        )
    )
    scale_bounds = state_prices.select(
        percentile("avg_price", MAP_SCALE_QUANTILES)
    ).scalar()
    price = col("avg_price")
    low = col("scale_low")
    high = col("scale_high")
    shade = map_shade(price, low, high)
    return (
        shapes.withColumn("state", apply_aliases(col("st_nm"), aliases))
        .join(state_prices, "state", "left")
        .withColumns({"scale_low": scale_bounds[0], "scale_high": scale_bounds[1]})
        .select(
            "feature_id",
            "state",
            price,
            low,
            high,
            shade.alias("shade"),
            "geometry_json",
        )
    )


def map_shade(price: Column, low: Column, high: Column) -> Column:
    """Min-max scale a price and clamp it to [0, 1]; return 0 if the bounds are equal."""
    scaled = coalesce(try_divide(price - low, high - low), lit(0.0))
    return when(price.isNotNull(), least(greatest(scaled, lit(0.0)), lit(1.0)))


def price_scatter_sample(
    quotes: DataFrame, sample_size: int = SCATTER_POINTS, seed: int = SCATTER_SEED
) -> DataFrame:
    """Sample up to ``sample_size`` quotes per anomaly flag, with their price and rolling average.

    Selecting the smallest ID hashes gives a uniform, deterministic sample. A histogram of hash
    magnitudes provides a cutoff, so only about twice the requested number of quotes are sorted.
    Rolling averages are computed only for the sampled series.
    """
    sample_hash = shiftrightunsigned(xxhash64("price_record_id", lit(seed)), 1)
    scored = with_anomaly_scores(quotes).withColumn(
        "magnitude", floor(log2(sample_hash + 1.0))
    )
    histogram = scored.groupBy("anomaly_flag", "magnitude").count().collect()
    cutoffs, cumulative_counts = [0, 0], [0, 0]
    for flag, magnitude, count in sorted(histogram):
        if cumulative_counts[flag] < sample_size:
            cutoffs[flag] = magnitude
        cumulative_counts[flag] += count
    candidates = scored.filter(col("magnitude") <= lit(cutoffs)[col("anomaly_flag")])
    sample = settle(
        top_n_per_group(
            candidates, sample_size, [sample_hash, "price_record_id"], ["anomaly_flag"]
        )
    )
    history = filter_possible_matches(quotes, sample, struct(*SERIES_KEY))
    price_cap = when(is_flagged_anomaly(), SCATTER_CEILING)
    return with_volatility(sample, history=history).select(
        "price_record_id",
        "commodity",
        "anomaly_flag",
        least("rolling_30d_avg", price_cap).alias("plot_x"),
        least("modal_price", price_cap).alias("plot_y"),
    )


def investigation_table(enriched: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every quote with its rolling average, z-score, flags and display colour."""
    colour = (
        when(is_flagged_anomaly(), "red")
        .when(col("price_volatility_flag") == 1, "amber")
        .otherwise("neutral")
    )
    return enriched.select(
        "price_record_id",
        "arrival_date",
        *MARKET_KEY,
        "commodity",
        "variety",
        "modal_price",
        "rolling_30d_avg",
        "price_z_score",
        "anomaly_flag",
        "price_volatility_flag",
        colour.alias("review_class"),
        *extra_columns,
    )


def state_price_box(quotes: DataFrame) -> DataFrame:
    """Compute the exact five-number summary of prices per commodity and state."""
    return exact_quantiles(quotes, ["commodity", "state"], BOX_QUANTILES)


def _union_panels(keys: Sequence[str], panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union the panels, each of which must have ``label`` and ``figure`` columns."""
    panel_dfs = [
        df.withColumn("panel", lit(name)).select(*keys, col("figure").cast("double"))
        for name, df in panels.items()
    ]
    return functools.reduce(DataFrame.unionByName, panel_dfs)


def _with_label_and_figure(df: DataFrame, label: Column, figure: Column) -> DataFrame:
    return df.withColumns({"label": label, "figure": figure})


def _aggregate_metrics(
    df: DataFrame, keys: list[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by ``keys`` and unpivot to one row per group and metric."""
    agg_exprs = [
        metric.cast("double").alias(label) for label, metric in metrics.items()
    ]
    return (
        df.groupBy(*keys)
        .agg(*agg_exprs)
        .unpivot(keys, list(metrics), "label", "figure")
    )


def _build_season_panel(monthly_totals: DataFrame) -> DataFrame:
    prices = {name: pooled_mean(col("season") == name) for name in SEASONS}
    return _aggregate_metrics(
        monthly_totals.withColumn("season", season("arrival_date")),
        ["commodity"],
        prices,
    )


def _build_anomaly_panel(counts: DataFrame, label: Column) -> DataFrame:
    return _with_label_and_figure(
        counts.filter(col("anomalies") > 0), label, col("anomalies")
    )
