"""Batch jobs over the listing and price tables.

Each job takes a session and the folder holding the input tables
(``listings``, ``daily_quotes``, ``record_lines``, ``quote_messages`` as
Parquet) and returns a DataFrame; nothing is collected to the driver.
"""

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import (
    approx, channels, comparisons, growth, history, messages, monthly, peers, quality, ranges, records, sectors, trends,
)
from bourse.plans.stages import materialize
from bourse.sources.files import read_table


def listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_quotes")


def record_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_lines")


def message_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_messages")


def monthly_records(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_stock_data(listings(spark, folder), quotes(spark, folder))


# Monthly records and their filters.


def monthly_price_averages(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.monthly_price_averages(quotes(spark, folder))


def monthly_stock_data(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_records(spark, folder)


def london_monthly_records(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.filter_headquarters(monthly_records(spark, folder), "London")


def december_records(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.filter_month(monthly_records(spark, folder), 12)


def closing_above_opening(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.closing_above_opening(monthly_records(spark, folder))


def company_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return monthly.company_attributes(monthly_records(spark, folder))


# Growth.


def company_period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return growth.company_period_bounds(monthly_records(spark, folder))


def boundary_period_records(spark: SparkSession, folder: str) -> DataFrame:
    return growth.boundary_period_records(monthly_records(spark, folder))


def company_growth(spark: SparkSession, folder: str) -> DataFrame:
    return growth.company_growth(monthly_records(spark, folder), "independent")


def company_growth_chronological(spark: SparkSession, folder: str) -> DataFrame:
    return growth.company_growth(monthly_records(spark, folder), "chronological")


def top_growth_companies(spark: SparkSession, folder: str) -> DataFrame:
    return growth.top_growth_companies(monthly_records(spark, folder), 10)


def top_growth_companies_chronological(spark: SparkSession, folder: str) -> DataFrame:
    return growth.top_growth_companies(monthly_records(spark, folder), 10, "chronological")


def positive_growth_companies(spark: SparkSession, folder: str) -> DataFrame:
    return growth.positive_growth_companies(monthly_records(spark, folder), listings(spark, folder))


def growth_dropped_by_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return growth.growth_dropped_by_bounds(monthly_records(spark, folder))


def listing_monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return growth.listing_monthly_returns(monthly_records(spark, folder))


def yearly_trading_range(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.yearly_trading_range(quotes(spark, folder))


def listing_yearly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return growth.listing_yearly_returns(monthly_records(spark, folder))


def listing_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return growth.listing_drawdown(monthly_records(spark, folder))


def growth_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.growth_percentiles_approx(monthly_records(spark, folder))


def distinct_listings_per_sector_approx(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_listings_per_sector_approx(monthly_records(spark, folder))


# Sectors.


def sector_month_average(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_month_average(monthly_records(spark, folder))


def sector_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_yearly_growth(monthly_records(spark, folder))


def sector_growth_percent(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_growth_percent(monthly_records(spark, folder))


def sector_monthly_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_monthly_breadth(monthly_records(spark, folder))


def sector_rolling_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_rolling_growth(monthly_records(spark, folder))


def sector_growth_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_growth_extremes(sector_yearly_growth(spark, folder))


def sector_worst_year(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_worst_year(sector_yearly_growth(spark, folder))


def sector_best_year(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_best_year(sector_yearly_growth(spark, folder))


def sector_growth_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_growth_ranked(sector_yearly_growth(spark, folder))


# Listing and price audits.


def count_listings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_listings(listings(spark, folder))


def dedupe_listings_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedupe_listings_by_name(listings(spark, folder))


def distinct_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_listing_rows(listings(spark, folder))


def has_duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.has_duplicate_listings(listings(spark, folder))


def listing_surplus_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.listing_surplus_rows(listings(spark, folder))


def duplicate_companies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_companies(listings(spark, folder))


def orphan_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_quotes(listings(spark, folder), quotes(spark, folder))


def listings_without_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.listings_without_quotes(listings(spark, folder), quotes(spark, folder))


def unparseable_quote_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparseable_quote_dates(quotes(spark, folder))


def repeated_quote_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_quote_rows(quotes(spark, folder))


def quote_gap_months(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quote_gap_months(quotes(spark, folder))


def quote_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quote_quality_summary(listings(spark, folder), quotes(spark, folder))


# Feed records and message logs, batch form.


def decoded_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.decode_lines(record_lines(spark, folder))


def malformed_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    return records.malformed_record_lines(record_lines(spark, folder))


def record_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_feed_lateness(record_lines(spark, folder))


def record_top_growth(spark: SparkSession, folder: str) -> DataFrame:
    # Growth reads the decoded records in several branches; decode them once.
    decoded = materialize(decoded_feed_records(spark, folder), "feed-records")
    return records.record_top_growth(decoded, 10)


def record_sector_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return records.record_sector_yearly_growth(decoded_feed_records(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_messages(message_log(spark, folder))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.malformed_messages(message_log(spark, folder))


def message_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_delivery_audit(message_log(spark, folder))


def message_top_growth(spark: SparkSession, folder: str) -> DataFrame:
    decoded = materialize(messages.decode_message_records(message_log(spark, folder)), "messages")
    return records.record_top_growth(decoded, 10)


def message_sector_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    decoded = messages.decode_message_records(message_log(spark, folder))
    return records.record_sector_yearly_growth(decoded)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode_messages(monthly_records(spark, folder))


def message_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_round_trip(monthly_records(spark, folder))


def sector_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.sector_price_index(monthly_records(spark, folder))


def listing_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.listing_market_beta(monthly_records(spark, folder))


def monthly_record_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    published = messages.latest_records(messages.message_versions(message_log(spark, folder)))
    return comparisons.reconcile_records(published, monthly_records(spark, folder))


def industry_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.industry_growth_report(monthly_records(spark, folder))


def listing_yearly_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return growth.listing_yearly_volatility(monthly_records(spark, folder))


def top_growth_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    return growth.top_growth_follow_up(monthly_records(spark, folder))


def record_last_published(spark: SparkSession, folder: str) -> DataFrame:
    return channels.record_last_published(record_lines(spark, folder), message_log(spark, folder))


def weekly_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return messages.weekly_message_counts(message_log(spark, folder))


def company_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.company_attribute_history(message_log(spark, folder))


def listing_peers(spark: SparkSession, folder: str) -> DataFrame:
    # The spans are read in several branches; aggregate the prices once.
    return peers.listing_peers(materialize(peers.listing_spans(listings(spark, folder), quotes(spark, folder)), "spans"))


def moving_average_crossings(spark: SparkSession, folder: str) -> DataFrame:
    return trends.moving_average_crossings(quotes(spark, folder))
