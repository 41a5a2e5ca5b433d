"""The catalog of runnable jobs, by name."""

from __future__ import annotations

from sylva.plans import deliveries, history, indicators, quality, reports, store, summed
from sylva.streaming import loss_files, loss_stream

JOBS = {
    # Cumulative threshold tables and the summed table
    "loss_threshold_sums": summed.loss_threshold_sums,
    "extent_threshold_sums": summed.extent_threshold_sums,
    "biomass_threshold_sums": summed.biomass_threshold_sums,
    "summed_values_build": summed.summed_values_build,
    "loss_threshold_append": summed.loss_threshold_append,
    "summed_values_update_extent": summed.summed_values_update_extent,
    "summed_values_update_biomass": summed.summed_values_update_biomass,
    "summed_values_incremental": summed.summed_values_incremental,
    "density_class_areas": summed.density_class_areas,
    "extent_density_class_areas": summed.extent_density_class_areas,
    "biomass_density": summed.biomass_density,
    "threshold_monotonicity_check": summed.threshold_monotonicity_check,
    "cumulative_loss_over_years": summed.cumulative_loss_over_years,
    "loss_rows_above": summed.loss_rows_above,
    "extent_rows_at_least": summed.extent_rows_at_least,
    "summed_values_coverage": summed.summed_values_coverage,
    # Indicators
    "indicator_loss_national": indicators.indicator_loss_national,
    "indicator_loss_subnational": indicators.indicator_loss_subnational,
    "indicator_extent_national": indicators.indicator_extent_national,
    "indicator_extent_subnational": indicators.indicator_extent_subnational,
    "indicator_biomass_national": indicators.indicator_biomass_national,
    "indicator_biomass_subnational": indicators.indicator_biomass_subnational,
    "indicator_template_national": indicators.indicator_template_national,
    "indicator_template_subnational": indicators.indicator_template_subnational,
    "stored_template_indicator": indicators.stored_template_indicator,
    "indicator_views_national": indicators.indicator_views_national,
    "indicator_views_subnational": indicators.indicator_views_subnational,
    "publish_indicator_views": indicators.publish_indicator_views,
    "definition_views_register": indicators.definition_views_register,
    "level_views_register": indicators.level_views_register,
    "template_definitions_check": indicators.template_definitions_check,
    "all_indicators": indicators.all_indicators,
    "tagged_sums": indicators.tagged_sums,
    # The published long table
    "load_indicators": store.load_indicators,
    "indicator_store_history": history.indicator_store_history,
    "indicator_store_append": store.indicator_store_append,
    "indicator_store_replace": store.indicator_store_replace,
    "indicator_store_dedupe": store.indicator_store_dedupe,
    "indicator_store_normalize": store.indicator_store_normalize,
    "indicator_store_consistency": store.indicator_store_consistency,
    "indicator_coverage": store.indicator_coverage,
    "indicator_changes": store.indicator_changes,
    # Data quality
    "scan_table": quality.scan_table,
    "raw_loss_ingest": quality.raw_loss_ingest,
    "raw_extent_ingest": quality.raw_extent_ingest,
    "raw_biomass_ingest": quality.raw_biomass_ingest,
    "year_values_ingest": quality.year_values_ingest,
    "extent_values_ingest": quality.extent_values_ingest,
    "countries_ingest": quality.countries_ingest,
    "raw_duplicate_report": quality.raw_duplicate_report,
    "unmatched_country_codes": quality.unmatched_country_codes,
    "raw_loss_redeliveries": quality.raw_loss_redeliveries,
    "raw_loss_upsert_latest": quality.raw_loss_upsert_latest,
    "emissions_gap_fill": quality.emissions_gap_fill,
    "emission_factor_table": quality.emission_factor_table,
    "tile_delivery_report": quality.tile_delivery_report,
    # Reports
    "national_loss_summary": reports.national_loss_summary,
    "subnational_loss_summary": reports.subnational_loss_summary,
    "tree_cover_remaining": reports.tree_cover_remaining,
    "loss_concentration": reports.loss_concentration,
    "loss_emissions_by_boundary": reports.loss_emissions_by_boundary,
    "loss_sum_audit": deliveries.loss_sum_audit,
    "national_loss_as_known": deliveries.national_loss_as_known,
    "place_profiles": store.place_profiles,
    "loss_year_over_year": reports.loss_year_over_year,
    "top_loss_districts": reports.top_loss_districts,
    "top_loss_countries": reports.top_loss_countries,
    "loss_trend_slope": reports.loss_trend_slope,
    "peak_loss_year": reports.peak_loss_year,
    "loss_quantiles_approx": reports.loss_quantiles_approx,
    "distinct_districts_approx": reports.distinct_districts_approx,
    "boundary_loss_share": reports.boundary_loss_share,
    # Streams
    "raw_loss_stream_ingest": loss_stream.raw_loss_stream_ingest,
    "loss_threshold_sums_stream": loss_stream.loss_threshold_sums_stream,
    "loss_files_stream": loss_files.loss_files_stream,
    "summed_values_incremental_stream": loss_stream.summed_values_incremental_stream,
    "national_loss_stream": loss_stream.national_loss_stream,
    "daily_delivery_stream": loss_stream.daily_delivery_stream,
}
