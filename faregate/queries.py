"""Registry of built-in queries by name. Each takes a SparkSession and the input data directory."""

from faregate.audits.deliveries import (
    approx_distinct_records,
    raw_field_profile,
    resent_file_overlap,
)
from faregate.audits.feed import (
    label_spelling_variants,
    station_list_mismatches,
    station_name_history,
)
from faregate.audits.losses import (
    conflicting_counts,
    dropped_cleaned_lines,
    duplicate_loss_audit,
    overflowing_hourly_totals,
    restatement_overcount,
    rolled_over_timestamps,
    stage_reconciliation,
)
from faregate.audits.outcomes import (
    audit_sample,
    quality_by_file,
    quality_report,
    rule_failure_overlap,
)
from faregate.audits.timeliness import (
    day_completeness,
    delivery_lateness,
    reporting_gaps,
)
from faregate.models.crime_risk import crime_risk_model
from faregate.models.flows import origin_destination_flows
from faregate.models.forecast import daily_ridership_forecast
from faregate.models.panel import crime_effect_on_ridership, impute_missing_days
from faregate.models.per_station import (
    ridership_level_shifts,
    weather_response_by_station,
)
from faregate.models.rhythms import similar_stations, station_profile_clusters
from faregate.operators.records import clean_fare_counts
from faregate.plans.analysis_table import station_day_analysis_table
from faregate.plans.cleaning import clean_ridership, cleaned_sorted_export
from faregate.plans.compaction import compact_cleaned_lines
from faregate.plans.feed_updates import refresh_changed_hours, upsert_restated_counts
from faregate.plans.file_loads import incremental_file_load
from faregate.plans.full_run import reset_and_rerun, ridership_end_to_end
from faregate.plans.hourly import hourly_sorted_export, station_hourly_from_cleaned
from faregate.plans.publishing import (
    backfill_all_years,
    hourly_with_station_details,
    publish_hourly_table,
)
from faregate.plans.repairs import (
    completed_station_list,
    harmonized_hourly_totals,
    recover_rejected_lines,
)
from faregate.plans.retraction import retract_delivered_files
from faregate.plans.staging import (
    classify_lines,
    parse_transit_timestamps,
    split_raw_fields,
)
from faregate.reports.fares import (
    fare_class_mix,
    payment_share_by_week,
    transfer_share_by_station,
)
from faregate.reports.hotspots import crime_hotspots
from faregate.reports.neighbourhoods import closure_spillover, walkable_station_groups
from faregate.reports.network import (
    approx_load_percentiles,
    ridership_rollup,
    route_ridership,
    top_stations_by_month,
)
from faregate.reports.series import (
    dense_hourly_grid,
    hour_of_week_profile,
    station_daily_trend,
    station_peak_hours,
    unusual_station_days,
    year_over_year_ridership,
)
from faregate.streaming.feed import (
    stream_crowding_alerts,
    stream_on_time_totals,
    stream_station_status,
)
from faregate.streaming.lines import (
    stream_clean_lines,
    stream_quality_counters,
    stream_station_hourly,
)
from faregate.streaming.weather import stream_weather_join

QUERIES = {
    query.__name__: query
    for query in (
        station_day_analysis_table,
        clean_ridership,
        cleaned_sorted_export,
        compact_cleaned_lines,
        upsert_restated_counts,
        refresh_changed_hours,
        incremental_file_load,
        retract_delivered_files,
        ridership_end_to_end,
        reset_and_rerun,
        station_hourly_from_cleaned,
        hourly_sorted_export,
        publish_hourly_table,
        backfill_all_years,
        hourly_with_station_details,
        recover_rejected_lines,
        harmonized_hourly_totals,
        completed_station_list,
        split_raw_fields,
        parse_transit_timestamps,
        classify_lines,
        clean_fare_counts,
        raw_field_profile,
        resent_file_overlap,
        approx_distinct_records,
        label_spelling_variants,
        station_list_mismatches,
        station_name_history,
        duplicate_loss_audit,
        conflicting_counts,
        stage_reconciliation,
        dropped_cleaned_lines,
        rolled_over_timestamps,
        overflowing_hourly_totals,
        restatement_overcount,
        quality_report,
        quality_by_file,
        rule_failure_overlap,
        audit_sample,
        delivery_lateness,
        day_completeness,
        reporting_gaps,
        payment_share_by_week,
        fare_class_mix,
        transfer_share_by_station,
        crime_hotspots,
        walkable_station_groups,
        closure_spillover,
        ridership_rollup,
        top_stations_by_month,
        route_ridership,
        approx_load_percentiles,
        station_peak_hours,
        hour_of_week_profile,
        station_daily_trend,
        dense_hourly_grid,
        year_over_year_ridership,
        unusual_station_days,
        stream_on_time_totals,
        stream_crowding_alerts,
        stream_station_status,
        stream_clean_lines,
        stream_quality_counters,
        stream_station_hourly,
        stream_weather_join,
        crime_risk_model,
        origin_destination_flows,
        daily_ridership_forecast,
        impute_missing_days,
        crime_effect_on_ridership,
        ridership_level_shifts,
        weather_response_by_station,
        similar_stations,
        station_profile_clusters,
    )
}
