"""Map built-in queries to their reference SQL statements, where available."""

from cabtrail.audits import queries as audits
from cabtrail.audits import sql as audits_sql
from cabtrail.estimates import queries as estimates
from cabtrail.estimates import sql as estimates_sql
from cabtrail.fleet import queries as fleet
from cabtrail.fleet import sql as fleet_sql
from cabtrail.jobs import queries as jobs
from cabtrail.jobs import sql as jobs_sql
from cabtrail.networks import queries as networks
from cabtrail.networks import sql as networks_sql
from cabtrail.operators import queries as operators
from cabtrail.operators import sql as operators_sql
from cabtrail.reports import queries as reports
from cabtrail.reports import sql as reports_sql
from cabtrail.sources import queries as sources
from cabtrail.sources import sql as sources_sql

UNORDERED_QUERIES = {
    sources.segments_scan: sources_sql.SEGMENT_FIELDS,
    sources.segments_typed: sources_sql.SEGMENTS_TYPED,
    sources.segments_local_time: sources_sql.SEGMENTS_LOCAL_TIME,
    sources.trips_scan: sources_sql.STOPS_IN_TRIP_LINES,
    sources.rejected_records: sources_sql.REJECTED_RECORDS,
    sources.trips_text_sink: sources_sql.EXPORTED_STOPS,
    sources.revenue_text_sink: sources_sql.EXPORTED_REVENUE,
    operators.occupied_filter: operators_sql.OCCUPIED_SEGMENTS,
    operators.region_filter: operators_sql.SEGMENTS_IN_REGION,
    operators.duration_filter: operators_sql.SHORT_SEGMENTS,
    operators.valid_segments: operators_sql.VALID_SEGMENTS,
    operators.segment_distance: operators_sql.SEGMENT_DISTANCE,
    operators.segment_speed: operators_sql.SEGMENT_SPEED,
    operators.trip_distance: operators_sql.TRIP_DISTANCE,
    operators.trip_local_date: operators_sql.TRIP_LOCAL_DATE,
    operators.trip_fare: operators_sql.TRIP_FARE,
    operators.airport_trips: operators_sql.AIRPORT_TRIPS,
    operators.daily_revenue: operators_sql.DAILY_REVENUE,
    operators.clean_tracks: operators_sql.CLEAN_TRACKS,
    operators.clean_trips: operators_sql.CLEAN_TRIPS,
    audits.cleaning_funnel: audits_sql.CLEANING_FUNNEL,
    audits.conflicting_segments: audits_sql.CONFLICTING_SEGMENTS,
    audits.missed_airport_crossings: audits_sql.MISSED_AIRPORT_CROSSINGS,
    reports.revenue_rollup: reports_sql.REVENUE_ROLLUP,
    reports.airport_revenue_trend: reports_sql.AIRPORT_REVENUE_TREND,
    reports.top_airport_taxis: reports_sql.TOP_AIRPORT_TAXIS,
    reports.airport_hourly_profile: reports_sql.AIRPORT_HOURLY_PROFILE,
    reports.trip_length_distribution: reports_sql.TRIP_LENGTH_DISTRIBUTION,
    reports.geofence_daily_revenue: reports_sql.GEOFENCE_DAILY_REVENUE,
    reports.airport_radius_sweep: reports_sql.AIRPORT_RADIUS_SWEEP,
    reports.tariff_repricing: reports_sql.TARIFF_REPRICING,
    fleet.taxi_daily_utilization: fleet_sql.DAILY_UTILIZATION,
    fleet.taxi_shifts: fleet_sql.SHIFTS,
    fleet.shareable_trips: fleet_sql.SHAREABLE_TRIPS,
    jobs.airport_revenue_job: jobs_sql.REVENUE_OF_TRIP_TEXT,
    networks.pickup_zones: networks_sql.PICKUP_ZONES,
    estimates.approx_frequent_corridors: estimates_sql.FREQUENT_CORRIDORS,
}

# These queries sort within groups, so they have a second plan that slices oversized groups.
ORDERED_QUERIES = {
    operators.taxi_timeline: operators_sql.TAXI_TIMELINE,
    operators.trip_reconstruction: operators_sql.TRIP_RECONSTRUCTION,
    operators.speeding_trip_rejection: operators_sql.SPEEDING_TRIP_REJECTION,
    operators.trip_numbering: operators_sql.TRIP_NUMBERING,
    operators.trip_stops: operators_sql.TRIP_STOPS,
    operators.segments_from_readings: operators_sql.SEGMENTS_FROM_READINGS,
    operators.track_resampling: operators_sql.TRACK_RESAMPLING,
    audits.timeline_breaks: audits_sql.TIMELINE_BREAKS,
    audits.gps_spikes: audits_sql.GPS_SPIKES,
    audits.trip_outcome_audit: audits_sql.TRIP_OUTCOMES,
    audits.bridged_distance_audit: audits_sql.BRIDGED_DISTANCE,
    audits.overlapping_trips: audits_sql.OVERLAPPING_TRIPS,
    audits.trip_detours: audits_sql.TRIP_DETOURS,
    reports.origin_destination_matrix: reports_sql.ORIGIN_DESTINATION_MATRIX,
    reports.speed_limit_sweep: reports_sql.SPEED_LIMIT_SWEEP,
    reports.spike_repaired_revenue: reports_sql.SPIKE_REPAIRED_REVENUE,
    fleet.idle_between_trips: fleet_sql.IDLE_BETWEEN_TRIPS,
    fleet.peak_concurrent_trips: fleet_sql.PEAK_CONCURRENT_TRIPS,
    fleet.airport_queue_waits: fleet_sql.AIRPORT_QUEUE_WAITS,
    fleet.geofence_visits: fleet_sql.GEOFENCE_VISITS,
    fleet.cell_speed_map: fleet_sql.CELL_SPEED_MAP,
    fleet.nearest_empty_taxi: fleet_sql.NEAREST_EMPTY_TAXI,
    fleet.shared_id_track_split: fleet_sql.SPLIT_TRACKS,
    jobs.trip_construction_job: jobs_sql.STOPS_OF_SEGMENT_TEXT,
    jobs.daily_airport_revenue: jobs_sql.REVENUE_OF_SEGMENT_TEXT,
    jobs.segment_table_airport_revenue: jobs_sql.REVENUE_OF_SEGMENT_TABLE,
    jobs.late_segment_restatement: jobs_sql.RESTATED_REVENUE,
    networks.airport_travel_times: networks_sql.AIRPORT_TRAVEL_TIMES,
}

REFERENCE_QUERIES = UNORDERED_QUERIES | ORDERED_QUERIES
