"""Registry of the batch and streaming jobs that can be run by name."""

from __future__ import annotations

from yardstar.analytics import (
    billing,
    customers,
    fleet,
    identity,
    rebalancing,
    reservations,
    sketches,
    yards,
)
from yardstar.learning import (
    anomalies,
    demand,
    outcomes,
    preferences,
    return_yard,
    segments,
)
from yardstar.markov import long_run, projections
from yardstar.plans import (
    backfill,
    history,
    inventory,
    keys,
    publish,
    recovery,
    run,
    staging,
    tables,
)
from yardstar.quality import constraints, freshness, reconciliation, rentals
from yardstar.reports import breakdowns, management
from yardstar.streaming import loading, matrix, operations, replay

# Each job takes a SparkSession and an extract directory, and returns a DataFrame.
JOBS = {
    job.__name__: job
    for job in (
        run.run_warehouse,
        run.publish_sql_catalog,
        recovery.resume_warehouse_run,
        staging.extract_to_staging,
        staging.stage_customers,
        staging.stage_rentals,
        staging.stage_reservations,
        staging.stage_drivers,
        staging.stage_yards,
        staging.stage_parking_spaces,
        staging.stage_vehicle_groups,
        staging.stage_vehicles,
        staging.stage_charges,
        staging.stage_service_records,
        staging.stage_photos,
        staging.stage_accessories,
        staging.stage_vehicle_accessories,
        staging.validate_partner_feed,
        staging.apply_source_defaults,
        tables.dim_time,
        tables.dim_customer,
        tables.dim_driver,
        tables.dim_yard,
        tables.dim_vehicle,
        tables.fact_rental,
        tables.fact_reservation,
        tables.fact_yard_movement,
        inventory.fact_yard_inventory,
        tables.fact_load_rejects,
        backfill.upsert_dim_customer,
        backfill.upsert_dim_driver,
        backfill.upsert_dim_vehicle,
        backfill.append_fact_rental,
        backfill.append_fact_reservation,
        backfill.append_fact_yard_movement,
        backfill.merge_fact_rental,
        backfill.load_dimensions,
        backfill.load_facts,
        keys.assign_surrogate_keys,
        history.customer_history,
        publish.publish_reports,
        publish.rental_star_export,
        publish.check_warehouse_references,
        management.report_yard_control,
        management.report_active_rentals,
        management.report_reservations,
        management.report_top_groups,
        management.moves_by_pair,
        management.moves_by_origin,
        management.transition_matrix,
        breakdowns.top_groups_per_city,
        breakdowns.revenue_rollup,
        breakdowns.reservation_horizon_cube,
        breakdowns.transition_matrix_by_segment,
        breakdowns.yard_daily_balance,
        constraints.check_not_null,
        constraints.check_domains,
        constraints.check_rates_and_time_order,
        constraints.check_widths,
        constraints.check_primary_keys,
        constraints.check_unique_keys,
        constraints.check_foreign_keys,
        constraints.check_feed_keys,
        rentals.overlapping_rentals,
        rentals.expired_licence_rentals,
        freshness.extract_delays,
        reconciliation.reconcile_facts,
        fleet.hourly_fleet_load,
        fleet.fleet_utilization_monthly,
        fleet.vehicle_repositioning,
        fleet.vehicle_profitability,
        fleet.damage_attribution,
        fleet.vehicle_accessory_lists,
        yards.yard_inventory,
        yards.parking_space_occupancy,
        yards.handover_photo_coverage,
        reservations.reservation_conversion,
        reservations.peak_reserved_vehicles,
        rebalancing.fleet_rebalancing_plan,
        rebalancing.projected_stock,
        customers.customer_rental_history,
        customers.rentals_by_city_at_pickup,
        identity.customer_identity_clusters,
        identity.similar_customer_names,
        billing.billing_reconciliation,
        billing.receivables_aging,
        billing.extra_cover_uptake,
        sketches.approx_distinct_customers,
        sketches.approx_shared_customers,
        sketches.approx_duration_percentiles,
        sketches.approx_heavy_accounts,
        projections.markov_n_step,
        projections.fleet_distribution_forecast,
        long_run.yard_communicating_classes,
        long_run.markov_stationary,
        long_run.expected_moves_to_company,
        outcomes.predict_late_return,
        outcomes.predict_reservation_cancellation,
        return_yard.predict_return_yard,
        demand.forecast_yard_demand,
        preferences.recommend_vehicle_groups,
        segments.segment_customers,
        anomalies.detect_unusual_rentals,
        replay.stream_partner_feed,
        replay.stream_customer_upsert,
        replay.stream_yard_movements,
        replay.stream_transition_matrix,
        replay.stream_open_rentals,
        replay.stream_vehicle_location,
        replay.stream_pickup_windows,
        replay.stream_reservation_pickups,
    )
}

# Each streaming job takes a Warehouse and an Inbox, and returns a started StreamingQuery.
STREAMS = {
    "feed": loading.ingest_feed,
    "customers": loading.maintain_customers,
    "moves": loading.maintain_moves,
    "matrix": matrix.maintain_matrix,
    "open-rentals": operations.maintain_open_rentals,
    "vehicle-locations": operations.maintain_vehicle_locations,
    "pickup-windows": operations.maintain_pickup_windows,
    "reservation-pickups": operations.match_reservation_pickups,
}
