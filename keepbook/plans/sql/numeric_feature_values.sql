-- uses: feature_snapshots
SELECT *
FROM (SELECT snapshot_date,
             COLUMNS(* EXCLUDE (customer_id, snapshot_date, churned_90d, segment, industry,
                                acquisition_channel, state, billing_cycle, tier))::DOUBLE
      FROM feature_snapshots)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (snapshot_date))))
