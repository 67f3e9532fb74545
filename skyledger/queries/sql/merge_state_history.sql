-- uses: state_collections
SELECT * EXCLUDE (was_stored)
FROM state_collections
QUALIFY row_number() OVER (
    PARTITION BY collected_month, icao24, snapshot_ts
    ORDER BY
        collected_at DESC,
        callsign DESC NULLS LAST,
        origin_country DESC NULLS LAST,
        longitude DESC NULLS LAST,
        latitude DESC NULLS LAST,
        baro_altitude DESC NULLS LAST,
        on_ground DESC NULLS LAST,
        velocity DESC NULLS LAST,
        source DESC
) = 1
