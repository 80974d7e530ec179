SELECT g.geolocation_zip_code_prefix, count(*) AS point_count,
       avg(TRY_CAST(geolocation_lat AS DOUBLE)) AS avg_lat,
       avg(TRY_CAST(geolocation_lng AS DOUBLE)) AS avg_lng,
       (SELECT geolocation_state FROM raw_geolocation h
        WHERE h.geolocation_zip_code_prefix = g.geolocation_zip_code_prefix
          AND h.geolocation_state IS NOT NULL
        GROUP BY geolocation_state ORDER BY count(*) DESC, geolocation_state ASC LIMIT 1) AS state
FROM raw_geolocation g GROUP BY 1
