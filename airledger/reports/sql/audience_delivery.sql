-- uses: newest_spots
SELECT uniform_network, "quarter", count(*) AS spots, count(*) FILTER (measured) AS measured_spots,
       sum(imps_000) FILTER (measured)::DECIMAL(25,5) AS booked_imps,
       sum(imps_000_actual_c3) FILTER (measured)::DECIMAL(25,5) AS actual_imps,
       actual_imps::DOUBLE / booked_imps AS delivery_index,
       (booked_imps - least(booked_imps, actual_imps))::DECIMAL(25,5) AS shortfall_imps
FROM (SELECT *, imps_000 > 0 AND imps_000_actual_c3 IS NOT NULL AS measured FROM newest_spots)
GROUP BY uniform_network, "quarter"
