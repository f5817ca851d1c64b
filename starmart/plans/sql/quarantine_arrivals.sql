-- Arrival rows that cannot enter the fact table, with the reason.
SELECT cicid, i94yr, i94mon, i94port, source_file, reason FROM (
    SELECT *, CASE
        WHEN cicid IS NULL OR isnan(cicid) OR isinf(cicid) OR cicid <> floor(cicid) THEN 'missing_id'
        WHEN i94yr IS NULL OR isnan(i94yr) OR isinf(i94yr) OR i94yr <> floor(i94yr)
          OR i94mon IS NULL OR isnan(i94mon) OR isinf(i94mon) OR i94mon <> floor(i94mon)
          OR i94mon < 1 OR i94mon > 12 THEN 'bad_period' END AS reason
    FROM i94_arrivals
) t WHERE reason IS NOT NULL
