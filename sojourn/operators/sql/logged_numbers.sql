-- Every logged text that is a finite decimal number, with its value.
SELECT raw_value, TRY_CAST(trim(raw_value, ' ') AS DOUBLE) AS number
FROM (SELECT DISTINCT raw_value FROM sensor_readings)
WHERE regexp_full_match(trim(raw_value, ' '), '[-+]?(\d+|\d+\.\d*|\.\d+)([Ee][-+]?\d+)?')
  AND isfinite(number)
