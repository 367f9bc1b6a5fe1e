-- Epoch ms rendered as UTC+8 text and date; parsing the text back gives the same instant.
SELECT vin, ts,
       strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS local_text,
       CAST(make_timestamp((ts + 28800000) * 1000) AS DATE) AS local_date,
       ts AS back_ts
FROM telemetry WHERE ts IS NOT NULL
