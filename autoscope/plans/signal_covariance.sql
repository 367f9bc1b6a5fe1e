-- Sample covariance of every ordered pair of the three engine signals.
WITH f AS (
  SELECT engineSpeed AS e, meterInstantaneousFuelConsumption AS u, intakeTemperatureSize AS t FROM telemetry
  WHERE engineSpeed IS NOT NULL AND NOT isnan(engineSpeed)
    AND meterInstantaneousFuelConsumption IS NOT NULL AND NOT isnan(meterInstantaneousFuelConsumption)
    AND intakeTemperatureSize IS NOT NULL AND NOT isnan(intakeTemperatureSize)
)
SELECT 'engineSpeed' AS i, 'engineSpeed' AS j, covar_samp(e, e) AS cov FROM f
UNION ALL SELECT 'engineSpeed', 'meterInstantaneousFuelConsumption', covar_samp(e, u) FROM f
UNION ALL SELECT 'engineSpeed', 'intakeTemperatureSize', covar_samp(e, t) FROM f
UNION ALL SELECT 'meterInstantaneousFuelConsumption', 'engineSpeed', covar_samp(u, e) FROM f
UNION ALL SELECT 'meterInstantaneousFuelConsumption', 'meterInstantaneousFuelConsumption', covar_samp(u, u) FROM f
UNION ALL SELECT 'meterInstantaneousFuelConsumption', 'intakeTemperatureSize', covar_samp(u, t) FROM f
UNION ALL SELECT 'intakeTemperatureSize', 'engineSpeed', covar_samp(t, e) FROM f
UNION ALL SELECT 'intakeTemperatureSize', 'meterInstantaneousFuelConsumption', covar_samp(t, u) FROM f
UNION ALL SELECT 'intakeTemperatureSize', 'intakeTemperatureSize', covar_samp(t, t) FROM f
