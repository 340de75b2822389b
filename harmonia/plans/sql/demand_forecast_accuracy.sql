-- Forecast error per plant and month over distinct rows holding both measures.
WITH d AS (SELECT DISTINCT * FROM demand_forecast WHERE ACTUAL_DEMAND IS NOT NULL AND FORECAST_VOLUME IS NOT NULL)
SELECT PLANT, YEAR_NO, MONTH_NO, count(*) AS rows, CAST(sum(ACTUAL_DEMAND) AS BIGINT) AS actual_total,
       CAST(sum(FORECAST_VOLUME) AS BIGINT) AS forecast_total,
       CAST(sum(abs(ACTUAL_DEMAND - FORECAST_VOLUME)) AS BIGINT) AS abs_error,
       CASE WHEN sum(ACTUAL_DEMAND) = 0 THEN NULL ELSE sum(abs(ACTUAL_DEMAND - FORECAST_VOLUME)) / sum(ACTUAL_DEMAND) * 100 END AS wape
FROM d GROUP BY ALL
