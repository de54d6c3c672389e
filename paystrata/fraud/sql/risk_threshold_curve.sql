WITH used AS (FROM $scored_silver WHERE isfraud IN (0, 1) AND isflaggedfraud IN (0, 1))
SELECT threshold, count(isfraud) AS alerts, count(*) FILTER (isfraud = 1) AS caught_frauds,
       coalesce(sum(amount) FILTER (isfraud = 1), 0) AS caught_amount,
       caught_frauds / nullif(alerts, 0) AS alert_precision,
       caught_frauds / (SELECT nullif(sum(isfraud), 0) FROM used) AS alert_recall
FROM unnest([0, 2, 4, 6, 8, 10]) AS thresholds (threshold)
LEFT JOIN used ON risk_score - 5 * isfraud >= threshold
GROUP BY threshold
