WITH gold AS $gold_incremental_merge, silver AS $gold_daily_summary, figures AS (
    FROM (
        SELECT ingestion_date, COLUMNS(* EXCLUDE (ingestion_date, year_month, written_by_run))::DOUBLE
        FROM (FROM gold UNION ALL BY NAME FROM silver)
    ) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (ingestion_date))))
), differing AS (
    SELECT ingestion_date, measure
    FROM figures
    GROUP BY ALL
    HAVING count(figure) = 1 OR min(figure) <> max(figure) AND (abs(min(figure) / max(figure) - 1) <= 1e-11) IS NOT TRUE
)
SELECT ingestion_date, gold.total_transactions AS gold_rows, gold.total_frauds AS gold_frauds,
       silver.total_transactions AS silver_rows, silver.total_frauds AS silver_frauds, 'DIFFERS' AS finding,
       string_agg(measure, ',' ORDER BY measure) AS differing_measures
FROM differing
JOIN gold USING (ingestion_date)
JOIN silver USING (ingestion_date)
GROUP BY ALL
