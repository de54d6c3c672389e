-- The distance is the squared length of the offset after forward substitution with the Cholesky factor.
WITH points AS (
    SELECT transaction_id, transaction_type, ln(1 + amount) AS x, ln(1 + oldbalanceorg) AS y,
           ln(1 + newbalanceorig) AS z
    FROM silver_payments
    WHERE amount >= 0 AND oldbalanceorg >= 0 AND newbalanceorig >= 0
      AND isfinite(amount) AND isfinite(oldbalanceorg) AND isfinite(newbalanceorig)
), factors AS (
    SELECT transaction_type AS modelled_type, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
           sqrt(var_pop(x) + 0.001) AS xx, covar_pop(y, x) / xx AS yx, covar_pop(z, x) / xx AS zx,
           sqrt(var_pop(y) + 0.001 - yx * yx) AS yy, (covar_pop(z, y) - zx * yx) / yy AS zy,
           sqrt(var_pop(z) + 0.001 - zx * zx - zy * zy) AS zz
    FROM points
    GROUP BY transaction_type
), solved AS (
    SELECT *, (x - mean_x) / xx AS u, (y - mean_y - yx * u) / yy AS v, (z - mean_z - zx * u - zy * v) / zz AS w
    FROM points
    JOIN factors ON transaction_type IS NOT DISTINCT FROM modelled_type
)
SELECT transaction_id, transaction_type, u * u + v * v + w * w AS anomaly_score, anomaly_score > 16.27 AS is_anomaly
FROM solved
