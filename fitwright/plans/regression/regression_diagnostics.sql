WITH centred AS (
    SELECT account_id, balance, income - avg(income) OVER () AS a, rating - avg(rating) OVER () AS b
    FROM credit_accounts
    WHERE student = 'No' AND balance IS NOT NULL AND isfinite(income) AND rating IS NOT NULL
), orthogonal AS (
    SELECT *, b - a * regr_slope(b, a) OVER () AS c FROM centred
), fit AS (
    SELECT account_id,
           avg(balance) OVER () + a * regr_slope(balance, a) OVER ()
               + c * regr_slope(balance, c) OVER () AS fitted,
           balance - fitted AS residual,
           1 / count(*) OVER () + a * a / sum(a * a) OVER () + c * c / sum(c * c) OVER () AS leverage
    FROM orthogonal
)
SELECT *,
       residual / sqrt(sum(residual ** 2) OVER () / (count(*) OVER () - 3) * (1 - leverage)) AS std_residual,
       sqrt(abs(std_residual)) AS root_std_residual,
       std_residual ** 2 * leverage / (3 * (1 - leverage)) AS cooks_distance
FROM fit
