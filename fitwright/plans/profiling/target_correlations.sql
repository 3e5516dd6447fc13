WITH coded AS (
    SELECT balance, if(isfinite(income), income, NULL) AS income, credit_limit, rating, cards, age,
           education,
           if(gender IS NULL, NULL, dense_rank() OVER (ORDER BY gender)) AS gender,
           if(married IS NULL, NULL, dense_rank() OVER (ORDER BY married)) AS married,
           if(ethnicity IS NULL, NULL, dense_rank() OVER (ORDER BY ethnicity)) AS ethnicity
    FROM credit_accounts
    WHERE student = 'No' AND balance IS NOT NULL
)
SELECT predictor, count(x) AS n, nullif(corr(x, balance), 'nan') AS r,
       coalesce(abs(r) > 0.4, false) AS selected
FROM coded UNPIVOT INCLUDE NULLS (x FOR predictor IN (COLUMNS(* EXCLUDE balance)))
GROUP BY predictor
