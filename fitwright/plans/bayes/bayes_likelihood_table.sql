WITH ads AS (
    SELECT *, price > quantile_cont(price, 0.85) OVER () AS actual FROM car_ads WHERE price IS NOT NULL
), priors AS (
    SELECT actual AS high_price, count(*) / sum(count(*)) OVER () AS class_prior FROM ads GROUP BY actual
), counts AS (
    SELECT feature, category, unnest([false, true]) AS high_price,
           unnest([count(*) FILTER (NOT actual), count(*) FILTER (actual)]) AS n
    FROM ads UNPIVOT (category FOR feature IN (mark, car_model, fuel))
    GROUP BY feature, category
)
SELECT counts.*, n / nullif(sum(n) OVER (PARTITION BY feature, high_price), 0) AS likelihood, class_prior
FROM counts JOIN priors USING (high_price)
