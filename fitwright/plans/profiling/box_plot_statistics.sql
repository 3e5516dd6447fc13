WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (listing_id, title, property_type, amenities, price))::DOUBLE FROM listings
), sorted AS (
    SELECT column_name, coalesce(list(x ORDER BY x) FILTER (isfinite(x)), []) AS xs
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
), boxes AS (
    SELECT *, len(xs) AS n, list_median(xs) AS median,
           (xs[(n + 3) // 4] + xs[(n + 5) // 4]) / 2 AS lower_hinge,
           (xs[-((n + 3) // 4)] + xs[-((n + 5) // 4)]) / 2 AS upper_hinge,
           upper_hinge - lower_hinge AS spread
    FROM sorted
), fenced AS (
    SELECT *, [x FOR x IN xs IF x BETWEEN lower_hinge - 1.5 * spread AND upper_hinge + 1.5 * spread] AS inside
    FROM boxes
)
SELECT column_name, n, list_min(inside) AS lower_whisker, lower_hinge, median, upper_hinge,
       list_max(inside) AS upper_whisker, median - 1.58 * spread / sqrt(n) AS notch_low,
       median + 1.58 * spread / sqrt(n) AS notch_high, n - len(inside) AS n_outliers
FROM fenced
