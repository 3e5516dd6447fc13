SELECT row_id, edition,
       [name FOR name IN [
           if(place IS NULL, 'place', NULL),
           if(happiness_rank IS NULL, 'happiness_rank', NULL),
           if(NOT isnan(happiness_score), NULL, 'happiness_score'),
           if(NOT isnan(score_low), NULL, 'score_low'),
           if(NOT isnan(score_high), NULL, 'score_high'),
           if(NOT isnan(economy), NULL, 'economy'),
           if(NOT isnan(family_support), NULL, 'family_support'),
           if(NOT isnan(life_expectancy), NULL, 'life_expectancy'),
           if(NOT isnan(freedom), NULL, 'freedom'),
           if(NOT isnan(trust), NULL, 'trust'),
           if(NOT isnan(generosity), NULL, 'generosity'),
           if(NOT isnan(dystopia_residual), NULL, 'dystopia_residual')
       ] IF name IS NOT NULL] AS missing_columns,
       len(missing_columns)::INT AS n_missing
FROM happiness_scores
WHERE n_missing > 0
