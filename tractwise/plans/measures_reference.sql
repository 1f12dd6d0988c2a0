-- Reference computation of all 110 profile measures in DuckDB SQL over the
-- landed tables `survey_cells` and `geographies`: one row per geography,
-- columns geo_id and the measures in catalog order. Cells are resolved in long
-- form (latest landing of each geography-table block), and each measure is a
-- filtered aggregate written from the published formula notation, apart from
-- the engine's own catalog.
WITH c AS (SELECT geo_id, line, landed_at, estimate,
                      upper(string_split(regexp_replace(src_file_name, '\.[^.]*$', ''), '-')[-1]) AS t
               FROM survey_cells),
    cur AS (SELECT geo_id, t, line, max(TRY_CAST(estimate AS DOUBLE)) AS v FROM (
              SELECT *, max(landed_at) OVER (PARTITION BY geo_id, t) AS m FROM c) WHERE landed_at = m
            GROUP BY 1, 2, 3),
    cv AS (SELECT *, CASE WHEN v IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN 0 ELSE coalesce(v, 0) END AS sv FROM cur),
    w AS (SELECT geo_id, CASE WHEN max(v) FILTER (WHERE t = 'B19013' AND line = 1) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B19013' AND line = 1) END AS median_household_income,
CASE WHEN max(v) FILTER (WHERE t = 'B19301' AND line = 1) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B19301' AND line = 1) END AS per_capita_income,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B17001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B17001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B17001' AND line = 2) / max(v) FILTER (WHERE t = 'B17001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B17001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B17001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B17001' AND line = 2) / max(v) FILTER (WHERE t = 'B17001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B17001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B17001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B17001' AND line = 2) / max(v) FILTER (WHERE t = 'B17001' AND line = 1) END) END) AS poverty_rate_all_ages,
(CASE WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (3, 17)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (4, 5, 6, 7, 8, 9, 18, 19, 20, 21, 22, 23)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (4, 5, 6, 7, 8, 9, 18, 19, 20, 21, 22, 23)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (3, 17)), 0) END) < 0 THEN 0 WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (3, 17)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (4, 5, 6, 7, 8, 9, 18, 19, 20, 21, 22, 23)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (4, 5, 6, 7, 8, 9, 18, 19, 20, 21, 22, 23)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (3, 17)), 0) END) > 1 THEN 1 ELSE (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (3, 17)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (4, 5, 6, 7, 8, 9, 18, 19, 20, 21, 22, 23)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (4, 5, 6, 7, 8, 9, 18, 19, 20, 21, 22, 23)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17001' AND line IN (3, 17)), 0) END) END) AS child_poverty_rate,
max(v) FILTER (WHERE t = 'B19083' AND line = 1) AS gini_index_income_inequality,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19057' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19057' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19057' AND line = 2) / max(v) FILTER (WHERE t = 'B19057' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19057' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19057' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19057' AND line = 2) / max(v) FILTER (WHERE t = 'B19057' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B19057' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19057' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19057' AND line = 2) / max(v) FILTER (WHERE t = 'B19057' AND line = 1) END) END) AS public_assistance_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B22003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B22003' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B22003' AND line = 2) / max(v) FILTER (WHERE t = 'B22003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B22003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B22003' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B22003' AND line = 2) / max(v) FILTER (WHERE t = 'B22003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B22003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B22003' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B22003' AND line = 2) / max(v) FILTER (WHERE t = 'B22003' AND line = 1) END) END) AS snap_recipients_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 5) / max(v) FILTER (WHERE t = 'B23025' AND line = 2) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 5) / max(v) FILTER (WHERE t = 'B23025' AND line = 2) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 5) / max(v) FILTER (WHERE t = 'B23025' AND line = 2) END) END) AS unemployment_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 4) / max(v) FILTER (WHERE t = 'B23025' AND line = 2) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 4) / max(v) FILTER (WHERE t = 'B23025' AND line = 2) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 4) / max(v) FILTER (WHERE t = 'B23025' AND line = 2) END) END) AS employment_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) / max(v) FILTER (WHERE t = 'B23025' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) / max(v) FILTER (WHERE t = 'B23025' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B23025' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B23025' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B23025' AND line = 2) / max(v) FILTER (WHERE t = 'B23025' AND line = 1) END) END) AS labor_force_participation_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) END) AS less_than_high_school_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (17, 18)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (17, 18)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (17, 18)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (17, 18)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (17, 18)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (17, 18)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) END) AS high_school_graduate_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (19, 20, 21)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (19, 20, 21)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (19, 20, 21)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (19, 20, 21)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (19, 20, 21)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (19, 20, 21)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) END) AS some_college_or_associates_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (22, 23, 24, 25)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (22, 23, 24, 25)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (22, 23, 24, 25)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (22, 23, 24, 25)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (22, 23, 24, 25)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (22, 23, 24, 25)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) END) AS bachelors_degree_or_higher_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (23, 24, 25)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (23, 24, 25)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (23, 24, 25)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (23, 24, 25)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B15003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (23, 24, 25)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line IN (23, 24, 25)), 0) / max(v) FILTER (WHERE t = 'B15003' AND line = 1) END) END) AS graduate_degree_rate,
CASE WHEN max(v) FILTER (WHERE t = 'B25077' AND line = 1) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B25077' AND line = 1) END AS median_home_value,
CASE WHEN max(v) FILTER (WHERE t = 'B25064' AND line = 1) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B25064' AND line = 1) END AS median_gross_rent,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25003' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25003' AND line = 2) / max(v) FILTER (WHERE t = 'B25003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25003' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25003' AND line = 2) / max(v) FILTER (WHERE t = 'B25003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25003' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25003' AND line = 2) / max(v) FILTER (WHERE t = 'B25003' AND line = 1) END) END) AS owner_occupied_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25003' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25003' AND line = 3) / max(v) FILTER (WHERE t = 'B25003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25003' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25003' AND line = 3) / max(v) FILTER (WHERE t = 'B25003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25003' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25003' AND line = 3) / max(v) FILTER (WHERE t = 'B25003' AND line = 1) END) END) AS renter_occupied_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25002' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25002' AND line = 3) / max(v) FILTER (WHERE t = 'B25002' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25002' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25002' AND line = 3) / max(v) FILTER (WHERE t = 'B25002' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25002' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25002' AND line = 3) / max(v) FILTER (WHERE t = 'B25002' AND line = 1) END) END) AS vacant_housing_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25070' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25070' AND line IN (7, 8, 9, 10)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25070' AND line IN (7, 8, 9, 10)), 0) / max(v) FILTER (WHERE t = 'B25070' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25070' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25070' AND line IN (7, 8, 9, 10)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25070' AND line IN (7, 8, 9, 10)), 0) / max(v) FILTER (WHERE t = 'B25070' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25070' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25070' AND line IN (7, 8, 9, 10)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25070' AND line IN (7, 8, 9, 10)), 0) / max(v) FILTER (WHERE t = 'B25070' AND line = 1) END) END) AS rent_burden_over_30pct_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25070' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25070' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25070' AND line = 10) / max(v) FILTER (WHERE t = 'B25070' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25070' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25070' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25070' AND line = 10) / max(v) FILTER (WHERE t = 'B25070' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25070' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25070' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25070' AND line = 10) / max(v) FILTER (WHERE t = 'B25070' AND line = 1) END) END) AS severe_rent_burden_over_50pct_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25014' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (5, 6, 7, 11, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (5, 6, 7, 11, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B25014' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25014' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (5, 6, 7, 11, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (5, 6, 7, 11, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B25014' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25014' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (5, 6, 7, 11, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (5, 6, 7, 11, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B25014' AND line = 1) END) END) AS overcrowded_housing_rate_households,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25014' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (6, 7, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (6, 7, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B25014' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25014' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (6, 7, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (6, 7, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B25014' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25014' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (6, 7, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25014' AND line IN (6, 7, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B25014' AND line = 1) END) END) AS severely_overcrowded_rate,
max(v) FILTER (WHERE t = 'B01003' AND line = 1) AS total_population,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (3, 4, 5, 6, 27, 28, 29, 30)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (3, 4, 5, 6, 27, 28, 29, 30)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (3, 4, 5, 6, 27, 28, 29, 30)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (3, 4, 5, 6, 27, 28, 29, 30)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (3, 4, 5, 6, 27, 28, 29, 30)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (3, 4, 5, 6, 27, 28, 29, 30)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) END) AS age_under_18_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (20, 21, 22, 23, 24, 25, 44, 45, 46, 47, 48, 49)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (20, 21, 22, 23, 24, 25, 44, 45, 46, 47, 48, 49)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (20, 21, 22, 23, 24, 25, 44, 45, 46, 47, 48, 49)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (20, 21, 22, 23, 24, 25, 44, 45, 46, 47, 48, 49)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (20, 21, 22, 23, 24, 25, 44, 45, 46, 47, 48, 49)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (20, 21, 22, 23, 24, 25, 44, 45, 46, 47, 48, 49)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) END) AS age_65_and_over_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B01001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND line IN (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 41, 42, 43)), 0) / max(v) FILTER (WHERE t = 'B01001' AND line = 1) END) END) AS working_age_18_64_rate,
CASE WHEN max(v) FILTER (WHERE t = 'B01002' AND line = 1) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B01002' AND line = 1) END AS median_age,
CASE WHEN max(v) FILTER (WHERE t = 'B01002' AND line = 2) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B01002' AND line = 2) END AS median_age_male,
CASE WHEN max(v) FILTER (WHERE t = 'B01002' AND line = 3) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B01002' AND line = 3) END AS median_age_female,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 2) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 2) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 2) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) END) AS white_alone_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 3) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 3) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 3) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) END) AS black_african_american_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 4) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 4) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 4) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) END) AS american_indian_alaska_native_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 5) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 5) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 5) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) END) AS asian_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 6) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 6) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 6) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 6) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 6) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 6) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) END) AS native_hawaiian_pacific_islander_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 7) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 7) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 7) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 7) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 7) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 7) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) END) AS other_race_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 8) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 8) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B02001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B02001' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B02001' AND line = 8) / max(v) FILTER (WHERE t = 'B02001' AND line = 1) END) END) AS two_or_more_races_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B03003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B03003' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B03003' AND line = 3) / max(v) FILTER (WHERE t = 'B03003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B03003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B03003' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B03003' AND line = 3) / max(v) FILTER (WHERE t = 'B03003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B03003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B03003' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B03003' AND line = 3) / max(v) FILTER (WHERE t = 'B03003' AND line = 1) END) END) AS hispanic_latino_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 13) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 13) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 13) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) END) AS foreign_born_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 14) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 14) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 14) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 14) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 14) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 14) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) END) AS naturalized_citizen_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 21) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 21) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 21) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 21) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B05002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B05002' AND line = 21) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B05002' AND line = 21) / max(v) FILTER (WHERE t = 'B05002' AND line = 1) END) END) AS not_us_citizen_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16001' AND line = 1) > 0 AND (max(v) FILTER (WHERE t = 'B16001' AND line = 1) - max(v) FILTER (WHERE t = 'B16001' AND line = 2)) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN (max(v) FILTER (WHERE t = 'B16001' AND line = 1) - max(v) FILTER (WHERE t = 'B16001' AND line = 2)) / max(v) FILTER (WHERE t = 'B16001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16001' AND line = 1) > 0 AND (max(v) FILTER (WHERE t = 'B16001' AND line = 1) - max(v) FILTER (WHERE t = 'B16001' AND line = 2)) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN (max(v) FILTER (WHERE t = 'B16001' AND line = 1) - max(v) FILTER (WHERE t = 'B16001' AND line = 2)) / max(v) FILTER (WHERE t = 'B16001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B16001' AND line = 1) > 0 AND (max(v) FILTER (WHERE t = 'B16001' AND line = 1) - max(v) FILTER (WHERE t = 'B16001' AND line = 2)) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN (max(v) FILTER (WHERE t = 'B16001' AND line = 1) - max(v) FILTER (WHERE t = 'B16001' AND line = 2)) / max(v) FILTER (WHERE t = 'B16001' AND line = 1) END) END) AS speaks_language_other_than_english_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16004' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16004' AND line IN (7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35, 39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16004' AND line IN (7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35, 39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67)), 0) / max(v) FILTER (WHERE t = 'B16004' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16004' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16004' AND line IN (7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35, 39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16004' AND line IN (7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35, 39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67)), 0) / max(v) FILTER (WHERE t = 'B16004' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B16004' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16004' AND line IN (7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35, 39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16004' AND line IN (7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35, 39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67)), 0) / max(v) FILTER (WHERE t = 'B16004' AND line = 1) END) END) AS limited_english_proficiency_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 2) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 2) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 2) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) END) AS family_households_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 3) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 3) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 3) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) END) AS married_couple_families_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 8) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 8) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11001' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11001' AND line = 8) / max(v) FILTER (WHERE t = 'B11001' AND line = 1) END) END) AS single_person_households_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11005' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11005' AND line = 7) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11005' AND line = 7) / max(v) FILTER (WHERE t = 'B11005' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11005' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11005' AND line = 7) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11005' AND line = 7) / max(v) FILTER (WHERE t = 'B11005' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11005' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11005' AND line = 7) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11005' AND line = 7) / max(v) FILTER (WHERE t = 'B11005' AND line = 1) END) END) AS female_headed_households_with_children_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11005' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11005' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11005' AND line = 5) / max(v) FILTER (WHERE t = 'B11005' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11005' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11005' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11005' AND line = 5) / max(v) FILTER (WHERE t = 'B11005' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11005' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11005' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11005' AND line = 5) / max(v) FILTER (WHERE t = 'B11005' AND line = 1) END) END) AS male_headed_households_with_children_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24010' AND line IN (3, 39)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24010' AND line IN (3, 39)), 0) / max(v) FILTER (WHERE t = 'C24010' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24010' AND line IN (3, 39)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24010' AND line IN (3, 39)), 0) / max(v) FILTER (WHERE t = 'C24010' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'C24010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24010' AND line IN (3, 39)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24010' AND line IN (3, 39)), 0) / max(v) FILTER (WHERE t = 'C24010' AND line = 1) END) END) AS management_business_science_arts_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (7, 34)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (7, 34)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (7, 34)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (7, 34)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (7, 34)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (7, 34)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) END) AS manufacturing_employment_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (9, 36)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (9, 36)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (9, 36)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (9, 36)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (9, 36)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (9, 36)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) END) AS retail_trade_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (18, 45)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (18, 45)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (18, 45)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (18, 45)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'C24030' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (18, 45)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'C24030' AND line IN (18, 45)), 0) / max(v) FILTER (WHERE t = 'C24030' AND line = 1) END) END) AS healthcare_social_assistance_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08303' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (8, 9, 10, 11, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (8, 9, 10, 11, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B08303' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08303' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (8, 9, 10, 11, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (8, 9, 10, 11, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B08303' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B08303' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (8, 9, 10, 11, 12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (8, 9, 10, 11, 12, 13)), 0) / max(v) FILTER (WHERE t = 'B08303' AND line = 1) END) END) AS commute_over_30_minutes_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08303' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (12, 13)), 0) / max(v) FILTER (WHERE t = 'B08303' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08303' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (12, 13)), 0) / max(v) FILTER (WHERE t = 'B08303' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B08303' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (12, 13)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B08303' AND line IN (12, 13)), 0) / max(v) FILTER (WHERE t = 'B08303' AND line = 1) END) END) AS commute_over_60_minutes_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 3) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 3) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 3) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) END) AS drove_alone_to_work_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 4) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 4) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 4) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) END) AS carpooled_to_work_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 10) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 10) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 10) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) END) AS public_transit_use_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 19) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 19) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 19) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 19) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 19) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 19) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) END) AS walked_to_work_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 21) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 21) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 21) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 21) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B08301' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B08301' AND line = 21) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B08301' AND line = 21) / max(v) FILTER (WHERE t = 'B08301' AND line = 1) END) END) AS worked_from_home_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25044' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25044' AND line IN (3, 10)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25044' AND line IN (3, 10)), 0) / max(v) FILTER (WHERE t = 'B25044' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25044' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25044' AND line IN (3, 10)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25044' AND line IN (3, 10)), 0) / max(v) FILTER (WHERE t = 'B25044' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25044' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25044' AND line IN (3, 10)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25044' AND line IN (3, 10)), 0) / max(v) FILTER (WHERE t = 'B25044' AND line = 1) END) END) AS no_vehicle_households_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18101' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18101' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18101' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18101' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18101' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18101' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18101' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18101' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18101' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18101' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18101' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18101' AND line = 1) END) END) AS disability_rate_all_ages,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27001' AND line IN (5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39, 42, 45, 48, 51, 54, 57)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27001' AND line IN (5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39, 42, 45, 48, 51, 54, 57)), 0) / max(v) FILTER (WHERE t = 'B27001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27001' AND line IN (5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39, 42, 45, 48, 51, 54, 57)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27001' AND line IN (5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39, 42, 45, 48, 51, 54, 57)), 0) / max(v) FILTER (WHERE t = 'B27001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B27001' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27001' AND line IN (5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39, 42, 45, 48, 51, 54, 57)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27001' AND line IN (5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39, 42, 45, 48, 51, 54, 57)), 0) / max(v) FILTER (WHERE t = 'B27001' AND line = 1) END) END) AS no_health_insurance_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28002' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28002' AND line = 4) / max(v) FILTER (WHERE t = 'B28002' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28002' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28002' AND line = 4) / max(v) FILTER (WHERE t = 'B28002' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B28002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28002' AND line = 4) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28002' AND line = 4) / max(v) FILTER (WHERE t = 'B28002' AND line = 1) END) END) AS broadband_internet_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28002' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28002' AND line = 13) / max(v) FILTER (WHERE t = 'B28002' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28002' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28002' AND line = 13) / max(v) FILTER (WHERE t = 'B28002' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B28002' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28002' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28002' AND line = 13) / max(v) FILTER (WHERE t = 'B28002' AND line = 1) END) END) AS no_internet_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28001' AND line = 1) > 0 AND (max(v) FILTER (WHERE t = 'B28001' AND line = 1) - max(v) FILTER (WHERE t = 'B28001' AND line = 11)) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN (max(v) FILTER (WHERE t = 'B28001' AND line = 1) - max(v) FILTER (WHERE t = 'B28001' AND line = 11)) / max(v) FILTER (WHERE t = 'B28001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28001' AND line = 1) > 0 AND (max(v) FILTER (WHERE t = 'B28001' AND line = 1) - max(v) FILTER (WHERE t = 'B28001' AND line = 11)) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN (max(v) FILTER (WHERE t = 'B28001' AND line = 1) - max(v) FILTER (WHERE t = 'B28001' AND line = 11)) / max(v) FILTER (WHERE t = 'B28001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B28001' AND line = 1) > 0 AND (max(v) FILTER (WHERE t = 'B28001' AND line = 1) - max(v) FILTER (WHERE t = 'B28001' AND line = 11)) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN (max(v) FILTER (WHERE t = 'B28001' AND line = 1) - max(v) FILTER (WHERE t = 'B28001' AND line = 11)) / max(v) FILTER (WHERE t = 'B28001' AND line = 1) END) END) AS has_computer_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28001' AND line = 11) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28001' AND line = 11) / max(v) FILTER (WHERE t = 'B28001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B28001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28001' AND line = 11) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28001' AND line = 11) / max(v) FILTER (WHERE t = 'B28001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B28001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B28001' AND line = 11) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B28001' AND line = 11) / max(v) FILTER (WHERE t = 'B28001' AND line = 1) END) END) AS no_computer_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25024' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25024' AND line = 2) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25024' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25024' AND line = 2) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25024' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25024' AND line = 2) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) END) AS single_family_detached_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25024' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25024' AND line = 10) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25024' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25024' AND line = 10) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25024' AND line = 10) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25024' AND line = 10) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) END) AS mobile_homes_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25024' AND line IN (7, 8, 9)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25024' AND line IN (7, 8, 9)), 0) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25024' AND line IN (7, 8, 9)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25024' AND line IN (7, 8, 9)), 0) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25024' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25024' AND line IN (7, 8, 9)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25024' AND line IN (7, 8, 9)), 0) / max(v) FILTER (WHERE t = 'B25024' AND line = 1) END) END) AS apartment_5plus_units_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25034' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (8, 9, 10, 11)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (8, 9, 10, 11)), 0) / max(v) FILTER (WHERE t = 'B25034' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25034' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (8, 9, 10, 11)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (8, 9, 10, 11)), 0) / max(v) FILTER (WHERE t = 'B25034' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25034' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (8, 9, 10, 11)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (8, 9, 10, 11)), 0) / max(v) FILTER (WHERE t = 'B25034' AND line = 1) END) END) AS built_before_1980_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25034' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (2, 3, 4)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (2, 3, 4)), 0) / max(v) FILTER (WHERE t = 'B25034' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25034' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (2, 3, 4)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (2, 3, 4)), 0) / max(v) FILTER (WHERE t = 'B25034' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25034' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (2, 3, 4)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B25034' AND line IN (2, 3, 4)), 0) / max(v) FILTER (WHERE t = 'B25034' AND line = 1) END) END) AS built_2000_or_later_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B21001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B21001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B21001' AND line = 2) / max(v) FILTER (WHERE t = 'B21001' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B21001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B21001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B21001' AND line = 2) / max(v) FILTER (WHERE t = 'B21001' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B21001' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B21001' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B21001' AND line = 2) / max(v) FILTER (WHERE t = 'B21001' AND line = 1) END) END) AS veterans_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B10051' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B10051' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B10051' AND line = 2) / max(v) FILTER (WHERE t = 'B10051' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B10051' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B10051' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B10051' AND line = 2) / max(v) FILTER (WHERE t = 'B10051' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B10051' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B10051' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B10051' AND line = 2) / max(v) FILTER (WHERE t = 'B10051' AND line = 1) END) END) AS grandparents_responsible_for_grandchildren_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B07003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B07003' AND line IN (7, 10, 13, 16)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B07003' AND line IN (7, 10, 13, 16)), 0) / max(v) FILTER (WHERE t = 'B07003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B07003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B07003' AND line IN (7, 10, 13, 16)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B07003' AND line IN (7, 10, 13, 16)), 0) / max(v) FILTER (WHERE t = 'B07003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B07003' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B07003' AND line IN (7, 10, 13, 16)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B07003' AND line IN (7, 10, 13, 16)), 0) / max(v) FILTER (WHERE t = 'B07003' AND line = 1) END) END) AS moved_in_past_year_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B07003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B07003' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B07003' AND line = 13) / max(v) FILTER (WHERE t = 'B07003' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B07003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B07003' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B07003' AND line = 13) / max(v) FILTER (WHERE t = 'B07003' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B07003' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B07003' AND line = 13) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B07003' AND line = 13) / max(v) FILTER (WHERE t = 'B07003' AND line = 1) END) END) AS moved_from_different_state_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (6, 12, 13, 22, 28, 29, 38, 44, 45, 46, 55, 60, 61, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (6, 12, 13, 22, 28, 29, 38, 44, 45, 46, 55, 60, 61, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (6, 12, 13, 22, 28, 29, 38, 44, 45, 46, 55, 60, 61, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (6, 12, 13, 22, 28, 29, 38, 44, 45, 46, 55, 60, 61, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (6, 12, 13, 22, 28, 29, 38, 44, 45, 46, 55, 60, 61, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (6, 12, 13, 22, 28, 29, 38, 44, 45, 46, 55, 60, 61, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) END) AS medicare_coverage_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (7, 13, 23, 29, 39, 46, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (7, 13, 23, 29, 39, 46, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (7, 13, 23, 29, 39, 46, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (7, 13, 23, 29, 39, 46, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (7, 13, 23, 29, 39, 46, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (7, 13, 23, 29, 39, 46, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) END) AS medicaid_coverage_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 51) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (55, 60, 61, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (55, 60, 61, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 51) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 51) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (55, 60, 61, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (55, 60, 61, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 51) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 51) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (55, 60, 61, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (55, 60, 61, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 51) END) END) AS medicare_65plus_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (13, 29, 46, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (13, 29, 46, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (13, 29, 46, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (13, 29, 46, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B27010' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (13, 29, 46, 62)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (13, 29, 46, 62)), 0) / max(v) FILTER (WHERE t = 'B27010' AND line = 1) END) END) AS dual_eligible_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27022' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B27022' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B27022' AND line = 8) / max(v) FILTER (WHERE t = 'B27022' AND line = 2) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B27022' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B27022' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B27022' AND line = 8) / max(v) FILTER (WHERE t = 'B27022' AND line = 2) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B27022' AND line = 2) > 0 AND max(v) FILTER (WHERE t = 'B27022' AND line = 8) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B27022' AND line = 8) / max(v) FILTER (WHERE t = 'B27022' AND line = 2) END) END) AS no_insurance_55_64_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 17) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 17) / max(v) FILTER (WHERE t = 'B18135' AND line = 14) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 17) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 17) / max(v) FILTER (WHERE t = 'B18135' AND line = 14) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 17) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 17) / max(v) FILTER (WHERE t = 'B18135' AND line = 14) END) END) AS public_insurance_19_64_disability_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 18) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 18) / max(v) FILTER (WHERE t = 'B18135' AND line = 14) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 18) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 18) / max(v) FILTER (WHERE t = 'B18135' AND line = 14) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 18) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 18) / max(v) FILTER (WHERE t = 'B18135' AND line = 14) END) END) AS uninsured_19_64_disability_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 13) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 14) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) / max(v) FILTER (WHERE t = 'B18135' AND line = 13) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 13) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 14) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) / max(v) FILTER (WHERE t = 'B18135' AND line = 13) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 13) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 14) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 14) / max(v) FILTER (WHERE t = 'B18135' AND line = 13) END) END) AS disability_rate_19_64,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 25) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 28) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 28) / max(v) FILTER (WHERE t = 'B18135' AND line = 25) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 25) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 28) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 28) / max(v) FILTER (WHERE t = 'B18135' AND line = 25) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18135' AND line = 25) > 0 AND max(v) FILTER (WHERE t = 'B18135' AND line = 28) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B18135' AND line = 28) / max(v) FILTER (WHERE t = 'B18135' AND line = 25) END) END) AS public_coverage_65plus_disability_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18102' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18102' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18102' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18102' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18102' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18102' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18102' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18102' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18102' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18102' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18102' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18102' AND line = 1) END) END) AS hearing_difficulty_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18103' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18103' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18103' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18103' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18103' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18103' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18103' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18103' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18103' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18103' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18103' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) / max(v) FILTER (WHERE t = 'B18103' AND line = 1) END) END) AS vision_difficulty_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18104' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18104' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18104' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18104' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18104' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18104' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18104' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18104' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18104' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18104' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18104' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18104' AND line = 1) END) END) AS cognitive_difficulty_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18105' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18105' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18105' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18105' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18105' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18105' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18105' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18105' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18105' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18105' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18105' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18105' AND line = 1) END) END) AS ambulatory_difficulty_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18106' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18106' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18106' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18106' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18106' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) / max(v) FILTER (WHERE t = 'B18106' AND line = 1) END) END) AS self_care_difficulty_rate,
(CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (3, 19)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 20)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 20)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (3, 19)), 0) END) AS youth_self_care_difficulty_rate,
(CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (6, 9, 22, 25)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (7, 10, 23, 26)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (7, 10, 23, 26)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (6, 9, 22, 25)), 0) END) AS working_age_self_care_difficulty_rate,
(CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (12, 15, 28, 31)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (13, 16, 29, 32)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (13, 16, 29, 32)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (12, 15, 28, 31)), 0) END) AS elderly_self_care_difficulty_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18107' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18107' AND line IN (4, 7, 10, 13, 17, 20, 23, 26)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18107' AND line IN (4, 7, 10, 13, 17, 20, 23, 26)), 0) / max(v) FILTER (WHERE t = 'B18107' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B18107' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18107' AND line IN (4, 7, 10, 13, 17, 20, 23, 26)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18107' AND line IN (4, 7, 10, 13, 17, 20, 23, 26)), 0) / max(v) FILTER (WHERE t = 'B18107' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B18107' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B18107' AND line IN (4, 7, 10, 13, 17, 20, 23, 26)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B18107' AND line IN (4, 7, 10, 13, 17, 20, 23, 26)), 0) / max(v) FILTER (WHERE t = 'B18107' AND line = 1) END) END) AS independent_living_difficulty_rate,
(CASE WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 120, 121, 122)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 120, 121, 122)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) < 0 THEN 0 WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 120, 121, 122)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 120, 121, 122)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) > 1 THEN 1 ELSE (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 120, 121, 122)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 120, 121, 122)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) END) AS poverty_65_plus_rate,
(CASE WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 110, 120, 121, 122, 123)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 110, 120, 121, 122, 123)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) < 0 THEN 0 WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 110, 120, 121, 122, 123)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 110, 120, 121, 122, 123)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) > 1 THEN 1 ELSE (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 110, 120, 121, 122, 123)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 110, 120, 121, 122, 123)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) END) AS near_poverty_65_plus_rate,
(CASE WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 120)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 120)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) < 0 THEN 0 WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 120)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 120)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) > 1 THEN 1 ELSE (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 120)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 120)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) END) AS severe_poverty_65_plus_rate,
(CASE WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (110, 111, 112, 114, 123, 124, 125, 127)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (110, 111, 112, 114, 123, 124, 125, 127)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) < 0 THEN 0 WHEN (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (110, 111, 112, 114, 123, 124, 125, 127)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (110, 111, 112, 114, 123, 124, 125, 127)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) > 1 THEN 1 ELSE (CASE WHEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (110, 111, 112, 114, 123, 124, 125, 127)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (110, 111, 112, 114, 123, 124, 125, 127)), 0) / coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) END) END) AS low_income_not_poverty_65_plus_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19055' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19055' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19055' AND line = 2) / max(v) FILTER (WHERE t = 'B19055' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19055' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19055' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19055' AND line = 2) / max(v) FILTER (WHERE t = 'B19055' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B19055' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19055' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19055' AND line = 2) / max(v) FILTER (WHERE t = 'B19055' AND line = 1) END) END) AS social_security_income_rate,
CASE WHEN max(v) FILTER (WHERE t = 'B19055' AND line = 3) IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN NULL ELSE max(v) FILTER (WHERE t = 'B19055' AND line = 3) END AS mean_social_security_income,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19059' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19059' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19059' AND line = 2) / max(v) FILTER (WHERE t = 'B19059' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19059' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19059' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19059' AND line = 2) / max(v) FILTER (WHERE t = 'B19059' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B19059' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19059' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19059' AND line = 2) / max(v) FILTER (WHERE t = 'B19059' AND line = 1) END) END) AS retirement_income_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19056' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19056' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19056' AND line = 2) / max(v) FILTER (WHERE t = 'B19056' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B19056' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19056' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19056' AND line = 2) / max(v) FILTER (WHERE t = 'B19056' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B19056' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B19056' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B19056' AND line = 2) / max(v) FILTER (WHERE t = 'B19056' AND line = 1) END) END) AS supplemental_security_income_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (4, 26)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (4, 26)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (4, 26)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (4, 26)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (4, 26)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (4, 26)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) END) AS spanish_speakers_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (7, 8, 29, 30)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (7, 8, 29, 30)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (7, 8, 29, 30)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (7, 8, 29, 30)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (7, 8, 29, 30)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (7, 8, 29, 30)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) END) AS spanish_limited_english_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (14, 36)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (14, 36)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (14, 36)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (14, 36)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B16005' AND line = 1) > 0 AND coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (14, 36)), 0) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN coalesce(sum(sv) FILTER (WHERE t = 'B16005' AND line IN (14, 36)), 0) / max(v) FILTER (WHERE t = 'B16005' AND line = 1) END) END) AS asian_language_speakers_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 3) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 3) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 3) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) END) AS living_alone_65_plus_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 2) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 2) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 2) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 2) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) END) AS households_with_elderly_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 5) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 5) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B11007' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B11007' AND line = 5) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B11007' AND line = 5) / max(v) FILTER (WHERE t = 'B11007' AND line = 1) END) END) AS elderly_family_households_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25047' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25047' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25047' AND line = 3) / max(v) FILTER (WHERE t = 'B25047' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25047' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25047' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25047' AND line = 3) / max(v) FILTER (WHERE t = 'B25047' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25047' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25047' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25047' AND line = 3) / max(v) FILTER (WHERE t = 'B25047' AND line = 1) END) END) AS lacking_complete_plumbing_rate,
(CASE WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25051' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25051' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25051' AND line = 3) / max(v) FILTER (WHERE t = 'B25051' AND line = 1) END) < 0 THEN 0 WHEN (CASE WHEN max(v) FILTER (WHERE t = 'B25051' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25051' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25051' AND line = 3) / max(v) FILTER (WHERE t = 'B25051' AND line = 1) END) > 1 THEN 1 ELSE (CASE WHEN max(v) FILTER (WHERE t = 'B25051' AND line = 1) > 0 AND max(v) FILTER (WHERE t = 'B25051' AND line = 3) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN max(v) FILTER (WHERE t = 'B25051' AND line = 3) / max(v) FILTER (WHERE t = 'B25051' AND line = 1) END) END) AS lacking_complete_kitchen_rate FROM cv GROUP BY geo_id)
    SELECT g.geo_id, w.* EXCLUDE (geo_id) FROM geographies g LEFT JOIN w USING (geo_id)
