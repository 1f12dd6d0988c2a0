-- Reference computation of the 25 score-input measures and the 12 market
-- scores, in DuckDB SQL over the landed tables `survey_cells` and
-- `geographies`. Written independently of the engine's catalog: cells are
-- resolved in long form and each measure is a filtered aggregate, so a wrong
-- cell number on either side shows up as a difference.
WITH tagged AS (
    SELECT geo_id, line, landed_at, estimate,
           upper(string_split(regexp_replace(src_file_name, '\.[^.]*$', ''), '-')[-1]) AS t
    FROM survey_cells
),
latest AS (
    SELECT *, max(landed_at) OVER (PARTITION BY geo_id, t) AS block_at FROM tagged
),
cur AS (
    SELECT geo_id, t, line,
           max(CASE WHEN regexp_full_match(trim(estimate), '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
                    THEN CAST(trim(estimate) AS DOUBLE) END) AS v
    FROM latest WHERE landed_at = block_at
    GROUP BY geo_id, t, line
),
cv AS (
    SELECT geo_id, t, line, v,
           CASE WHEN v IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)
                THEN 0 ELSE coalesce(v, 0) END AS sv
    FROM cur
),
parts AS (
    SELECT geo_id,
        max(v) FILTER (WHERE t = 'B17001' AND line = 2) AS pov_n,
        max(v) FILTER (WHERE t = 'B17001' AND line = 1) AS pov_d,
        max(v) FILTER (WHERE t = 'B22003' AND line = 2) AS snap_n,
        max(v) FILTER (WHERE t = 'B22003' AND line = 1) AS snap_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B15003' AND line BETWEEN 2 AND 16), 0) AS lths_n,
        max(v) FILTER (WHERE t = 'B15003' AND line = 1) AS lths_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B01001' AND (line BETWEEN 20 AND 25 OR line BETWEEN 44 AND 49)), 0) AS a65_n,
        max(v) FILTER (WHERE t = 'B01001' AND line = 1) AS a65_d,
        max(v) FILTER (WHERE t = 'B03003' AND line = 3) AS hisp_n,
        max(v) FILTER (WHERE t = 'B03003' AND line = 1) AS hisp_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B16004' AND line IN (7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35,
                                                                   39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67)), 0) AS lep_n,
        max(v) FILTER (WHERE t = 'B16004' AND line = 1) AS lep_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B25044' AND line IN (3, 10)), 0) AS noveh_n,
        max(v) FILTER (WHERE t = 'B25044' AND line = 1) AS noveh_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B18101' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) AS dis_n,
        max(v) FILTER (WHERE t = 'B18101' AND line = 1) AS dis_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B27001' AND line IN (5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39,
                                                                   42, 45, 48, 51, 54, 57)), 0) AS unins_n,
        max(v) FILTER (WHERE t = 'B27001' AND line = 1) AS unins_d,
        max(v) FILTER (WHERE t = 'B28002' AND line = 4) AS bb_n,
        max(v) FILTER (WHERE t = 'B28002' AND line = 1) AS bb_d,
        max(v) FILTER (WHERE t = 'B28001' AND line = 1) AS comp_total,
        max(v) FILTER (WHERE t = 'B28001' AND line = 11) AS comp_none,
        coalesce(sum(sv) FILTER (WHERE t = 'B07003' AND line IN (7, 10, 13, 16)), 0) AS moved_n,
        max(v) FILTER (WHERE t = 'B07003' AND line = 1) AS moved_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (7, 13, 23, 29, 39, 46, 62)), 0) AS mcaid_n,
        max(v) FILTER (WHERE t = 'B27010' AND line = 1) AS b27010_total,
        coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (55, 60, 61, 62)), 0) AS mcare65_n,
        max(v) FILTER (WHERE t = 'B27010' AND line = 51) AS mcare65_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B27010' AND line IN (13, 29, 46, 62)), 0) AS dual_n,
        max(v) FILTER (WHERE t = 'B27022' AND line = 8) AS ni5564_n,
        max(v) FILTER (WHERE t = 'B27022' AND line = 2) AS ni5564_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B18102' AND line IN (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)), 0) AS hear_n,
        max(v) FILTER (WHERE t = 'B18102' AND line = 1) AS hear_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B18104' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) AS cog_n,
        max(v) FILTER (WHERE t = 'B18104' AND line = 1) AS cog_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B18105' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) AS amb_n,
        max(v) FILTER (WHERE t = 'B18105' AND line = 1) AS amb_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B18106' AND line IN (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)), 0) AS selfc_n,
        max(v) FILTER (WHERE t = 'B18106' AND line = 1) AS selfc_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B18107' AND line IN (4, 7, 10, 13, 17, 20, 23, 26)), 0) AS indep_n,
        max(v) FILTER (WHERE t = 'B18107' AND line = 1) AS indep_d,
        coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 120, 121, 122)), 0) AS p65_n,
        coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (107, 108, 109, 110, 120, 121, 122, 123)), 0) AS np65_n,
        coalesce(sum(sv) FILTER (WHERE t = 'B17024' AND line IN (106, 119)), 0) AS p65_d,
        max(v) FILTER (WHERE t = 'B19056' AND line = 2) AS ssi_n,
        max(v) FILTER (WHERE t = 'B19056' AND line = 1) AS ssi_d,
        max(v) FILTER (WHERE t = 'B11007' AND line = 3) AS alone_n,
        max(v) FILTER (WHERE t = 'B11007' AND line = 1) AS alone_d
    FROM cv GROUP BY geo_id
),
ratios AS (
    -- guarded ratio: denominator > 0, numerator neither NULL nor a missing code
    SELECT geo_id,
        CASE WHEN pov_d > 0 AND pov_n NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN pov_n / pov_d END AS poverty_rate_all_ages,
        CASE WHEN snap_d > 0 AND snap_n NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN snap_n / snap_d END AS snap_recipients_rate,
        CASE WHEN lths_d > 0 THEN lths_n / lths_d END AS less_than_high_school_rate,
        CASE WHEN a65_d > 0 THEN a65_n / a65_d END AS age_65_and_over_rate,
        CASE WHEN hisp_d > 0 AND hisp_n NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN hisp_n / hisp_d END AS hispanic_latino_rate,
        CASE WHEN lep_d > 0 THEN lep_n / lep_d END AS limited_english_proficiency_rate,
        CASE WHEN noveh_d > 0 THEN noveh_n / noveh_d END AS no_vehicle_households_rate,
        CASE WHEN dis_d > 0 THEN dis_n / dis_d END AS disability_rate_all_ages,
        CASE WHEN unins_d > 0 THEN unins_n / unins_d END AS no_health_insurance_rate,
        CASE WHEN bb_d > 0 AND bb_n NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN bb_n / bb_d END AS broadband_internet_rate,
        CASE WHEN comp_total > 0 AND (comp_total - comp_none) NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)
             THEN (comp_total - comp_none) / comp_total END AS has_computer_rate,
        CASE WHEN moved_d > 0 THEN moved_n / moved_d END AS moved_in_past_year_rate,
        CASE WHEN b27010_total > 0 THEN mcaid_n / b27010_total END AS medicaid_coverage_rate,
        CASE WHEN mcare65_d > 0 THEN mcare65_n / mcare65_d END AS medicare_65plus_rate,
        CASE WHEN b27010_total > 0 THEN dual_n / b27010_total END AS dual_eligible_rate,
        CASE WHEN ni5564_d > 0 AND ni5564_n NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN ni5564_n / ni5564_d END AS no_insurance_55_64_rate,
        CASE WHEN hear_d > 0 THEN hear_n / hear_d END AS hearing_difficulty_rate,
        CASE WHEN cog_d > 0 THEN cog_n / cog_d END AS cognitive_difficulty_rate,
        CASE WHEN amb_d > 0 THEN amb_n / amb_d END AS ambulatory_difficulty_rate,
        CASE WHEN selfc_d > 0 THEN selfc_n / selfc_d END AS self_care_difficulty_rate,
        CASE WHEN indep_d > 0 THEN indep_n / indep_d END AS independent_living_difficulty_rate,
        CASE WHEN p65_d > 0 THEN p65_n / p65_d END AS poverty_65_plus_rate,
        CASE WHEN p65_d > 0 THEN np65_n / p65_d END AS near_poverty_65_plus_rate,
        CASE WHEN ssi_d > 0 AND ssi_n NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN ssi_n / ssi_d END AS supplemental_security_income_rate,
        CASE WHEN alone_d > 0 AND alone_n NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999) THEN alone_n / alone_d END AS living_alone_65_plus_rate
    FROM parts
),
measures AS (
    -- every score input is a rate clamped to [0, 1]; NULL stays NULL
    SELECT g.geo_id,
        CASE WHEN poverty_rate_all_ages < 0 THEN 0 WHEN poverty_rate_all_ages > 1 THEN 1 ELSE poverty_rate_all_ages END AS poverty_rate_all_ages,
        CASE WHEN snap_recipients_rate < 0 THEN 0 WHEN snap_recipients_rate > 1 THEN 1 ELSE snap_recipients_rate END AS snap_recipients_rate,
        CASE WHEN less_than_high_school_rate < 0 THEN 0 WHEN less_than_high_school_rate > 1 THEN 1 ELSE less_than_high_school_rate END AS less_than_high_school_rate,
        CASE WHEN age_65_and_over_rate < 0 THEN 0 WHEN age_65_and_over_rate > 1 THEN 1 ELSE age_65_and_over_rate END AS age_65_and_over_rate,
        CASE WHEN hispanic_latino_rate < 0 THEN 0 WHEN hispanic_latino_rate > 1 THEN 1 ELSE hispanic_latino_rate END AS hispanic_latino_rate,
        CASE WHEN limited_english_proficiency_rate < 0 THEN 0 WHEN limited_english_proficiency_rate > 1 THEN 1 ELSE limited_english_proficiency_rate END AS limited_english_proficiency_rate,
        CASE WHEN no_vehicle_households_rate < 0 THEN 0 WHEN no_vehicle_households_rate > 1 THEN 1 ELSE no_vehicle_households_rate END AS no_vehicle_households_rate,
        CASE WHEN disability_rate_all_ages < 0 THEN 0 WHEN disability_rate_all_ages > 1 THEN 1 ELSE disability_rate_all_ages END AS disability_rate_all_ages,
        CASE WHEN no_health_insurance_rate < 0 THEN 0 WHEN no_health_insurance_rate > 1 THEN 1 ELSE no_health_insurance_rate END AS no_health_insurance_rate,
        CASE WHEN broadband_internet_rate < 0 THEN 0 WHEN broadband_internet_rate > 1 THEN 1 ELSE broadband_internet_rate END AS broadband_internet_rate,
        CASE WHEN has_computer_rate < 0 THEN 0 WHEN has_computer_rate > 1 THEN 1 ELSE has_computer_rate END AS has_computer_rate,
        CASE WHEN moved_in_past_year_rate < 0 THEN 0 WHEN moved_in_past_year_rate > 1 THEN 1 ELSE moved_in_past_year_rate END AS moved_in_past_year_rate,
        CASE WHEN medicaid_coverage_rate < 0 THEN 0 WHEN medicaid_coverage_rate > 1 THEN 1 ELSE medicaid_coverage_rate END AS medicaid_coverage_rate,
        CASE WHEN medicare_65plus_rate < 0 THEN 0 WHEN medicare_65plus_rate > 1 THEN 1 ELSE medicare_65plus_rate END AS medicare_65plus_rate,
        CASE WHEN dual_eligible_rate < 0 THEN 0 WHEN dual_eligible_rate > 1 THEN 1 ELSE dual_eligible_rate END AS dual_eligible_rate,
        CASE WHEN no_insurance_55_64_rate < 0 THEN 0 WHEN no_insurance_55_64_rate > 1 THEN 1 ELSE no_insurance_55_64_rate END AS no_insurance_55_64_rate,
        CASE WHEN hearing_difficulty_rate < 0 THEN 0 WHEN hearing_difficulty_rate > 1 THEN 1 ELSE hearing_difficulty_rate END AS hearing_difficulty_rate,
        CASE WHEN cognitive_difficulty_rate < 0 THEN 0 WHEN cognitive_difficulty_rate > 1 THEN 1 ELSE cognitive_difficulty_rate END AS cognitive_difficulty_rate,
        CASE WHEN ambulatory_difficulty_rate < 0 THEN 0 WHEN ambulatory_difficulty_rate > 1 THEN 1 ELSE ambulatory_difficulty_rate END AS ambulatory_difficulty_rate,
        CASE WHEN self_care_difficulty_rate < 0 THEN 0 WHEN self_care_difficulty_rate > 1 THEN 1 ELSE self_care_difficulty_rate END AS self_care_difficulty_rate,
        CASE WHEN independent_living_difficulty_rate < 0 THEN 0 WHEN independent_living_difficulty_rate > 1 THEN 1 ELSE independent_living_difficulty_rate END AS independent_living_difficulty_rate,
        CASE WHEN poverty_65_plus_rate < 0 THEN 0 WHEN poverty_65_plus_rate > 1 THEN 1 ELSE poverty_65_plus_rate END AS poverty_65_plus_rate,
        CASE WHEN near_poverty_65_plus_rate < 0 THEN 0 WHEN near_poverty_65_plus_rate > 1 THEN 1 ELSE near_poverty_65_plus_rate END AS near_poverty_65_plus_rate,
        CASE WHEN supplemental_security_income_rate < 0 THEN 0 WHEN supplemental_security_income_rate > 1 THEN 1 ELSE supplemental_security_income_rate END AS supplemental_security_income_rate,
        CASE WHEN living_alone_65_plus_rate < 0 THEN 0 WHEN living_alone_65_plus_rate > 1 THEN 1 ELSE living_alone_65_plus_rate END AS living_alone_65_plus_rate
    FROM geographies g LEFT JOIN ratios r ON g.geo_id = r.geo_id
)
SELECT *,
    medicare_65plus_rate * 0.30::DOUBLE + no_insurance_55_64_rate * 0.10::DOUBLE + dual_eligible_rate * 0.20::DOUBLE
        + disability_rate_all_ages * 0.15::DOUBLE + moved_in_past_year_rate * 0.15::DOUBLE + hispanic_latino_rate * 0.10::DOUBLE
        AS ma_market_entry_score,
    dual_eligible_rate * 0.30::DOUBLE + supplemental_security_income_rate * 0.10::DOUBLE
        + CASE WHEN cognitive_difficulty_rate IS NULL THEN dual_eligible_rate WHEN dual_eligible_rate IS NULL THEN cognitive_difficulty_rate
               ELSE least(cognitive_difficulty_rate, dual_eligible_rate) END * 0.15::DOUBLE
        + CASE WHEN self_care_difficulty_rate IS NULL THEN dual_eligible_rate WHEN dual_eligible_rate IS NULL THEN self_care_difficulty_rate
               ELSE least(self_care_difficulty_rate, dual_eligible_rate) END * 0.15::DOUBLE
        + medicaid_coverage_rate * 0.15::DOUBLE + snap_recipients_rate * 0.08::DOUBLE + no_vehicle_households_rate * 0.07::DOUBLE
        AS dsnp_product_opportunity,
    (disability_rate_all_ages + medicare_65plus_rate) / 2 * 0.25::DOUBLE + dual_eligible_rate * 0.15::DOUBLE
        + ambulatory_difficulty_rate * 0.15::DOUBLE + living_alone_65_plus_rate * 0.10::DOUBLE
        + (1 - broadband_internet_rate) * 0.10::DOUBLE + cognitive_difficulty_rate * 0.10::DOUBLE
        + (1 - moved_in_past_year_rate) * 0.15::DOUBLE
        AS aco_savings_opportunity,
    disability_rate_all_ages * 0.20::DOUBLE + cognitive_difficulty_rate * 0.15::DOUBLE + hearing_difficulty_rate * 0.10::DOUBLE
        + no_vehicle_households_rate * 0.20::DOUBLE + poverty_65_plus_rate * 0.15::DOUBLE
        + limited_english_proficiency_rate * 0.10::DOUBLE + (1 - broadband_internet_rate) * 0.10::DOUBLE
        AS risk_adjustment_opportunity,
    no_vehicle_households_rate * 0.30::DOUBLE + snap_recipients_rate * 0.15::DOUBLE + poverty_65_plus_rate * 0.10::DOUBLE
        + living_alone_65_plus_rate * 0.20::DOUBLE + self_care_difficulty_rate * 0.15::DOUBLE
        + independent_living_difficulty_rate * 0.10::DOUBLE
        AS supplemental_benefits_roi,
    no_vehicle_households_rate * 0.30::DOUBLE + disability_rate_all_ages * 0.15::DOUBLE + cognitive_difficulty_rate * 0.15::DOUBLE
        + limited_english_proficiency_rate * 0.30::DOUBLE + age_65_and_over_rate * 0.10::DOUBLE
        AS network_adequacy_challenge,
    cognitive_difficulty_rate * 0.25::DOUBLE + living_alone_65_plus_rate * 0.25::DOUBLE + dual_eligible_rate * 0.12::DOUBLE
        + disability_rate_all_ages * 0.13::DOUBLE + limited_english_proficiency_rate * 0.20::DOUBLE
        + less_than_high_school_rate * 0.05::DOUBLE
        AS care_management_intensity,
    poverty_rate_all_ages * 0.20::DOUBLE + cognitive_difficulty_rate * 0.20::DOUBLE + no_vehicle_households_rate * 0.15::DOUBLE
        + living_alone_65_plus_rate * 0.15::DOUBLE + limited_english_proficiency_rate * 0.15::DOUBLE
        + disability_rate_all_ages * 0.15::DOUBLE
        AS quality_measure_challenge,
    disability_rate_all_ages * 0.30::DOUBLE + cognitive_difficulty_rate * 0.15::DOUBLE + self_care_difficulty_rate * 0.10::DOUBLE
        + living_alone_65_plus_rate * 0.15::DOUBLE + no_vehicle_households_rate * 0.10::DOUBLE
        + age_65_and_over_rate * 0.10::DOUBLE + poverty_rate_all_ages * 0.10::DOUBLE
        AS total_cost_of_care_risk,
    no_insurance_55_64_rate * 0.25::DOUBLE + near_poverty_65_plus_rate * 0.15::DOUBLE + dual_eligible_rate * 0.20::DOUBLE
        + poverty_65_plus_rate * 0.15::DOUBLE
        + CASE WHEN moved_in_past_year_rate IS NULL THEN medicare_65plus_rate WHEN medicare_65plus_rate IS NULL THEN moved_in_past_year_rate
               ELSE least(moved_in_past_year_rate, medicare_65plus_rate) END * 0.15::DOUBLE
        + CASE WHEN hispanic_latino_rate IS NULL THEN age_65_and_over_rate WHEN age_65_and_over_rate IS NULL THEN hispanic_latino_rate
               ELSE least(hispanic_latino_rate, age_65_and_over_rate) END * 0.10::DOUBLE
        AS ma_growth_potential,
    dual_eligible_rate * 0.20::DOUBLE + supplemental_security_income_rate * 0.15::DOUBLE + disability_rate_all_ages * 0.15::DOUBLE
        + (1 - limited_english_proficiency_rate) * 0.15::DOUBLE + (1 - no_vehicle_households_rate) * 0.15::DOUBLE
        + (1 - cognitive_difficulty_rate) * 0.10::DOUBLE + (1 - poverty_rate_all_ages) * 0.10::DOUBLE
        AS health_equity_index_alignment,
    (1 - moved_in_past_year_rate) * 0.25::DOUBLE + broadband_internet_rate * 0.15::DOUBLE + has_computer_rate * 0.10::DOUBLE
        + CASE WHEN limited_english_proficiency_rate IS NULL THEN 1 - less_than_high_school_rate
               WHEN less_than_high_school_rate IS NULL THEN 1 - limited_english_proficiency_rate
               ELSE greatest(1 - limited_english_proficiency_rate, 1 - less_than_high_school_rate) END * 0.25::DOUBLE
        + (1 - no_health_insurance_rate) * 0.15::DOUBLE + (1 - poverty_rate_all_ages) * 0.10::DOUBLE
        AS value_based_care_readiness
FROM measures
