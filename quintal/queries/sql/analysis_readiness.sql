SELECT
    commodity,
    count(*) AS entries,
    min(arrival_date) AS first_date,
    max(arrival_date) AS last_date,
    count(DISTINCT arrival_date) AS quoted_days,
    count(DISTINCT state) AS states,
    count(DISTINCT modal_price) > 1 AS can_score,
    commodity IN (SELECT commodity FROM ${cheapest_states} WHERE eligible_states > 0)
        AS has_supported_state,
    commodity IN (SELECT commodity FROM ${monthly_price_spikes}) AS has_month_pair,
    quoted_days - least(90, greatest(30, round(quoted_days / 5))) >= 90 AS can_forecast,
    last_date - first_date >= 365 AS has_full_year
FROM price_records
GROUP BY commodity
