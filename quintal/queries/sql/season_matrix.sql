SELECT
    commodity,
    avg(modal_price) FILTER (season = 'Kharif') AS kharif_avg,
    count(*) FILTER (season = 'Kharif') AS kharif_entries,
    avg(modal_price) FILTER (season = 'Rabi') AS rabi_avg,
    count(*) FILTER (season = 'Rabi') AS rabi_entries,
    avg(modal_price) FILTER (season = 'Zaid') AS zaid_avg,
    count(*) FILTER (season = 'Zaid') AS zaid_entries
FROM ${enriched_records}
GROUP BY ALL
