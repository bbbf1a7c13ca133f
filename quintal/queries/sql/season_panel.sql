-- Each commodity's average price in all three seasons, null where it has no quotes.
SELECT
    commodity,
    unnest(['Kharif', 'Rabi', 'Zaid']) AS label,
    unnest([kharif_avg, rabi_avg, zaid_avg]) AS figure
FROM ${season_matrix}
