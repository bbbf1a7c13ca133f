WITH markets AS (
    SELECT
        commodity, unnest(['cheapest', 'dearest']) AS extreme, market,
        avg(modal_price) AS avg_modal_price, count(*) AS market_entries
    FROM price_records
    GROUP BY commodity, market
)
SELECT *, format('{} | ₹{:,.2f}', market, avg_modal_price + 1e-10) AS card_text
FROM markets
QUALIFY row_number() OVER (
    PARTITION BY commodity, extreme
    ORDER BY round(avg_modal_price, 8) * if(extreme = 'cheapest', 1, -1),
        market_entries DESC, market
) = 1
