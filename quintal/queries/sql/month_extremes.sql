WITH months AS (
    SELECT
        commodity, unnest(['peak', 'lowest']) AS extreme, month_number, month,
        avg(modal_price) AS avg_modal_price
    FROM ${enriched_records}
    GROUP BY commodity, month_number, month
)
SELECT *, format('{} | ₹{:,.2f}', month, avg_modal_price + 1e-10) AS card_text
FROM months
QUALIFY row_number() OVER (
    PARTITION BY commodity, extreme
    ORDER BY round(avg_modal_price, 8) * if(extreme = 'lowest', 1, -1), month_number
) = 1
