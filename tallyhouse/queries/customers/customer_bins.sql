-- Each customer's bin out of forty on both axes, with the range of lifetime values in cents.
-- uses: customer_lifetime_value
SELECT min(cents) OVER () AS low,
       max(cents) OVER () AS high,
       least(40, 1 + 40 * (cents - low) // greatest(high - low, 1)) AS clv_bin,
       least(
           40,
           1 + 40 * (tenure - min(tenure) OVER ())
               // greatest(max(tenure) OVER () - min(tenure) OVER (), 1)
       ) AS tenure_bin
FROM (
    SELECT round(customer_lifetime_value * 100)::BIGINT AS cents, customer_tenure_days AS tenure
    FROM customer_lifetime_value
)
